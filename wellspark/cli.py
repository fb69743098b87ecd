"""CLI to refresh a store from yearly archives or SQL databases, or write the report from Parquet tables."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from wellspark.options import ArchiveNaming, ReportOptions
from wellspark.plans.report import open_report_table
from wellspark.queries.report import annual_well_report
from wellspark.refresh.connections import (
    DatabaseStore,
    ImportSettings,
    refresh_from_databases,
    refresh_from_extracted,
)
from wellspark.refresh.gates import FAILED
from wellspark.refresh.job import RefreshSettings, RunAbortedError, refresh_feed
from wellspark.refresh.store import EXPORT, EXTRACT, STAGES, FeedStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        options, naming = load_config(args.config)
        options = replace(options, years=args.years or options.years)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    if args.command == "config":
        print(
            json.dumps(
                {"report": asdict(options), "archives": asdict(naming)}, indent=2
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wellspark").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    try:
        result = args.run(spark, args, options, naming)
    except RunAbortedError as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(result))
    return int(FAILED in result.values())


def _run_report(
    spark: SparkSession,
    args: argparse.Namespace,
    options: ReportOptions,
    _: ArchiveNaming,
) -> dict:
    annual_well_report(spark, args.data_dir, args.output_dir, options)
    return {"reports": open_report_table(spark, args.output_dir).folders()}


def _run_import(
    spark: SparkSession,
    args: argparse.Namespace,
    options: ReportOptions,
    _: ArchiveNaming,
) -> dict:
    urls = {year: args.jdbc_url.replace("YYYY", str(year)) for year in options.years}
    store = DatabaseStore(spark, args.store_dir)
    return {
        **refresh_from_databases(urls, store, ImportSettings(report=options)),
        "reports": store.reports.folders(),
    }


def _run_refresh(
    spark: SparkSession,
    args: argparse.Namespace,
    options: ReportOptions,
    naming: ArchiveNaming,
) -> dict:
    last_stage = EXTRACT if args.jdbc_url else args.last_stage
    feed_store = FeedStore(spark, args.store_dir)
    settings = RefreshSettings(
        options, naming, last_stage=last_stage, folder_per_feed=True
    )
    outcomes = refresh_feed(
        args.source, feed_store, args.feed_id, settings, args.download
    )
    if not args.jdbc_url:
        return {
            **outcomes,
            "reports": feed_store.export.current_folder("reports", args.feed_id),
        }
    root = f"{args.store_dir}/imported/feed_id={args.feed_id}"
    database_store = DatabaseStore(spark, root)
    build_jdbc_url = partial(args.jdbc_url.replace, "FILE")
    import_settings = ImportSettings(report=options)
    outcomes |= refresh_from_extracted(
        feed_store,
        args.feed_id,
        f"{root}/files",
        build_jdbc_url,
        database_store,
        import_settings,
    )
    return {**outcomes, "reports": database_store.reports.folders()}


def load_config(path: Path | None) -> tuple[ReportOptions, ArchiveNaming]:
    """Load a JSON config file in the format printed by ``wellspark config``. Omitted options keep their defaults."""
    config = json.loads(path.read_text(encoding="utf-8")) if path else {}
    if unknown_sections := set(config) - {"report", "archives"}:
        raise ValueError(
            f"unknown section {', '.join(sorted(unknown_sections))} in {path}"
        )
    naming = ArchiveNaming(**config.get("archives", {}))
    overrides = {int(year): template for year, template in naming.overrides.items()}
    return ReportOptions(**config.get("report", {})), replace(
        naming, overrides=overrides
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--config", type=Path, help="a JSON file with report options and archive names"
    )
    common_parser.add_argument(
        "--years",
        type=int,
        nargs="+",
        help="the report years, instead of the configured ones",
    )

    parser = argparse.ArgumentParser(prog="wellspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "config", parents=[common_parser], help="print the effective options as JSON"
    )

    report_parser = subparsers.add_parser(
        "report", parents=[common_parser], help="write the annual well report as CSV"
    )
    report_parser.add_argument(
        "data_dir", help="the folder with production.parquet and completions.parquet"
    )
    report_parser.add_argument(
        "output_dir", help="the folder that keeps all versions of the report"
    )
    report_parser.set_defaults(run=_run_report)

    import_parser = subparsers.add_parser(
        "import",
        parents=[common_parser],
        help="rebuild whatever SQL databases have outdated",
    )
    import_parser.add_argument(
        "jdbc_url", help="the URL of each year's database, with YYYY for the year"
    )
    import_parser.add_argument("store_dir", help="the folder that keeps all versions")
    import_parser.set_defaults(run=_run_import)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[common_parser],
        help="rebuild whatever the archives have outdated",
    )
    refresh_parser.add_argument(
        "source",
        help="the folder with the yearly archives or, with --download, their base URL",
    )
    refresh_parser.add_argument("store_dir", help="the folder that keeps all versions")
    refresh_parser.add_argument(
        "--download", action="store_true", help="fetch the archives first"
    )
    refresh_parser.add_argument(
        "--feed-id", type=int, default=1, help="the feed, if the store holds several"
    )
    mode_group = refresh_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--last-stage", choices=STAGES, default=EXPORT, help="stop after this stage"
    )
    mode_group.add_argument(
        "--jdbc-url",
        help="open the extracted databases under this URL, with FILE for their path",
    )
    refresh_parser.set_defaults(run=_run_refresh)
    return parser
