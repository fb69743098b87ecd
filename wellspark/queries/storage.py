"""Jobs that build versioned tables and apply reissues to them. Each starts from an empty ``output_dir``."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators.years import (
    get_latest_snapshot,
    report_years,
    select_report_years,
    union_all,
)
from wellspark.plans import reissues
from wellspark.plans.directory import directory_table, upsert_snapshots
from wellspark.plans.report import (
    refresh_report,
    open_report_table,
    stored_production_summary,
)
from wellspark.sources.tables import read_table
from wellspark.sources.versioned import StagedWrite, YearlyTable
from wellspark.workspace import new_folder, run_concurrently


def write_yearly_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both raw tables partitioned by year, reload the latest year, and return the production table."""
    root = output_dir or new_folder(spark, "raw-tables")

    def write_table(name: str) -> YearlyTable:
        df = read_table(spark, data_dir, name)
        table = YearlyTable(spark, f"{root}/{name}")
        table.replace_years(df)
        table.replace_years(get_latest_snapshot(df, table.years()))
        return table

    production_table, _ = run_concurrently(
        spark, write_table, ("production", "completions")
    )
    return production_table.read()


def apply_reissues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write production partitioned by year, replace each reissued year with its latest issue, and return the table."""
    table = YearlyTable(spark, output_dir or new_folder(spark, "production"))
    table.replace_years(
        reissues.as_first_issue(read_table(spark, data_dir, "production"))
    )
    reissues.apply_reissues(table, read_table(spark, data_dir, "production_reissues"))
    return table.read()


def merge_summary_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the well summary, merge the reissues into it, and return the wells whose values changed."""
    summary_table = _publish_first_summary(
        spark, data_dir, output_dir or new_folder(spark, "summary")
    )
    return reissues.merge_summary_changes(
        summary_table, read_table(spark, data_dir, "production_reissues")
    )


def publish_versioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a new version of the well summary for each issue, and return yearly totals for every version."""
    summary_table = _publish_first_summary(
        spark, data_dir, output_dir or new_folder(spark, "summary")
    )
    reissues.publish_each_issue(
        summary_table, read_table(spark, data_dir, "production_reissues")
    )
    return reissues.history_totals(summary_table)


def refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery and return the yearly totals visible to readers after each of three refreshes.

    The first fails between writing and publishing, the second succeeds, and the third is a no-op.
    Each reopens the table, so it relies only on persisted state. Without reissues, all three are skipped.
    """
    root = output_dir or new_folder(spark, "summary")
    _publish_first_summary(spark, data_dir, root)
    reissues_df = read_table(spark, data_dir, "production_reissues")
    totals = []
    for phase, table_cls in (
        ("stopped", _FailOnPublishTable),
        ("restarted", YearlyTable),
        ("repeated", YearlyTable),
    ):
        with suppress(_SimulatedFailureError):
            reissues.apply_reissues(
                table_cls(spark, root), reissues_df, stored_production_summary
            )
        totals.append(
            reissues.version_totals(YearlyTable(spark, root)).withColumn(
                "phase", F.lit(phase)
            )
        )
    return union_all(totals).select(
        "phase",
        "report_year",
        "version_no",
        "n_rows",
        "oil_prod",
        "gas_prod",
        "boe_prod",
    )


def rebuild_reports_after_reissue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish CSV reports from the original issues, refresh them from the latest, and return the current version."""
    report_table = open_report_table(spark, output_dir or new_folder(spark, "reports"))
    production_df, completions_df = (
        read_table(spark, data_dir, name) for name in ("production", "completions")
    )
    refresh_report(report_table, production_df, completions_df)
    refresh_report(
        report_table,
        reissues.current_issues(
            production_df, read_table(spark, data_dir, "production_reissues")
        ),
        reissues.current_issues(
            completions_df, read_table(spark, data_dir, "completion_reissues")
        ),
    )
    return report_table.read()


def well_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one row per well from the earlier snapshots, upsert the latest snapshot, and return the table."""
    completions_df = read_table(spark, data_dir, "completions")
    table = directory_table(spark, output_dir or new_folder(spark, "directory"))
    years = report_years(completions_df)
    upsert_snapshots(table, select_report_years(completions_df, years[:-1]))
    upsert_snapshots(table, select_report_years(completions_df, years[-1:]))
    return table.read()


class _SimulatedFailureError(Exception):
    """Raised to abort a refresh after its data is written but before it is published."""


class _FailOnPublishTable(YearlyTable):
    def publish(
        self,
        staged_write: StagedWrite,
        fingerprint: str | None = None,
        keep_other_years: bool = True,
    ) -> int:
        raise _SimulatedFailureError


def _publish_first_summary(
    spark: SparkSession, data_dir: str, root: str
) -> YearlyTable:
    summary_table = YearlyTable(spark, root)
    summary_table.replace_years(
        stored_production_summary(read_table(spark, data_dir, "production"))
    )
    return summary_table
