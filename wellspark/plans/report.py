"""The annual well report: filings aggregated per well, classified, and joined to the latest completions.

Functions that take a ``scope`` compute multiple independent reports in one plan, one for each combination of
values in those columns.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators.cleaning import (
    distinct_rows,
    fill_null_zero,
    filter_producing_wells,
    keep_columns,
    require_columns,
    with_api_number,
)
from wellspark.operators.digests import digest_of, tables_digest
from wellspark.operators.joins import (
    ROWS_PER_TASK,
    find_hot_keys,
    join_completions,
    build_hot_key_condition,
)
from wellspark.operators.rollup import (
    group_by_well,
    well_days,
    well_operator,
    well_totals,
    with_classification,
    with_daily_rate,
    with_oil_equivalent,
)
from wellspark.operators.years import get_latest_snapshot, select_report_years
from wellspark.options import DEFAULT_OPTIONS, ReportOptions
from wellspark.sources.versioned import CSV, YearlyTable
from wellspark.workspace import run_concurrently


def formation_rates(
    production: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    scope: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Return cleaned filings with their oil equivalent and daily rate. Supports batch and streaming input.

    Deduplication runs before nulls are filled, so two filings that differ only by null versus 0 are both kept.

    Args:
        gather: Repartition the filings by well and year. Only for batch input without hot keys.
    """
    return (
        production.transform(with_api_number)
        .transform(keep_columns, [*scope, "report_year", *options.production_keep])
        .transform(distinct_rows, [*scope, "report_year", "api_num"] if gather else ())
        .transform(fill_null_zero, options.production_fill)
        .transform(with_oil_equivalent)
        .transform(with_daily_rate)
    )


def production_summary(
    production: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    scope: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Compute totals, gas-oil ratio and well type per well and year. Supports batch and streaming input.

    ``boed`` is the sum of the formations' daily rates, which may differ from ``boe_prod / prod_days``.

    Args:
        gather: Shuffle once, by well, instead of twice. Only for batch input without hot keys.
    """
    totals = well_totals([*options.production_fill, "boe_prod", "boed"])
    grouped = group_by_well(formation_rates(production, options, scope, gather), scope)
    return with_classification(grouped.agg(*totals, *well_operator(), well_days()))


def stored_production_summary(
    production: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute :func:`production_summary` for a stored table, with about half the shuffle volume.

    The key columns are scanned eagerly to detect hot keys (wells too large for one task). Only those wells, if
    any, are read separately and shuffled twice.
    """
    filings = with_api_number(production)
    is_hot = build_hot_key_condition(filings, ["report_year", "api_num"], rows_per_task)
    non_hot_summary = production_summary(filings.filter(~is_hot), options, gather=True)
    return non_hot_summary.unionByName(
        production_summary(filings.filter(is_hot), options)
    )


def clean_completions(
    completions: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Select the report columns, deduplicate each snapshot and fill nulls. A well can still have several rows."""
    return (
        completions.transform(
            keep_columns, [*scope, "report_year", *options.completions_keep]
        )
        .transform(distinct_rows)
        .transform(fill_null_zero, options.completions_fill)
    )


def annual_well_report(
    production: DataFrame,
    completions: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Join each well's annual summary to its details from the snapshot of the latest selected year.

    Totals are duplicated for wells with several completions, so aggregate :func:`production_summary` instead.
    """
    for table_name, df in (("production", production), ("completions", completions)):
        require_columns(
            df, ["report_year", *options.source_columns[table_name]], table_name
        )
    summary = production_summary(
        select_report_years(production, options.years), options
    )
    raw_snapshot = get_latest_snapshot(completions, options.years)
    snapshot = clean_completions(raw_snapshot, options)
    hot_wells = find_hot_keys(raw_snapshot, ["api_num"])
    if options.remove_co2_wells:
        return join_completions(
            filter_producing_wells(summary), snapshot, hot_wells=hot_wells
        )
    return join_completions(
        summary, snapshot, years=F.lit(list(options.years)), hot_wells=hot_wells
    )


def open_report_table(spark: SparkSession, output_dir: str) -> YearlyTable:
    """Open the versioned report table in ``output_dir``, stored as CSV per year."""
    return YearlyTable(spark, output_dir, CSV)


def refresh_report(
    reports: YearlyTable,
    production: DataFrame,
    completions: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> int | None:
    """Publish the annual well report as a new version, unless its input and options are unchanged.

    All years are rebuilt together because each depends on the latest completions snapshot. The version contains
    exactly the selected years; a year with no rows gets a header-only file.
    """
    write_draft = partial(
        reports.write,
        annual_well_report(production, completions, options),
        years=options.years,
    )
    compute_fingerprint = partial(_report_fingerprint, production, completions, options)
    if reports.fingerprint() is None:
        fingerprint, draft = run_concurrently(
            production.sparkSession, call, [compute_fingerprint, write_draft]
        )
    elif (fingerprint := compute_fingerprint()) != reports.fingerprint():
        draft = write_draft()
    else:
        return None
    return reports.publish(draft, fingerprint=fingerprint, keep_other_years=False)


def _report_fingerprint(
    production: DataFrame, completions: DataFrame, options: ReportOptions
) -> str:
    """Hash the options together with the rows and columns that the report reads."""
    inputs = {
        "production": select_report_years(production, options.years),
        "completions": get_latest_snapshot(completions, options.years),
    }
    projected = {
        name: keep_columns(df, ["report_year", *options.source_columns[name]])
        for name, df in inputs.items()
    }
    return digest_of(asdict(options), tables_digest(projected))


def write_annual_well_report(
    production: DataFrame,
    completions: DataFrame,
    output_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Create or refresh the report table (see :func:`open_report_table`) and read the report back from its files."""
    reports = open_report_table(production.sparkSession, output_dir)
    refresh_report(reports, production, completions, options)
    return reports.read()
