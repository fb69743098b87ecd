"""The well directory: a dimension table with one row per well, for joining details to totals without fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspark.operators.cleaning import fill_null_zero, filter_identified_wells
from wellspark.operators.rollup import first_in_order
from wellspark.operators.years import union_all
from wellspark.schemas import REQUIRED_COLUMNS
from wellspark.sources.versioned import KeyedTable

DETAIL_COLUMNS = tuple(
    name for name in REQUIRED_COLUMNS["completions"] if name != "api_num"
)

# Sort order for deduplicating a well's rows within a snapshot. The first row, its earliest completion, is kept.
TIEBREAK_COLUMNS = (
    "first_prod_date",
    "well_bore_status",
    "facility_num",
    "county",
    "lat",
    "long",
    "gas_type",
    "well_name",
    "facility_name",
)


def well_directory(
    completions: DataFrame, detail_columns: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return each well's first and last snapshot year and its latest details. Supports batch and streaming input."""
    return _merge_entries(_to_directory_entries(completions), detail_columns)


def directory_table(
    spark: SparkSession, table_dir: str, buckets: int | None = None
) -> KeyedTable:
    """Return the table that stores the well directory, keyed by ``api_num``."""
    return KeyedTable(spark, table_dir, ("api_num",), buckets=buckets)


def upsert_snapshots(directory: KeyedTable, completions: DataFrame) -> None:
    """Upsert snapshots into the directory table. The operation is idempotent and order-independent.

    A snapshot contains nearly every well, so the table is fully rewritten rather than updated incrementally.
    """
    existing = [directory.read()] if directory.log.versions() else []
    directory.rewrite(
        _merge_entries(
            union_all([*existing, _to_directory_entries(completions)]), DETAIL_COLUMNS
        )
    )


def with_well_details(
    df: DataFrame, completions: DataFrame, *detail_columns: str
) -> DataFrame:
    """Left join directory columns on ``api_num``. They are null for wells that appear in no snapshot."""
    directory = well_directory(completions, detail_columns).select(
        "api_num", *detail_columns
    )
    return df.join(directory, "api_num", "left")


def with_details_as_of(
    summary: DataFrame, completions: DataFrame, *detail_columns: str
) -> DataFrame:
    """Add ``snapshot_year`` and details from the latest snapshot containing the well as of each row's year.

    Both sides have one row per well and year, so the as-of join is implemented as a union and a forward fill.
    """
    yearly_details = (
        _to_directory_entries(completions)
        .groupBy("api_num", F.col("last_year").alias("report_year"))
        .agg(first_in_order(_required_tiebreak_columns(detail_columns)).alias("row"))
        .select(
            "api_num",
            "report_year",
            F.struct(
                F.col("report_year").alias("snapshot_year"),
                *(f"row.{name}" for name in detail_columns),
            ).alias("snapshot"),
        )
    )
    as_of_window = (
        Window.partitionBy("api_num")
        .orderBy("report_year", "is_summary")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([summary, yearly_details])
        .withColumn("is_summary", F.isnull("snapshot"))
        .withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(as_of_window))
        .filter("is_summary")
        .select(*summary.columns, "snapshot.*")
    )


def _to_directory_entries(completions: DataFrame) -> DataFrame:
    """Convert completions to single-year directory entries. Duplicates tie when merged, so they need no removal."""
    year = F.col("report_year")
    cleaned = fill_null_zero(filter_identified_wells(completions), ["gas_type"])
    return cleaned.select(
        "api_num", year.alias("first_year"), year.alias("last_year"), *DETAIL_COLUMNS
    )


def _merge_entries(entries: DataFrame, detail_columns: Sequence[str]) -> DataFrame:
    latest_entry = first_in_order(["age", *_required_tiebreak_columns(detail_columns)])
    return (
        entries.withColumn("age", -F.col("last_year"))
        .groupBy("api_num")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            *(latest_entry[name].alias(name) for name in detail_columns),
        )
    )


def _required_tiebreak_columns(detail_columns: Sequence[str]) -> Sequence[str]:
    """Return the shortest tiebreak prefix that covers ``detail_columns``; the rest need not be read or shuffled."""
    return TIEBREAK_COLUMNS[: max(map(TIEBREAK_COLUMNS.index, detail_columns)) + 1]
