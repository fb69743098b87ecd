"""Readers for the Parquet source tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators.years import union_years, union_all
from wellspark.schemas import REQUIRED_COLUMNS, yearly_schema
from wellspark.sources.manifests import parse_manifests
from wellspark.sources.versioned import empty_dataframe
from wellspark.workspace import run_concurrently


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scan_yearly_parquet(
    spark: SparkSession,
    manifest_path: str,
    table: str,
    years: Iterable[int],
    required_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read selected years of ``production`` or ``completions`` from the per-year files listed in a JSON manifest.

    The files have no year column and their schemas may differ. The year comes from the manifest, columns are
    matched by name, and files for other years are not opened. Years missing from the manifest return no rows.

    Args:
        required_columns: Columns that each selected year must have. Defaults to all non-optional columns.
    """
    manifest_df = parse_manifests(
        spark.read.text(manifest_path, wholetext=True).toDF("body")
    )
    year_filter = F.col("report_year").isin(list(years))
    entries = (
        manifest_df.filter(year_filter | ~F.col("readable"))
        .select("report_year", f"{table}_path")
        .collect()
    )
    paths = dict(entries)
    if None in paths.values() or len(paths) < len(entries):
        raise ValueError(
            f"{manifest_path} is unreadable or does not give one {table}_path per year"
        )
    empty_df = empty_dataframe(spark, yearly_schema(table))
    if not paths:
        return empty_df
    yearly_dfs = run_concurrently(
        spark, lambda path: spark.read.parquet(path), paths.values()
    )
    union_df = union_years(
        dict(zip(paths, yearly_dfs)),
        REQUIRED_COLUMNS[table] if required_columns is None else required_columns,
    )
    return union_all([empty_df, union_df])
