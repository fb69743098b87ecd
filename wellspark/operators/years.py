"""Filter and union DataFrames by report year."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.operators.cleaning import require_columns


def select_report_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter to the given years. If the data is partitioned by year, the other partitions are pruned."""
    return df.filter(F.col("report_year").isin(list(years)))


def report_years(df: DataFrame) -> list[int]:
    """Return the distinct report years in ascending order."""
    return sorted(
        row.report_year for row in df.select("report_year").distinct().collect()
    )


def last_report_year(df: DataFrame) -> Column:
    """Return the latest report year as a scalar subquery."""
    return df.agg(F.max("report_year")).scalar()


def get_latest_snapshot(
    snapshots: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Return the full snapshot for the latest of ``years``, defaulting to the latest year in the data.

    This is not the latest record per well: wells missing from that snapshot are excluded.
    """
    return snapshots.filter(
        F.col("report_year") == (max(years) if years else last_report_year(snapshots))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_years(
    dfs_by_year: Mapping[int, DataFrame],
    required_columns: Sequence[str] = (),
    year_column: str = "report_year",
) -> DataFrame:
    """Union yearly tables whose schemas may differ, adding the year as the first column.

    Each table is validated first, because the union would silently fill a missing column with nulls.
    """
    if not dfs_by_year:
        raise ValueError("there are no years to stack")
    for year, df in dfs_by_year.items():
        require_columns(df, required_columns, f"the table of {year}")
        if year_column.lower() in map(str.lower, df.columns):
            raise ValueError(
                f"the table of {year} already has a {year_column}; choose another year_column"
            )
    return union_all(
        df.select(F.lit(year).alias(year_column), "*")
        for year, df in dfs_by_year.items()
    )
