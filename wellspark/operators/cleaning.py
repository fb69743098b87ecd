"""Row-level cleaning: column validation, projection, deduplication and null handling."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
)

from wellspark.functions.text import quoted
from wellspark.functions.wells import api_number, has_production_days
from wellspark.schemas import WELL_KEY_PARTS


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    rows: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Fail fast with an error listing all missing columns. Matching is case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in rows.columns}
    if missing_cols := [name for name in columns if name.lower() not in existing_cols]:
        raise MissingColumnsError(
            f"{table_name} has no column {', '.join(missing_cols)}"
        )


def keep_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select only the given columns, using the given order and casing."""
    require_columns(rows, columns)
    return rows.selectExpr(*map(quoted, columns))


def with_api_number(production: DataFrame) -> DataFrame:
    """Add the well key ``api_num`` to raw filings."""
    return production.withColumn("api_num", api_number(*map(F.col, WELL_KEY_PARTS)))


def distinct_rows(rows: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame.

    By default, rows are deduplicated map-side and then shuffled on all columns. This avoids skew from wells
    with many filings and from heavily duplicated rows.

    Args:
        partition_cols: Repartition a batch DataFrame by these columns instead, so a downstream groupBy on them
            needs no extra shuffle or sort. Each group goes to a single task, so there must be no hot keys.
    """
    if partition_cols:
        # The window shares one sort with the downstream groupBy, whereas distinct() would add two hash tables.
        columns = [*partition_cols, *rows.drop(*partition_cols).columns]
        row_num = F.row_number().over(
            Window.partitionBy(*map(quoted, columns)).orderBy(F.lit(0))
        )
        return (
            rows.repartition(*partition_cols)
            .withColumn("_copy_no", row_num)
            .filter("_copy_no = 1")
            .drop("_copy_no")
        )
    if rows.isStreaming:
        # The state store compares raw bytes, so normalise -0.0 and NaN values first. The streaming shuffle has no
        # map-side aggregation, so also deduplicate each Arrow batch. Batch distinct() does both automatically.
        double_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, DoubleType)
        ]
        rows = rows.withColumns(
            {
                name: F.expr(f"nanvl({quoted(name)} + 0D, double('NaN'))")
                for name in double_cols
            }
        )
        rows = rows.mapInArrow(_deduplicate_within_batches, rows.schema)
    return rows.distinct()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def fill_null_zero(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill nulls with each column type's zero value: 0, the empty string or false. NaN is left unchanged."""
    return rows.withColumns(
        {
            name: F.expr(
                f"coalesce({quoted(name)}, {_get_zero_value(rows.schema[name])})"
            )
            for name in columns
        }
    )


def _get_zero_value(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return "''"
    if isinstance(field.dataType, NumericType | BooleanType):
        return f"CAST(0 AS {field.dataType.simpleString()})"
    raise TypeError(
        f"{field.name} is of type {field.dataType.simpleString()}, which has no zero"
    )


def filter_producing_wells(wells_df: DataFrame) -> DataFrame:
    """Keep rows whose production days are neither 0 nor null."""
    return wells_df.filter(has_production_days(F.col("prod_days")))


def filter_identified_wells(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null well key."""
    return rows.filter(F.col("api_num").isNotNull())
