"""Apply Python functions to documents on executors in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20

Data = TypeVar("Data")
Tool = TypeVar("Tool")


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., tuple],
    schema: str,
    keep_inputs: bool = True,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each row's ``input_cols`` values.

    The first input must be a string, binary or array column. About :data:`SLICE_BYTES` of it is converted to Python
    objects at a time, regardless of Spark's batch size. Spark cannot prune columns through this step, so select the
    required columns first. Spark also never duplicates this step, as it may with a UDF below a filter.
    """
    return with_computed_columns_batched(
        df, input_cols, partial(map, compute), schema, keep_inputs
    )


def with_computed_columns_batched(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Iterable],
    schema: str,
    keep_inputs: bool = True,
) -> DataFrame:
    """Like :func:`with_computed_columns`, but ``compute`` takes a list per input column and returns a tuple per row."""
    computed_schema = StructType.fromDDL(schema)
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in input_cols]
    dropped_names = {
        name.lower()
        for name in (
            computed_schema.names
            if keep_inputs
            else [*computed_schema.names, *input_cols]
        )
    }
    passthrough_indices = [
        index for index, name in enumerate(column_names) if name not in dropped_names
    ]
    output_fields = [
        *(df.schema[index] for index in passthrough_indices),
        *computed_schema,
    ]
    positional_schema = StructType(
        [
            StructField(f"c{index}", field.dataType)
            for index, field in enumerate(output_fields)
        ]
    )
    arrow_schema = to_arrow_schema(positional_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch, input_indices[0]):
                results = compute(
                    *(batch_slice.column(index).to_pylist() for index in input_indices)
                )
                yield pa.record_batch(
                    [*batch_slice.select(passthrough_indices).columns, *zip(*results)],
                    schema=arrow_schema,
                )

    positional_df = df.toDF(*(f"c{index}" for index in range(len(column_names))))
    return positional_df.mapInArrow(append_columns, positional_schema).toDF(
        *(field.name for field in output_fields)
    )


def _split_batch(batch: pa.RecordBatch, column_index: int) -> Iterator[pa.RecordBatch]:
    column = batch.column(column_index)
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_BYTES
    _, offsets, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, offsets, lengths)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Data], Tool], data: Data
) -> Callable[[], Tool]:
    """Broadcast picklable ``data`` and return a getter that builds ``factory(data)`` once per Python worker."""
    broadcast_cache = spark.sparkContext.broadcast({"data": data})

    def get_resource() -> Tool:
        cache = broadcast_cache.value
        if "tool" not in cache:
            cache["tool"] = factory(cache["data"])
        return cache["tool"]

    return get_resource
