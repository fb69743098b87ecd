"""Assign records to shards with weighted rendezvous hashing, using only native Spark expressions.

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard (Thaler and Ravishankar,
1998; weighting from Schindelhauer and Schomaker, 2005). A shard's score is independent of the other shards, so
adding, removing or reweighting a shard only moves records to or from that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.columns import unpack_row

# Approximate number of hash buckets across all shards for slot numbering. Bounds the broadcast offset table's size.
SLOT_BUCKETS = 1 << 15


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard index. Keys are distributed in proportion to weight; 0 disables a shard.

    Keys are hashed as strings, so assignments are stable across integer types. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5) / 2**52
        return F.struct((-weight / F.ln(uniform)).alias("draw"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by the hash of ``id_cols``. This gives a deterministic pseudorandom order and preserves the
    relative order of records that remain in a shard after resharding. Rows are numbered within hash buckets and
    offset by the cumulative size of the preceding buckets, so no task holds an entire shard and a heavily skewed
    ``key``, such as a source, is safe.

    Duplicate rows and other rows with equal or null IDs get consecutive slots; no other column affects the order.
    ``df`` must be deterministic because it is scanned twice, the first time for only the key and ID columns.
    """
    sort_hash = F.xxhash64(*id_cols)
    bucketed_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, weights).alias("shard"),
        F.shiftright(
            sort_hash, 64 - max(1, (SLOT_BUCKETS // len(weights)).bit_length() - 1)
        ).alias("bucket"),
        sort_hash.alias("order"),
    )
    offset_window = (
        Window.partitionBy("shard")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy("shard", "bucket")
        .count()
        .select(
            "shard",
            "bucket",
            F.coalesce(F.sum("count").over(offset_window), F.lit(0)).alias(
                "first_slot"
            ),
        )
    )
    bucket_window = Window.partitionBy("shard", "bucket").orderBy(
        "order", *(F.col("row")[name] for name in id_cols)
    )
    slot = F.col("first_slot") + F.row_number().over(bucket_window) - 1
    return unpack_row(
        bucketed_df.join(F.broadcast(offsets_df), ["shard", "bucket"]),
        {"shard": F.col("shard"), "slot": slot},
    )


def find_moved_records(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records that change shard under the new weights, with their ``old_shard`` and ``new_shard``."""
    assigned_df = df.withColumns(
        {
            "old_shard": shard_for_key(key, old_weights),
            "new_shard": shard_for_key(key, new_weights),
        }
    )
    return assigned_df.filter(F.col("old_shard") != F.col("new_shard"))


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
