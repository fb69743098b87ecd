"""Skew-tolerant join utilities and the join of wells to their completions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000

# A hot key must exceed this share of all rows. Fewer than 10,000 keys can, which bounds the broadcast size.
HOT_KEY_SHARE = 1 / 10_000

# Number of hash buckets for counting keys. Without skew, each bucket stays well below HOT_KEY_SHARE.
KEY_HASH_BUCKETS = 1 << 14

# A narrow lookup table with this many rows takes about 10 MB when broadcast.
MAX_BROADCAST_ROWS = 50_000

# Bloom filter size in 64-bit words (256 KB). The false positive rate is about 5% at 300,000 keys.
BLOOM_FILTER_WORDS = 1 << 15


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """Build a join condition between two aliased DataFrames that treats null keys as equal."""
    return reduce(
        and_,
        (F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys),
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it on its keys to potentially skewed data.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a
    shuffle. Without the hint, the join would reuse the aggregate's partitioning.
    """
    return aggregated.hint("rebalance")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use it when both tables grow over time.

    Spark estimates a table's size from its compressed files. Versions and runs are highly repetitive, so a few
    megabytes on disk can take a gigabyte in memory.
    """
    return rows.hint("merge")


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, n_rows: int | None = None
) -> DataFrame:
    """Broadcast a narrow lookup table if it is small enough. The other side of the join is never broadcast.

    Args:
        n_rows: The row count of ``lookup``, or an upper bound. If omitted, the rows are counted.
    """
    n_rows = lookup.count() if n_rows is None else n_rows
    return F.broadcast(lookup) if n_rows <= max_rows else disable_broadcast(lookup)


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in ``lookup``, plus some false positives, so a join shuffles fewer wide rows.

    The Bloom filter is built on the executors and has a fixed size, so more keys raise the false positive rate
    but not memory use. Filtering is skipped if the key types differ, because their hashes would differ too.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return rows
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, BLOOM_FILTER_WORDS)
    bits = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, bit) for bit in bits),
    )
    zero_words = rows.sparkSession.range(
        0, BLOOM_FILTER_WORDS, numPartitions=1
    ).selectExpr("id AS word", "0L AS mask")
    words = (
        zero_words.union(lookup.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("mask").alias("mask"))
    )
    bloom_filter = words.select(
        F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"]
    ).scalar()
    return rows.filter(
        F.get(bloom_filter, word_index.cast("int")).bitwiseAND(mask).eqNullSafe(mask)
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the keys with too many rows for one task, with their number of salt buckets in ``_pieces``.

    The result is computed eagerly and returned as a local relation, so downstream plans do not recompute it and
    skip the lookup entirely if it is empty. The input is rescanned for its total count only if some key is large.
    """
    row_count = F.col("count")
    large_keys = rows.groupBy(*keys).count().filter(row_count > rows_per_task)
    # At most 1 / HOT_KEY_SHARE keys can exceed the threshold, so the limit never drops a hot key.
    top_keys = (
        large_keys.orderBy(row_count.desc()).limit(round(1 / HOT_KEY_SHARE)).toArrow()
    )
    hot_keys = rows.sparkSession.createDataFrame(top_keys, large_keys.schema)
    if top_keys.num_rows:
        hot_keys = hot_keys.filter(row_count > rows.count() * HOT_KEY_SHARE)
    return hot_keys.select(*keys, F.ceil(row_count / rows_per_task).alias("_pieces"))


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> Column:
    """Build a predicate matching each hot key (which may be null) and the few other keys in its hash bucket.

    Rows are counted eagerly, by hash bucket rather than by key, which bounds each task's shuffle output.
    """
    bucket = F.pmod(F.xxhash64(*keys), KEY_HASH_BUCKETS)
    hot_buckets = [
        row.slot
        for row in find_hot_keys(
            rows.select(bucket.alias("slot")), ["slot"], rows_per_task
        ).collect()
    ]
    return bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def salted_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "full"],
    hot_keys: DataFrame,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Perform an outer equi-join, salting the keys that are skewed in ``right``.

    AQE cannot split the null-supplying side of an outer join. Instead, the right rows of each hot key are
    distributed across salt buckets and its left rows are replicated to every bucket. Other keys use salt 0
    and are not replicated. The result is identical to that of an unsalted join.

    Args:
        hot_keys: Output of :func:`find_hot_keys`. Every left row with one of these keys must have a match.
        allow_broadcast: Whether Spark may broadcast a side it estimates to be small; see :func:`disable_broadcast`.
    """
    hot_key_columns = hot_keys.drop("_pieces").columns
    n_buckets = F.coalesce("_pieces", F.lit(1))
    row_hash = F.xxhash64(*right.columns)
    has_null_key = reduce(or_, map(F.isnull, keys))
    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_buckets))
    salted_right = (
        right.join(F.broadcast(hot_keys), hot_key_columns, "left")
        .withColumns({"_salt": salt, "_matched": F.lit(True)})
        .drop("_pieces")
    )
    salted_left = left.join(F.broadcast(hot_keys), hot_key_columns, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    # Hot keys always have a match, so an unmatched replica only indicates an empty salt bucket and is dropped.
    return (
        salted_left.join(
            salted_right if allow_broadcast else disable_broadcast(salted_right),
            [*keys, "_salt"],
            how,
        )
        .filter(F.col("_pieces").isNull() | F.col("_matched"))
        .drop("_pieces", "_salt", "_matched")
    )


def join_completions(
    summary: DataFrame,
    snapshot: DataFrame,
    years: Column | None = None,
    scope: Sequence[str] = (),
    hot_wells: DataFrame | None = None,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Join one completions snapshot to the well summaries of every year.

    A well appears once per matching completion, or once with null details. Null keys never match. Snapshot
    columns that also exist in the summary, such as ``api_num``, get the suffix ``_right``.

    Args:
        years: An array of all report years, evaluated on the snapshot's rows. If given, completions
            without production are also included, once for each year in which they have none.
        scope: Additional join keys that separate independent reports.
        hot_wells: Precomputed hot keys of the snapshot, if they are cheaper to find elsewhere, e.g. in its raw rows.
        allow_broadcast: Whether Spark may broadcast a snapshot it estimates to be small.
    """
    if hot_wells is None:
        hot_wells = find_hot_keys(snapshot, [*scope, "api_num"])
    hot_keys = hot_wells.withColumnRenamed("api_num", "_well")
    column_mapping = {
        name: f"{name}_right" if name in summary.columns else name
        for name in snapshot.columns
        if name not in (*scope, "report_year")
    }
    wells = summary.withColumn("_well", F.col("api_num"))
    completions = snapshot.withColumn("_well", F.col("api_num")).withColumnsRenamed(
        column_mapping
    )
    if years is None:
        matchable = completions.filter(F.col("_well").isNotNull()).drop("report_year")
        joined = salted_outer_join(
            wells, matchable, [*scope, "_well"], "left", hot_keys, allow_broadcast
        )
    else:
        yearly = completions.withColumn("report_year", F.explode(years))
        joined = salted_outer_join(
            wells,
            yearly,
            [*scope, "report_year", "_well"],
            "full",
            hot_keys,
            allow_broadcast,
        )
    return joined.select(*summary.columns, *column_mapping.values())
