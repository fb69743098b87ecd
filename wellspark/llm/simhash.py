"""Near-duplicate document detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Fingerprints are deduplicated, then partitioned into shards by a top-level tree built from a sample. Fingerprints
near a split boundary are replicated to both sides, and each shard is searched with its own local tree. Sampling
only affects shard balance; every pair within the distance threshold is found.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wellspark.llm import vantage_tree
from wellspark.llm.batches import with_computed_columns
from wellspark.operators.graph import connected_components
from wellspark.operators.joins import prepare_for_skew_join
from wellspark.workspace import materialize, scratch_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

FINGERPRINTS_PER_SHARD = 50_000
# Fingerprints sampled per shard to choose boundaries. The total sample is capped at 8 MB, after which shards grow.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 1_000_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text's word shingles, lowercasing ASCII letters only."""
    words = (text or "").encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints_df = with_computed_columns(
        docs_df,
        ["text"],
        lambda text: (simhash(text, shingle_words),),
        "fingerprint long",
        keep_inputs=False,
    )
    return materialize(fingerprints_df, "simhashes")


def _fingerprints_to_numpy(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _build_shard_tree(
    distinct_df: DataFrame, max_distance: int, shard_size: int
) -> vantage_tree.Tree:
    sample_modulus = max(
        1, shard_size // SAMPLE_PER_SHARD, -(-distinct_df.count() // MAX_SAMPLE)
    )
    sample_df = distinct_df.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(sample_modulus)) == 0
    )
    return vantage_tree.build_tree(
        _fingerprints_to_numpy(sample_df.toArrow()), max_distance, SAMPLE_PER_SHARD
    )


def link_fingerprints(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that span each near-duplicate component.

    Each shard emits fewer edges than it has fingerprints, which avoids quadratic output for dense groups.
    """
    distinct_df = distinct_df.select("fingerprint")
    broadcast_tree = distinct_df.sparkSession.sparkContext.broadcast(
        _build_shard_tree(distinct_df, max_distance, shard_size)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shard_ids, members = zip(
                *vantage_tree.route_to_leaves(
                    broadcast_tree.value, _fingerprints_to_numpy(batch), max_distance
                )
            )
            columns = [
                np.repeat(shard_ids, list(map(len, members))),
                np.concatenate(members).view(np.int64),
            ]
            yield pa.record_batch(columns, ["shard", "fingerprint"])

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        endpoints = vantage_tree.find_spanning_edges(
            _fingerprints_to_numpy(shard), max_distance
        )
        return pa.table([nodes.view(np.int64) for nodes in endpoints], ["a", "b"])

    sharded_df = distinct_df.mapInArrow(route_to_shards, "shard long, fingerprint long")
    return sharded_df.groupBy("shard").applyInArrow(find_shard_edges, "a long, b long")


def _find_group_representatives(
    fingerprints_df: DataFrame, id_col: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the minimum ``id_col`` value in its connected component."""
    with scratch_tables(fingerprints_df.sparkSession, "simhash") as materialize_temp:
        distinct_df = materialize_temp(
            fingerprints_df.groupBy("fingerprint").agg(F.min(id_col).alias("member"))
        )
        components_df = connected_components(
            materialize_temp(link_fingerprints(distinct_df, max_distance, shard_size))
        )
        membership_df = components_df.withColumnRenamed("node", "fingerprint")
        representatives_df = (
            distinct_df.join(membership_df, "fingerprint")
            .groupBy("component")
            .agg(F.min("member").alias("leader"))
        )
        joined_df = distinct_df.join(
            membership_df.join(prepare_for_skew_join(representatives_df), "component"),
            "fingerprint",
            "left",
        )
        return materialize(
            joined_df.select(
                "fingerprint", F.coalesce("leader", "member").alias("leader")
            ),
            "simhash-groups",
        )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0 and is matched normally.
    Ties in the per-bit majority vote resolve to 0.

    Duplicate rows are preserved. Rows with a null ``doc_id`` are also matched, and ``component_id`` is null only if
    every ID in the group is null. Only ``doc_id`` and ``text`` are read. Empty input returns an empty DataFrame.
    """
    fingerprints_df = _compute_fingerprints(
        docs_df.select("doc_id", "text"), shingle_words
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, "doc_id", max_distance, shard_size
    ).toDF("fingerprint", "component_id")
    return fingerprints_df.join(representatives_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each :func:`find_near_duplicate_groups` group, preserving all columns.

    Null IDs sort last. Exactly one row is kept per group, even if its ID or the entire row is duplicated.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints_df = _compute_fingerprints(
        docs_df.select(row_key.alias("identity"), "text"), shingle_words
    )
    representatives_df = _find_group_representatives(
        fingerprints_df, "identity", max_distance, FINGERPRINTS_PER_SHARD
    )
    # A string join key lets the join reuse the window's shuffle. A struct key would reshuffle the document text.
    return (
        docs_df.select(
            row_key.cast("string").alias("leader"), F.struct("*").alias("row")
        )
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("leader").orderBy("leader"))
        )
        .filter(F.col("copy") == 1)
        .join(
            representatives_df.select(F.col("leader").cast("string")).distinct(),
            "leader",
        )
        .select("row.*")
    )
