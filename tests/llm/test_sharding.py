"""Tests that rendezvous hashing respects weights, minimises data movement, and assigns contiguous slots per shard."""

import math
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_edge_case_rows
from tests.support.compare import assert_same_rows
from wellspark.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)

N = 20_000


@pytest.fixture
def records(spark):
    return spark.range(N).toDF("doc_id")


def compute_expected_shard(key, weights):
    seed = xxh64_intdigest(
        struct.pack("<Q", xxh64_intdigest(str(key).encode(), 42)), 42
    )
    uniform_hashes = [
        ((xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5) / 2**52
        for shard in range(len(weights))
    ]
    return max(
        range(len(weights)),
        key=lambda shard: -weights[shard] / math.log(uniform_hashes[shard]),
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_highest_scoring_shard_and_respects_weights(records):
    weights = [1, 0, 3, 4]
    rows = assign_shards(records, weights).collect()
    assert all(row.shard == compute_expected_shard(row.doc_id, weights) for row in rows)
    shard_sizes = Counter(row.shard for row in rows)
    assert [shard_sizes[shard] / N for shard in range(4)] == pytest.approx(
        [w / 8 for w in weights], abs=0.01
    )
    assert_contiguous_slots(rows)
    assert_same_rows(assign_shards(records.repartition(3), weights), rows)


def test_resharding_moves_records_only_to_or_from_changed_shard(records):
    moved_rows = find_moved_records(records, [1] * 8, [1] * 9).collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert len(moved_rows) / N == pytest.approx(1 / 9, abs=0.01)
    assert {
        row.old_shard
        for row in find_moved_records(records, [1, 1, 1], [1, 0, 1]).collect()
    } == {1}


def test_hot_key_maps_to_one_shard_with_distinct_slots(records):
    skewed_df = records.withColumn(
        "source", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 50)
    )
    rows = assign_shards(skewed_df, [1] * 4, key="source").collect()
    assert len({(row.source, row.shard) for row in rows}) == 51
    assert_contiguous_slots(rows)


def test_written_shards_are_in_slot_order(records, tmp_path):
    write_shards(assign_shards(records, [1, 1]), str(tmp_path / "out"))
    files_by_shard = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        for shard in (0, 1)
    ]
    slots_by_shard = [
        [slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()]
        for paths in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == N and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, math.inf], [1, math.nan]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", weights)


def test_assigns_slot_to_every_edge_case_document(odd_documents):
    rows = assign_shards(odd_documents, [1, 1]).collect()
    assert_contiguous_slots(rows)
    assert_same_rows(
        [(r.doc_id, r.text, r.bucket) for r in rows],
        [(*row[:2], "mine") for row in make_edge_case_rows()],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert assign_shards(no_documents, [1]).collect() == []
