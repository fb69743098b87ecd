"""Tests that packing preserves all tokens, fills sequences contiguously, and implements bounded-space best fit."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents, make_edge_case_rows
from tests.support.compare import assert_same_rows
from wellspark.llm import packing
from wellspark.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_buffer(read_vocabulary(None, packing.DEFAULT_TOKENIZER))


def assert_valid_sequences(pieces, capacity):
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_best_fit_matches_brute_force(max_open):
    rng, packer, open_bins, bin_loads = (
        random.Random(max_open),
        packing.BestFitPacker(20, max_open),
        [],
        [],
    )
    for size in rng.choices(range(1, 21), k=3000):
        fullest_first = sorted(
            reversed(open_bins), key=lambda bin_id: -bin_loads[bin_id]
        )
        best_bin = next(
            (bin_id for bin_id in fullest_first if bin_loads[bin_id] + size <= 20),
            len(bin_loads),
        )
        bin_loads += [0] * (best_bin == len(bin_loads))
        assert packer.place(size) == (best_bin, bin_loads[best_bin])
        bin_loads[best_bin] += size
        open_bins = [bin_id for bin_id in open_bins if bin_id != best_bin] + [
            best_bin
        ] * (bin_loads[best_bin] < 20)
        if len(open_bins) > max_open:
            open_bins.remove(fullest_first[0])
        assert packer.open_bins == len(open_bins)


def test_token_ids_match_tokenizers_library(tokenizer):
    rng = random.Random(1)
    # Generate random texts from whole tokens and from characters where pre-tokenization rules could differ.
    token_texts = [
        tokenizer.decode(rng.choices(range(50_257), k=6), skip_special_tokens=False)
        for _ in range(3000)
    ]
    boundary_texts = [
        "".join(rng.choices(" \n\t\r\x1c\x85  a'sé1²_😀", k=12)) for _ in range(3000)
    ]
    space_runs = [
        f"a{' ' * n}{suffix}"
        for n in (999, 1000, 1001, 2001, 1_100_000)
        for suffix in ("", "b")
    ]
    encode = packing.byte_level_encoder(
        read_vocabulary(None, packing.DEFAULT_TOKENIZER)
    )
    for text in (
        *EDGE_CASE_TEXTS[1:],
        *token_texts,
        *boundary_texts,
        *space_runs,
        "a" * 1_100_000,
    ):
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        packing.byte_level_encoder(read_vocabulary(None, "word_bpe_49k.json"))


def test_splits_only_oversized_documents_with_remainder_in_first_piece(spark):
    pieces_df = packing.tokenize_and_split(
        create_documents(spark, [" a" * n for n in (0, 3, 4, 7)]), capacity=4
    )
    expected = [
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]
    assert_same_rows(pieces_df.drop("ids"), expected)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(xxhash64(id), 70) + 1 AS length"
    )
    packed_rows = packing.pack_pieces(
        pieces_df, 6000, capacity=100, max_open=256
    ).collect()
    assert_valid_sequences(packed_rows, 100)
    assert (
        len({piece.sequence_id for piece in packed_rows})
        < 1.01 * sum(piece.length for piece in packed_rows) / 100
    )
    assert_same_rows(
        packing.pack_pieces(pieces_df.repartition(5), 6000, capacity=100, max_open=256),
        packed_rows,
    )


def test_edge_case_documents_round_trip_through_sequences(odd_documents, tokenizer):
    packed_df = packing.pack_documents(odd_documents).cache()
    assert_valid_sequences(packed_df.collect(), 1024)
    actual, expected = [], []
    for sequence in packing.assemble_sequences(packed_df).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        actual += [
            (doc_id, ids.tolist()) for doc_id, ids in zip(sequence.doc_ids, pieces)
        ]
    packed_df.unpersist()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, ids[max(end - 1024, 0) : end]) for end in range(len(ids), 0, -1024)
        ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows(no_documents):
    assert packing.pack_documents(no_documents).collect() == []
