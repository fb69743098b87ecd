"""Tests that BPE and unigram token IDs match the SentencePiece library and decode back to text."""

import random
import struct
from itertools import product

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_rows
from tests.support.compare import assert_same_rows
from wellspark.llm import sentence_pieces
from wellspark.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from wellspark.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_vocabulary(None, DEFAULT_MODEL))


def build_unigram_model(scores):
    """Return a serialized unigram model with ``<unk>``, the pieces in ``scores``, and default settings."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(*entry) for entry in scores.items()
    )


def test_bpe_ids_match_sentencepiece(codec, library, small_dir):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(i).replace("▁", " ")
        for i in range(259, library.vocab_size())
    ]
    # Concatenate random pieces so that BPE merges compete across piece boundaries.
    random_texts = ["".join(rng.choices(pieces, k=8)) for _ in range(3000)]
    char_runs = [char * n + "x" for char in " a=.-" for n in range(40)]
    sample_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts = [*EDGE_CASE_TEXTS[1:], "▁mark", *random_texts, *char_runs, *sample_texts]
    assert [ids.tolist() for ids in codec.encode(texts)] == library.encode(texts)


def test_cache_eviction_does_not_change_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_CHARACTERS", 5)
    for text in ("alpha beta", "beta alphabet", "alpha"):
        assert codec.encode([text])[0].tolist() == library.encode(text)


@pytest.mark.parametrize("alphabet", ["abc", "ab▁"])
def test_unigram_selects_highest_scoring_segmentation(alphabet):
    rng = random.Random(2)
    multi_char_pieces = [
        "".join(letters)
        for n in (1, 2, 3)
        for letters in product("▁abc", *[alphabet] * n)
    ]
    scores = {
        piece: -rng.randrange(1, 2**16) / 2**12
        for piece in [*"▁abc", *rng.sample(multi_char_pieces, 60)]
    }
    reference = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    codec = PieceCodec(build_unigram_model(scores))

    def compute_best_score(text):
        return max(
            (
                score + compute_best_score(text[len(p) :])
                for p, score in scores.items()
                if text.startswith(p)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("abc ", k=9)) for _ in range(200)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert sum(map(reference.get_score, ids.tolist())) == compute_best_score(
            reference.normalize(text)
        )
        assert codec.decode(ids.tolist()) == " ".join(text.split())
    assert codec.encode(["ab xyz c"])[0].tolist() == reference.encode("ab xyz c")


def test_edge_case_documents_round_trip(odd_documents, library):
    encoded_df = encode_documents(odd_documents)
    decoded_df = decode_documents(encoded_df.drop("text")).select(
        "doc_id", "text", "token_ids", "lossless", "row", "`odd.name`"
    )
    expected = [
        (
            doc_id,
            text,
            *((None, None) if text is None else (library.encode(text), True)),
            "mine",
            "mine",
        )
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(decoded_df, expected)


def test_decode_handles_control_and_invalid_ids(codec, library):
    assert codec.decode([1, *library.encode("hi"), 2]) == "hi"
    assert codec.decode([*library.encode("hi"), None, -1, 10**6]) == "hi" + " ⁇ " * 3
    assert codec.decode([library.piece_to_id("<0xFF>")]) == "�"


def test_empty_input_returns_no_rows(no_documents):
    assert decode_documents(encode_documents(no_documents)).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary(None, DEFAULT_MODEL)
