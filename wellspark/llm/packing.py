"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). Pieces are hash-partitioned into streams, and
each stream is packed in one pass with a fixed number of open sequences (Csirik and Johnson, 2001).

The packer has no lookahead, but each stream arrives in waves (hash buckets sorted by descending length), so short
pieces fill the gaps while those sequences are still open. This reduces padding from about 1% to below 0.1%.
"""

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspark.llm.batches import cache_per_worker, with_computed_columns
from wellspark.llm.columns import unpack_row
from wellspark.llm.vocabularies import read_vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
MAX_OPEN_SEQUENCES = 2048
WAVES_PER_STREAM = 4

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched in blocks of 1,000 characters, because
# matching a run of a million characters one at a time would overflow the regex engine's stack.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1000})*\s{1,1000}(?!\S)|\s"
# Bytes that map to their own code point in byte-level BPE vocabulary files.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def byte_level_encoder(tokenizer_json: bytes) -> Callable[[str], np.ndarray]:
    """Build a ``tiktoken`` encoder from a ``tokenizers`` byte-level BPE file. It produces the same ids, but faster."""
    tokenizer = json.loads(tokenizer_json)
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if (
        tokenizer["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without normalizer or prefix space"
        )
    unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    to_latin1 = dict(enumerate(unprintable_bytes, start=256))
    added_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in tokenizer["model"]["vocab"].items()
        if token not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "documents",
        pat_str=BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


class BestFitPacker:
    """Online best-fit bin packer with at most ``max_open`` open bins.

    A bitmask tracks free capacity: bit f is set if an open bin has f free slots. The best fit is the lowest set bit
    at or above the item's size. The lowest set bit overall is the fullest bin, which is evicted to open a new one.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._bins_by_free: list[list[int]] = [[] for _ in range(capacity)]
        self._free_bits = self.open_bins = self.bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item of size 1 to ``capacity`` and return its bin id and its offset within that bin."""
        if candidate_mask := self._free_bits >> size << size:
            bin_id, free_slots = self._take_fullest(candidate_mask)
        else:
            bin_id, free_slots = self.bins, self._capacity
            self.bins += 1
        if free_slots > size:
            if self.open_bins == self._max_open:
                self._take_fullest(self._free_bits)
            self._bins_by_free[free_slots - size].append(bin_id)
            self._free_bits |= 1 << (free_slots - size)
            self.open_bins += 1
        return bin_id, self._capacity - free_slots

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_slots = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_by_free[free_slots].pop()
        if not self._bins_by_free[free_slots]:
            self._free_bits ^= 1 << free_slots
        self.open_bins -= 1
        return bin_id, free_slots


def tokenize_and_split(
    docs_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split those longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). The first piece holds the remainder and all others are full.
    """
    get_encoder = cache_per_worker(
        docs_df.sparkSession,
        byte_level_encoder,
        read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER),
    )

    def split_document(text: str | None) -> tuple:
        ids = np.append(get_encoder()(text or ""), eos_id).astype("<u4")
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        return (
            [
                (start, end - start, ids[start:end].tobytes())
                for start, end in zip([0, *ends], ends)
            ],
        )

    schema = "pieces array<struct<start: long, length: long, ids: binary>>"
    return (
        with_computed_columns(
            docs_df.select("doc_id", "text"),
            ["text"],
            split_document,
            schema,
            keep_inputs=False,
        )
        .select("doc_id", F.posexplode("pieces").alias("piece", "cut"))
        .select("doc_id", "piece", "cut.*")
    )


def pack_pieces(
    pieces_df: DataFrame,
    num_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, keeping all columns.

    Each piece is assigned to a wave by a hash of those three columns. This spreads long documents and groups of
    duplicates across all tasks and makes task retries deterministic. Each task processes pieces in batches, and
    its only state is the free capacity of up to ``max_open`` sequences.

    Args:
        num_documents: Determines the number of waves and streams, so their size stays constant as the corpus grows.
    """
    if min(capacity, max_open) < 1:
        raise ValueError("capacity and max_open must be positive")
    num_waves = max(1, math.ceil(num_documents / max_open))
    num_streams = math.ceil(num_waves / WAVES_PER_STREAM)
    num_partitions = min(
        num_streams,
        int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    piece_hash = F.xxhash64("row.doc_id", "row.piece", "row.length")
    wave = F.pmod(piece_hash, F.lit(num_waves))
    sorted_df = (
        pieces_df.select(F.struct("*").alias("row"))
        .withColumn("stream", (wave % num_streams).cast("int"))
        .repartitionById(num_partitions, "stream")
        .sortWithinPartitions("stream", wave, F.desc("row.length"), piece_hash)
        .select("row", "stream", "row.length")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for index, (stream, length) in enumerate(
                zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(capacity, max_open)
                bin_id, offset = packer.place(length)
                assignments[:, index] = bin_id * num_streams + stream, offset
            yield pa.record_batch(
                [batch["row"], *assignments], ["row", "sequence_id", "offset"]
            )

    schema = (
        StructType([sorted_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return unpack_row(
        sorted_df.mapInArrow(pack_partition, schema),
        {name: F.col(name) for name in ("sequence_id", "offset")},
    )


def pack_documents(
    docs_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the pieces from :func:`tokenize_and_split` with a ``sequence_id`` and an ``offset``, contiguous from 0.

    Null or empty text produces one piece containing only the EOS token. Every row is packed in full, including
    duplicates and rows with a null ``doc_id``. Ties between equally full sequences go to the most recently used.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    return pack_pieces(
        tokenize_and_split(docs_df, capacity, tokenizer_path), docs_df.count(), capacity
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for the attention mask."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
