"""Document fingerprinting with content-defined chunking.

A rolling gear hash is computed over the text, and a chunk ends where the hash is below a threshold. Boundaries
depend only on the immediately preceding bytes, so an insertion affects only nearby chunks. Normalised chunking
(Xia et al., 2016) keeps sizes near the target by using a strict threshold before that size and a loose one after it.

A fingerprint is the sorted set of a text's chunks, each encoded as a long with a digest in the high 48 bits and
the length in the low 16 bits.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from wellspark.llm.batches import with_computed_columns
from wellspark.llm.columns import array_sum
from wellspark.operators.joins import prepare_for_skew_join
from wellspark.workspace import materialize

LENGTH_MASK = 0xFFFF
GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

# The base boundary probability (1 / target) is divided by this factor before the target size and multiplied after it.
NORMALISATION = 2


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes. Only a text's last chunk can be smaller than ``least``."""

    least: int = 16
    target: int = 64
    most: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.least <= self.target <= self.most <= LENGTH_MASK:
            raise ValueError(f"chunk sizes must ascend from 1 to at most {LENGTH_MASK}")


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit rolling ``hash = 2 * hash + GEAR_TABLE[byte]`` at every byte. Each pass doubles the window."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def split_into_chunks(data: bytes, sizes: ChunkSizes) -> Iterator[bytes]:
    """Split bytes at their content-defined boundaries."""
    hashes = compute_gear_hashes(data)
    base_threshold = 2**16 // sizes.target
    strict_boundaries, loose_boundaries = (
        [*(np.flatnonzero(hashes < threshold) + 1).tolist(), len(data) + sizes.most]
        for threshold in (
            base_threshold // NORMALISATION,
            base_threshold * NORMALISATION,
        )
    )
    start = 0
    while start < len(data):
        end = strict_boundaries[bisect_left(strict_boundaries, start + sizes.least)]
        if end >= start + sizes.target:
            end = min(
                loose_boundaries[bisect_left(loose_boundaries, start + sizes.target)],
                start + sizes.most,
            )
        yield data[start:end]
        start = end


def with_fingerprints(
    docs_df: DataFrame,
    columns: dict[str, str] | None = None,
    sizes: ChunkSizes = ChunkSizes(),
) -> DataFrame:
    """Add a ``fingerprint`` of the full ``text``, or one per entry of ``columns``, an {output: input} name mapping.

    Text is lowercased and whitespace is normalised. Null, empty or blank text produces an empty fingerprint, and
    chunks are deduplicated within a text. Rows are processed independently without a shuffle, so duplicate rows
    are preserved and empty input produces empty output.
    """
    columns = columns or {"fingerprint": "text"}

    def compute_fingerprint(text: str | None) -> np.ndarray:
        normalised = b" ".join((text or "").lower().encode().split())
        entries = {
            xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)
            for chunk in split_into_chunks(normalised, sizes)
        }
        return np.sort(np.fromiter(entries, np.uint64).view(np.int64))

    schema = ", ".join(f"`{name}` array<long>" for name in columns)
    return with_computed_columns(
        docs_df,
        list(columns.values()),
        lambda *texts: tuple(map(compute_fingerprint, texts)),
        schema,
    )


def total_chunk_bytes(fingerprint: Column) -> Column:
    """Return the total size of a fingerprint's chunks in bytes."""
    return array_sum(
        F.transform(fingerprint, lambda chunk: chunk.bitwiseAND(LENGTH_MASK)), "long"
    )


def containment(fingerprint: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of bytes in ``fingerprint`` that belong to chunks shared with ``reference``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = F.try_divide(
        total_chunk_bytes(F.array_intersect(fingerprint, reference)),
        total_chunk_bytes(fingerprint),
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 lowercase hex digits per chunk."""
    return F.array_join(
        F.transform(fingerprint, lambda chunk: F.lower(F.lpad(F.hex(chunk), 16, "0"))),
        "",
    )


def compute_containment_in_earlier_docs(
    docs_df: DataFrame, sizes: ChunkSizes = ChunkSizes()
) -> DataFrame:
    """Compute each document's containment in the documents with smaller ids.

    Returns ``doc_id``, ``contained`` (the fraction of its bytes found in any earlier document), ``source_id`` (the
    document in which the most of those bytes first occurred; the smallest id on a tie, null if there is none) and
    ``source_share`` (the fraction attributed to that source). Rows with the same id are treated as one document.
    Rows with no id or no text are dropped.

    Each chunk is joined only to its first occurrence, which avoids pairwise comparisons among duplicates.
    """
    fingerprints_df = with_fingerprints(
        docs_df.select("doc_id", "text").dropna(), sizes=sizes
    )
    chunks_df = materialize(
        fingerprints_df.select("doc_id", F.explode("fingerprint").alias("chunk")),
        "chunks",
    )
    first_occurrences_df = chunks_df.groupBy("chunk").agg(
        F.min("doc_id").alias("source_id")
    )
    shared_bytes = F.when(F.col("source_id") < F.col("doc_id"), F.col("bytes"))
    return (
        chunks_df.join(prepare_for_skew_join(first_occurrences_df), "chunk")
        .groupBy("doc_id", "source_id")
        .agg(F.sum(F.col("chunk").bitwiseAND(LENGTH_MASK)).alias("bytes"))
        .groupBy("doc_id")
        .agg(
            F.zeroifnull(F.sum(shared_bytes) / F.sum("bytes")).alias("contained"),
            F.min(F.when(shared_bytes > 0, F.struct(-shared_bytes, "source_id")))[
                "source_id"
            ].alias("source_id"),
            F.zeroifnull(F.max(shared_bytes) / F.sum("bytes")).alias("source_share"),
        )
    )
