"""Hash-based deduplication of lines and paragraphs across a corpus.

Texts are split into units, and each unit is normalised and hashed. Digests are grouped over the whole corpus; the
first occurrence is kept and the rest are removed. Every line is a unit. Line matching misses paragraphs that were
pasted mid-line or wrapped differently, so sentences are units too, and a long contiguous run of duplicate
sentences counts as a duplicate paragraph. A passage that starts and ends mid-sentence, or has no punctuation, may
not contain a complete sentence either. These are matched by excerpts: fixed-length word n-grams whose start
positions are content-defined, and therefore the same in every copy.
"""

import re
import unicodedata
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wellspark.llm.batches import with_computed_columns
from wellspark.llm.columns import WORD_PATTERN, unpack_row
from wellspark.operators.joins import prepare_for_skew_join
from wellspark.workspace import materialize, scratch_tables

# With 96 bits, the chance of any collision among the 10^12 units of 100 TB is about one in 100,000.
DIGEST_BYTES = 12
# Excerpt digests are longer, so a length check shows whether a document has any duplicate excerpts to locate.
EXCERPT_DIGEST_BYTES = 13
BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)

LINE_PATTERN = re.compile(r"[^\n]+\n?")
WORD_WITH_SPACES_PATTERN = re.compile(r"\S+ *")
UPPERCASE_PATTERN = "[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]"
# A sentence boundary is a space that follows terminal punctuation or precedes a capitalised word.
SENTENCE_BOUNDARY_PATTERN = re.compile(
    rf" (?:(?<=[.!?] )(?=\S)|(?={UPPERCASE_PATTERN}(?!{UPPERCASE_PATTERN})))"
)


@dataclass(frozen=True)
class RepeatThresholds:
    """Minimum lengths, after normalisation, for duplicate text to be removed.

    Attributes:
        unit_chars: Minimum length of a line or sentence. Shorter ones recur by chance, so they are removed only
            as part of a duplicate paragraph and do not count towards its length.
        paragraph_chars: Minimum length of a run of duplicate sentences.
        passage_words: Any passage of this many words that appears in an earlier document is at least partly
            removed, regardless of its boundaries. Excerpts are half as long, so duplicates of that length may
            also be removed.
    """

    unit_chars: int = 20
    paragraph_chars: int = 150
    passage_words: int = 51

    @property
    def excerpt_words(self) -> int:
        """The number of words in an excerpt."""
        return self.passage_words // 2 + 1


class TextUnit(NamedTuple):
    """A line or sentence: its code point offsets in the original text, and its normalised form with size and digest."""

    start: int
    end: int
    normal: bytes
    size: int
    digest: bytes


def _normalise(text: str) -> str:
    folded = unicodedata.normalize("NFKC", text).casefold().strip()
    # Space is the only printable whitespace character, so most sentences can skip the split and join.
    return (
        folded
        if folded.isprintable() and "  " not in folded
        else " ".join(folded.split())
    )


def _make_unit(start: int, end: int, normalised: str) -> TextUnit:
    encoded = normalised.encode()
    return TextUnit(
        start, end, encoded, len(normalised), xxh3_128_digest(encoded)[:DIGEST_BYTES]
    )


def _split_lines(text: str) -> Iterator[tuple[TextUnit, list[TextUnit]]]:
    """Yield each non-blank line, including its line break, together with its sentences."""
    for match in LINE_PATTERN.finditer(text):
        start, end = match.span()
        offsets = [
            start,
            *(
                boundary.end()
                for boundary in SENTENCE_BOUNDARY_PATTERN.finditer(text, start, end)
            ),
            end,
        ]
        sentences = [_normalise(text[left:right]) for left, right in pairwise(offsets)]
        if normalised_line := " ".join(filter(None, sentences)):
            line = _make_unit(start, end, normalised_line)
            yield line, (
                list(map(_make_unit, offsets, offsets[1:], sentences))
                if len(sentences) > 1
                else [line]
            )


def _fingerprint_excerpts(
    lines: Iterable[TextUnit], limits: RepeatThresholds
) -> dict[int, bytes]:
    """Return the digests of a text's excerpts, keyed by the index of their first normalised word.

    Uses winnowing (Schleimer, Wilkerson and Aiken, 2003) to select the excerpt with the lowest sum of byte hashes
    in each passage. Overlapping passages usually select the same excerpt, giving about one per sentence.
    """
    normalised = b" ".join([b"", *(line.normal for line in lines), b""])
    ngram_size = limits.excerpt_words
    byte_values = np.frombuffer(normalised, np.uint8)
    space_offsets = np.flatnonzero(byte_values == ord(" "))
    if len(space_offsets) <= limits.passage_words:
        return {}
    prefix_sums = BYTE_HASHES.take(byte_values).cumsum().take(space_offsets)
    start_indices = _window_minima(
        prefix_sums[ngram_size:] - prefix_sums[:-ngram_size],
        limits.passage_words - ngram_size + 1,
    )
    bounds = zip(
        start_indices.tolist(),
        space_offsets[start_indices].tolist(),
        space_offsets[start_indices + ngram_size].tolist(),
    )
    return {
        index: xxh3_128_digest(normalised[start:end])[:EXCERPT_DIGEST_BYTES]
        for index, start, end in bounds
    }


def _window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of the sliding-window minima, comparing the low 32 bits. Ties go to the first index."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while step := min(current_size, window_size - current_size):
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return minima[np.append(True, minima[1:] != minima[:-1])].astype(np.uint32)


def _compute_digests(text: str, limits: RepeatThresholds) -> list[bytes]:
    lines = dict(_split_lines(text))
    digests = {
        unit.digest for line, sentences in lines.items() for unit in (line, *sentences)
    }
    return [*digests, *set(_fingerprint_excerpts(lines, limits).values())]


def _find_repeated_excerpts(
    text: str,
    lines: Collection[TextUnit],
    earlier_digests: set[bytes],
    limits: RepeatThresholds,
) -> list[tuple[int, int]]:
    if EXCERPT_DIGEST_BYTES not in map(len, earlier_digests):
        return []
    words = list(WORD_WITH_SPACES_PATTERN.finditer(text))
    if len(words) != sum(line.normal.count(b" ") + 1 for line in lines):
        # A few characters normalise to a sequence containing a space, which splits one word into several.
        words = [word for word in words for _ in _normalise(word[0]).split()]
    start_indices = (
        index
        for index, digest in _fingerprint_excerpts(lines, limits).items()
        if digest in earlier_digests
    )
    return [
        (words[index].start(), words[index + limits.excerpt_words - 1].end())
        for index in start_indices
    ]


def _find_repeated_spans(
    text: str, earlier_digests: list[bytes], limits: RepeatThresholds
) -> list[tuple[int, int]]:
    """Return the disjoint spans to remove from a text, given the digests found in earlier documents."""
    seen = set(earlier_digests)
    lines = dict(_split_lines(text))
    flagged_sentences = []
    spans = _find_repeated_excerpts(text, lines, seen, limits)
    for line, sentences in lines.items():
        is_duplicate_line = line.digest in seen
        if is_duplicate_line and line.size >= limits.unit_chars:
            spans.append((line.start, line.end))
        for sentence in sentences:
            flagged_sentences.append(
                (is_duplicate_line or sentence.digest in seen, sentence)
            )
            seen.add(sentence.digest)
        seen.add(line.digest)
    for is_duplicate, group in groupby(flagged_sentences, key=lambda pair: pair[0]):
        run = [sentence for _, sentence in group]
        if (
            is_duplicate
            and sum(unit.size for unit in run if unit.size >= limits.unit_chars)
            >= limits.paragraph_chars
        ):
            start, end = run[0].start, run[-1].end
            starts_mid_line = start > 0 and text[start - 1] != "\n"
            spans.append((start, end - (starts_mid_line and text[end - 1] == "\n")))
    return _merge_spans(spans)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_previously_seen_digests(
    docs: DataFrame, rank: str | None, limits: RepeatThresholds
) -> DataFrame:
    """For each ``doc_id``, collect the digests that also appear in an earlier document into the ``earlier`` column."""
    # Ordering by the id alone allows a hash aggregate, whereas a struct forces a sort aggregate.
    sort_key = F.col("doc_id")
    doc_id = F.col("place")
    first_doc_id = F.col("first")
    if rank is not None:
        sort_key = F.struct(
            F.isnull(rank).alias("unranked"), F.col(rank).alias("rank"), sort_key
        )
        doc_id = doc_id.doc_id
        first_doc_id = first_doc_id.doc_id
    ranked = docs.filter(F.col("doc_id").isNotNull()).select(
        sort_key.alias("place"), "text"
    )
    hashed = with_computed_columns(
        ranked,
        ["text"],
        lambda text: (_compute_digests(text or "", limits),),
        "digests array<binary>",
        keep_inputs=False,
    )
    with scratch_tables(docs.sparkSession, "text-units") as write_scratch:
        units = write_scratch(
            hashed.select("place", F.explode("digests").alias("digest"))
        )
        duplicate_digests = (
            units.groupBy("digest")
            .agg(F.min("place").alias("first"), F.count("*").alias("holders"))
            .filter(F.col("holders") > 1)
            .drop("holders")
        )
        later_occurrences = units.join(
            prepare_for_skew_join(duplicate_digests), "digest"
        ).filter(doc_id != first_doc_id)
        digests_by_doc = later_occurrences.groupBy(doc_id.alias("doc_id")).agg(
            F.collect_set("digest").alias("earlier")
        )
        return materialize(digests_by_doc, "repeated-units")


def remove_repeated_text(
    docs: DataFrame,
    rank: str | None = None,
    limits: RepeatThresholds = RepeatThresholds(),
) -> DataFrame:
    """Remove lines and paragraphs from ``text`` that already occurred in the same or an earlier document.

    Adds ``removed``, the ``(start, end)`` code point offsets of the removed spans in the original text, and
    ``removed_chars``. Matching ignores differences in case, whitespace and Unicode compatibility forms. Documents
    are ordered by the ``rank`` column, if given, with nulls last, and then by ``doc_id``.

    A passage of over 50 words that appears in an earlier document is always removed. If it starts or ends
    mid-sentence, up to 25 of its words may remain at that end.

    Every row is returned, even if all its text is removed; null and empty texts are unchanged. Rows with the same
    ``doc_id`` are treated as one document and are not deduplicated against each other. A row with a null
    ``doc_id`` is unranked and is deduplicated only within its own text.

    Only digests are grouped, with partial aggregation before the shuffle, so a line can safely appear in any
    fraction of the documents. Array sizes are bounded by one document's unit count, and text is shuffled once.
    """

    def deduplicate_text(
        text: str | None, earlier_digests: list[bytes] | None
    ) -> tuple:
        spans = _find_repeated_spans(text or "", earlier_digests or [], limits)
        if not spans:
            return text, spans, 0
        starts, ends = zip(*spans)
        remaining_text = "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        return remaining_text, spans, len(text) - len(remaining_text)

    # Rows with a null id need no match, so key them by a hash of their text to avoid null-key skew.
    join_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    keyed_docs = docs.select(F.struct("*").alias("row"), join_key.alias("doc_id"))
    earlier_col = F.when(F.col("row.doc_id").isNotNull(), F.col("earlier"))
    joined = unpack_row(
        keyed_docs.join(
            _find_previously_seen_digests(docs, rank, limits), "doc_id", "left"
        ),
        {"removed": earlier_col},
    )
    schema = (
        "text string, removed array<struct<start: int, end: int>>, removed_chars long"
    )
    return with_computed_columns(joined, ["text", "removed"], deduplicate_text, schema)


def drop_repeated_text(
    docs: DataFrame, limits: RepeatThresholds = RepeatThresholds()
) -> DataFrame:
    """Apply :func:`remove_repeated_text` and drop documents with no words left. Only ``text`` is modified."""
    row_without_text = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    deduplicated = remove_repeated_text(
        docs.select(row_without_text, "doc_id", "text"), limits=limits
    )
    return unpack_row(
        deduplicated.filter(F.col("text").rlike(WORD_PATTERN)), {"text": F.col("text")}
    )
