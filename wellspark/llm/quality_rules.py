"""Heuristic quality rules based on simple counts and on distance from per-language reference distributions.

Prose in a given language has stable distributions of character classes and common words. Menus, all-caps text,
symbol-heavy text and keyword lists deviate from them. Both histograms are compared with the language's reference
using the Jensen-Shannon distance. Everything is a Spark expression, and document text is never shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.columns import (
    WORD_PATTERN,
    let,
    extract_matches,
    index_range,
    text_or_empty,
    array_sum,
    unpack_row,
    with_fixed,
)
from wellspark.workspace import materialize, scratch_tables

SYMBOLS = "#*$%&|<>"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = ("first", "second", "third")

# Uppercase, digits, prose punctuation and other. Whitespace and lowercase or caseless letters form two more classes.
CONTROL_WHITESPACE = r"\x09-\x0D"
PROSE_PUNCTUATION = r".,;:?'\x22\p{Pd}\p{Pi}\p{Pf}()¿。、，"
CHARACTER_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    PROSE_PUNCTUATION,
    rf"[^\p{{L}}\p{{M}}\p{{N}}{PROSE_PUNCTUATION}{CONTROL_WHITESPACE}]",
)

# Common words are the most frequent short ones: function words, which do not depend on a text's topic.
NUM_COMMON_WORDS = 24
MAX_COMMON_WORD_LENGTH = 5

MIN_REFERENCE_DOCUMENTS = 10
# A language also needs this fraction of all documents. At most 100,000 can qualify, which bounds the broadcast size.
MIN_REFERENCE_SHARE = 1e-5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    Distances range from 0 to 1, and their thresholds apply to very long texts. Shorter texts have more sampling
    noise, so the noise term divided by the word count is added to each squared threshold.

    Attributes:
        min_words: Minimum word count. The character test is also skipped below this.
        max_repeat_percent: Maximum percentage of words in repeated three-word windows.
        min_words_for_word_test: Word count below which the common-word histogram is too sparse to test.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.15
    char_noise: float = 4.0
    max_word_distance: float = 0.22
    word_noise: float = 7.0
    min_words_for_word_test: int = 80


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays that each sum to 1."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    return F.sqrt(
        F.abs(array_sum(F.zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))))
        / 2
    )


def _shares_with_remainder(counts: Column, total: Column) -> Column:
    """Convert counts to fractions of ``total``, appending a bin for the remainder."""
    bins = let(
        counts, lambda values: F.array_append(values, total - array_sum(values, "long"))
    )
    return F.transform(bins, lambda count: count / F.greatest(total, F.lit(1)))


def _with_character_stats(rows: DataFrame) -> DataFrame:
    """Add ``word_chars``, ``n_symbols`` and the character class distribution ``char_shares``, computed from ``text``."""

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("marked", f"[^{char_class}]+", ""))

    text_length = F.length("text")
    whitespace_count = (
        text_length
        - F.length(F.replace("text", F.lit(" ")))
        + count_chars(CONTROL_WHITESPACE)
    )
    # Text is mostly lowercase ASCII letters and spaces. Stripping them once leaves little to scan for each class.
    rows = with_fixed(rows, "marked", F.regexp_replace("text", "[a-z ]+", ""))
    return with_fixed(
        rows,
        "class_counts",
        F.array(whitespace_count, *map(count_chars, CHARACTER_CLASSES)),
    ).withColumns(
        {
            "word_chars": text_length - F.col("class_counts")[0],
            "n_symbols": count_chars(SYMBOLS),
            "char_shares": let(
                text_length,
                lambda total: _shares_with_remainder(F.col("class_counts"), total),
            ),
        }
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _sorted_windows(words: Column) -> Column:
    """Return sorted three-word windows with their positions. The text's last two are null-padded and never match."""
    shifted = [
        F.slice(words, start, F.size(words)).alias(name)
        for start, name in enumerate(WINDOW_WORDS, 1)
    ]
    return F.sort_array(F.arrays_zip(*shifted, index_range(F.size(words)).alias("at")))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows. ``windows`` must be sorted so that duplicates are adjacent."""

    def equals_next(i: Column) -> Column:
        return reduce(
            and_,
            (
                windows[i][name] == windows[i + 1][name]
                for name in reversed(WINDOW_WORDS)
            ),
        )

    def get_word_positions(i: Column) -> Column:
        return F.array(
            *(
                windows[i + j].at + offset
                for j in (0, 1)
                for offset in range(len(WINDOW_WORDS))
            )
        )

    duplicate_indices = F.filter(index_range(F.size(windows) - 1), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def _word_shares(words: Column, common_words: Column) -> Column:
    def get_rank(word: Column) -> Column:
        return F.when(
            F.length(word) <= MAX_COMMON_WORD_LENGTH,
            F.array_position(common_words, word),
        ).otherwise(0)

    def count_by_rank(ranks: Column) -> Column:
        return F.transform(
            common_words,
            lambda _, i: F.size(ranks) - F.size(F.array_remove(ranks, i + 1)),
        )

    return _shares_with_remainder(
        let(F.array_remove(F.transform(words, get_rank), 0), count_by_rank),
        F.size(words),
    )


def _build_character_reference(texts: DataFrame, min_words: int) -> DataFrame:
    has_min_words = F.col("text").rlike(rf"^\s*+(?:\S++\s*+){{{min_words}}}")
    # Rounding to thousandths limits cardinality, which keeps the exact median's aggregation buffer small.
    medians = F.array(
        *(
            F.median(F.rint(F.col("char_shares")[i] * 1000))
            for i in range(len(CHARACTER_CLASSES) + 2)
        )
    )
    has_min_docs = F.count("*") >= max(
        MIN_REFERENCE_DOCUMENTS, MIN_REFERENCE_SHARE * texts.count()
    )
    normalised_medians = F.transform(
        "medians", lambda median: F.try_divide(median, array_sum(F.col("medians")))
    )
    return (
        _with_character_stats(texts.filter(has_min_words))
        .rollup("lang")
        .agg(
            medians.alias("medians"),
            has_min_docs.alias("frequent"),
            (F.grouping("lang") == 1).alias("pooled"),
        )
        .filter(F.col("pooled") | F.col("frequent") & F.isnotnull("lang"))
        .select("lang", normalised_medians.alias("usual_chars"))
    )


def _count_words_by_language(texts: DataFrame) -> DataFrame:
    """Count occurrences of each short word per language. Longer words are grouped under a null ``word``."""
    words = texts.select(
        "lang", F.explode(extract_matches(F.col("text"), WORD_PATTERN)).alias("word")
    )
    short_word = F.when(
        F.length("word") <= MAX_COMMON_WORD_LENGTH, F.col("word")
    ).alias("word")
    return words.groupBy("lang", short_word).agg(F.count("*").alias("uses"))


def _build_word_reference(word_counts: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    return (
        word_counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= NUM_COMMON_WORDS)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "uses"))).alias("top")
        )
        .join(word_counts.groupBy("lang").agg(F.sum("uses").alias("all_uses")), "lang")
        .select(
            "lang",
            F.col("top.word").alias("common_words"),
            _shares_with_remainder(F.col("top.uses"), F.col("all_uses")).alias(
                "usual_words"
            ),
        )
    )


def build_language_references(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute ``usual_chars``, ``common_words`` and their ``usual_words`` frequencies per ``lang``, over all documents.

    To keep low-quality documents from biasing a reference, character frequencies are medians over documents with
    at least ``min_words`` words, and common words must be alphabetic. The row with a null ``lang`` holds the
    character distribution pooled across all languages, as a fallback for those with too few documents.
    """
    texts = docs.select("lang", text_or_empty().alias("text"))
    with scratch_tables(docs.sparkSession, "word-uses") as write_scratch:
        word_reference = _build_word_reference(
            write_scratch(_count_words_by_language(texts))
        )
        return materialize(
            _build_character_reference(texts, limits.min_words).join(
                word_reference, "lang", "left"
            ),
            "references",
        )


def _compute_metrics(limits: QualityThresholds) -> Column:
    words = F.col("words")
    common_words = F.col("common_words")
    counts = (
        F.size(words),
        F.col("word_chars"),
        F.col("n_symbols"),
        _count_duplicate_lines(F.col("text")),
        _count_words_in_repeated_windows(F.col("windows")),
    )
    char_distance = jensen_shannon_distance(F.col("char_shares"), F.col("usual_chars"))
    word_distance = jensen_shannon_distance(
        _word_shares(words, common_words), F.col("usual_words")
    )
    word_test_applies = (
        F.size(words) >= limits.min_words_for_word_test
    ) & common_words.isNotNull()
    return F.struct(
        *(count.cast("long").alias(name) for name, count in zip(BASE_COUNTS, counts)),
        F.when(F.size(words) >= limits.min_words, char_distance).alias("char_distance"),
        F.when(word_test_applies, word_distance).alias("word_distance"),
    )


def _with_verdicts(metrics: Column, limits: QualityThresholds) -> Column:
    def exceeds_threshold(distance: Column, threshold: float, noise: float) -> Column:
        return F.coalesce(
            distance**2 > threshold**2 + F.try_divide(F.lit(noise), metrics.n_words),
            F.lit(False),
        )

    is_repetitive = (
        100 * metrics.n_repeat_words > limits.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < limits.min_words) | is_repetitive
    char_test_failed = exceeds_threshold(
        metrics.char_distance, limits.max_char_distance, limits.char_noise
    )
    word_test_failed = exceeds_threshold(
        metrics.word_distance, limits.max_word_distance, limits.word_noise
    )
    return metrics.withField("base_failed", base_failed).withField(
        "kept", ~(base_failed | char_test_failed | word_test_failed)
    )


def _evaluate_quality(
    docs: DataFrame, references: DataFrame | None, limits: QualityThresholds
) -> DataFrame:
    """Return each document as a ``row`` struct, with its counts, distances and flags in a ``quality`` struct."""
    references = (
        build_language_references(docs, limits) if references is None else references
    )
    fallback_char_shares = (
        references.filter(F.isnull("lang")).select("usual_chars").scalar()
    )
    docs_with_metrics = (
        docs.select(F.struct("*").alias("row"), "lang", text_or_empty().alias("text"))
        .join(F.broadcast(references), "lang", "left")
        .withColumn("usual_chars", F.coalesce("usual_chars", fallback_char_shares))
        .transform(_with_character_stats)
        .transform(with_fixed, "words", extract_matches(F.col("text"), WORD_PATTERN))
        .transform(with_fixed, "windows", _sorted_windows(F.col("words")))
        .transform(with_fixed, "measures", _compute_metrics(limits))
    )
    return docs_with_metrics.select(
        "row", _with_verdicts(F.col("measures"), limits).alias("quality")
    )


def with_quality_verdicts(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the full ``text`` of each document against the reference for its ``lang``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an
    earlier line), ``n_repeat_words`` (words in repeated three-word windows), ``char_distance``, ``word_distance``,
    ``base_failed`` (too short or too repetitive) and ``kept``.

    Null text is treated as empty and fails as too short. If a text is too short for a distance test, that distance
    is null and the test is skipped. Null or rare languages skip the word test and use the pooled character
    reference. A value equal to its threshold passes. Rows are evaluated independently, so duplicate rows are
    preserved and empty input gives empty output.

    Args:
        references: Output of :func:`build_language_references`, e.g. for a trusted corpus. Built from ``docs``
            by default.
    """
    evaluated = _evaluate_quality(docs, references, limits)
    return unpack_row(
        evaluated,
        {
            name: F.col("quality")[name]
            for name in evaluated.schema["quality"].dataType.names
        },
    )


def filter_by_quality_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that :func:`with_quality_verdicts` flags as ``kept``, unchanged."""
    return (
        _evaluate_quality(docs, references, limits)
        .filter("quality.kept")
        .select("row.*")
    )
