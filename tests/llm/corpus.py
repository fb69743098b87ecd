"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tests.support.builders import create_df
from wellspark.schemas import build_schema

DOCUMENTS = build_schema(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)

STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that")
SYLLABLES = (
    "ba",
    "cor",
    "del",
    "fi",
    "gru",
    "ha",
    "jen",
    "lo",
    "mis",
    "nu",
    "pel",
    "ra",
    "sto",
    "tin",
    "ve",
    "wo",
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row kept Quality quality_score words marked windows measures n_words usual_chars fingerprint leader copy identity "
    "component_id removed earlier place digest shard SLOT bucket order count piece start length ids offset stream "
    "sequence_id token_ids lossless notices licence features good draw c0 c1"
).split()


def prose(seed: int, n_words: int = 200, words_per_line: int = 40) -> str:
    """Generate random ten-word sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)

    def make_word(position: int) -> str:
        word = (
            rng.choice(STOP_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        punctuation = "" if position % 10 < 9 else "."
        separator = " " if (position + 1) % words_per_line else "\n"
        return (word if position % 10 else word.capitalize()) + punctuation + separator

    return "".join(map(make_word, range(n_words))).rstrip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  outer spaces  \n\n",
    "no break em\u0085next\x1cfile\x00nul",
    "İstanbul ÉCOLE Straße ﬁn 漢字かな 😀👍🏽 é",
    "it's <s> </s> <unk> <|endoftext|> don't",
    "a" * 30_000,
    prose(99, 30_000),
)


def create_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples with optional trailing ``lang`` and ``source``."""
    defaults = {"lang": "en", "source": "web"}
    records = (
        {**defaults, "n_chars": len(row[1] or ""), **dict(zip(DOCUMENTS.names, row))}
        for row in rows
    )
    return create_df(spark, records, DOCUMENTS).coalesce(2)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_from_rows(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering the edge-case texts, a duplicate row, a duplicate ID, and nulls in every column."""
    duplicates = [(50, prose(50)), (50, prose(50)), (51, prose(51)), (51, prose(52))]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicates,
        (None, prose(53)),
        (54, prose(54), None, None),
        (None,) * 5,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("mine"))
    )
