"""Tests that line and paragraph deduplication keeps first occurrences and reports offsets into the original text."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents,
    make_edge_case_rows,
    prose,
    create_documents_from_rows,
)
from tests.support.compare import assert_same_rows
from wellspark.llm.repeated_text import drop_repeated_text, remove_repeated_text

FOOTER = "Subscribe to our café newsletter today"


def collect_deduplicated_texts(docs, **options):
    return [
        row.text
        for row in remove_repeated_text(docs, **options).orderBy("doc_id").collect()
    ]


def test_matches_normalised_lines_and_removes_at_original_offsets(spark):
    variant = "  subscribe  to our CAFÉ\tnewsletter today\r"
    texts = [
        f"{FOOTER}\nThanks\n{FOOTER}\nend",
        f"😀 first\n{variant}\nThanks\n\nlast",
        FOOTER,
    ]
    rows = remove_repeated_text(create_documents(spark, texts)).collect()
    footer_len = len(FOOTER)
    assert_same_rows(
        [(r.text, list(map(tuple, r.removed)), r.removed_chars) for r in rows],
        [
            (
                f"{FOOTER}\nThanks\nend",
                [(footer_len + 8, 2 * footer_len + 9)],
                footer_len + 1,
            ),
            ("😀 first\nThanks\n\nlast", [(8, 9 + len(variant))], len(variant) + 1),
            ("", [(0, footer_len)], footer_len),
        ],
    )


def test_removes_inline_and_rewrapped_duplicate_paragraphs(spark):
    passage = prose(1, 60, words_per_line=60)
    texts = [
        f"it starts here {passage} and so on",
        f"quite another lead {passage} with its own end\n{prose(2)}",
        f"a third lead {passage}\nnext line",
        passage.replace(". ", ".\n"),
        f"one shared sentence is too little {passage.split('.')[0]}. {prose(3)}",
    ]
    assert collect_deduplicated_texts(create_documents(spark, texts)) == [
        texts[0],
        f"quite another lead with its own end\n{prose(2)}",
        "a third lead \nnext line",
        "",
        texts[4],
    ]


def make_random_words(rng, n_words):
    return [f"w{rng.getrandbits(40):x}" for _ in range(n_words)]


def test_removes_duplicate_passages_over_fifty_words_at_any_offset(spark):
    rng, texts, passages = random.Random(3), [], []
    for _ in range(150):
        passages.append(make_random_words(rng, rng.choice([51, 51, 52, 80, 300])))
        for _ in range(2):
            words = [
                *make_random_words(rng, rng.randrange(60)),
                *passages[-1],
                *make_random_words(rng, rng.randrange(60)),
            ]
            texts.append(
                "".join(word + rng.choice(" " * 40 + "\n\t") for word in words)
            )
    deduplicated_texts = collect_deduplicated_texts(create_documents(spark, texts))
    assert deduplicated_texts[::2] == texts[::2]
    for passage, original, deduplicated in zip(
        passages, texts[1::2], deduplicated_texts[1::2]
    ):
        removed_words = set(original.split()) - set(deduplicated.split())
        assert (
            set(passage[25:-25]) <= removed_words <= set(passage)
            and len(removed_words) > 25
        )
        assert deduplicated.split() == [
            word for word in original.split() if word not in removed_words
        ]


def test_removes_passage_at_original_offsets_when_normalisation_splits_words(spark):
    passage = make_random_words(random.Random(4), 120)
    variant = "a¨b ﬁ¨x 😀 Straße " + "  ".join(passage).replace("w", "ｗ") + " own end"
    row = (
        remove_repeated_text(create_documents(spark, [" ".join(passage), variant]))
        .filter("doc_id = 1")
        .first()
    )
    ((start, end),) = row.removed
    assert row.text == variant[:start] + variant[end:]
    assert (
        set(passage[25:-25])
        <= set(variant[start:end].replace("ｗ", "w").split())
        <= set(passage)
    )


def test_keeps_shared_phrase_below_minimum_match_length(spark):
    rng = random.Random(6)
    phrase = make_random_words(rng, 25)
    texts = [
        " ".join([*make_random_words(rng, 40), *phrase, *make_random_words(rng, 40)])
        for _ in range(50)
    ]
    assert collect_deduplicated_texts(create_documents(spark, texts)) == texts


def test_reordered_words_are_not_duplicates(spark):
    words = prose(4, 60, words_per_line=60).replace(".", "").title().split()
    texts = [" ".join(words), " ".join(reversed(words))]
    assert collect_deduplicated_texts(create_documents(spark, texts)) == texts


def test_matches_brute_force_on_random_lines_with_hot_key(spark):
    rng = random.Random(5)
    lines = [f"line number {n} of the shared pool\n" for n in range(400)]
    texts = ["".join([*rng.choices(lines, k=4), lines[0]]) for _ in range(300)]
    seen, expected = set(), []
    for text in texts:
        unseen_lines = [
            line
            for line in dict.fromkeys(text.splitlines(keepends=True))
            if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append("".join(unseen_lines))
    assert (
        collect_deduplicated_texts(create_documents(spark, texts).repartition(5))
        == expected
    )


def test_prioritises_by_rank_nulls_last_then_doc_id(spark):
    docs = create_documents(spark, [FOOTER] * 4).withColumn(
        "crawled", F.get(F.lit([None, 9, 2, 2]), F.col("doc_id").cast("int"))
    )
    assert collect_deduplicated_texts(docs, rank="crawled") == ["", "", FOOTER, ""]


def test_document_with_multiple_ranks_keeps_its_text(spark):
    docs = create_documents(spark, [FOOTER]).withColumn(
        "crawled", F.explode(F.lit([1, 2]))
    )
    assert collect_deduplicated_texts(docs, rank="crawled") == [FOOTER, FOOTER]


def test_ties_and_null_ids_do_not_remove_text_from_other_rows(spark):
    docs = create_documents_from_rows(
        spark,
        [
            (None, f"{FOOTER}\n{FOOTER}"),
            (1, FOOTER),
            (1, FOOTER),
            (2, FOOTER),
            (2, f"own\n{FOOTER}"),
        ],
    )
    expected = [(None, f"{FOOTER}\n"), (1, FOOTER), (1, FOOTER), (2, ""), (2, "own\n")]
    assert_same_rows(remove_repeated_text(docs).select("doc_id", "text"), expected)


def test_edge_case_documents_are_unchanged(odd_documents):
    result_df = remove_repeated_text(odd_documents).select(
        "doc_id", "text", "removed", "removed_chars", "earlier"
    )
    assert_same_rows(
        result_df, [(*row[:2], [], 0, "mine") for row in make_edge_case_rows()]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_repeated_text(no_documents).collect() == []
