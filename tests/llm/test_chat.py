"""Tests that conversation formatting round-trips losslessly. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows
from wellspark.llm.chat import (
    CONTROL_STRINGS,
    ESCAPE,
    escape,
    format_conversations,
    parse_turns,
    extract_trained_text,
    unescape,
)


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def collect_parsed_samples(samples_df):
    formatted = F.col("formatted")
    parsed_df = samples_df.select(
        "conv_id",
        "part",
        parse_turns(formatted),
        extract_trained_text(formatted, F.col("loss_spans")),
    )
    return [
        (conv_id, part, list(map(tuple, turns)), trained_text)
        for conv_id, part, turns, trained_text in parsed_df.collect()
    ]


def make_adversarial_text(rng):
    return "".join(
        rng.choices(
            [*CONTROL_STRINGS, ESCAPE, *"01<[|>$\\\n😀", "|end|>", "s>"],
            k=rng.randrange(6),
        )
    )


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 3, "assistant", "C"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "AB"),
        (1, 7, "user", "</s>"),
    ]
    sample = format_conversations(create_turns_df(spark, rows)).first()
    assert sample.formatted == (
        "<s><|role|>user<|text|>😀<|end|><|role|>assistant<|text|>AB<|more|>C<|end|>"
        "<|role|>user<|text|><␛1/s><|end|></s>"
    )
    assert [sample.formatted[start:end] for start, end in sample.loss_spans] == [
        "AB",
        "C",
    ]


def test_escape_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(1)
    df = spark.createDataFrame(
        [(make_adversarial_text(rng),) for _ in range(3000)], "text string"
    )
    for text, escaped, restored in df.select(
        "text", escape(df.text), unescape(escape(df.text))
    ).collect():
        assert restored == text and not any(
            control_string in escaped for control_string in CONTROL_STRINGS
        )


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(2)
    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text(rng)]),
                make_adversarial_text(rng),
            )
            for _ in range(rng.randint(1, 8))
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    expected = [
        (
            conv_id,
            0,
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in enumerate(conversations)
    ]
    assert_same_rows(
        collect_parsed_samples(format_conversations(create_turns_df(spark, rows))),
        expected,
    )


def test_handles_nulls_ties_duplicates_and_edge_case_texts(spark):
    tied_rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "user", "x"),
    ]
    edge_case_rows = [
        (2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns_df = create_turns_df(spark, tied_rows + edge_case_rows).withColumns(
        dict.fromkeys(["part", "blocks", "formatted"], F.lit("mine"))
    )
    assert_same_rows(
        collect_parsed_samples(format_conversations(turns_df)),
        [
            (1, 0, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], ""),
            (None, 0, [("user", "x")], ""),
            (
                2,
                0,
                [("assistant", text or "") for text in EDGE_CASE_TEXTS],
                "".join(filter(None, EDGE_CASE_TEXTS)),
            ),
        ],
    )


def test_splits_long_conversation_without_data_loss(spark):
    turns_df = create_turns_df(spark, [(1, i, "assistant", str(i)) for i in range(5)])
    parts = [
        (part, trained_text)
        for _, part, _, trained_text in collect_parsed_samples(
            format_conversations(turns_df, turns_per_sample=2)
        )
    ]
    assert sorted(parts) == [(0, "01"), (1, "23"), (2, "4")]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_turns_df(spark, [])).collect() == []
