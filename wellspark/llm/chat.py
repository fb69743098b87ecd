"""Format conversations for training using only native Spark expressions.

A conversation is rendered as ``<s>``, one block per run of consecutive same-role turns, and ``</s>``. Block format::

    <|role|>assistant<|text|>first turn<|more|>second turn<|end|>

Control strings inside roles and texts are escaped, so content cannot inject a turn and the turns can be
parsed back losslessly.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.columns import let, text_or_empty

BEGIN, FINISH = "<s>", "</s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"
# This template's markers, plus those of other common templates that a tokenizer may encode as special tokens.
CONTROL_STRINGS = (
    BEGIN,
    FINISH,
    ROLE,
    TEXT,
    MORE,
    END,
    "[INST]",
    "[/INST]",
    "<unk>",
    "<|endoftext|>",
)

# In escaped text, ESCAPE is always followed by 0 (a literal ESCAPE) or 1 (a break inserted into a control string).
ESCAPE = "␛"
ESCAPED_ESCAPE, BREAK = f"{ESCAPE}0", f"{ESCAPE}1"

TURNS_PER_SAMPLE = 4096


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    control_start_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return F.regexp_replace(
        F.replace(text, F.lit(ESCAPE), F.lit(ESCAPED_ESCAPE)),
        control_start_pattern,
        f"$0{BREAK}",
    )


def unescape(text: Column) -> Column:
    """Restore the original text from the output of :func:`escape`."""
    return F.replace(
        F.replace(text, F.lit(BREAK)), F.lit(ESCAPED_ESCAPE), F.lit(ESCAPE)
    )


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive same-role turns into ``(role, texts)`` blocks. ``turns`` must be sorted."""

    def make_block(role: Column, texts: Column) -> Column:
        return F.array(F.struct(role.alias("role"), texts.alias("texts")))

    def add_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        merged_block = make_block(turn.role, F.array_append(last.texts, turn.text))
        return F.when(
            last.role == turn.role,
            F.concat(F.slice(blocks, 1, F.size(blocks) - 1), merged_block),
        ).otherwise(F.concat(blocks, make_block(turn.role, F.array(turn.text))))

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_block(block: Column) -> Column:
    return F.concat(
        F.lit(ROLE),
        block.role,
        F.lit(TEXT),
        F.array_join(block.texts, MORE),
        F.lit(END),
    )


def _compute_loss_spans(blocks: Column, trained_roles: Sequence[str]) -> Column:
    """Compute the ``(start, end)`` offsets in the rendered sample of each text from ``trained_roles``."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def scan_block(state: Column, block: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            span = F.struct(
                acc.position.alias("start"),
                (acc.position + F.length(text)).alias("end"),
            )
            spans = F.when(
                unescape(block.role).isin(*trained_roles),
                F.array_append(acc.spans, span),
            )
            return make_state(span.end + len(MORE), spans.otherwise(acc.spans))

        initial_state = make_state(
            state.position + len(ROLE) + F.length(block.role) + len(TEXT), state.spans
        )
        return F.aggregate(
            block.texts,
            initial_state,
            scan_text,
            lambda acc: make_state(acc.position - len(MORE) + len(END), acc.spans),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        blocks, make_state(F.lit(len(BEGIN)), empty_spans), scan_block
    ).spans


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_sample: int = TURNS_PER_SAMPLE,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training samples.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the ``(start, end)`` code point offsets of
    the texts from ``trained_roles``, excluding markers. Each range of ``turns_per_sample`` turn numbers becomes a
    separate sample, numbered by ``part``, so very long conversations are distributed across tasks without truncation.

    A null role or text is treated as empty. Ties on turn number are broken by role and text, duplicate rows are
    preserved, and turns with a null or negative number come first in part 0. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    part = F.call_function(
        "div", F.greatest("turn", F.lit(0)), F.lit(turns_per_sample)
    ).alias("part")
    turn = F.struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text")
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda raw_turn: F.struct(
            escape(raw_turn.role).alias("role"), escape(raw_turn.text).alias("text")
        ),
    )
    return (
        turns_df.groupBy("conv_id", part)
        .agg(_merge_same_role(sorted_turns).alias("blocks"))
        .select(
            "conv_id",
            "part",
            F.concat_ws(
                "", F.lit(BEGIN), F.transform("blocks", _render_block), F.lit(FINISH)
            ).alias("formatted"),
            _compute_loss_spans(F.col("blocks"), trained_roles).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted sample into ``(role, text)`` structs, splitting merged blocks back into turns."""

    def parse_block(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring_index(block, TEXT, 1), ROLE, -1))
        texts = F.split(F.substring_index(block, TEXT, -1), re.escape(MORE))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = let(
        F.split(formatted, re.escape(END)),
        lambda segments: F.slice(segments, 1, F.size(segments) - 1),
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by a sample's loss spans."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return unescape(F.array_join(span_texts, ""))
