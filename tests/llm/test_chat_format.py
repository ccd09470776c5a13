"""Tests that formatted chats round-trip exactly, even when their text contains markup. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit

from stakewatch.llm.chat_format import (
    with_text_parts,
    format_conversations,
    parse_turns,
    extract_span_text,
)
from stakewatch.llm.chat_template import PART_FIELDS, ChatTemplate
from stakewatch.llm.digests import compute_conversation_digests
from tests.llm.texts import EDGE_CASE_TEXTS, with_extra_columns
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
PARTS_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[T]", "[R]", "[/T]", "[IMG]", "[WAV]", "[DOC]", reserved=("</s>",)
)


def text(value):
    return {"kind": "text", "text": value}


def digest(value):
    return hashlib.sha256(value.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        text("See é"),
        {"kind": "image", "uri": "a.png", "width": 56, "height": 57},
        text(" and "),
    ]
    question += [{"kind": "audio", "uri": "b.wav", "seconds": 2.01}]
    answer = [
        text("Here"),
        {"kind": "document", "uri": "c.pdf", "pages": 3},
        text("<|image|>"),
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question)], PARTS_TURN_SCHEMA
    )
    row = format_conversations(turns).first()
    assert row.formatted == (
        "<|turn|>user<|says|>See é<|image|> and <|audio|><|end|>"
        "<|turn|>assistant<|says|>Here<|document|><\\|image|><|end|>"
    )
    attachments = [
        ("image", "a.png", 25, 6),
        ("audio", "b.wav", 39, 51),
        ("document", "c.pdf", 84, 768),
    ]
    assert (
        list(map(tuple, row.attachments)) == attachments
        and row.attachment_tokens == 825
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Here",
        "<\\|image|>",
    ]


def test_handles_parts_with_invalid_size_or_unknown_kind(spark):
    parts = [
        {"kind": "image"},
        {"kind": "audio", "seconds": float("nan")},
        {"kind": "document", "pages": -1},
    ]
    parts += [{"kind": "video", "text": "as text"}, None]
    turns = spark.createDataFrame(
        [(1, 0, None, parts), (1, 1, "user", None)], PARTS_TURN_SCHEMA
    )
    row = format_conversations(turns, BRACKET_TEMPLATE).first()
    assert (
        row.formatted == "[T][R][IMG][WAV][DOC]as text[/T][T]user[R][/T]"
        and row.attachment_tokens == 3
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_markup_round_trips_when_split_across_parts(spark, template):
    rng = random.Random(0)
    fragments = [*template.control_strings, *"<[\\|>]/s \n🙂", "<|", "\\\\"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)]
    split_offsets = [rng.randint(0, len(value)) for value in texts]
    rows = [
        (conv_id, turn, role, [text(value[:offset]), text(value[offset:])])
        for conv_id, (value, offset) in enumerate(zip(texts, split_offsets))
        for turn, role in enumerate([value, "assistant"])
    ]
    formatted = format_conversations(
        spark.createDataFrame(rows, PARTS_TURN_SCHEMA), template
    )
    parsed_columns = parse_turns(col("formatted"), template), extract_span_text(
        col("formatted"), col("loss_spans"), template
    )
    for conv_id, formatted_text, turns, loss_text in formatted.select(
        "conv_id", "formatted", *parsed_columns
    ).collect():
        value = texts[conv_id]
        assert (
            list(map(tuple, turns)) == [(value, value), ("assistant", value)]
            and loss_text == value
        )
        assert [
            formatted_text.count(control)
            for control in template.control_strings
            if control in formatted_text
        ] == [2, 2, 2]


def test_ordinary_brackets_are_not_escaped(spark):
    code = "if a[0] < b: print('<p>\\n')"
    assert spark.range(1).select(ChatTemplate().escape(lit(code))).first()[0] == code


def test_edge_case_rows_and_long_conversations_round_trip_across_segments(spark):
    long_conversation = [
        (1, turn - 3, "assistant", value) for turn, value in enumerate(EDGE_CASE_TEXTS)
    ]
    tied_turns = [
        (2, 0, None, "a"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (2, None, "user", "c"),
    ]
    conversations = [long_conversation, tied_turns, [(None, 0, "assistant", "no id")]]
    turns = spark.createDataFrame(
        [row for rows in conversations for row in reversed(rows)], TEXT_TURN_SCHEMA
    )
    formatted = format_conversations(
        with_text_parts(with_extra_columns(turns, "parts", "segment", "turns")),
        segment_turns=4,
    )
    assert max(
        row.n_turns for row in formatted.collect()
    ) == 4 and "Python" not in get_physical_plan(formatted)
    expected = []
    for rows in conversations:
        transcript = "".join(
            f"{role or ''}\n{value or ''}\n" for *_, role, value in rows
        )
        loss_text = "".join(
            value or "" for *_, role, value in rows if role == "assistant"
        )
        expected.append(
            (
                rows[0][0],
                len(rows),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert_same_rows(
        compute_conversation_digests(formatted).drop("formatted_chars"), expected
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(spark.createDataFrame([], PARTS_TURN_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("turn_end", ["#", "<a<b>", "<\\s>", "<|turn|>x"])
def test_rejects_ambiguous_control_strings(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=turn_end)
