"""Turning conversations into training texts with a loss mask, and reading them back. Built-in functions only."""

import re
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from stakewatch.functions.once import with_column_once
from stakewatch.llm.chat_template import (
    ATTACHMENT_KINDS,
    TokenExpansion,
    ChatTemplate,
    make_part,
)
from stakewatch.llm.columns import null_to_empty, prefix_scan

TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 256
_FRAGMENT_TYPE = "struct<text: string, is_trained: boolean, kind: string, uri: string, n_tokens: long>"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add ``parts`` to turns that have only ``text``. A column of that name is replaced."""
    return turns.withColumn("parts", array(make_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    expansion: TokenExpansion = TokenExpansion(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into one row per conversation and ``segment``.

    A segment spans ``segment_turns`` turn numbers, so that an endless conversation is spread over many rows and
    tasks; in order, its segments add up to it. A row has ``n_turns``, the ``formatted`` text, the ``loss_spans``
    over the assistant's text, the ``attachments`` in the order of their placeholders (``kind``, ``uri``, ``start``,
    ``n_tokens``) and their sum ``attachment_tokens``. Positions count code points from 0; ends are exclusive.

    A null role, text or list of parts is empty. Rows with the same turn number all stay, ordered by role and
    content. Rows without a number come last, in a null segment, and rows without ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    segment = floor(col("turn") / segment_turns).alias("segment")
    in_order = sort_array(
        collect_list(F.struct("turn", null_to_empty("role").alias("role"), "parts"))
    )
    grouped = turns.groupBy("conv_id", segment).agg(in_order.alias("turns"))
    stretches = flatten(
        transform(
            "turns", lambda turn: _build_turn_fragments(turn, template, expansion)
        )
    )
    flat = with_column_once(grouped, "stretches", stretches)

    def with_span(stretch: Column, end: Column) -> Column:
        return stretch.withField("start", end - length(stretch.text)).withField(
            "end", end
        )

    ends = prefix_scan(
        transform("stretches", lambda stretch: length(stretch.text)), add
    )
    located = with_column_once(flat, "located", zip_with("stretches", ends, with_span))
    trained = F.filter(
        "located", lambda stretch: stretch.is_trained & (stretch.text != "")
    )
    attached = F.filter("located", lambda stretch: stretch.kind.isNotNull())
    return located.select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        array_join("stretches.text", "").alias("formatted"),
        _select_struct_fields(trained, "start", "end").alias("loss_spans"),
        _select_struct_fields(attached, "kind", "uri", "start", "n_tokens").alias(
            "attachments"
        ),
        aggregate(
            "stretches.n_tokens", lit(0).cast("long"), lambda total, n: total + n
        ).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text, unescaped. Placeholders stay in the text."""

    def parse(turn: Column) -> Column:
        role = substring_index(turn, template.role_end, 1)
        text = substring_index(
            substring_index(turn, template.role_end, -1), template.turn_end, 1
        )
        return F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(template.turn_start)), ""), parse
    )


def extract_span_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All that the spans cover in a formatted text, unescaped, with nothing between."""

    def covered(span: Column) -> Column:
        return template.unescape(
            formatted.substr(span.start + 1, span.end - span.start)
        )

    return array_join(transform(spans, covered), "")


def _build_turn_fragments(
    turn: Column, template: ChatTemplate, expansion: TokenExpansion
) -> Column:
    """A turn as its opening, one stretch for each part, and its end marker."""

    def of_part(content: Column) -> Column:
        kind = when(content.kind.isin(*ATTACHMENT_KINDS), content.kind)
        is_trained = kind.isNull() & (turn.role == TRAINED_ROLE)
        return _build_fragment(
            template.visit(content),
            is_trained,
            kind,
            content.uri,
            expansion.visit(content),
        )

    def of_markup(text: Column) -> Column:
        return array(_build_fragment(text, lit(False), lit(None), lit(None), lit(0)))

    opening = concat(
        lit(template.turn_start), template.escape(turn.role), lit(template.role_end)
    )
    body = transform(coalesce(turn.parts, array()), of_part)
    return concat(of_markup(opening), body, of_markup(lit(template.turn_end)))


def _build_fragment(*fields: Column) -> Column:
    return F.struct(*fields).cast(_FRAGMENT_TYPE)


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda struct: F.struct(*(struct[name].alias(name) for name in names))
    )
