"""Detect and redact credentials in text using only Spark built-in functions.

Regex rules match secrets with a known format. A ``RandomnessModel`` also flags long tokens that look random.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stakewatch.functions.once import evaluate_once, with_column_once
from stakewatch.llm.columns import null_to_empty, prefix_scan
from stakewatch.llm.secret_model import RandomnessModel


@dataclass(frozen=True)
class Rule:
    """A detection rule. The secret is capture ``group``, which must end the match and be at least ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RANDOM_TOKEN_RULE = Rule("random", r"[A-Za-z0-9+/_-]{16,}={0,2}")
# A token drawn from the ordinary model scores n bits or more with a probability of at most 2 ** -n.
MIN_BITS = 20.0
PLACEHOLDER = "[SECRET]"


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = MIN_BITS
) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, ``end`` and ``kind`` of every secret in ``text``, without a shuffle.

    Offsets are 0-based code points, and ``end`` is exclusive. Each rule finds its own leftmost non-overlapping
    matches, so spans of different kinds can overlap. A token scoring at least ``min_bits`` is reported as
    ``random`` unless a rule's span covers it. Spans are sorted by start, then by kind in ``RULES`` order.

    Each span also has ``match_start``, the offset of the full match. For ``password=...`` it points to the keyword,
    while ``start`` points to the value, the only part that ``redact`` replaces. For other kinds the two are equal.

    Null or empty text yields no spans. Rows are scanned independently, including duplicates. Other columns are
    preserved; an existing ``secrets`` column is overwritten.
    """

    def find_spans(rank: int, rule: Rule) -> Column:
        def is_secret(match: Column) -> Column:
            return (
                model.score(match.value) >= min_bits
                if rule is RANDOM_TOKEN_RULE
                else length(match.value) >= rule.min_length
            )

        def to_span(match: Column) -> Column:
            start = (match.end - length(match.value)).alias("start")
            kind = lit(rule.kind).alias("kind")
            match_start = match.start.alias("match_start")
            return struct(
                start,
                lit(rank).alias("rank"),
                match.end.alias("end"),
                kind,
                match_start,
            )

        return transform(
            F.filter(_find_matches(null_to_empty("text"), rule), is_secret), to_span
        )

    def should_report(entry: Column) -> Column:
        return (entry.span.kind != RANDOM_TOKEN_RULE.kind) | (
            entry.span.end > entry.covered
        )

    sorted_spans = sort_array(
        concat(
            *(
                find_spans(rank, rule)
                for rank, rule in enumerate((*RULES, RANDOM_TOKEN_RULE))
            )
        )
    )
    secrets = transform(
        F.filter(_with_covered_offset(sorted_spans), should_report),
        lambda entry: entry.span.dropFields("rank"),
    )
    return with_column_once(docs.drop("secrets"), "secrets", secrets)


def redact(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping ``secrets`` with one placeholder. Text without secrets is unchanged."""

    def replace_spans(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(entry: Column) -> Column:
            is_group_start = entry.span.start >= entry.covered
            return when(
                is_group_start,
                concat(slice_text(entry.covered, entry.span.start), lit(placeholder)),
            )

        redacted_prefix = array_join(
            transform(_with_covered_offset(secrets), redact_segment), ""
        )
        return concat(
            redacted_prefix, slice_text(array_max(secrets.end), size(characters))
        )

    return when(
        size(secrets) > 0, evaluate_once(split(text, ""), replace_spans)
    ).otherwise(text)


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return each match's ``value``, ``start`` and ``end``. Spark exposes no offsets, so use cumulative lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, rule.pattern), 1, size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        return zip_with(matches, ends, build_match_struct)

    def build_match_struct(match: Column, end: Column) -> Column:
        value = regexp_extract(match, rule.pattern, rule.group)
        return struct(
            value.alias("value"), (end - length(match)).alias("start"), end.alias("end")
        )

    return evaluate_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _with_covered_offset(spans: Column) -> Column:
    """Pair each ``span`` in a sorted array with ``covered``, the maximum end offset of the preceding spans."""

    def attach_offsets(sorted_spans: Column) -> Column:
        offsets = F.slice(
            array_prepend(prefix_scan(sorted_spans.end, greatest), 0),
            1,
            size(sorted_spans),
        )
        return zip_with(
            sorted_spans,
            offsets,
            lambda span, offset: struct(span.alias("span"), offset.alias("covered")),
        )

    return evaluate_once(spans, attach_offsets)
