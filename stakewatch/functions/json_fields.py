"""Strict, exact reading of the top-level fields of a JSON object, with built-in expressions only.

On its own ``from_json`` is too forgiving for money. It ignores text after the object, reads ``7`` and
``"7"`` alike, and accepts ``"1,000"`` as an amount. So a value takes one of two routes:

- Nearly all are *plain*: flat objects whose known fields are spelt in the usual way. One regular expression
  recognises those, and ``from_json`` can be trusted with them.
- In any other, every scalar is first *tagged*: the string ``"abc"`` becomes ``":abc"`` and the number ``1.50``
  becomes ``"1.50:"``. After parsing, such a token still shows both its kind and its original spelling. This is
  twice the work. This route has no limit on nesting or on the length of a number or a name.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType

from stakewatch.functions.once import evaluate_once
from stakewatch.schemas import AMOUNT, INT, TEXT, TIME, TOTAL, schema

NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.\d++)?(?:[eE][+-]?\d++)?"
_SHORT_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d{0,13}+)(?:\.\d{1,4}+)?+"
_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_STRING_OR_NUMBER_PATTERN = (
    rf'(?s)"({_STRING_BODY_PATTERN})"?|(:)[ \t\n\r]*+({_NUMBER_PATTERN})'
)
_TAGGED_REPLACEMENT = '$2"$3:$1"'
# The parser's limit on the length of a name cannot be lifted. No known field has so long a name, so one that is
# well-formed is emptied instead. Every other string is put back as it is.
_LONG_NAME_PATTERN = (
    r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+(?="[ \t\n\r]*+:)'
)
_STRING_OR_LONG_NAME_PATTERN = (
    rf'(?s)"(?:{_LONG_NAME_PATTERN}|({_STRING_BODY_PATTERN}))("?)'
)
_NAME_LIMIT = 40_000
_STRICT_JSON_OPTIONS = {
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}


def _parse_text(token: Column) -> Column:
    return when(token.startswith(":"), substr(token, lit(2)))


def _parse_amount(data_type: DataType, token: Column) -> Column:
    digits = btrim(token, lit(":"))
    # Rescaling a decimal such as 1e-99999999 would take minutes, so vanishing values are settled first.
    vanishes = F.abs(digits.try_cast("double")) < 1e-5
    exact = when(vanishes, lit(0).cast(data_type)).otherwise(digits.try_cast(data_type))
    return when(token.rlike(rf"\A(?:{_NUMBER_PATTERN}:|:{_NUMBER_PATTERN})\z"), exact)


def _parse_time(token: Column) -> Column:
    return when(
        token.rlike(rf"\A:{_TIME_PATTERN}\z"), substr(token, lit(2)).try_cast(TIME)
    )


def _parse_integer(token: Column) -> Column:
    return when(
        token.rlike(rf"\A{_INTEGER_PATTERN}:\z"), btrim(token, lit(":")).try_cast(INT)
    )


class FieldKind(NamedTuple):
    """A kind of field: its type, its plain spelling, and its value from a token, which is null if unreadable."""

    data_type: DataType
    plain_spelling: str
    value_of: Callable[[Column], Column]


# A JSON string with its escapes resolved.
TEXT_KIND = FieldKind(TEXT, f'"{_STRING_BODY_PATTERN}"', _parse_text)
# A bare or quoted number, rounded to four places with halves away from zero.
AMOUNT_KIND = FieldKind(
    AMOUNT,
    f'{_SHORT_DECIMAL_PATTERN}|"{_SHORT_DECIMAL_PATTERN}"',
    partial(_parse_amount, AMOUNT),
)
# The same with room for a sum of amounts.
TOTAL_KIND = FieldKind(TOTAL, AMOUNT_KIND.plain_spelling, partial(_parse_amount, TOTAL))
# An ISO local date-time string that names a real time, cut to microseconds.
TIME_KIND = FieldKind(TIME, f'"{_TIME_PATTERN}"', _parse_time)
# A bare number without fraction or exponent that fits 32 bits.
INTEGER_KIND = FieldKind(INT, _INTEGER_PATTERN, _parse_integer)


def parse_json_object(value: Column, kinds: Mapping[str, FieldKind]) -> Column:
    """A struct of the named fields of the object in the bytes ``value``, followed by its ``problem``.

    An absent field is null. The problem is ``NOT_OBJECT`` unless the value is exactly one UTF-8 JSON object,
    ``BAD_FIELD`` if a named field is not of its kind or does not fit, and otherwise null.
    """
    typed = schema(
        **{name: kind.data_type for name, kind in kinds.items()}, problem=TEXT
    )

    def read_text(text: Column) -> Column:
        plain = when(
            text.rlike(_build_plain_object_pattern(kinds)),
            from_json(text, typed, _STRICT_JSON_OPTIONS),
        )
        flawless = evaluate_once(
            plain, lambda parsed: when(parsed["problem"].isNull(), parsed)
        )
        return coalesce(flawless, _parse_tagged_json(text, kinds))

    return evaluate_once(try_validate_utf8(value.cast("string")), read_text)


def _build_plain_object_pattern(kinds: Mapping[str, FieldKind]) -> str:
    colon = r'"\s*+:\s*+'
    known = "|".join(
        f"{name}{colon}(?:{kind.plain_spelling}|null)" for name, kind in kinds.items()
    )
    other = rf'(?!(?:{"|".join(kinds)})")[^"\\]*+{colon}(?:"{_STRING_BODY_PATTERN}"|[\w.+-]++)'
    return rf'\A\{{(?:\s*+"(?:{known}|{other})\s*+(?:,|(?=\}})))*+\}}\z'


def _parse_tagged_json(text: Column, kinds: Mapping[str, FieldKind]) -> Column:
    shortened = when(
        octet_length(text) > _NAME_LIMIT,
        regexp_replace(text, _STRING_OR_LONG_NAME_PATTERN, '"$1$2'),
    )
    tagged = regexp_replace(
        shortened.otherwise(text), _STRING_OR_NUMBER_PATTERN, _TAGGED_REPLACEMENT
    )
    # The end marker exposes trailing text. Its key has no tag, so no message can imitate it.
    document = concat(lit('{"items":['), tagged, lit(',{"end":1}]}'))
    token_fields = "".join(f"`:{name}` STRING, " for name in kinds)
    layout = f"items ARRAY<STRUCT<{token_fields}end INT>>, problem STRING"

    def read_tokens(parsed: Column) -> Column:
        tokens = get(parsed["items"], 0)
        marker = get(parsed["items"], 1)
        is_broken = (
            parsed["problem"].isNotNull() | tokens.isNull() | marker["end"].isNull()
        )

        def add_problem(values: Column) -> Column:
            unreadable = array(
                *(
                    tokens[f":{name}"].isNotNull() & values[name].isNull()
                    for name in kinds
                )
            )
            problem = when(is_broken, NOT_OBJECT).when(
                array_contains(unreadable, True), BAD_FIELD
            )
            return values.withField("problem", problem)

        fields = struct(
            *(
                kind.value_of(tokens[f":{name}"]).alias(name)
                for name, kind in kinds.items()
            )
        )
        return evaluate_once(fields, add_problem)

    return evaluate_once(from_json(document, layout, _STRICT_JSON_OPTIONS), read_tokens)
