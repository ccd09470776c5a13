"""Message serialization: decoders for the three input topics and an encoder for totals.

The decoders accept both batch and streaming DataFrames. They preserve every input row and its raw bytes, adding
typed columns and a ``reason`` column that is null for a well-formed message and otherwise the first of:

- ``no_value``: the value is null or empty;
- ``not_object``: the value is not exactly one UTF-8 JSON object;
- ``bad_field``: a known field has the wrong type or does not fit its column, or a bet's key is not valid UTF-8.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from stakewatch.functions.json_fields import (
    AMOUNT_KIND,
    BAD_FIELD,
    INTEGER_KIND,
    TEXT_KIND,
    TIME_KIND,
    TOTAL_KIND,
    FieldKind,
    parse_json_object,
)
from stakewatch.functions.once import with_column_once
from stakewatch.schemas import DATE, TEXT, TIME, schema

BET_TOPIC = "bet_messages"
WITHDRAWAL_TOPIC = "withdrawal_messages"
CONFIG_TOPIC = "config_messages"

NO_VALUE = "no_value"


class _Field(NamedTuple):
    name: str
    column: str
    kind: FieldKind


# Mappings from JSON fields to output columns for each topic.
_BET_FIELDS = (
    _Field("eventType", "event_type", TEXT_KIND),
    _Field("validBetAmount", "valid_bet_amount", AMOUNT_KIND),
    _Field("settle", "settle", AMOUNT_KIND),
    _Field("winLoss", "win_loss", AMOUNT_KIND),
    _Field("settleDiff", "settle_diff", AMOUNT_KIND),
    _Field("settleTime", "settle_time", TIME_KIND),
    _Field("lastWithdraw", "last_withdraw", TIME_KIND),
)
_WITHDRAWAL_FIELDS = (
    _Field("username", "username", TEXT_KIND),
    _Field("finishedTime", "finished_time", TIME_KIND),
)
_CONFIG_FIELDS = (
    _Field("configType", "config_type", INTEGER_KIND),
    _Field("rewardBet", "reward_bet", INTEGER_KIND),
)
_TOTALS_FIELDS = (
    _Field("validBetAmount", "valid_bet_amount", TOTAL_KIND),
    _Field("settle", "settle", TOTAL_KIND),
    _Field("winLoss", "win_loss", TOTAL_KIND),
    _Field("lastWithdraw", "last_withdraw", TIME_KIND),
)
_JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}

TOTALS_MESSAGES = schema(msg_key=TEXT, msg_value=TEXT)
# Totals messages for any horizon, with the horizon and period stored as separate columns.
STORE_MESSAGES = schema(schema(horizon=TEXT, period_start=DATE), TOTALS_MESSAGES)


def decode_bets(messages: DataFrame) -> DataFrame:
    """Decode bet messages, taking the username from the message key."""
    decoded_df = _decode(messages, _BET_FIELDS)
    decoded_df = decoded_df.withColumn(
        "username", try_validate_utf8(col("msg_key").cast("string"))
    )
    has_invalid_key = col("msg_key").isNotNull() & col("username").isNull()
    return decoded_df.withColumn(
        "reason", coalesce("reason", when(has_invalid_key, BAD_FIELD))
    )


def decode_withdrawals(messages: DataFrame) -> DataFrame:
    """Decode withdrawal messages, taking the username from the payload. The key and status are ignored."""
    return _decode(messages, _WITHDRAWAL_FIELDS)


def decode_config_changes(messages: DataFrame) -> DataFrame:
    """Decode configuration messages. A null value is a valid tombstone that clears the threshold."""
    decoded_df = _decode(messages, _CONFIG_FIELDS)
    return decoded_df.withColumn(
        "reason", when(col("msg_value").isNotNull(), col("reason"))
    )


DECODERS = {
    BET_TOPIC: decode_bets,
    WITHDRAWAL_TOPIC: decode_withdrawals,
    CONFIG_TOPIC: decode_config_changes,
}


def encode_totals(totals_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each row as a message keyed by username, with the totals as a lossless JSON value.

    ``passthrough_columns`` precede the message columns. The last withdrawal time is included when present.
    """
    if "last_withdraw" not in totals_df.columns:
        totals_df = totals_df.withColumn("last_withdraw", lit(None).cast(TIME))
    value = to_json(
        struct(*(col(field.column).alias(field.name) for field in _TOTALS_FIELDS)),
        _JSON_WRITE_OPTIONS,
    )
    return totals_df.select(
        *passthrough_columns, col("username").alias("msg_key"), value.alias("msg_value")
    )


def decode_totals(messages: DataFrame) -> DataFrame:
    """Decode the output of ``encode_totals``, flagging messages missing any of the three totals as ``bad_field``."""
    has_null_total = expr(
        "valid_bet_amount IS NULL OR settle IS NULL OR win_loss IS NULL"
    )
    return _decode(messages, _TOTALS_FIELDS).withColumn(
        "reason", coalesce("reason", when(has_null_total, BAD_FIELD))
    )


def _decode(messages: DataFrame, fields: tuple[_Field, ...]) -> DataFrame:
    return with_column_once(
        messages, "payload", _build_payload_expr(fields)
    ).selectExpr(
        *messages.columns,
        *(f"payload.{field.name} AS {field.column}" for field in fields),
        f"if(length(msg_value) > 0, payload.problem, '{NO_VALUE}') AS reason",
    )


@cache
def _build_payload_expr(fields: tuple[_Field, ...]) -> Column:
    """Build the payload parsing expression. It is large, so it is cached rather than rebuilt on each query start."""
    return parse_json_object(
        col("msg_value"), {field.name: field.kind for field in fields}
    )
