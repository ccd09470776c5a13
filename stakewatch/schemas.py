"""Schemas for the inputs and for tables shared across jobs.

``record_ts`` and ``requested_at`` are UTC. All other timestamps are in local business time. Every timestamp
is a ``TIMESTAMP_NTZ``, so results do not depend on the session time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)
RATIO = DecimalType(19, 5)
# Wide enough to hold the ratio of any two totals without overflow.
FULL_RATIO = DecimalType(33, 5)
BYTES = BinaryType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ENVELOPE = schema(seq=LONG, record_ts=TIME)
MESSAGES = schema(ENVELOPE, msg_key=BYTES, msg_value=BYTES)
QUARANTINE = schema(schema(source_table=TEXT), MESSAGES, reason=TEXT)
BETS = schema(
    ENVELOPE,
    username=TEXT,
    event_type=TEXT,
    valid_bet_amount=AMOUNT,
    settle=AMOUNT,
    win_loss=AMOUNT,
    settle_diff=AMOUNT,
    settle_time=TIME,
    last_withdraw=TIME,
)
WITHDRAWALS = schema(ENVELOPE, username=TEXT, finished_time=TIME)
RISK_CONFIG = schema(config_type=INT, reward_bet=INT)
CONFIG_CHANGES = schema(ENVELOPE, RISK_CONFIG)
READ_REQUESTS = schema(
    request_id=LONG,
    requested_at=TIME,
    route=TEXT,
    username=TEXT,
    from_beginning=BooleanType(),
)

TOTALS = schema(valid_bet_amount=TOTAL, settle=TOTAL, win_loss=TOTAL)
LIFETIME_TOTALS = schema(schema(username=TEXT), TOTALS)
PERIOD_TOTALS = schema(schema(username=TEXT, period_start=DATE), TOTALS)
HORIZON_TOTALS = schema(schema(horizon=TEXT), PERIOD_TOTALS)
SINCE_WITHDRAWAL_TOTALS = schema(
    username=TEXT, valid_bet_amount=TOTAL, settle=TOTAL, last_withdraw=TIME
)
ALERTS = schema(
    horizon=TEXT,
    username=TEXT,
    period_start=DATE,
    seq=LONG,
    record_ts=TIME,
    valid_bet_amount=TOTAL,
    settle=TOTAL,
    payout_ratio=RATIO,
    reward_bet=INT,
)


def empty_dataframe(spark: SparkSession, output_schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in output_schema
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


class SchemaMismatchError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Select the expected columns from ``df``, or raise ``SchemaMismatchError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.select(*expected.names)
