"""Data quality checks on the bet feed: duplicates, missing values and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, isnull

from stakewatch.functions.clock import to_business_date, to_business_time
from stakewatch.operators.history import History, running_max
from stakewatch.operators.ledger import MEASURES, MONEY_EVENT_TYPES, build_ledger
from stakewatch.schemas import BETS, ENVELOPE, TOTAL


def compute_daily_feed_health(bets: DataFrame) -> DataFrame:
    """Count duplicate, incomplete, late and out-of-order rows per business date of arrival."""
    record_ts = col("record_ts")
    settle_time = col("settle_time")
    quality_checks = {
        "null_username_rows": isnull("username"),
        "other_type_rows": ~col("event_type").isin(*MONEY_EVENT_TYPES)
        | isnull("event_type"),
        "untimed_rows": settle_time.isNull(),
        "late_rows": settle_time.cast("date") < to_business_date(record_ts),
        "future_rows": settle_time > to_business_time(record_ts),
    }
    flagged = bets.withColumns(quality_checks).select(
        "username", "seq", "record_ts", *quality_checks
    )
    history = History.of(flagged, ["username"], ["seq"]).accumulate(
        previous_seq=running_max("seq", before=True),
        latest_ts=running_max("record_ts", before=True),
    )
    return history.rows.groupBy(to_business_date(record_ts).alias("arrival_date")).agg(
        count("*").alias("row_count"),
        count_if(expr("seq IS DISTINCT FROM previous_seq")).alias("message_count"),
        *(count_if(name).alias(name) for name in quality_checks),
        count_if(expr("username IS NOT NULL AND latest_ts > record_ts")).alias(
            "out_of_order_rows"
        ),
    )


def compute_duplicate_impact(bets: DataFrame) -> DataFrame:
    """Compute how much duplicates inflate each affected member's lifetime totals.

    A *redelivered* row has a duplicate ``seq``. A *lookalike* has a new ``seq`` but a duplicate payload.
    """
    payload_cols = [name for name in BETS.names if name not in ENVELOPE.names]
    payloads = bets.groupBy(*payload_cols).agg(
        count("*").alias("copies"), count_distinct("seq").alias("messages")
    )
    return (
        build_ledger(payloads)
        .groupBy("username")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(copies - messages)").alias("redelivered_rows"),
            expr("sum(messages - 1)").alias("lookalike_messages"),
            *(
                expr(f"sum((copies - 1) * delta_{name})")
                .cast(TOTAL)
                .alias(f"excess_{name}")
                for name in MEASURES
            ),
        )
        .where("redelivered_rows + lookalike_messages > 0")
    )
