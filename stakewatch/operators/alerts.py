"""The alert rule: after each event, check the member's payout ratio against the threshold in effect at that time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from stakewatch.functions.horizons import Horizon
from stakewatch.functions.once import filter_without_pushdown
from stakewatch.functions.ratio import in_breach, payout_ratio, wide_payout_ratio
from stakewatch.operators.history import History, running_count, running_max
from stakewatch.operators.ledger import (
    ARRIVAL_ORDER,
    PERIOD_KEYS,
    RATIO_MEASURES,
    explode_horizons,
    delta_column_names,
)
from stakewatch.operators.thresholds import Thresholds
from stakewatch.operators.totals import running_sums, with_running_totals
from stakewatch.schemas import ALERTS, RATIO


def with_breach_status(totals: DataFrame, threshold: int) -> DataFrame:
    """Add ``payout_ratio``, the threshold (``reward_bet``) and the ``in_breach`` flag to ``totals``."""
    return totals.withColumns(
        {
            "payout_ratio": payout_ratio(),
            "reward_bet": lit(threshold),
            "in_breach": in_breach(threshold),
        }
    )


def filter_breaches(events: DataFrame) -> DataFrame:
    """Filter to events in breach and add ``payout_ratio``. Requires running totals and ``reward_bet``."""
    return filter_without_pushdown(events, in_breach("reward_bet")).withColumn(
        "payout_ratio", payout_ratio()
    )


def find_alerts(
    entries: DataFrame, horizons: Sequence[Horizon], thresholds: Thresholds
) -> DataFrame:
    """Return one alert per entry and horizon where the period's running totals are in breach."""
    running_totals = with_running_totals(
        explode_horizons(entries, horizons), PERIOD_KEYS, RATIO_MEASURES
    )
    return filter_breaches(thresholds.attach(running_totals)).select(*ALERTS.names)


def alerts_per_period(alerts: DataFrame) -> DataFrame:
    """Count alerts and distinct alerted members per horizon and period."""
    return alerts.groupBy("horizon", "period_start").agg(
        count("*").alias("alert_count"),
        count_distinct("username").alias("member_count"),
    )


def find_breach_episodes(entries: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row per run of a member's consecutive lifetime alerts, ending at the first non-breaching event.

    ``peak_ratio`` is null if the maximum ratio overflows 14 integer digits.
    """
    with_threshold = thresholds.attach(
        entries.select("username", *ARRIVAL_ORDER, *delta_column_names(RATIO_MEASURES))
    )
    previous = running_max(struct("record_ts", "reward_bet"), before=True)
    events = (
        History.of(with_threshold, ["username"], ARRIVAL_ORDER)
        .accumulate(previous=previous, **running_sums(RATIO_MEASURES))
        .with_columns(
            old_payout=expr("settle - delta_settle"),
            old_stake=expr("valid_bet_amount - delta_valid_bet_amount"),
        )
        .with_columns(
            breached=in_breach("reward_bet"),
            was_breached=in_breach("previous.reward_bet", "old_payout", "old_stake"),
        )
        .accumulate(episode_no=running_count(expr("breached AND NOT was_breached")))
        .rows.where("breached OR was_breached")
    )
    breached = col("breached")
    return events.groupBy("username", "episode_no").agg(
        F.min("record_ts").alias("started_at"),
        F.max(when(~breached, col("record_ts"))).alias("ended_at"),
        count_if(breached).alias("alert_count"),
        F.max(when(breached, wide_payout_ratio())).try_cast(RATIO).alias("peak_ratio"),
    )
