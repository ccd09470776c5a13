"""Member-level and house-level reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, unix_date, when

from stakewatch.functions.horizons import ALERTING_HORIZONS, DAY
from stakewatch.functions.ratio import in_breach, payout_ratio
from stakewatch.operators.ledger import (
    CANCELED,
    CORRECTED,
    MEASURES,
    SETTLED,
    build_ledger,
)
from stakewatch.operators.since_withdrawal import since_withdrawal
from stakewatch.operators.totals import horizon_totals, period_totals, sum_where
from stakewatch.operators.withdrawals import build_timeline
from stakewatch.schemas import TOTAL


def compute_totals_by_component(entries: DataFrame) -> DataFrame:
    """Break down each member's totals into additive settlement, correction and cancellation components."""
    event_type = col("event_type")
    return entries.groupBy("username").agg(
        *(
            sum_where(event_type == SETTLED, measure).alias(f"settled_{measure}")
            for measure in MEASURES
        ),
        sum_where(event_type == CORRECTED, "settle").alias("corrected_settle"),
        *(
            sum_where(event_type == CANCELED, measure).alias(f"canceled_{measure}")
            for measure in MEASURES
        ),
    )


def compute_house_totals(entries: DataFrame) -> DataFrame:
    """Compute daily, monthly and lifetime totals, event counts and distinct member counts."""
    member_totals = horizon_totals(
        entries, ALERTING_HORIZONS, count("*").alias("event_count")
    )
    return (
        member_totals.groupBy("horizon", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            count("*").alias("member_count"),
            *(F.sum(measure).cast(TOTAL).alias(measure) for measure in MEASURES),
        )
        .withColumn("payout_ratio", payout_ratio())
    )


def find_top_winners(entries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` members by positive win/loss, breaking ties by username."""
    # Spark applies the top-N limit within each task before shuffling by day.
    rank = row_number().over(
        Window.partitionBy("period_start").orderBy(desc("win_loss"), "username")
    )
    winners = (
        period_totals(entries, DAY)
        .where("win_loss > 0")
        .withColumn("winner_rank", rank)
    )
    return winners.where(col("winner_rank") <= top_n).select(
        "period_start",
        "winner_rank",
        "username",
        *MEASURES,
        payout_ratio().alias("payout_ratio"),
    )


def compute_trailing_totals(entries: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each member's rolling totals over the ``window_days`` ending on each day with settlement activity."""
    # A member has at most one row per calendar day here, so a plain window is safe from skew.
    window = (
        Window.partitionBy("username")
        .orderBy(unix_date("period_start"))
        .rangeBetween(1 - window_days, 0)
    )
    trailing_totals = period_totals(entries, DAY).select(
        "username",
        col("period_start").alias("end_date"),
        count("*").over(window).cast("int").alias("active_days"),
        *(
            F.sum(measure).over(window).cast(TOTAL).alias(measure)
            for measure in MEASURES
        ),
    )
    return trailing_totals.withColumn("payout_ratio", payout_ratio())


def build_risk_profiles(
    bets: DataFrame, withdrawals: DataFrame, as_of: date, threshold: int
) -> DataFrame:
    """Return each member's stake, payout and ratio on all four horizons, and count the alerting horizons in breach."""
    horizon_names = [horizon.name for horizon in ALERTING_HORIZONS]
    calendar_sums = [
        F.sum(
            when(horizon.at(as_of).counts(col("settle_time")), col(f"delta_{measure}"))
        )
        .cast(TOTAL)
        .alias(f"{horizon.name}_{label}")
        for horizon in ALERTING_HORIZONS
        for label, measure in (("stake", "valid_bet_amount"), ("payout", "settle"))
    ]
    since_totals = since_withdrawal(
        build_timeline(bets, withdrawals)
    ).withColumnsRenamed({"valid_bet_amount": "since_stake", "settle": "since_payout"})
    # Every member with a valid bet is also on the timeline, so the left join drops no members.
    members = since_totals.join(
        build_ledger(bets).groupBy("username").agg(*calendar_sums), "username", "left"
    )

    columns = []
    for prefix in (*horizon_names, "since"):
        stake = f"{prefix}_stake"
        payout = f"{prefix}_payout"
        columns += [stake, payout, payout_ratio(payout, stake).alias(f"{prefix}_ratio")]
    breaches = sum(
        in_breach(threshold, f"{name}_payout", f"{name}_stake").cast("int")
        for name in horizon_names
    )
    return members.select(
        "username",
        *columns,
        "last_withdraw",
        lit(threshold).alias("reward_bet"),
        breaches.alias("breach_count"),
    )
