"""Audits that reconcile totals and explain discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from stakewatch.functions.horizons import DAY, MONTH
from stakewatch.operators.history import History, running_max, running_sum
from stakewatch.operators.joins import join_stored_table
from stakewatch.operators.ledger import (
    ARRIVAL_ORDER,
    CANCELED,
    CORRECTED,
    MEASURES,
    SETTLED,
)
from stakewatch.operators.since_withdrawal import is_at_or_after_reset, find_last_resets
from stakewatch.operators.totals import sum_where, sum_deltas
from stakewatch.operators.withdrawals import (
    BET,
    RESET_DELTAS,
    RESET_MEASURES,
    find_resets,
)
from stakewatch.schemas import AMOUNT, TOTAL
from stakewatch.scratch import materialize


def reconcile_horizons(entries: DataFrame) -> DataFrame:
    """Break down the differences between lifetime, monthly and daily totals per member and measure."""
    settle_time = col("settle_time")
    in_month = MONTH.counts(settle_time)
    in_day = DAY.counts(settle_time)
    component_conditions = {
        "lifetime_total": lit(True),
        "months_total": col("in_month"),
        "days_total": col("in_day"),
        "untimed": col("is_untimed"),
        "at_month_start": expr("NOT is_untimed AND NOT in_month"),
        "at_other_midnight": expr("in_month AND NOT in_day"),
    }
    flag_columns = ("is_untimed", "in_month", "in_day")
    flagged = entries.withColumns(
        dict(zip(flag_columns, (settle_time.isNull(), in_month, in_day)))
    )
    amounts = flagged.groupBy("username", *flag_columns).agg(*sum_deltas())
    return (
        amounts.unpivot(
            ["username", *flag_columns], list(MEASURES), "measure", "delta_amount"
        )
        .groupBy("username", "measure")
        .agg(
            *(
                sum_where(condition, "amount").alias(name)
                for name, condition in component_conditions.items()
            )
        )
    )


def find_win_loss_drift(entries: DataFrame) -> DataFrame:
    """Find members whose win/loss differs from payout minus stake, and the drift due to payout corrections."""
    correction_drift = sum_where(col("event_type") == CORRECTED, "settle").alias(
        "correction_drift"
    )
    drift = expr("settle - valid_bet_amount - win_loss")
    return (
        entries.groupBy("username")
        .agg(*sum_deltas(), correction_drift)
        .select(
            "username",
            *MEASURES,
            drift.cast(TOTAL).alias("drift"),
            "correction_drift",
            (drift - col("correction_drift")).cast(TOTAL).alias("other_drift"),
        )
        .where("correction_drift <> 0 OR other_drift <> 0")
    )


def find_unmatched_cancellations(entries: DataFrame) -> DataFrame:
    """Find cancellations with no earlier, still uncancelled settlement for the same member and amounts.

    Avoids a self-join by tracking a running balance of cancellations minus settlements in arrival order: a
    cancellation is unmatched if and only if it raises that balance to a new positive maximum.
    """
    match_keys = ["username", *MEASURES]
    is_cancellation = col("event_type") == CANCELED
    candidates = entries.where(col("event_type").isin(SETTLED, CANCELED)).withColumns(
        {
            "settle": coalesce("settle", lit(0)).cast(AMOUNT),
            "step": when(is_cancellation, 1).otherwise(-1),
        }
    )
    return (
        History.of(
            candidates.select(*match_keys, *ARRIVAL_ORDER, "step"),
            match_keys,
            ARRIVAL_ORDER,
        )
        .accumulate(balance=running_sum("step"))
        .where("step > 0 AND balance > 0")
        .accumulate(peak=running_max("balance", before=True))
        .rows.where("balance > coalesce(peak, 0)")
        .select("seq", "record_ts", "username", *MEASURES)
    )


def compare_withdrawal_cutoffs(timeline: DataFrame) -> DataFrame:
    """Find members whose since-withdrawal totals would differ if the cutoff were applied to settlement time."""
    reset_candidates = materialize(timeline.where("reset_ts IS NOT NULL"))
    # A bet that triggers a reset counts in neither total. Adding an offsetting row is cheaper than flagging every bet.
    resetting_bets = find_resets(reset_candidates).where(col("kind") == BET)
    adjusted = timeline.unionByName(
        resetting_bets.withColumns({delta: -col(delta) for delta in RESET_DELTAS})
    )
    settled_after_cutoff = expr("settle_time > last_withdraw")
    return (
        join_stored_table(
            adjusted, materialize(find_last_resets(reset_candidates)), ["username"]
        )
        .groupBy("username", "last_withdraw")
        .agg(
            *(
                sum_where(is_at_or_after_reset(), measure).alias(measure)
                for measure in RESET_MEASURES
            ),
            *(
                sum_where(settled_after_cutoff, measure).alias(f"by_time_{measure}")
                for measure in RESET_MEASURES
            ),
        )
        .where(
            "valid_bet_amount <> by_time_valid_bet_amount OR settle <> by_time_settle"
        )
    )


def count_differences(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored and rebuilt per-member totals on the stored table's columns, returning one row of counts."""
    values = struct(*stored.drop("username").columns)
    joined = stored.select("username", values.alias("kept")).join(
        rebuilt.select("username", values.alias("rebuilt")), "username", "full"
    )
    return joined.selectExpr(
        "count_if(kept = rebuilt) AS matching_members",
        "count_if(kept <> rebuilt) AS differing_members",
        "count_if(kept IS NULL) AS missing_members",
        "count_if(rebuilt IS NULL) AS surplus_members",
    )
