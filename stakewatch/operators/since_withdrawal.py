"""Compute each member's stake and payout since their last reset, without sorting events.

The last reset is the first row with the member's maximum ``reset_ts``, and is found by aggregation.
Totals are the sum from that row onward, minus the reset row's own amounts. Subtracting instead of filtering
also handles duplicates of that row: only the first triggers a reset, and the others count as bets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from stakewatch.operators.joins import join_many_to_one, join_stored_table
from stakewatch.operators.totals import sum_where
from stakewatch.operators.withdrawals import (
    RESET_DELTAS,
    RESET_MEASURES,
    TIMELINE_ORDER,
)
from stakewatch.schemas import INT, LONG, SINCE_WITHDRAWAL_TOTALS, TIME, TOTAL, schema
from stakewatch.scratch import materialize

# State schema: the totals, the timeline position of the last reset, and the number of rows processed.
STATE = schema(
    SINCE_WITHDRAWAL_TOTALS,
    reset_record_ts=TIME,
    reset_kind=INT,
    reset_seq=LONG,
    row_count=LONG,
)

# Source tags for rows in ``update_state``. A stored reset sorts before an incoming duplicate.
_STORED, _NEW, _EARLIER = 0, 1, 2


def find_last_resets(timeline: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return ``last_withdraw`` and the last reset row's ``reset_<column>`` values for each member with a reset."""
    reset_cols = (*TIMELINE_ORDER, *tiebreakers, *RESET_DELTAS)
    newest_first = expr("TIMESTAMP_NTZ '1970-01-01' - reset_ts AS age")
    return (
        timeline.where("reset_ts IS NOT NULL")
        .groupBy("username")
        .agg(
            F.max("reset_ts").alias("last_withdraw"),
            F.min(struct(newest_first, *reset_cols)).alias("reset"),
        )
        .selectExpr(
            "username",
            "last_withdraw",
            *(f"reset.{name} AS reset_{name}" for name in reset_cols),
        )
    )


def is_at_or_after_reset() -> Column:
    """Check whether a timeline row joined with ``find_last_resets`` is at or after the reset, or has no reset."""
    position, reset_position = (
        ", ".join(prefix + name for name in TIMELINE_ORDER) for prefix in ("", "reset_")
    )
    return expr(f"last_withdraw IS NULL OR ({position}) >= ({reset_position})")


def since_withdrawal(timeline: DataFrame) -> DataFrame:
    """Return each member's stake and payout totals and ``last_withdraw``, which is null if they have no reset."""
    return build_since_withdrawal_state(timeline).select(*SINCE_WITHDRAWAL_TOTALS.names)


def build_since_withdrawal_state(timeline: DataFrame) -> DataFrame:
    """Build the state that ``update_state`` updates incrementally."""
    resets = materialize(find_last_resets(timeline))
    grouped = join_stored_table(timeline, resets, ["username"], "left").groupBy(
        *resets.columns
    )
    return grouped.agg(
        *_since_reset_aggregates(is_at_or_after_reset()), count("*").alias("row_count")
    ).select(*STATE.names)


def update_state(
    state: DataFrame, timeline: DataFrame, earlier_bets: DataFrame
) -> DataFrame:
    """Return the updated state for members in ``timeline``, whose rows must not already be included in ``state``.

    If a member's stored reset is still the latest, new rows from that point on are added to the stored totals.
    If a new reset supersedes it, the stored totals are discarded. A late-arriving withdrawal can place that reset
    before bets that were already processed, so ``earlier_bets`` must contain those bets, starting from the first
    ``timeline`` row with a ``reset_ts``.
    """
    new_rows = timeline.selectExpr(
        "username", *TIMELINE_ORDER, "reset_ts", *RESET_DELTAS, f"{_NEW} AS origin"
    )
    stored_resets = state.selectExpr(
        "username",
        *(f"reset_{name} AS {name}" for name in TIMELINE_ORDER),
        "last_withdraw AS reset_ts",
        *(f"0 AS {delta}" for delta in RESET_DELTAS),
        f"{_STORED} AS origin",
    )
    resets = find_last_resets(new_rows.unionByName(stored_resets), "origin")

    stored_totals = state.selectExpr(
        "username",
        "row_count",
        *(f"{name} AS delta_{name}" for name in RESET_MEASURES),
        f"{_STORED} AS origin",
    )
    earlier_rows = earlier_bets.selectExpr(
        "username", *TIMELINE_ORDER, *RESET_DELTAS, f"{_EARLIER} AS origin"
    )
    combined = new_rows.unionByName(
        stored_totals, allowMissingColumns=True
    ).unionByName(earlier_rows, allowMissingColumns=True)
    origin = col("origin")
    reset_is_new = col("reset_origin").eqNullSafe(_NEW)
    is_included = (
        when(origin == _STORED, ~reset_is_new)
        .when(origin == _EARLIER, reset_is_new & is_at_or_after_reset())
        .otherwise(is_at_or_after_reset())
    )
    return (
        join_many_to_one(combined, resets, ["username"], "left")
        .groupBy(*resets.columns)
        .agg(
            *_since_reset_aggregates(is_included),
            count_if(origin == _NEW).alias("new_rows"),
            F.max("row_count").alias("old_rows"),
        )
        .where("new_rows > 0")
        .withColumn("row_count", expr("coalesce(old_rows, 0) + new_rows"))
        .select(*STATE.names)
    )


def _since_reset_aggregates(condition: Column) -> list[Column]:
    return [
        (sum_where(condition, measure) - expr(f"coalesce(reset_delta_{measure}, 0)"))
        .cast(TOTAL)
        .alias(measure)
        for measure in RESET_MEASURES
    ]
