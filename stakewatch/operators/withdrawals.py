"""Build each member's timeline of bets and withdrawals, and detect resets.

A row triggers a *reset* when its ``reset_ts`` is later than all preceding values in the member's timeline.
Stake and payout then restart from zero, excluding the row's own amounts. The boundary is based on arrival
order, not settlement time. A duplicate, older or null finish time does not trigger a reset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from stakewatch.functions.ratio import payout_ratio
from stakewatch.operators.history import History, running_count, running_max
from stakewatch.operators.ledger import delta_column_names, build_ledger
from stakewatch.operators.totals import running_sums
from stakewatch.schemas import AMOUNT, TOTAL

BET, WITHDRAWAL = 0, 1
TIMELINE_ORDER = ("record_ts", "kind", "seq")
RESET_MEASURES = ("valid_bet_amount", "settle")
RESET_DELTAS = delta_column_names(RESET_MEASURES)


def build_timeline(bets: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Union valid bets and withdrawals into a batch or streaming DataFrame. Bets sort first on timestamp ties.

    Since-withdrawal totals do not include win/loss, so bets missing only that amount are retained.
    """
    common_cols = ("username", "seq", "record_ts")
    bet_rows = build_ledger(bets, RESET_MEASURES).select(
        *common_cols,
        lit(BET).alias("kind"),
        col("last_withdraw").alias("reset_ts"),
        *RESET_DELTAS,
        "settle_time",
    )
    withdrawal_rows = withdrawals.where(isnotnull("username")).select(
        *common_cols,
        lit(WITHDRAWAL).alias("kind"),
        col("finished_time").alias("reset_ts"),
        *(lit(0).cast(AMOUNT).alias(delta) for delta in RESET_DELTAS),
    )
    return bet_rows.unionByName(withdrawal_rows, allowMissingColumns=True)


def number_timeline(timeline: DataFrame) -> DataFrame:
    """Add ``event_no``, the row number within each member's timeline."""
    return (
        History.of(timeline, ["username"], TIMELINE_ORDER)
        .accumulate(event_no=running_count())
        .rows
    )


def find_resets(timeline: DataFrame) -> DataFrame:
    """Return the rows that trigger a reset. Only rows with a non-null ``reset_ts`` are shuffled."""
    candidates = History.of(
        timeline.where(isnotnull("reset_ts")), ["username"], TIMELINE_ORDER
    )
    return _mark_resets(candidates, ()).rows.where("is_reset").select(*timeline.columns)


def with_epochs(timeline: DataFrame) -> DataFrame:
    """Add ``event_no``, ``is_reset``, the running reset count (``epoch``) and the state after each row.

    Cumulative sums span all resets. Each row then subtracts their values at the member's most recent reset.
    """
    flagged = _mark_resets(
        History.of(timeline, ["username"], TIMELINE_ORDER), RESET_MEASURES
    )
    reset_snapshot = when(col("is_reset"), struct("reset_ts", *RESET_MEASURES))
    df = flagged.accumulate(
        epoch=running_count(col("is_reset")), reset=running_max(reset_snapshot)
    ).rows
    since_reset = {
        measure: _value_since_reset(measure).cast(TOTAL) for measure in RESET_MEASURES
    }
    return df.withColumns({**since_reset, "last_withdraw": col("reset.reset_ts")}).drop(
        "reset"
    )


def find_cycles(timeline: DataFrame) -> DataFrame:
    """Return one row per reset with the member's stake and payout since the previous reset."""
    flagged = _mark_resets(
        History.of(timeline, ["username"], TIMELINE_ORDER), RESET_MEASURES
    )
    previous_reset = running_max(
        struct("reset_ts", "bet_no", *RESET_MEASURES), before=True
    )
    resets = (
        flagged.where("is_reset")
        .accumulate(cycle_no=running_count(), reset=previous_reset)
        .rows
    )
    return resets.select(
        "username",
        "cycle_no",
        "record_ts",
        "reset_ts",
        col("reset.reset_ts").alias("previous_reset_ts"),
        (_value_since_reset("bet_no") - (col("kind") == BET).cast("long")).alias(
            "event_count"
        ),
        *(
            (_value_since_reset(name) - col(f"delta_{name}")).cast(TOTAL).alias(name)
            for name in RESET_MEASURES
        ),
    ).withColumn("payout_ratio", payout_ratio())


def _mark_resets(history: History, measures: Sequence[str]) -> History:
    """Add the ``is_reset`` flag, along with running counts and totals that span all resets."""
    return history.accumulate(
        event_no=running_count(),
        bet_no=running_count(col("kind") == BET),
        newest_seen=running_max("reset_ts", before=True),
        **running_sums(measures),
    ).with_columns(
        is_reset=expr("coalesce(reset_ts > newest_seen, reset_ts IS NOT NULL)")
    )


def _value_since_reset(column: str) -> Column:
    return expr(f"{column} - coalesce(reset.{column}, 0)")
