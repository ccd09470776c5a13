"""Validate bet events and convert them to ledger entries with signed stake, payout and win/loss deltas.

Every total can then be computed as a sum of deltas.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from stakewatch.functions.horizons import Horizon
from stakewatch.functions.once import with_column_once
from stakewatch.schemas import AMOUNT

# Event types that affect totals. Matching is exact, and any other type has no effect.
SETTLED = "BET_SETTLED"
CORRECTED = "BET_UPDATE_SETTLE"
CANCELED = "BET_CANCELED"
MONEY_EVENT_TYPES = (SETTLED, CORRECTED, CANCELED)

MEASURES = ("valid_bet_amount", "settle", "win_loss")
DELTAS = ("delta_valid_bet_amount", "delta_settle", "delta_win_loss")
RATIO_MEASURES = ("valid_bet_amount", "settle")
ARRIVAL_ORDER = ("record_ts", "seq")
# Username comes first because sorting is fastest with a high-cardinality leading column.
PERIOD_KEYS = ("username", "horizon", "period_start")

# Event types for which each measure must be non-null. A settlement's null payout is treated as zero.
_EVENT_TYPES_REQUIRING_MEASURE = {
    "valid_bet_amount": (SETTLED, CANCELED),
    "settle": (CANCELED,),
    "win_loss": (SETTLED, CANCELED),
}
_TYPE_NUMBER = "_type_number"


def delta_column_names(measures: Sequence[str]) -> tuple[str, ...]:
    """Return the ledger's delta column names for ``measures``."""
    return tuple(f"delta_{measure}" for measure in measures)


def rejection_reason(measures: Sequence[str] = MEASURES) -> Column:
    """Return the reason a bet is invalid for ``measures``, or null if valid. Any failure rejects the whole bet."""
    reason = when(isnull("username"), "null_username")
    for measure in measures:
        is_missing = col("event_type").isin(
            *_EVENT_TYPES_REQUIRING_MEASURE[measure]
        ) & isnull(measure)
        reason = reason.when(is_missing, f"null_{measure}")
    return reason


def build_ledger(bets: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Filter to valid bets and add a non-null ``delta_<measure>`` column per measure.

    A settlement adds its amounts, a cancellation subtracts its own amounts, and a correction adjusts only the
    payout. Zero-delta events are kept because they still create a member's row and trigger the alert check.
    """
    # Encode the event type as an integer once to avoid repeated string comparisons in the checks below.
    type_number = coalesce(
        array_position(lit(list(MONEY_EVENT_TYPES)), col("event_type")), lit(0)
    )
    encoded = with_column_once(
        bets.where("username IS NOT NULL"), _TYPE_NUMBER, type_number
    )
    missing_amount_sql = " OR ".join(
        f"({measure} IS NULL AND {_event_type_filter_sql(*_EVENT_TYPES_REQUIRING_MEASURE[measure])})"
        for measure in measures
    )
    return (
        encoded.where(f"NOT ({missing_amount_sql})")
        .selectExpr("*", *map(_delta_sql, measures))
        .drop(_TYPE_NUMBER)
    )


def explode_horizons(entries: DataFrame, horizons: Sequence[Horizon]) -> DataFrame:
    """Explode each entry into one row per applicable horizon, adding ``horizon`` and ``period_start``."""
    settle_time = col("settle_time")
    periods = [
        (
            lit(horizon.name).alias("horizon"),
            horizon.period_start(settle_time).alias("period_start"),
        )
        for horizon in horizons
    ]
    if len(horizons) == 1:
        return entries.where(horizons[0].counts(settle_time)).select("*", *periods[0])
    candidates = [
        struct(*period, horizon.counts(settle_time).alias("is_counted"))
        for period, horizon in zip(periods, horizons)
    ]
    return (
        entries.select("*", inline(array(*candidates)))
        .where("is_counted")
        .drop("is_counted")
    )


def _event_type_filter_sql(*event_types: str) -> str:
    type_numbers = [
        str(MONEY_EVENT_TYPES.index(event_type) + 1) for event_type in event_types
    ]
    return f"{_TYPE_NUMBER} IN ({', '.join(type_numbers)})"


def _delta_sql(measure: str) -> str:
    correction_sql = "coalesce(settle_diff, 0)" if measure == "settle" else "0"
    case_sql = f"""CASE
        WHEN {_event_type_filter_sql(SETTLED)} THEN coalesce({measure}, 0)
        WHEN {_event_type_filter_sql(CORRECTED)} THEN {correction_sql}
        WHEN {_event_type_filter_sql(CANCELED)} THEN -{measure}
        ELSE 0
    END"""
    return f"CAST({case_sql} AS {AMOUNT.simpleString()}) AS delta_{measure}"
