"""Final and running totals of ledger entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from stakewatch.functions.clock import to_business_date
from stakewatch.functions.horizons import Horizon
from stakewatch.operators.history import (
    History,
    RunningAggregate,
    running_count,
    running_sum,
)
from stakewatch.operators.ledger import (
    ARRIVAL_ORDER,
    MEASURES,
    PERIOD_KEYS,
    explode_horizons,
    delta_column_names,
)
from stakewatch.schemas import TOTAL


def sum_deltas(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Return aggregate expressions that sum each measure's deltas."""
    return [
        F.sum(f"delta_{measure}").cast(TOTAL).alias(measure) for measure in measures
    ]


def sum_where(condition: Column, measure: str) -> Column:
    """Sum a measure's deltas over the entries matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(f"delta_{measure}")).otherwise(0)).cast(TOTAL)


def running_sums(measures: Sequence[str] = MEASURES) -> dict[str, RunningAggregate]:
    """Return running aggregates for the cumulative sum of each measure's deltas."""
    return {measure: running_sum(f"delta_{measure}") for measure in measures}


def member_totals(entries: DataFrame) -> DataFrame:
    """Compute each member's totals over all entries. Supports streaming input."""
    return entries.groupBy("username").agg(*sum_deltas())


def period_totals(entries: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute each member's totals per period for one horizon. Supports streaming input."""
    return (
        explode_horizons(entries, [horizon])
        .groupBy("username", "period_start")
        .agg(*sum_deltas())
    )


def horizon_totals(
    entries: DataFrame, horizons: Sequence[Horizon], *aggregates: Column
) -> DataFrame:
    """Compute totals and additional ``aggregates`` per member, horizon and period. Supports streaming input."""
    return (
        explode_horizons(entries, horizons)
        .groupBy(*PERIOD_KEYS)
        .agg(*sum_deltas(), *aggregates)
    )


def with_running_totals(
    entries: DataFrame,
    keys: Sequence[str] = ("username",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return each entry's keys, arrival columns, per-group row number (``event_no``) and inclusive running totals."""
    history = History.of(
        entries.select(*keys, *ARRIVAL_ORDER, *delta_column_names(measures)),
        keys,
        ARRIVAL_ORDER,
    )
    return history.accumulate(event_no=running_count(), **running_sums(measures)).rows


def totals_by_arrival_date(entries: DataFrame) -> DataFrame:
    """Return each member's lifetime totals, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    daily_totals = entries.groupBy(
        "username", to_business_date(col("record_ts")).alias("valid_from")
    ).agg(*sum_deltas())
    # Each member has at most one row per calendar day, so this window needs no skew handling.
    window = "OVER (PARTITION BY username ORDER BY valid_from)"
    return daily_totals.select(
        "username",
        "valid_from",
        expr(f"lead(valid_from) {window}").alias("valid_to"),
        *(
            expr(f"sum({measure}) {window}").cast(TOTAL).alias(measure)
            for measure in MEASURES
        ),
    )
