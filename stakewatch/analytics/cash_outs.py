"""Detection of withdrawals made shortly after an alert."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, isnotnull, lit, struct

from stakewatch.functions.clock import epoch_micros, duration_to_micros
from stakewatch.functions.ratio import wide_payout_ratio
from stakewatch.operators.history import (
    History,
    RunningAggregate,
    running_count,
    running_max,
)
from stakewatch.schemas import RATIO
from stakewatch.scratch import materialize

# Tie-break order for rows with the same timestamp, so that the look-back window is inclusive at both ends.
_OPENS, _ALERT, _CLOSES = 0, 1, 2
_WITHDRAWAL_COLUMNS = ("seq", "username", "record_ts", "finished_time")


def find_withdrawals_after_alerts(
    alerts: DataFrame,
    withdrawals: DataFrame,
    look_back: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each distinct withdrawal whose member had alerts within ``look_back``, with a summary of those alerts.

    ``peak_ratio`` is null if the maximum ratio has more than 14 integer digits.

    A range join would pair every alert of a high-volume member with many withdrawals. Instead, time is bucketed
    into blocks of length ``look_back``, so that each window is the tail of one block plus the head of the
    next. Forward and reverse running aggregates compute the two parts.
    """
    window_micros = duration_to_micros(look_back)
    micros = epoch_micros(col("record_ts"))
    bounds = array(
        struct((micros - window_micros).alias("micros"), lit(_OPENS).alias("role")),
        struct(micros.alias("micros"), lit(_CLOSES).alias("role")),
    )
    boundaries = (
        withdrawals.where(isnotnull("username"))
        .distinct()
        .select(*_WITHDRAWAL_COLUMNS, inline(bounds))
    )
    alert_events = alerts.select(
        "username",
        micros.alias("micros"),
        lit(_ALERT).alias("role"),
        col("record_ts").alias("alert_at"),
        wide_payout_ratio().alias("payout_ratio"),
    )
    # Materialize because alerts are expensive to compute and History scans its input more than once.
    events = materialize(boundaries.unionByName(alert_events, allowMissingColumns=True))
    events = events.withColumn("block", expr(f"micros - pmod(micros, {window_micros})"))

    blocks = History.of(events, ["username", "block"], ["micros", "role"])
    partials = (
        blocks.accumulate(**_build_alert_aggregates("head"))
        .reversed()
        .accumulate(**_build_alert_aggregates("tail"))
        .rows
    )
    boundary_aggs = {
        name: expr(f"if(role = {_CLOSES}, head_{name}, tail_{name})")
        for name in ("count", "last", "peak")
    }
    return (
        partials.where(col("role") != _ALERT)
        .groupBy(*_WITHDRAWAL_COLUMNS)
        .agg(
            F.sum(boundary_aggs["count"]).alias("alert_count"),
            F.max(boundary_aggs["last"]).alias("last_alert_at"),
            F.max(boundary_aggs["peak"]).try_cast(RATIO).alias("peak_ratio"),
        )
        .where("alert_count > 0")
    )


def _build_alert_aggregates(prefix: str) -> dict[str, RunningAggregate]:
    return {
        f"{prefix}_count": running_count(col("role") == _ALERT),
        f"{prefix}_last": running_max("alert_at"),
        f"{prefix}_peak": running_max("payout_ratio"),
    }
