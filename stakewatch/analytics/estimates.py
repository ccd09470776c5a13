"""Sketch-based estimates. Each task shuffles a fixed-size sketch instead of its rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from stakewatch.functions.clock import (
    to_business_date,
    to_business_time,
    micros_between,
)
from stakewatch.functions.horizons import DAY
from stakewatch.functions.ratio import UNITS_PER_RATIO, wide_payout_ratio
from stakewatch.operators.history import History, running_count
from stakewatch.operators.ledger import MONEY_EVENT_TYPES
from stakewatch.operators.totals import period_totals
from stakewatch.schemas import RATIO
from stakewatch.scratch import materialize

PERCENTILES = (50, 90, 95, 99)
# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
_MAX_SKETCH_RATIO = Decimal(2**63 - 1) / UNITS_PER_RATIO
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many members keeps the frequency error below 0.05% of the total row count.
_MAX_TRACKED_MEMBERS = 10_000


def estimate_active_members(
    bets: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct members over the trailing windows ending on each business date with activity."""
    # Hash usernames because the sketch ignores the empty string, which is a valid username.
    daily_sketches = (
        bets.where(isnotnull("username"))
        .groupBy(to_business_date(col("record_ts")).alias("day"))
        .agg(hll_sketch_agg(xxhash64("username"), _REGISTER_BITS).alias("sketch"))
    )
    return (
        daily_sketches.withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("days_later", expr("explode(sequence(0, window_days - 1))"))
        .groupBy(date_add("day", "days_later").alias("business_date"), "window_days")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_members"),
            F.min("days_later").alias("idle_days"),
        )
        .where("idle_days = 0")
        .drop("idle_days")
    )


def estimate_ratio_quantiles(
    entries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of members' daily payout ratios; values over 14 integer digits are null.

    The sketch stores longs, so out-of-range ratios are clamped to its bounds. A percentile that falls on a
    bound is then looked up among the out-of-range ratios by its exact rank.
    """
    daily = period_totals(entries, DAY).where("valid_bet_amount <> 0")
    ratios = daily.select(
        trunc("period_start", "month").alias("period_start"),
        wide_payout_ratio().alias("ratio"),
    )
    units = f"bigint(least(greatest(ratio, -{_MAX_SKETCH_RATIO}), {_MAX_SKETCH_RATIO}) * {UNITS_PER_RATIO}) AS units"
    estimates = _estimate_quantiles(
        ratios.selectExpr("period_start", units), "ratio_count", percentiles
    )
    quantiles = materialize(estimates.withColumn("ratio", expr("units * 0.00001")))
    is_extreme = f"abs(ratio) >= {_MAX_SKETCH_RATIO}"
    if not quantiles.where(is_extreme).isEmpty():
        quantiles = _resolve_clamped_quantiles(
            quantiles, materialize(ratios.where(is_extreme))
        )
    output_ratio = col("ratio").try_cast(RATIO).alias("payout_ratio")
    return quantiles.select("period_start", "percentile", "ratio_count", output_ratio)


def estimate_lateness_quantiles(
    bets: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of settlement-to-arrival latency, in microseconds, per event type."""
    events = bets.where(
        isnotnull("settle_time") & col("event_type").isin(*MONEY_EVENT_TYPES)
    )
    lateness = micros_between(col("settle_time"), to_business_time(col("record_ts")))
    return _estimate_quantiles(
        events.select("event_type", lateness.alias("lateness_us")),
        "event_count",
        percentiles,
    )


def find_heavy_hitters(bets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find members with at least ``min_share`` of a month's rows. Members below half that share are never returned."""
    cutoff = 0.75 * min_share
    top_k = expr(
        f"approx_top_k(username, {int(2 / min_share)}, {max(_MAX_TRACKED_MEMBERS, int(100 / min_share))})"
    )
    return (
        bets.where(isnotnull("username"))
        .groupBy(
            trunc(to_business_date(col("record_ts")), "month").alias("period_start")
        )
        .agg(count("*").alias("month_rows"), top_k.alias("leaders"))
        .select(
            "period_start",
            "month_rows",
            inline("leaders").alias("username", "estimated_rows"),
        )
        .where(col("estimated_rows") >= cutoff * col("month_rows"))
        .select("period_start", "username", "month_rows", "estimated_rows")
    )


def _resolve_clamped_quantiles(quantiles: DataFrame, extremes: DataFrame) -> DataFrame:
    """Replace each clamped ``ratio`` with the exact value at its rank, counted from that end of the distribution."""
    keys = ["period_start", "is_top"]
    is_upper_tail = "ratio > 0 AS is_top"
    tails = extremes.selectExpr(
        "period_start", is_upper_tail, "-abs(ratio) AS inwards", "ratio AS exact"
    )
    ranked = History.of(tails, keys, ["inwards"]).accumulate(place=running_count()).rows
    rank = "ceil(ratio_count * percentile / 100)"
    tail_rank = expr(
        f"greatest(least(if(is_top, ratio_count - {rank} + 1, {rank}), count), 1)"
    )
    return (
        quantiles.selectExpr("*", is_upper_tail)
        .join(tails.groupBy(keys).count(), keys, "left")
        .withColumn("place", when(F.abs("ratio") >= _MAX_SKETCH_RATIO, tail_rank))
        .join(ranked, [*keys, "place"], "left")
        .withColumn("ratio", coalesce("exact", "ratio"))
    )


def _estimate_quantiles(
    df: DataFrame, count_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the second column grouped by the first, returning one row per group and percentile.

    Values are integers and keep their full precision; ``percentile_approx`` would round them to doubles.
    """
    group_col, value_col = df.columns
    ranks = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE), ranks
    )
    return (
        df.groupBy(group_col)
        .agg(count("*").alias(count_col), estimates.alias("estimates"))
        .select(group_col, count_col, posexplode("estimates").alias("place", value_col))
        .select(
            group_col,
            lit(list(percentiles))[col("place")].alias("percentile"),
            count_col,
            value_col,
        )
    )
