"""Threshold calibration by iterative sigma clipping of daily payout ratios, repeated until no outliers remain.

Each iteration is one Spark aggregation that returns a few exact sums per calendar month. The next bounds are
computed in integer arithmetic, so rounding error never drops a ratio at exactly three standard deviations.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, inline, trunc
from pyspark.sql.types import DecimalType, DoubleType

from stakewatch.functions.horizons import DAY
from stakewatch.functions.ratio import UNITS_PER_RATIO, wide_payout_ratio
from stakewatch.functions.search import count_at_or_below, rows_literal
from stakewatch.operators.totals import period_totals
from stakewatch.schemas import DATE, LONG, schema
from stakewatch.scratch import materialize, scratch_folder

# Squaring a ratio directly could overflow a decimal, so it is split into high and low parts before summing.
_SPLIT_BASE = 10**12
_BOUNDS_SCHEMA = schema(
    month=DATE, lowest=DecimalType(38, 0), highest=DecimalType(38, 0)
)
_SUGGESTIONS_SCHEMA = schema(
    period_start=DATE,
    ratio_count=LONG,
    kept_count=LONG,
    mean_ratio=DoubleType(),
    stddev_ratio=DoubleType(),
    suggested_reward_bet=LONG,
)


@dataclass(frozen=True)
class _Moments:
    """Count, sum and sum of squares of a set of ratios, in fixed-point units of 1e-5."""

    count: int
    total: int
    squares: int

    @property
    def spread(self) -> int:
        """The population variance times the squared count."""
        return self.count * self.squares - self.total**2

    def bounds(self, num_stddevs: int) -> tuple[int, int]:
        """Return the smallest and largest integers within ``num_stddevs`` standard deviations of the mean."""
        margin = math.isqrt(num_stddevs**2 * self.spread)
        return (
            -((margin - self.total) // self.count),
            (self.total + margin) // self.count,
        )


def calibrate_thresholds(entries: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Suggest, per month, the smallest integer threshold above the sigma-clipped range of daily payout ratios.

    Only member-days with a positive stake are included.
    """
    spark = entries.sparkSession
    with scratch_folder(spark, "calibration") as scratch:
        histogram = materialize(_build_ratio_histogram(entries), scratch / "ratios")
        initial = _compute_moments(histogram)
        clipped, bounds, unconverged = dict(initial), {}, set(initial)
        while unconverged:
            for month in unconverged:
                lower, upper = clipped[month].bounds(num_stddevs)
                prev_lower, prev_upper = bounds.get(month, (lower, upper))
                bounds[month] = max(lower, prev_lower), min(upper, prev_upper)
            updated = _compute_moments(
                _filter_within_bounds(
                    histogram, {month: bounds[month] for month in unconverged}
                )
            )
            unconverged = {
                month for month, moments in updated.items() if moments != clipped[month]
            }
            clipped.update(updated)
    rows = [
        _build_suggestion_row(month, initial[month].count, clipped[month], num_stddevs)
        for month in initial
    ]
    return spark.range(1, numPartitions=1).select(
        inline(rows_literal(rows, _SUGGESTIONS_SCHEMA))
    )


def _build_ratio_histogram(entries: DataFrame) -> DataFrame:
    units = (wide_payout_ratio() * UNITS_PER_RATIO).cast("decimal(38,0)").alias("units")
    daily = period_totals(entries, DAY).where("valid_bet_amount > 0")
    return daily.groupBy(trunc("period_start", "month").alias("month"), units).agg(
        F.count("*").alias("weight")
    )


def _filter_within_bounds(
    histogram: DataFrame, bounds_by_month: dict[date, tuple[int, int]]
) -> DataFrame:
    rows = [
        Row(month=month, lowest=lower, highest=upper)
        for month, (lower, upper) in sorted(bounds_by_month.items())
    ]
    lookup = rows_literal(rows, _BOUNDS_SCHEMA)
    bounds = get(
        lookup, count_at_or_below(lookup["month"], len(rows), col("month")) - 1
    )
    with_bounds = histogram.withColumn("bounds", bounds)
    return with_bounds.where(
        "month = bounds.month AND units BETWEEN bounds.lowest AND bounds.highest"
    )


def _compute_moments(histogram: DataFrame) -> dict[date, _Moments]:
    high = f"CAST(units div {_SPLIT_BASE} AS DECIMAL(19,0))"
    low = f"(units % {_SPLIT_BASE})"
    terms = ("1", "units", f"{high} * {high}", f"{high} * {low}", f"{low} * {low}")
    rows = (
        histogram.groupBy("month")
        .agg(*(expr(f"sum({term} * weight)") for term in terms))
        .collect()
    )
    return {
        month: _Moments(
            count,
            int(total),
            int(high_sq) * _SPLIT_BASE**2 + 2 * int(cross) * _SPLIT_BASE + int(low_sq),
        )
        for month, count, total, high_sq, cross, low_sq in rows
    }


def _build_suggestion_row(
    month: date, ratio_count: int, clipped: _Moments, num_stddevs: int
) -> Row:
    scale = clipped.count * UNITS_PER_RATIO
    return Row(
        period_start=month,
        ratio_count=ratio_count,
        kept_count=clipped.count,
        mean_ratio=clipped.total / scale,
        stddev_ratio=math.sqrt(clipped.spread) / scale,
        suggested_reward_bet=clipped.bounds(num_stddevs)[1] // UNITS_PER_RATIO + 1,
    )
