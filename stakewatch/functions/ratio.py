"""Payout ratio and alert rule expressions. Both are exact for any totals."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stakewatch.schemas import RATIO

# Scale factor for ratios, which have five decimal places.
UNITS_PER_RATIO = 100_000


def wide_payout_ratio(
    payout: str = "settle", stake: str = "valid_bet_amount"
) -> Column:
    """Return payout / stake, rounded once (half away from zero) to five decimal places, or null for zero stake.

    Spark's decimal division already rounds, and double rounding would turn 1.99999499999 into 2.00000. The
    quotient is therefore truncated exactly to six places and then rounded. This is five times slower than
    floating-point division, so it is only used when a double is too imprecise to rule out a rounding tie.
    """
    truncated_ratio = (
        f"try_divide({payout} - try_mod({payout}, {stake} * 0.000001), {stake})"
    )
    scaled_ratio = f"try_divide(double({payout}) * {UNITS_PER_RATIO}, double({stake}))"
    # For scaled ratios below 1e12, the floating-point error is less than 0.001.
    return expr(
        f"""CASE WHEN abs({scaled_ratio}) < 1e12 AND abs({scaled_ratio} - rint({scaled_ratio})) < 0.499
            THEN CAST(bigint(rint({scaled_ratio})) * 0.00001 AS DECIMAL(34,5))
            ELSE CAST({truncated_ratio} AS DECIMAL(34,5))
        END"""
    )


def payout_ratio(payout: str = "settle", stake: str = "valid_bet_amount") -> Column:
    """Return the rounded ratio for reporting, or null if the stake is zero or the ratio exceeds 14 integer digits."""
    return wide_payout_ratio(payout, stake).try_cast(RATIO)


def in_breach(
    threshold: int | str, payout: str = "settle", stake: str = "valid_bet_amount"
) -> Column:
    """Check whether the rounded ratio is at least ``threshold``, an integer or integer column name. Never null.

    Ratios within half a unit (0.000005) below the threshold round up to it, so the check can cross-multiply
    instead of dividing. Exact ties round away from zero, so they reach the threshold only if it is positive.
    A breach is also possible when both totals are negative.
    """
    scale_factor = 2 * UNITS_PER_RATIO
    scaled_payout = f"{payout} * {scale_factor}"
    cutoff = f"{stake} * ({threshold} * {scale_factor}L - 1)"
    breach_sql = f"""CASE
        WHEN {stake} > 0 THEN if({threshold} > 0, {scaled_payout} >= {cutoff}, {scaled_payout} > {cutoff})
        WHEN {stake} < 0 THEN if({threshold} > 0, {scaled_payout} <= {cutoff}, {scaled_payout} < {cutoff})
    END"""
    return expr(f"coalesce({breach_sql}, false)")
