"""Reports and approximate aggregates for the risk team."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakewatch.analytics import estimates, reports
from stakewatch.analytics.lockstep import find_lockstep_groups
from stakewatch.plans.common import REPORTING_DATE, read_ledger, read_thresholds
from stakewatch.sources.archive import Archive


def component_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each member's lifetime totals into settlements, payout corrections and cancellations."""
    return reports.compute_totals_by_component(read_ledger(spark, folder))


def member_risk_profile(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return one row per member with totals for all four horizons and a breach count at the current threshold."""
    archive = Archive(spark, folder)
    threshold = read_thresholds(spark, folder).current()
    return reports.build_risk_profiles(
        archive.bets, archive.withdrawals, as_of, threshold
    )


def house_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute operator-wide totals and active member counts by day, by month and for all time."""
    return reports.compute_house_totals(read_ledger(spark, folder))


def top_daily_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten winners for each day."""
    return reports.find_top_winners(read_ledger(spark, folder))


def rolling_week_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each member's rolling seven-day totals and payout ratio, across month boundaries."""
    return reports.compute_trailing_totals(read_ledger(spark, folder))


def lockstep_member_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of accounts that repeatedly settle equal stakes at the same timestamp."""
    return find_lockstep_groups(Archive(spark, folder).bets)


def approx_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active members per day and over the trailing 7 and 30 days."""
    return estimates.estimate_active_members(Archive(spark, folder).bets)


def approx_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of daily payout ratios for each month, to help tune the alert threshold."""
    return estimates.estimate_ratio_quantiles(read_ledger(spark, folder))


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of event lateness, to help choose a grace period for the daily close."""
    return estimates.estimate_lateness_quantiles(Archive(spark, folder).bets)


def approx_heavy_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 1% of a month's bet events, such as bots and shop terminals."""
    return estimates.find_heavy_hitters(Archive(spark, folder).bets)
