"""Threshold, breach and alert queries over the archive."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.analytics.calibration import calibrate_thresholds
from stakewatch.analytics.cash_outs import find_withdrawals_after_alerts
from stakewatch.analytics.threshold_effects import (
    backtest_thresholds,
    compute_change_impact,
)
from stakewatch.functions.horizons import DAY, LIFETIME, MONTH
from stakewatch.jobs.publishing import backfill_alerts
from stakewatch.operators.alerts import (
    alerts_per_period,
    with_breach_status,
    find_alerts,
    find_breach_episodes,
)
from stakewatch.operators.totals import member_totals
from stakewatch.plans.common import open_warehouse, read_ledger, read_thresholds
from stakewatch.sources.archive import Archive


def member_breach_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's lifetime payout ratio and whether it meets or exceeds the current threshold."""
    return with_breach_status(
        member_totals(read_ledger(spark, folder)),
        read_thresholds(spark, folder).current(),
    )


def threshold_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each bet event to the threshold in effect as of its arrival time."""
    events = Archive(spark, folder).bets.select("seq", "record_ts", "username")
    return read_thresholds(spark, folder).attach(events)


def lifetime_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events after which a member's lifetime payout ratio was in breach."""
    return find_alerts(
        read_ledger(spark, folder), [LIFETIME], read_thresholds(spark, folder)
    )


def monthly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events after which a member's month-to-date payout ratio was in breach, for all months."""
    return find_alerts(
        read_ledger(spark, folder), [MONTH], read_thresholds(spark, folder)
    )


def daily_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events after which a member's day-to-date payout ratio was in breach, for all days."""
    return find_alerts(
        read_ledger(spark, folder), [DAY], read_thresholds(spark, folder)
    )


def alert_table_load(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Backfill the alerts table for all three horizons and return counts per period."""
    bets = Archive(spark, folder).bets
    thresholds = read_thresholds(spark, folder)
    return alerts_per_period(
        backfill_alerts(open_warehouse(spark, warehouse), bets, thresholds)
    )


def breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive lifetime alerts into episodes, each spanning one breach from start to end."""
    return find_breach_episodes(
        read_ledger(spark, folder), read_thresholds(spark, folder)
    )


def withdrawals_after_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Return withdrawals made within 24 hours after a daily alert for the same member."""
    return find_withdrawals_after_alerts(
        daily_alerts(spark, folder), Archive(spark, folder).withdrawals
    )


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts and alerted members that each threshold from 1 to 10 would have produced."""
    return backtest_thresholds(read_ledger(spark, folder))


def threshold_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members in breach immediately before and after each threshold change."""
    return compute_change_impact(
        read_ledger(spark, folder), read_thresholds(spark, folder)
    )


def threshold_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate a threshold for each month that is above typical payout ratios."""
    return calibrate_thresholds(read_ledger(spark, folder))
