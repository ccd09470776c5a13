"""Lookup queries that serve the archive's read requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakewatch.functions.horizons import DAY, LIFETIME, MONTH, SINCE_WITHDRAWAL
from stakewatch.jobs.totals_store import TotalsStore
from stakewatch.operators.reads import (
    answer_as_of_request,
    look_up_totals,
    filter_requests_by_horizon,
)
from stakewatch.plans.common import REPORTING_DATE, open_warehouse
from stakewatch.sources.archive import Archive


def lookup_lifetime(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored lifetime totals and serve the matching read requests."""
    archive = Archive(spark, folder)
    store = TotalsStore(open_warehouse(spark, warehouse))
    totals = store.rebuild(LIFETIME, archive.bets)
    return look_up_totals(
        totals, filter_requests_by_horizon(archive.read("read_requests"), LIFETIME.name)
    )


def lookup_since_withdrawal(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored since-withdrawal totals and serve the matching read requests."""
    archive = Archive(spark, folder)
    store = TotalsStore(open_warehouse(spark, warehouse))
    totals = store.rebuild_since_withdrawal(archive.bets, archive.withdrawals)
    return look_up_totals(
        totals,
        filter_requests_by_horizon(archive.read("read_requests"), SINCE_WITHDRAWAL),
    )


def lookup_monthly(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored totals for the month containing ``as_of`` and serve the matching read requests."""
    archive = Archive(spark, folder)
    store = TotalsStore(open_warehouse(spark, warehouse))
    totals = store.rebuild(MONTH.at(as_of), archive.bets)
    return look_up_totals(
        totals, filter_requests_by_horizon(archive.read("read_requests"), MONTH.name)
    )


def daily_snapshot(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse: str | None = None
) -> DataFrame:
    """Rebuild the stored daily totals for ``as_of`` and return them for all members."""
    return TotalsStore(open_warehouse(spark, warehouse)).rebuild(
        DAY.at(as_of), Archive(spark, folder).bets
    )


def point_in_time_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected response to each request as of its timestamp, for disputes and audits."""
    archive = Archive(spark, folder)
    return answer_as_of_request(
        archive.read("read_requests"), archive.bets, archive.withdrawals
    )
