"""Plans for member timelines, resets and since-withdrawal totals."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.analytics.audits import compare_withdrawal_cutoffs
from stakewatch.jobs.totals_store import TotalsStore
from stakewatch.operators.pairing import pair_with_withdrawals
from stakewatch.operators.withdrawals import (
    RESET_DELTAS,
    RESET_MEASURES,
    find_cycles,
    number_timeline,
    with_epochs,
)
from stakewatch.plans.common import open_warehouse, read_timeline
from stakewatch.sources.archive import Archive


def since_withdrawal_totals(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild every member's stake and payout since their last effective withdrawal."""
    archive = Archive(spark, folder)
    store = TotalsStore(open_warehouse(spark, warehouse))
    return store.rebuild_since_withdrawal(archive.bets, archive.withdrawals)


def member_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's bets and withdrawals, numbered in arrival order."""
    timeline = number_timeline(read_timeline(spark, folder))
    return timeline.select(
        "username", "event_no", "kind", "seq", "record_ts", "reset_ts", *RESET_DELTAS
    )


def withdrawal_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the events that reset a member's totals and compute running since-withdrawal totals."""
    return with_epochs(read_timeline(spark, folder)).select(
        "username",
        "event_no",
        "kind",
        "seq",
        "is_reset",
        "epoch",
        *RESET_MEASURES,
        "last_withdraw"
    )


def withdrawal_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """For each effective withdrawal, compute the member's stake and payout since the previous one."""
    return find_cycles(read_timeline(spark, folder))


def withdrawal_cut_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find members whose since-withdrawal totals would differ with a cutoff based on settlement time."""
    return compare_withdrawal_cutoffs(read_timeline(spark, folder))


def bet_withdrawal_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join bets and withdrawals on member and timestamp, treating withdrawals as reset markers."""
    archive = Archive(spark, folder)
    return pair_with_withdrawals(archive.bets, archive.withdrawals)
