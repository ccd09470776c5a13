"""Plans that run streaming jobs on the archive's decoded tables.

Order-independent jobs stream the archive's files directly. For the other jobs, the archive is replayed in
arrival order, and the job stops and resumes from its checkpoint between replay batches.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakewatch.functions.clock import arrived_before
from stakewatch.functions.horizons import (
    ALERTING_HORIZONS,
    DAY,
    LIFETIME,
    MONTH,
    Horizon,
)
from stakewatch.operators.thresholds import Thresholds, stored_threshold
from stakewatch.plans.common import HISTORY_END, open_warehouse, read_thresholds
from stakewatch.schemas import LIFETIME_TOTALS, SINCE_WITHDRAWAL_TOTALS
from stakewatch.sources.archive import Archive
from stakewatch.sources.replay import Inbox, replay
from stakewatch.streaming.alerts import AlertJob, NoticeJob, ThresholdUsageJob
from stakewatch.streaming.pairing import PairingJob
from stakewatch.streaming.running import wait_for
from stakewatch.streaming.since_withdrawal import SinceWithdrawalJob
from stakewatch.streaming.totals import DeduplicatedTotalsJob, TotalsJob
from stakewatch.streaming.windows import DailyCloseJob, SessionJob, SlidingBreachJob


def stream_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain every member's lifetime totals without alerting."""
    return _stream_totals(Archive(spark, folder), [LIFETIME]).select(
        *LIFETIME_TOTALS.names
    )


def stream_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly and daily totals across day boundaries, applying late events to their original period."""
    return _stream_totals(Archive(spark, folder), [MONTH, DAY])


def stream_deduplicated_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain lifetime totals, deduplicating redelivered messages."""
    job = DeduplicatedTotalsJob(open_warehouse(spark))
    wait_for(job.start(Archive(spark, folder).stream("bet_records")))
    return job.totals.read()


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit lifetime, monthly and daily alerts as events arrive, including for breaches within a single micro-batch."""
    job = AlertJob(open_warehouse(spark), ALERTING_HORIZONS)
    for inbox in replay(Archive(spark, folder), "bet_records"):
        wait_for(
            job.start(
                inbox.stream("bet_records"), partial(read_thresholds, spark, folder)
            )
        )
    return job.alerts.read()


def stream_alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle repeated lifetime alerts to at most one notification per member per hour."""
    job = NoticeJob(open_warehouse(spark))
    for inbox in replay(Archive(spark, folder), "bet_records"):
        wait_for(
            job.start(
                inbox.stream("bet_records"), partial(read_thresholds, spark, folder)
            )
        )
    return job.notices.read()


def stream_threshold_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the threshold as changes arrive, and count events and alerts per threshold version."""
    archive = Archive(spark, folder)
    job = ThresholdUsageJob(open_warehouse(spark))

    def load_thresholds(inbox: Inbox) -> Thresholds:
        return Thresholds(
            inbox.read("risk_config_changes"), archive.read("risk_config")
        )

    for inbox in replay(archive, "bet_records", "risk_config_changes", at_least=2):
        wait_for(
            job.start(inbox.stream("bet_records"), partial(load_thresholds, inbox))
        )
    return job.usage()


def backfill_then_stream(
    spark: SparkSession, folder: str, *, cut: datetime = HISTORY_END
) -> DataFrame:
    """Backfill the since-withdrawal totals up to ``cut`` in batch, then stream the remaining events."""
    archive = Archive(spark, folder)
    job = SinceWithdrawalJob(open_warehouse(spark))
    is_historical = arrived_before(cut)
    job.backfill(
        archive.bets.where(is_historical), archive.withdrawals.where(is_historical)
    )
    replay_filters = dict.fromkeys(("bet_records", "withdrawals"), ~is_historical)
    for inbox in replay(archive, *replay_filters, only=replay_filters):
        wait_for(job.start(inbox.stream("bet_records"), inbox.stream("withdrawals")))
    return job.totals()


def stream_since_withdrawal_lagging(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain correct since-withdrawal totals when withdrawals lag bets by one replay batch."""
    job = SinceWithdrawalJob(open_warehouse(spark))
    for inbox in replay(
        Archive(spark, folder),
        "bet_records",
        "withdrawals",
        lagging="withdrawals",
        at_least=2,
    ):
        wait_for(job.start(inbox.stream("bet_records"), inbox.stream("withdrawals")))
    return job.totals().select(*SINCE_WITHDRAWAL_TOTALS.names)


def stream_bet_withdrawal_join(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the bet and withdrawal streams on member and timestamp."""
    job = PairingJob(open_warehouse(spark))
    for inbox in replay(Archive(spark, folder), "bet_records", "withdrawals"):
        wait_for(job.start(inbox.stream("bet_records"), inbox.stream("withdrawals")))
    return job.pairs()


def stream_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close each business day after a 48-hour grace period, recording later arrivals separately."""
    return _run_daily_close_job(Archive(spark, folder)).days()


def stream_events_after_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that arrived after their business day closed, with their unapplied deltas."""
    return _run_daily_close_job(Archive(spark, folder)).late_events()


def stream_sliding_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Detect payout ratio breaches in one-hour windows that slide every 15 minutes."""
    archive = Archive(spark, folder)
    job = SlidingBreachJob(
        open_warehouse(spark), stored_threshold(archive.read("risk_config"))
    )
    for inbox in replay(archive, "bet_records"):
        wait_for(job.start(inbox.stream("bet_records")))
    return job.breaches()


def stream_betting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each member's events, ending a session after more than 30 minutes of inactivity."""
    job = SessionJob(open_warehouse(spark))
    for inbox in replay(Archive(spark, folder), "bet_records"):
        wait_for(job.start(inbox.stream("bet_records")))
    return job.sessions()


def _stream_totals(archive: Archive, horizons: Sequence[Horizon]) -> DataFrame:
    job = TotalsJob(open_warehouse(archive.spark), horizons)
    wait_for(job.start(archive.stream("bet_records")))
    return job.totals.read()


def _run_daily_close_job(archive: Archive) -> DailyCloseJob:
    job = DailyCloseJob(open_warehouse(archive.spark))
    for inbox in replay(archive, "bet_records"):
        wait_for(job.start(inbox.stream("bet_records")))
    return job
