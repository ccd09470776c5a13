"""The risk service: an ingestion job that feeds one job per horizon and the threshold listener."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from stakewatch import schemas
from stakewatch.analytics.audits import count_differences
from stakewatch.functions.clock import business_date_at, business_day_start
from stakewatch.functions.horizons import (
    ALERTING_HORIZONS,
    LIFETIME,
    SINCE_WITHDRAWAL,
    Horizon,
)
from stakewatch.operators.ledger import build_ledger
from stakewatch.operators.since_withdrawal import since_withdrawal
from stakewatch.operators.thresholds import Thresholds, stored_threshold
from stakewatch.operators.totals import period_totals
from stakewatch.operators.withdrawals import build_timeline
from stakewatch.sinks.folders import Folder
from stakewatch.sources.messages import BET_TOPIC, CONFIG_TOPIC, WITHDRAWAL_TOPIC
from stakewatch.streaming.alerts import AlertJob, NoticeJob, RuleJob, ThresholdUsageJob
from stakewatch.streaming.intake import Intake
from stakewatch.streaming.pairing import PairingJob
from stakewatch.streaming.restore import RestoredTotals, RestoreError
from stakewatch.streaming.running import wait_for
from stakewatch.streaming.since_withdrawal import SinceWithdrawalJob
from stakewatch.streaming.threshold_listener import ThresholdListener
from stakewatch.streaming.totals import DeduplicatedTotalsJob
from stakewatch.streaming.windows import DailyCloseJob, SessionJob, SlidingBreachJob

THRESHOLD_JOB = "threshold"
TOTALS_JOBS = (*(horizon.name for horizon in ALERTING_HORIZONS), SINCE_WITHDRAWAL)
DEFAULT_JOBS = (*TOTALS_JOBS, THRESHOLD_JOB)
# Optional jobs that consume the same ingested data. Read their results through their own classes.
_PLAIN_JOBS = {
    "notices": NoticeJob,
    "threshold_usage": ThresholdUsageJob,
    "sessions": SessionJob,
    "daily_close": DailyCloseJob,
    "deduplicated": DeduplicatedTotalsJob,
    "pairing": PairingJob,
}
OPTIONAL_JOBS = (*_PLAIN_JOBS, "bursts")
ALL_JOBS = (*DEFAULT_JOBS, *OPTIONAL_JOBS)
_BEFORE_FIRST_BATCH = -1


class RiskService:
    """Runs the jobs concurrently, each with its own checkpoint and state, and reads their tables.

    By default, the current month and day are resolved from the business date at read time: the jobs retain every
    period and keep running past midnight. ``as_of`` pins them to the periods containing that date. A pinned job
    has its own folder, so a different ``as_of`` period is reprocessed from the first message.

    ``risk_config_path`` points to the stored configuration, a Parquet table that is reloaded for each micro-batch.
    A process that only reads the tables does not need it.
    """

    def __init__(
        self,
        warehouse: Folder,
        risk_config_path: str | None = None,
        as_of: date | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._risk_config_path = risk_config_path
        self._as_of = as_of
        self._alert_jobs = {
            horizon.name: _alert_job(warehouse, horizon.at(as_of))
            for horizon in ALERTING_HORIZONS
        }
        self._since_withdrawal = SinceWithdrawalJob(warehouse)
        self.intake = Intake(warehouse)
        self.restored = RestoredTotals(warehouse)
        self.listener = ThresholdListener(warehouse, self._load_risk_config)

    def restore(self, messages: DataFrame) -> None:
        """Initialize the totals from another service's exported messages. Call before any job has run.

        The jobs continue from the restored totals, and restoring triggers no alerts. This is idempotent: a retry
        finishes an interrupted restore and is a no-op after a completed one. A pinned service restores monthly
        and daily totals only for its own month and day.
        """
        if not self.restored.is_complete():
            if self._warehouse.find("*_job*/checkpoint"):
                raise RestoreError(
                    f"jobs have already run in {self._warehouse.path}; restore into a new warehouse"
                )
            self.restored.load(messages)
        for job in TOTALS_JOBS:
            self._take_over(job)

    def start(
        self,
        raw_streams: Mapping[str, DataFrame],
        interval: str,
        jobs: Sequence[str] = DEFAULT_JOBS,
    ) -> dict[str, StreamingQuery]:
        """Start ingesting ``raw_streams``, keyed by topic name, and start the jobs. All run until stopped."""
        return {
            "intake": self.intake.start(raw_streams, interval),
            **{job: self.start_job(job, interval) for job in jobs},
        }

    def catch_up(
        self, raw_streams: Mapping[str, DataFrame], jobs: Sequence[str] = DEFAULT_JOBS
    ) -> None:
        """Process all data currently available on the raw streams, then return."""
        wait_for(self.intake.start(raw_streams))
        wait_for(*map(self.start_job, jobs))

    def start_job(self, name: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume a single job from ``ALL_JOBS``."""
        _validate_name(name, ALL_JOBS)
        self.restored.require_settled()
        job = self._job(name)
        read_stream = partial(self.intake.stream, job_folder=job.folder)
        match job:
            case RuleJob():
                horizon = name if name in self._alert_jobs else LIFETIME.name
                initial_totals = (
                    self._kept_by(horizon, self.restored.stream())
                    if self.restored.is_complete()
                    else None
                )
                return job.start(
                    read_stream(BET_TOPIC),
                    self._load_thresholds,
                    interval,
                    initial_totals,
                )
            case SinceWithdrawalJob():
                self._take_over(name)
                return job.start(
                    read_stream(BET_TOPIC), read_stream(WITHDRAWAL_TOPIC), interval
                )
            case PairingJob():
                return job.start(
                    read_stream(BET_TOPIC), read_stream(WITHDRAWAL_TOPIC), interval
                )
            case ThresholdListener():
                return job.start(read_stream(CONFIG_TOPIC), interval)
            case _:
                return job.start(read_stream(BET_TOPIC), interval)

    def totals(self, horizon: str, on: date | None = None) -> DataFrame:
        """Return the current totals for ``horizon``, one row per member. Safe to call while the jobs run.

        Pass ``on`` to select the month or day containing another date.
        """
        _validate_name(horizon, TOTALS_JOBS)
        if horizon == SINCE_WITHDRAWAL:
            return self._since_withdrawal.totals().select(
                *schemas.SINCE_WITHDRAWAL_TOTALS.names
            )
        output_schema = (
            schemas.LIFETIME_TOTALS
            if horizon == LIFETIME.name
            else schemas.PERIOD_TOTALS
        )
        return self._of_period(
            self._alert_jobs[horizon].totals.read(), horizon, on
        ).select(*output_schema.names)

    def all_totals(self, alert_counts: bool = False) -> DataFrame:
        """Return the union of all four horizons' current totals, with nulls for columns that a horizon lacks."""
        read_totals = self.totals_with_alert_counts if alert_counts else self.totals
        totals_by_horizon = {name: read_totals(name) for name in self._alert_jobs} | {
            SINCE_WITHDRAWAL: self.totals(SINCE_WITHDRAWAL)
        }
        labelled_dfs = [
            df.withColumn("horizon", lit(name))
            for name, df in totals_by_horizon.items()
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
        )
        return combined_df.select(
            *schemas.HORIZON_TOTALS.names,
            "last_withdraw",
            *(["alert_count"] if alert_counts else []),
        )

    def totals_with_alert_counts(self, horizon: str) -> DataFrame:
        """Return ``totals`` for an alerting horizon, with each member's ``alert_count``."""
        _validate_name(horizon, tuple(self._alert_jobs))
        alerts = self._of_period(self._alert_jobs[horizon].alerts.read(), horizon)
        alert_counts = alerts.groupBy("username").agg(count("*").alias("alert_count"))
        return (
            self.totals(horizon)
            .join(alert_counts, "username", "left")
            .fillna({"alert_count": 0})
        )

    def alerts(
        self,
        on: date | None = None,
        all_periods: bool = False,
        raised_on: date | None = None,
    ) -> DataFrame:
        """Return lifetime alerts plus alerts for the current month and day, or the month and day containing ``on``.

        A late bet is also evaluated in its own, earlier period; ``all_periods`` includes those alerts. ``raised_on``
        filters to alerts for bets that arrived on that business day, and prunes batches from other days.
        """
        time_range = (
            [business_day_start(raised_on + timedelta(days)) for days in (0, 1)]
            if raised_on
            else []
        )
        alerts_by_horizon = {
            name: job.alerts.read(*time_range) for name, job in self._alert_jobs.items()
        }
        filtered_dfs = (
            df if all_periods else self._of_period(df, name, on)
            for name, df in alerts_by_horizon.items()
        )
        return reduce(DataFrame.unionByName, filtered_dfs)

    def audit(self, on: date | None = None) -> DataFrame:
        """Reconcile each horizon's ``totals`` against a batch recomputation from all ingested data.

        A job that lags behind ingestion shows up as a mismatch, so run this while all jobs are idle.
        Restored totals also show up as mismatches, because their bets were never ingested.
        """
        bets = self.intake.read(BET_TOPIC)
        withdrawals = self.intake.read(WITHDRAWAL_TOPIC)
        as_of = self._date_to_read(on)
        recomputed = {
            horizon.name: period_totals(build_ledger(bets), horizon.at(as_of))
            for horizon in ALERTING_HORIZONS
        }
        recomputed[SINCE_WITHDRAWAL] = since_withdrawal(
            build_timeline(bets, withdrawals)
        )
        comparisons = [
            count_differences(self.totals(name, as_of), expected_df).select(
                lit(name).alias("horizon"), "*"
            )
            for name, expected_df in recomputed.items()
        ]
        return reduce(DataFrame.unionByName, comparisons)

    def _date_to_read(self, on: date | None) -> date:
        return on or self._as_of or business_date_at()

    def _of_period(
        self, df: DataFrame, horizon: str, on: date | None = None
    ) -> DataFrame:
        period = Horizon(horizon, self._date_to_read(on)).only_period
        return df.where(col("period_start").eqNullSafe(period))

    def _load_risk_config(self) -> DataFrame:
        if self._risk_config_path is None:
            return schemas.empty_dataframe(self._warehouse.spark, schemas.RISK_CONFIG)
        return self._warehouse.spark.read.schema(schemas.RISK_CONFIG).parquet(
            self._risk_config_path
        )

    def _load_thresholds(self) -> Thresholds:
        return Thresholds(self.intake.read(CONFIG_TOPIC), self._load_risk_config())

    def _job(self, name: str) -> Any:
        if name == "bursts":
            return SlidingBreachJob(
                self._warehouse, stored_threshold(self._load_risk_config())
            )
        if name in _PLAIN_JOBS:
            return _PLAIN_JOBS[name](self._warehouse)
        return {
            **self._alert_jobs,
            SINCE_WITHDRAWAL: self._since_withdrawal,
            THRESHOLD_JOB: self.listener,
        }[name]

    def _take_over(self, horizon: str) -> None:
        """Seed a horizon's table with the restored totals so they can be read before its job has run."""
        if not self.restored.is_complete():
            return
        totals = self._kept_by(horizon, self.restored.read())
        if horizon == SINCE_WITHDRAWAL:
            self._since_withdrawal.restore(totals)
        elif (table := self._alert_jobs[horizon].totals).last_batch_id() is None:
            table.upsert(totals, _BEFORE_FIRST_BATCH)

    def _kept_by(self, horizon: str, totals: DataFrame) -> DataFrame:
        horizon_df = totals.where(col("horizon") == horizon)
        return (
            self._of_period(horizon_df, horizon)
            if self._as_of and horizon != SINCE_WITHDRAWAL
            else horizon_df
        )


def _alert_job(warehouse: Folder, horizon: Horizon) -> AlertJob:
    period_suffix = f"_{horizon.only_period}" if horizon.only_period else ""
    return AlertJob(warehouse, [horizon], f"{horizon.name}_job{period_suffix}")


def _validate_name(name: str, valid_names: Sequence[str]) -> None:
    if name not in valid_names:
        raise ValueError(
            f"unknown name {name!r}; expected one of {', '.join(valid_names)}"
        )
