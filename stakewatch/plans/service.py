"""Plans that run the risk service, or one of its jobs, on the archived raw topics."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from stakewatch.functions.clock import arrived_before
from stakewatch.functions.horizons import DAY, LIFETIME, MONTH, SINCE_WITHDRAWAL
from stakewatch.jobs.publishing import export_stores
from stakewatch.operators.reads import answer_from_totals
from stakewatch.plans.common import HANDOVER_AT, REPORTING_DATE, open_warehouse
from stakewatch.schemas import HORIZON_TOTALS
from stakewatch.sources.archive import Archive
from stakewatch.sources.messages import (
    BET_TOPIC,
    CONFIG_TOPIC,
    WITHDRAWAL_TOPIC,
    decode_totals,
)
from stakewatch.sources.replay import replay
from stakewatch.streaming.intake import Intake
from stakewatch.streaming.running import wait_for
from stakewatch.streaming.service import THRESHOLD_JOB, TOTALS_JOBS, RiskService

_ALL_TOPICS = (BET_TOPIC, WITHDRAWAL_TOPIC, CONFIG_TOPIC)


def ingest_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the raw bet stream into a typed table, quarantining malformed messages."""
    return _ingest(Archive(spark, folder), BET_TOPIC)


def ingest_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the raw withdrawal stream into a typed table keyed by the username in the payload."""
    return _ingest(Archive(spark, folder), WITHDRAWAL_TOPIC)


def threshold_listener_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the raw configuration stream and maintain the threshold's history and current value."""
    archive = Archive(spark, folder)
    service = _create_service(archive)
    service.catch_up({CONFIG_TOPIC: archive.stream(CONFIG_TOPIC)}, [THRESHOLD_JOB])
    return service.listener.history.read()


def lifetime_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each member's lifetime totals from the raw streams and alert on their payout ratio."""
    service = _run_service(
        Archive(spark, folder), [BET_TOPIC, CONFIG_TOPIC], [LIFETIME.name]
    )
    return service.totals_with_alert_counts(LIFETIME.name)


def monthly_risk_job(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Maintain totals for the ``as_of`` month from the raw streams and alert on the month-to-date ratio."""
    service = _run_service(
        Archive(spark, folder), [BET_TOPIC, CONFIG_TOPIC], [MONTH.name], as_of
    )
    return service.totals_with_alert_counts(MONTH.name)


def daily_risk_job(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Maintain totals for the ``as_of`` date from the raw streams and alert on the day-to-date ratio."""
    service = _run_service(
        Archive(spark, folder), [BET_TOPIC, CONFIG_TOPIC], [DAY.name], as_of
    )
    return service.totals_with_alert_counts(DAY.name)


def since_withdrawal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the raw streams and maintain each member's stake and payout since their last withdrawal."""
    service = _run_service(
        Archive(spark, folder), [BET_TOPIC, WITHDRAWAL_TOPIC], [SINCE_WITHDRAWAL]
    )
    return service.totals(SINCE_WITHDRAWAL)


def risk_service_all_horizons(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run all four totals jobs and their alerts concurrently on the same raw streams."""
    return _run_service(
        Archive(spark, folder), _ALL_TOPICS, TOTALS_JOBS, as_of
    ).all_totals(alert_counts=True)


def service_read_requests(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the service and serve the read requests from its totals tables."""
    archive = Archive(spark, folder)
    return answer_from_totals(
        archive.read("read_requests"),
        _run_service(archive, _ALL_TOPICS, TOTALS_JOBS, as_of).totals,
    )


def service_daily_snapshot(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the daily job over all dates and read every member's totals for ``as_of`` from its table."""
    return _run_service(
        Archive(spark, folder), [BET_TOPIC, CONFIG_TOPIC], [DAY.name]
    ).totals(DAY.name, on=as_of)


def service_totals_export(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse: str | None = None
) -> DataFrame:
    """Run the service, export its four totals tables as keyed JSON messages, and read them back."""
    service = _run_service(Archive(spark, folder), _ALL_TOPICS, TOTALS_JOBS, as_of)
    return decode_totals(
        export_stores(open_warehouse(spark, warehouse), service.all_totals())
    ).drop("reason")


def service_restore(
    spark: SparkSession,
    folder: str,
    *,
    as_of: date = REPORTING_DATE,
    cut: datetime = HANDOVER_AT
) -> DataFrame:
    """Export a service's totals at ``cut``, restore a new service from the export, and process the remaining events."""
    archive = Archive(spark, folder)
    event_topics = (BET_TOPIC, WITHDRAWAL_TOPIC)
    old_service = _create_service(archive, as_of)
    new_service = _create_service(archive, as_of)
    _replay_into_service(
        old_service,
        archive,
        _ALL_TOPICS,
        TOTALS_JOBS,
        dict.fromkeys(_ALL_TOPICS, arrived_before(cut)),
    )
    new_service.restore(export_stores(open_warehouse(spark), old_service.all_totals()))
    _replay_into_service(
        new_service,
        archive,
        _ALL_TOPICS,
        TOTALS_JOBS,
        dict.fromkeys(event_topics, ~arrived_before(cut)),
    )
    restored = new_service.restored.read().select(
        "horizon", "username", lit(True).alias("restored")
    )
    totals = (
        new_service.all_totals(alert_counts=True)
        .join(restored, ["horizon", "username"], "left")
        .fillna({"restored": False})
    )
    return totals.select(
        *HORIZON_TOTALS.names, "last_withdraw", "restored", "alert_count"
    )


def service_totals_audit(
    spark: SparkSession, folder: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Run the service and reconcile each totals table against a batch rebuild from the same messages."""
    return _run_service(Archive(spark, folder), _ALL_TOPICS, TOTALS_JOBS, as_of).audit()


def _ingest(archive: Archive, topic: str) -> DataFrame:
    intake = Intake(open_warehouse(archive.spark))
    wait_for(intake.start({topic: archive.stream(topic)}))
    return intake.read(topic)


def _run_service(
    archive: Archive,
    topics: Sequence[str],
    jobs: Sequence[str],
    as_of: date | None = None,
) -> RiskService:
    service = _create_service(archive, as_of)
    _replay_into_service(service, archive, topics, jobs)
    return service


def _create_service(archive: Archive, as_of: date | None = None) -> RiskService:
    return RiskService(
        open_warehouse(archive.spark), archive.path_of("risk_config"), as_of
    )


def _replay_into_service(
    service: RiskService,
    archive: Archive,
    topics: Sequence[str],
    jobs: Sequence[str],
    only: Mapping[str, Column] | None = None,
) -> None:
    for inbox in replay(archive, *topics, only=only):
        service.catch_up({topic: inbox.stream(topic) for topic in topics}, jobs)
