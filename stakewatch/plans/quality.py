"""Data quality queries that validate inputs and audit totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stakewatch.analytics import audits, feed_quality
from stakewatch.jobs.validation import quarantine_messages, validate_and_split_bets
from stakewatch.plans.common import open_warehouse, read_ledger
from stakewatch.sources.archive import Archive
from stakewatch.sources.messages import DECODERS


def message_quarantine(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Quarantine undecodable messages from the three raw topics and return each with its failure reason."""
    archive = Archive(spark, folder)
    topics = {topic: archive.read(topic) for topic in DECODERS}
    value_bytes = length("msg_value").cast("long").alias("value_bytes")
    quarantined = quarantine_messages(open_warehouse(spark, warehouse), topics)
    return quarantined.select("source_table", "seq", "record_ts", "reason", value_bytes)


def bet_rejects(
    spark: SparkSession, folder: str, *, warehouse: str | None = None
) -> DataFrame:
    """Write accepted and rejected bets separately, and return those rejected for a missing username or amount."""
    bets = Archive(spark, folder).read_as_stored("bet_records")
    _, rejected = validate_and_split_bets(open_warehouse(spark, warehouse), bets)
    return rejected.select("seq", "record_ts", "username", "event_type", "reason")


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of redeliveries, missing keys, unknown types, and late or out-of-order bet events."""
    return feed_quality.compute_daily_feed_health(Archive(spark, folder).bets)


def duplicate_delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much redeliveries and suspected resends inflate each member's lifetime totals."""
    return feed_quality.compute_duplicate_impact(Archive(spark, folder).bets)


def horizon_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each member's lifetime, monthly and daily totals, breaking down differences by cause."""
    return audits.reconcile_horizons(read_ledger(spark, folder))


def win_loss_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return members whose win/loss differs from payout minus stake, with the amount due to corrections."""
    return audits.find_win_loss_drift(read_ledger(spark, folder))


def unmatched_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellations that reverse amounts that were never added or were already reversed."""
    return audits.find_unmatched_cancellations(read_ledger(spark, folder))
