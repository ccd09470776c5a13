"""Shared defaults and input readers for the predefined queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators.ledger import build_ledger
from stakewatch.operators.thresholds import Thresholds
from stakewatch.operators.withdrawals import build_timeline
from stakewatch.scratch import new_shared_folder
from stakewatch.sinks.folders import Folder
from stakewatch.sources.archive import Archive

# Fixed default dates keep archive queries reproducible. Each query accepts its date as an argument.
REPORTING_DATE = date(2024, 1, 15)
NIGHTLY_RUN_AT = datetime(2024, 1, 14, 18, 30)
HANDOVER_AT = datetime(2024, 1, 15, 5)
HISTORY_END = datetime(2024, 2, 1)
FORECAST_MONTH = date(2024, 2, 1)


def open_warehouse(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the warehouse folder at ``path``, or a new shared folder if no path is given."""
    return Folder(spark, path) if path else new_shared_folder(spark, "warehouse")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's valid bets with their signed deltas."""
    return build_ledger(Archive(spark, folder).bets)


def read_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's bets and withdrawals as a single timeline."""
    archive = Archive(spark, folder)
    return build_timeline(archive.bets, archive.withdrawals)


def read_thresholds(spark: SparkSession, folder: str) -> Thresholds:
    """Read the archive's threshold changes and stored configuration."""
    archive = Archive(spark, folder)
    return Thresholds(archive.read("risk_config_changes"), archive.read("risk_config"))
