"""Publish the alerts table and totals messages for downstream systems."""

from pyspark.sql import DataFrame

from stakewatch.functions.horizons import ALERTING_HORIZONS
from stakewatch.operators.alerts import find_alerts
from stakewatch.operators.ledger import MEASURES, build_ledger
from stakewatch.operators.thresholds import Thresholds
from stakewatch.schemas import ALERTS
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import Table
from stakewatch.sources.messages import (
    STORE_MESSAGES,
    TOTALS_MESSAGES,
    decode_totals,
    encode_totals,
)


def backfill_alerts(
    warehouse: Folder, bets: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Overwrite the alerts table with all lifetime, month and day alerts for ``bets``, and return it."""
    table = Table(warehouse / "alerts", ALERTS, partition_by="horizon")
    table.replace(find_alerts(build_ledger(bets), ALERTING_HORIZONS, thresholds))
    return table.read()


def export_totals(warehouse: Folder, totals: DataFrame) -> DataFrame:
    """Overwrite the export with one keyed JSON message per member, then read back and decode the messages."""
    table = Table(warehouse / "totals_export", TOTALS_MESSAGES)
    table.replace(encode_totals(totals))
    return decode_totals(table.read()).select(*TOTALS_MESSAGES.names, *MEASURES)


def export_stores(warehouse: Folder, totals: DataFrame) -> DataFrame:
    """Overwrite the export of all ``totals``, partitioned by horizon, and return the stored messages.

    Horizons that do not track win/loss export it as 0.
    """
    table = Table(warehouse / "store_export", STORE_MESSAGES, partition_by="horizon")
    table.replace(
        encode_totals(totals.fillna({"win_loss": 0}), "horizon", "period_start")
    )
    return table.read()
