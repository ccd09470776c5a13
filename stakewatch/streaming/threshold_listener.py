"""Streaming consumer for threshold changes on the configuration topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stakewatch.operators.thresholds import (
    MissingThresholdError,
    Thresholds,
    find_stored_threshold,
)
from stakewatch.schemas import CONFIG_CHANGES, INT, TIME, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable, UpsertTable
from stakewatch.streaming.running import start_foreach_batch

_HISTORY = schema(CONFIG_CHANGES, effective_reward_bet=INT, valid_to=TIME)
_BEFORE_ANY_CHANGE = -1


class ThresholdListener:
    """Maintains the threshold ``history`` table and publishes the current threshold."""

    def __init__(
        self, warehouse: Folder, load_risk_config: Callable[[], DataFrame]
    ) -> None:
        self.folder = warehouse / "threshold_job"
        self._load_risk_config = load_risk_config
        self._published = AppendTable(self.folder / "current", schema(reward_bet=INT))
        self.history = UpsertTable(self.folder / "history", _HISTORY, ["seq"])

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of decoded changes, which may arrive out of order."""
        if (
            not self._published.batch_ids()
            and (stored_threshold := find_stored_threshold(self._load_risk_config()))
            is not None
        ):
            self._publish(stored_threshold, _BEFORE_ANY_CHANGE)
        return start_foreach_batch(changes, self._record, self.folder, interval)

    def current(self) -> int:
        """Return the published threshold, which comes from the stored member configuration until a change arrives."""
        latest_row = self._published.read_newest().first()
        if latest_row is None:
            raise MissingThresholdError
        return latest_row.reward_bet

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        prev_changes = self.history.read(before=batch_id).select(*CONFIG_CHANGES.names)
        thresholds = Thresholds(
            changes.unionByName(prev_changes), self._load_risk_config()
        )
        self.history.upsert(thresholds.history(), batch_id)
        self._publish(thresholds.current(), batch_id)

    def _publish(self, threshold: int, batch_id: int) -> None:
        threshold_df = self.folder.spark.range(1, numPartitions=1).select(
            lit(threshold).alias("reward_bet")
        )
        self._published.append(threshold_df, batch_id)
