"""Streaming join of bets and withdrawals on member and timestamp."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.clock import (
    arrived_before,
    try_subtract_duration,
    time_literal,
)
from stakewatch.operators.pairing import PAIRS, pair_with_withdrawals
from stakewatch.operators.withdrawals import BET, WITHDRAWAL
from stakewatch.schemas import BETS, INT, TIME, empty_dataframe, schema
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable
from stakewatch.sinks.timed import TimePartitionedTable
from stakewatch.streaming.running import (
    DEFAULT_WATERMARK_DELAY,
    get_last_committed_batch_id,
    start_foreach_batch,
)

_PENDING_ROWS = schema(BETS, finished_time=TIME, kind=INT)


class PairingJob:
    """A full outer join of two streams.

    The watermark trails the slower stream by ``disorder``. Rows older than the watermark are batch-joined and
    appended to the output, with no state retained. Newer rows are written once to a time-partitioned buffer and
    read back when the watermark passes them. Spark's built-in stream-stream join would send every row through the
    state store, skew a burst of duplicates onto one task, and drop rows delayed by more than ``disorder``. This job
    still emits those late rows, but cannot match them with rows that were already emitted.
    """

    def __init__(
        self, warehouse: Folder, disorder: timedelta = DEFAULT_WATERMARK_DELAY
    ) -> None:
        self.folder = warehouse / "pairing_job"
        self._disorder = disorder
        self._pairs = AppendTable(self.folder / "pairs", PAIRS)
        self._waiting = TimePartitionedTable(self.folder / "waiting", _PENDING_ROWS)
        self._progress = AppendTable(
            self.folder / "progress", schema(newest_bet=TIME, newest_withdrawal=TIME)
        )

    def start(
        self, bets: DataFrame, withdrawals: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on two streams, each in arrival order."""
        events_df = bets.withColumn("kind", lit(BET)).unionByName(
            withdrawals.withColumn("kind", lit(WITHDRAWAL)), allowMissingColumns=True
        )
        return start_foreach_batch(events_df, self._advance, self.folder, interval)

    def waiting(self) -> DataFrame:
        """Return the buffered bets and withdrawals that can still be matched."""
        return self._waiting_before(self._next_batch())

    def pairs(self) -> DataFrame:
        """Return all matched and unmatched rows so far, including buffered ones. Safe to call while the job runs."""
        batch_id = self._next_batch()
        return self._pairs.read(before=batch_id).unionByName(
            _pair(self._waiting_before(batch_id))
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        max_ts_exprs = (
            f"max(record_ts) FILTER (WHERE kind = {kind})" for kind in (BET, WITHDRAWAL)
        )
        min_ts, max_ts, *batch_progress = batch_df.selectExpr(
            "min(record_ts)", "max(record_ts)", *max_ts_exprs
        ).first()
        prev_progress = self._progress_before(batch_id)
        progress = [
            max(filter(None, timestamps), default=None)
            for timestamps in zip(prev_progress, batch_progress)
        ]
        prev_watermark = self._complete_until(prev_progress)
        watermark = self._complete_until(progress)

        is_complete = arrived_before(watermark) if watermark else lit(False)
        ready_df = (
            self._waiting.read(prev_watermark, watermark, batch_id)
            if watermark != prev_watermark
            else empty_dataframe(batch_df.sparkSession, _PENDING_ROWS)
        )
        self._pairs.append(
            _pair(batch_df.where(is_complete).unionByName(ready_df)), batch_id
        )
        if max_ts and max_ts >= (min_pending_ts := max(min_ts, watermark or min_ts)):
            self._waiting.append(
                batch_df.where(~is_complete), batch_id, min_pending_ts, max_ts
            )
        progress_columns = [
            time_literal(ts) if ts else lit(None).cast(TIME) for ts in progress
        ]
        progress_df = batch_df.sparkSession.range(1, numPartitions=1).select(
            progress_columns
        )
        self._progress.append(progress_df.toDF(*self._progress.schema.names), batch_id)
        if prev_watermark:
            self._waiting.release(prev_watermark)

    def _next_batch(self) -> int:
        batch_id = get_last_committed_batch_id(self.folder)
        return 0 if batch_id is None else batch_id + 1

    def _progress_before(self, batch_id: int) -> Sequence[datetime | None]:
        """Return the latest ``record_ts`` seen on each stream before micro-batch ``batch_id``."""
        return (
            self._progress.read_batches([batch_id - 1]).first()
            if batch_id
            else (None, None)
        )

    def _complete_until(self, progress: Sequence[datetime | None]) -> datetime | None:
        return (
            try_subtract_duration(min(progress), self._disorder)
            if all(progress)
            else None
        )

    def _waiting_before(self, batch_id: int) -> DataFrame:
        return self._waiting.read(
            since=self._complete_until(self._progress_before(batch_id)), before=batch_id
        )


def _pair(df: DataFrame) -> DataFrame:
    return pair_with_withdrawals(
        df.where(col("kind") == BET), df.where(col("kind") == WITHDRAWAL)
    )
