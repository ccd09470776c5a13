"""Incremental since-withdrawal totals over two streams that may be out of sync."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.clock import try_subtract_duration, time_literal
from stakewatch.operators.since_withdrawal import (
    STATE,
    update_state,
    build_since_withdrawal_state,
)
from stakewatch.operators.withdrawals import (
    BET,
    RESET_DELTAS,
    WITHDRAWAL,
    build_timeline,
)
from stakewatch.schemas import (
    AMOUNT,
    ENVELOPE,
    INT,
    LONG,
    SINCE_WITHDRAWAL_TOTALS,
    TEXT,
    empty_dataframe,
    schema,
)
from stakewatch.scratch import cached
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import UpsertTable
from stakewatch.sinks.timed import TimePartitionedTable
from stakewatch.streaming.running import DEFAULT_WATERMARK_DELAY, start_foreach_batch

_JOURNAL = schema(
    ENVELOPE, username=TEXT, kind=INT, **dict.fromkeys(RESET_DELTAS, AMOUNT)
)
_BACKFILL_BATCH = -1


class SinceWithdrawalJob:
    """Merges each micro-batch into a totals table, with the same result as a batch run over all input.

    The two topics are never exactly in sync. A late bet that precedes the last reset is excluded. A late
    withdrawal must not clear the bets that follow it, so bets are also stored in a journal partitioned by hour,
    and only the partitions since that withdrawal are replayed. Partitions expire once both streams have passed
    them. Each micro-batch reads only the buckets of the totals table that contain its members.
    """

    def __init__(self, warehouse: Folder, name: str = "since_withdrawal_job") -> None:
        self.folder = warehouse / name
        self._state = UpsertTable(
            self.folder / "totals", STATE, ["username"], bucketed=True
        )
        self._journal = TimePartitionedTable(self.folder / "journal", _JOURNAL)

    def backfill(self, bets: DataFrame, withdrawals: DataFrame) -> None:
        """Backfill totals from history that precedes all streamed events. Call before the first start."""
        if self._state.last_batch_id() is None:
            state_df = build_since_withdrawal_state(build_timeline(bets, withdrawals))
            self._state.upsert(
                state_df.withColumn("row_count", lit(0).cast(LONG)), _BACKFILL_BATCH
            )

    def restore(self, totals: DataFrame) -> None:
        """Load precomputed totals whose resets precede all streamed events. Call before the first start."""
        if self._state.last_batch_id() is not None:
            return
        zero = lit(0).cast(LONG)
        reset_columns = {
            "reset_record_ts": time_literal(datetime.min),
            "reset_kind": lit(BET - 1),
            "reset_seq": zero,
        }
        self._state.upsert(
            totals.withColumns({**reset_columns, "row_count": zero}), _BACKFILL_BATCH
        )

    def start(
        self, bets: DataFrame, withdrawals: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Each stream advances independently."""
        return start_foreach_batch(
            build_timeline(bets, withdrawals), self._fold, self.folder, interval
        )

    def totals(self) -> DataFrame:
        """Return each member's totals, with ``streamed_rows`` counting their rows received from the streams."""
        return self._state.read().select(
            *SINCE_WITHDRAWAL_TOTALS.names, col("row_count").alias("streamed_rows")
        )

    def _fold(self, timeline: DataFrame, batch_id: int) -> None:
        if self._state.has(batch_id):
            return
        min_bet_ts, max_bet_ts, min_withdrawal_ts, min_reset_ts = timeline.selectExpr(
            f"min(record_ts) FILTER (WHERE kind = {BET})",
            f"max(record_ts) FILTER (WHERE kind = {BET})",
            f"min(record_ts) FILTER (WHERE kind = {WITHDRAWAL})",
            "min(record_ts) FILTER (WHERE reset_ts IS NOT NULL)",
        ).first()
        if min_bet_ts:
            self._journal.append(
                timeline.where(col("kind") == BET), batch_id, min_bet_ts, max_bet_ts
            )
        if min_reset_ts:
            earlier_bets = self._journal.read(since=min_reset_ts, before=batch_id)
        else:
            earlier_bets = empty_dataframe(self.folder.spark, _JOURNAL)
        with cached(self._state.read(before=batch_id, matching=timeline)) as state_df:
            self._state.upsert(update_state(state_df, timeline, earlier_bets), batch_id)
        watermark = (
            min_bet_ts
            and min_withdrawal_ts
            and try_subtract_duration(
                min(min_bet_ts, min_withdrawal_ts), DEFAULT_WATERMARK_DELAY
            )
        )
        if watermark:
            self._journal.release(watermark)
