"""Evaluate the alert rule after every event in a stream.

A streaming aggregation only emits a member's totals at the end of a micro-batch, which would hide a breach
that starts and ends within the batch. Each micro-batch therefore contains both its events and its closing totals,
from which the per-event running totals are derived in reverse. State stays in Spark's state store, all processing
runs in the JVM, and skewed member keys are split across tasks as in a batch job.

Micro-batches must follow ``(record_ts, seq)`` order for each member; order within a micro-batch does not matter.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.clock import time_literal
from stakewatch.functions.horizons import LIFETIME, Horizon
from stakewatch.functions.ratio import in_breach
from stakewatch.operators.alerts import filter_breaches
from stakewatch.operators.cooldown import (
    NOTICES,
    deduplicate_simultaneous_alerts,
    select_notices,
)
from stakewatch.operators.history import History, running_count, running_sum
from stakewatch.operators.ledger import (
    ARRIVAL_ORDER,
    DELTAS,
    MEASURES,
    PERIOD_KEYS,
    RATIO_MEASURES,
    explode_horizons,
    delta_column_names,
    build_ledger,
)
from stakewatch.operators.thresholds import Thresholds
from stakewatch.operators.totals import sum_deltas
from stakewatch.schemas import (
    ALERTS,
    HORIZON_TOTALS,
    INT,
    LONG,
    TEXT,
    TIME,
    TOTAL,
    schema,
)
from stakewatch.scratch import Store, cached, intermediates
from stakewatch.sinks.folders import Folder
from stakewatch.sinks.tables import AppendTable, UpsertTable
from stakewatch.sinks.timed import TimePartitionedTable
from stakewatch.streaming.running import require_checkpoint_for, start_foreach_batch

_EVENT_COLUMNS = (
    "username",
    *ARRIVAL_ORDER,
    "settle_time",
    *delta_column_names(RATIO_MEASURES),
)
_USAGE = schema(change_seq=LONG, reward_bet=INT, event_count=LONG, alert_count=LONG)


class _BatchResult(NamedTuple):
    """The events and closing totals of a processed micro-batch.

    ``tested`` has one row per event and horizon, with its running totals and effective threshold.
    """

    events: DataFrame
    tested: DataFrame
    closing_totals: DataFrame


class RuleJob(ABC):
    """Base class for jobs that process events enriched with running totals and the effective threshold."""

    def __init__(self, folder: Folder, horizons: Sequence[Horizon]) -> None:
        self.folder, self._horizons = folder, horizons

    def start(
        self,
        bets: DataFrame,
        load_thresholds: Callable[[], Thresholds],
        interval: str | None = None,
        opening_totals: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Thresholds are reloaded for each micro-batch, so changes need no restart.

        ``opening_totals`` is a stream of initial totals per horizon, member and period. These do not trigger
        alerts themselves. If provided on the first start, the stream must also be provided on every restart.
        """
        in_any_horizon = reduce(
            or_, (horizon.counts(col("settle_time")) for horizon in self._horizons)
        )
        ledger_df = build_ledger(bets).where(in_any_horizon)
        deltas_df = explode_horizons(ledger_df, self._horizons).select(
            *PERIOD_KEYS, *DELTAS
        )
        if opening_totals is not None:
            deltas_df = deltas_df.union(opening_totals.select(*PERIOD_KEYS, *MEASURES))
        # Union events and closing totals into one stream. Only the totals have a non-null horizon.
        combined_df = ledger_df.select(*_EVENT_COLUMNS).unionByName(
            deltas_df.groupBy(*PERIOD_KEYS).agg(*sum_deltas()), allowMissingColumns=True
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            events_df = batch.where("horizon IS NULL").select(*_EVENT_COLUMNS)
            closing_totals_df = batch.where("horizon IS NOT NULL")
            with intermediates(batch.sparkSession, "alerts") as store:
                running_totals_df = _derive_running_totals(
                    explode_horizons(events_df, self._horizons),
                    closing_totals_df,
                    store,
                )
                self._publish(
                    _BatchResult(
                        events_df,
                        load_thresholds().attach(running_totals_df),
                        closing_totals_df,
                    ),
                    batch_id,
                )

        return start_foreach_batch(combined_df, process_batch, self.folder, interval)

    @abstractmethod
    def _publish(self, result: _BatchResult, batch_id: int) -> None:
        """Write a micro-batch's results. Must be idempotent, as the same batch ID may be retried after a crash."""


class AlertJob(RuleJob):
    """Maintains ``totals`` per horizon and appends to ``alerts`` whenever an event leaves them in breach."""

    def __init__(
        self, warehouse: Folder, horizons: Sequence[Horizon], name: str = "alert_job"
    ) -> None:
        super().__init__(warehouse / name, horizons)
        self.totals = UpsertTable(self.folder / "totals", HORIZON_TOTALS, PERIOD_KEYS)
        self.alerts = TimePartitionedTable(
            warehouse / f"live_alerts/job={name}", ALERTS
        )

    def start(
        self,
        bets: DataFrame,
        load_thresholds: Callable[[], Thresholds],
        interval: str | None = None,
        opening_totals: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. All alert jobs share the alerts table, so it is outside the job directory."""
        require_checkpoint_for(self.alerts.folder, self.folder)
        return super().start(bets, load_thresholds, interval, opening_totals)

    def _publish(self, result: _BatchResult, batch_id: int) -> None:
        min_ts, max_ts = result.events.selectExpr(
            "min(record_ts)", "max(record_ts)"
        ).first()
        if min_ts:
            self.alerts.append(filter_breaches(result.tested), batch_id, min_ts, max_ts)
        self.totals.upsert(result.closing_totals, batch_id)


class NoticeJob(RuleJob):
    """Throttles repeated lifetime alerts into ``notices``, emitting at most one per member per cooldown period."""

    def __init__(
        self,
        warehouse: Folder,
        cooldown: timedelta = timedelta(hours=1),
        name: str = "notice_job",
    ) -> None:
        super().__init__(warehouse / name, [LIFETIME])
        self._cooldown = cooldown
        self._last_notices = UpsertTable(
            self.folder / "last_notices",
            schema(username=TEXT, record_ts=TIME),
            ["username"],
            bucketed=True,
        )
        self.notices = AppendTable(self.folder / "notices", NOTICES)

    def _publish(self, result: _BatchResult, batch_id: int) -> None:
        with cached(
            deduplicate_simultaneous_alerts(filter_breaches(result.tested))
        ) as candidates_df:
            previous_notices_df = self._last_notices.read(
                before=batch_id, matching=candidates_df
            )
            self.notices.append(
                select_notices(candidates_df, previous_notices_df, self._cooldown),
                batch_id,
            )
        notices_df = self.notices.read_batches([batch_id])
        self._last_notices.upsert(
            notices_df.groupBy("username").agg(F.max("record_ts").alias("record_ts")),
            batch_id,
        )


class ThresholdUsageJob(RuleJob):
    """Counts the events and lifetime alerts that occurred while each threshold change was in effect."""

    def __init__(self, warehouse: Folder, name: str = "threshold_usage_job") -> None:
        super().__init__(warehouse / name, [LIFETIME])
        self._counts = AppendTable(self.folder / "counts", _USAGE)

    def usage(self) -> DataFrame:
        """Return event and alert counts for each threshold change that applied to at least one event.

        ``change_seq`` is null for events before the first change.
        """
        return (
            self._counts.read()
            .groupBy("change_seq", "reward_bet")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("alert_count").alias("alert_count"),
            )
        )

    def _publish(self, result: _BatchResult, batch_id: int) -> None:
        counts_df = result.tested.groupBy("change_seq", "reward_bet").agg(
            count("*").alias("event_count"),
            count_if(in_breach("reward_bet")).alias("alert_count"),
        )
        self._counts.append(counts_df, batch_id)


def _derive_running_totals(
    events_df: DataFrame, closing_totals_df: DataFrame, store: Store
) -> DataFrame:
    """Compute the running totals after each event by subtracting later events' deltas from the closing totals.

    ``event_no`` orders the events within a group but does not start at 1.
    """
    negated_df = events_df.selectExpr(
        *PERIOD_KEYS,
        *ARRIVAL_ORDER,
        *(f"-delta_{name} AS {name}" for name in RATIO_MEASURES),
        "true AS is_event",
    )
    sentinel_columns = {
        "record_ts": time_literal(datetime.max),
        "seq": lit(0),
        "is_event": lit(False),
    }
    combined_df = negated_df.unionByName(
        closing_totals_df.withColumns(sentinel_columns).select(*negated_df.columns)
    )
    running_sums = {name: running_sum(name, before=True) for name in RATIO_MEASURES}
    history = History.of(combined_df, PERIOD_KEYS, ARRIVAL_ORDER, store)
    reversed_history = history.reversed().accumulate(
        from_end=running_count(), **running_sums
    )
    cast_columns = {name: col(name).cast(TOTAL) for name in RATIO_MEASURES}
    return reversed_history.rows.where("is_event").withColumns(
        {**cast_columns, "event_no": -col("from_end")}
    )
