"""Windowed streaming aggregations that use a watermark to evict state.

Each job appends a window once it is finalized. Reading a job's results also includes the open windows from its
state store. ``disorder`` is the watermark delay: how far out of order ``record_ts`` may be across micro-batches.
An event that arrives after its window has closed is recorded in the job's ``late_events``, so every event is
either aggregated or reported as late.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    greatest,
    lit,
    session_window,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.clock import (
    to_business_time,
    epoch_micros,
    instant_to_utc,
    duration_to_micros,
    interval_text,
)
from stakewatch.functions.horizons import DAY
from stakewatch.functions.ratio import in_breach, payout_ratio
from stakewatch.operators.ledger import (
    MEASURES,
    RATIO_MEASURES,
    explode_horizons,
    build_ledger,
)
from stakewatch.operators.totals import sum_deltas
from stakewatch.schemas import (
    DATE,
    ENVELOPE,
    INT,
    LONG,
    RATIO,
    TEXT,
    TIME,
    TOTAL,
    TOTALS,
    schema,
)
from stakewatch.sinks.folders import Folder
from stakewatch.streaming.output import WindowOutput
from stakewatch.streaming.running import DEFAULT_WATERMARK_DELAY

_BURSTS = schema(
    username=TEXT,
    window_start=TIME,
    event_count=LONG,
    valid_bet_amount=TOTAL,
    settle=TOTAL,
    payout_ratio=RATIO,
)
_SESSIONS = schema(
    schema(username=TEXT, session_start=TIME, session_end=TIME, event_count=LONG),
    TOTALS,
    payout_ratio=RATIO,
)
_DAYS = schema(schema(username=TEXT, period_start=DATE, event_count=LONG), TOTALS)
_LATE_EVENTS = schema(
    ENVELOPE,
    schema(username=TEXT, period_start=DATE, event_type=TEXT, settle_time=TIME),
    TOTALS,
)
_EVENTS = schema(ENVELOPE, schema(username=TEXT), TOTALS)
# The initial watermark is the Unix epoch, so earlier events count as late. Shift event times by 2,000 years to avoid this.
_EVENT_TIME_OFFSET = timedelta(days=730_485)


class SlidingBreachJob:
    """Detects short winning bursts that calendar-period totals miss, using sliding windows over arrival time."""

    def __init__(
        self,
        warehouse: Folder,
        threshold: int,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
        disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        self._threshold = threshold
        self._length = length
        self._slide = slide
        self._disorder = disorder
        self.folder = warehouse / "sliding_breach_job"
        self._output = WindowOutput(
            self.folder, _BURSTS, schema(_EVENTS, window_start=TIME)
        )

    def start(self, bets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of bets in arrival order."""
        watermarked = _build_watermarked_events(bets, self._disorder)
        window = F.window(
            "arrived",
            *map(
                interval_text,
                (self._length, self._slide, _EVENT_TIME_OFFSET % self._slide),
            ),
        )
        totals = watermarked.groupBy("username", window).agg(
            _event_count(), *sum_deltas(RATIO_MEASURES)
        )
        bounds = {"window_start": _window_start(), "closes": col("window.end")}
        events = (
            _with_deltas_as_measures(watermarked)
            .withColumn("window", window)
            .withColumns(bounds)
        )
        return self._output.start(self._breaching(totals), events, interval)

    def breaches(self) -> DataFrame:
        """Return the windows whose totals breach the threshold, including open windows."""
        return self._output.with_open_groups(
            self._breaching, count=["event_count"], sum=RATIO_MEASURES
        )

    def late_events(self) -> DataFrame:
        """Return late events and their deltas, with one row for each window that closed without the event."""
        return self._output.behind().select(*_EVENTS.names, "window_start")

    def _breaching(self, totals: DataFrame) -> DataFrame:
        columns = {"window_start": _window_start(), "payout_ratio": payout_ratio()}
        return totals.where(in_breach(self._threshold)).withColumns(columns)


class SessionJob:
    """Sessionizes each member's events. A session ends after a period of inactivity longer than ``gap``."""

    def __init__(
        self,
        warehouse: Folder,
        gap: timedelta = timedelta(minutes=30),
        disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        self.folder = warehouse / "session_job"
        self._gap = gap
        self._disorder = disorder
        self._output = WindowOutput(self.folder, _SESSIONS, schema(_EVENTS, task=INT))

    def start(self, bets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of bets in arrival order."""
        watermarked = _build_watermarked_events(bets, self._disorder)
        sessions = watermarked.groupBy("username", self._session()).agg(
            F.min("record_ts").alias("session_start"),
            F.max("record_ts").alias("session_end"),
            _event_count(),
            *sum_deltas(),
        )
        events = _with_deltas_as_measures(watermarked).withColumns(
            {"task": spark_partition_id(), "closes": col("arrived")}
        )
        return self._output.start(_with_ratio(sessions), events, interval)

    def sessions(self) -> DataFrame:
        """Return all sessions with their totals, including open sessions."""
        return self._output.with_open_groups(
            _with_ratio,
            min=["session_start"],
            max=["session_end"],
            count=["event_count"],
            sum=MEASURES,
        )

    def late_events(self) -> DataFrame:
        """Return the late events that were not counted in any session, with their deltas.

        Each task first merges its own events into sessions. An event older than the watermark is still counted
        if its task-local session extends past the watermark.
        """
        candidates = self._output.behind().withColumn(
            "arrived", _event_time(col("record_ts"))
        )
        keys = ["batch_id", "watermark", "task", "username"]
        sessions = candidates.groupBy(*keys, self._session()).agg(
            F.max("arrived").alias("last")
        )
        expired_sessions = sessions.where(
            unix_micros("last") + duration_to_micros(self._gap) <= col("watermark")
        )
        cutoffs = expired_sessions.groupBy(keys).agg(F.max("last").alias("last"))
        return (
            candidates.join(cutoffs, keys)
            .where("arrived <= last")
            .select(*_EVENTS.names)
        )

    def _session(self) -> Column:
        return session_window("arrived", interval_text(self._gap))


class DailyCloseJob:
    """Finalizes each business day once ``grace`` has elapsed and records any further events for it as late."""

    def __init__(
        self,
        warehouse: Folder,
        grace: timedelta = timedelta(hours=48),
        disorder: timedelta = DEFAULT_WATERMARK_DELAY,
    ) -> None:
        self.folder = warehouse / "daily_close_job"
        self._grace = grace
        self._disorder = disorder
        self._output = WindowOutput(self.folder, _DAYS, _LATE_EVENTS)

    def start(self, bets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of bets in arrival order."""
        arrival_time = _event_time(to_business_time(col("record_ts")))
        deadline = _event_time(
            date_add("period_start", 1).cast(TIME) + lit(self._grace)
        )
        entries = explode_horizons(build_ledger(bets), [DAY]).withColumns(
            {"arrived": arrival_time, "closes": greatest(deadline, arrival_time)}
        )
        # Spark uses the minimum of the two watermarks, which here is always the arrival watermark. Days therefore
        # close based on the feed's arrival time, and a future settle_time cannot close a day early.
        events = _with_deltas_as_measures(
            entries.withWatermark("arrived", interval_text(self._disorder))
        )
        daily_totals = (
            entries.withWatermark("closes", "0 seconds")
            .where("arrived < closes")
            .groupBy("username", "period_start", "closes")
            .agg(_event_count(), *sum_deltas())
        )
        # An event that misses the deadline is late regardless of the current watermark.
        close_time = expr("if(arrived < closes, closes, timestamp_micros(0))")
        return self._output.start(
            daily_totals, events.withColumn("closes", close_time), interval
        )

    def closed_days(self) -> DataFrame:
        """Return the totals for closed days. These totals are final."""
        return self._output.closed()

    def days(self) -> DataFrame:
        """Return the totals for all days, including open days."""
        return self._output.with_open_groups(
            lambda df: df, count=["event_count"], sum=MEASURES
        )

    def late_events(self) -> DataFrame:
        """Return the events timestamped or delivered after their day's grace period, with their deltas."""
        return self._output.behind().select(*_LATE_EVENTS.names)


def _event_time(timestamp: Column) -> Column:
    return timestamp_micros(
        epoch_micros(timestamp) + duration_to_micros(_EVENT_TIME_OFFSET)
    )


def _window_start() -> Column:
    return instant_to_utc(col("window.start")) - lit(_EVENT_TIME_OFFSET)


def _build_watermarked_events(bets: DataFrame, disorder: timedelta) -> DataFrame:
    events = build_ledger(bets).withColumn("arrived", _event_time(col("record_ts")))
    return events.withWatermark("arrived", interval_text(disorder))


def _with_deltas_as_measures(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {measure: col(f"delta_{measure}").cast(TOTAL) for measure in MEASURES}
    )


def _with_ratio(totals: DataFrame) -> DataFrame:
    return totals.withColumn("payout_ratio", payout_ratio())


def _event_count() -> Column:
    return count("*").alias("event_count")
