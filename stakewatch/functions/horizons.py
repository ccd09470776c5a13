"""Aggregation horizons for bet totals, with their period boundaries and settlement filters."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, expr, lit, trunc

from stakewatch.functions.clock import time_literal
from stakewatch.schemas import TIME


@dataclass(frozen=True)
class Horizon:
    """An aggregation window: a member's lifetime, or the calendar month or day of ``settle_time``.

    ``as_of`` restricts a calendar horizon to the period containing that date. The period start is exclusive
    unless ``include_start`` is set, so by default a bet settled exactly at midnight belongs to no day.
    """

    name: str
    as_of: date | None = None
    include_start: bool = False

    def __post_init__(self) -> None:
        if self.name not in ("lifetime", "month", "day"):
            raise ValueError(
                f"unknown horizon {self.name!r}; expected lifetime, month or day"
            )

    def at(self, as_of: date | None) -> "Horizon":
        """Return a copy of this horizon restricted to the period containing ``as_of``."""
        return replace(self, as_of=as_of)

    @property
    def only_period(self) -> date | None:
        """The start date of the ``as_of`` period, or None if the horizon is not restricted to one period."""
        if self.as_of is None or self.name == "lifetime":
            return None
        return self.as_of.replace(day=1) if self.name == "month" else self.as_of

    def period_start(self, timestamp: Column) -> Column:
        """Return the start date of the period containing ``timestamp``, or null for the lifetime horizon."""
        if self.name == "lifetime":
            return lit(None).cast("date")
        day = timestamp.cast("date")
        return trunc(day, "month") if self.name == "month" else day

    def first_instant(self, timestamp: Column) -> Column:
        """Return midnight at the start of the period containing ``timestamp``."""
        return self.period_start(timestamp).cast(TIME)

    def last_instant(self, timestamp: Column) -> Column:
        """Return the last microsecond of the period containing ``timestamp``."""
        start = self.period_start(timestamp)
        next_start = (
            add_months(start, 1) if self.name == "month" else date_add(start, 1)
        )
        return next_start.cast(TIME) - expr("INTERVAL '0.000001' SECOND")

    def counts(self, settle_time: Column) -> Column:
        """Check whether the horizon includes a settlement. With ``as_of``, the range predicate can be pushed down."""
        if self.name == "lifetime":
            return lit(True)
        if self.as_of is None:
            return self._is_after_start(settle_time, settle_time)
        return self.counts_in_period_of(settle_time, time_literal(self.as_of))

    def counts_in_period_of(self, settle_time: Column, reference_ts: Column) -> Column:
        """Check whether a settlement falls in the period containing ``reference_ts``."""
        return self._is_after_start(settle_time, reference_ts) & (
            settle_time <= self.last_instant(reference_ts)
        )

    def _is_after_start(self, settle_time: Column, reference_ts: Column) -> Column:
        start = self.first_instant(reference_ts)
        return settle_time.isNotNull() & (
            settle_time >= start if self.include_start else settle_time > start
        )


LIFETIME = Horizon("lifetime")
MONTH = Horizon("month")
DAY = Horizon("day")
ALERTING_HORIZONS = (LIFETIME, MONTH, DAY)

# This horizon resets on withdrawals instead of calendar boundaries and never raises alerts.
SINCE_WITHDRAWAL = "since_withdrawal"
