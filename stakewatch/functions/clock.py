"""Conversions between UTC record time, business time and Spark's timezone-aware timestamps."""

from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, unix_micros

from stakewatch.schemas import TIME

# The operator's business time zone has a fixed UTC offset and no daylight saving time.
BUSINESS_OFFSET_HOURS = 7

_EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` alone would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast(TIME)


def arrived_before(cutoff: datetime) -> Column:
    """Check whether a row's ``record_ts`` is before the UTC ``cutoff``."""
    return col("record_ts") < time_literal(cutoff)


def to_business_time(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to local time in the business time zone."""
    return utc_ts + expr(f"INTERVAL {BUSINESS_OFFSET_HOURS} HOURS")


def to_business_date(utc_ts: Column) -> Column:
    """Convert a UTC timestamp to a business date."""
    return to_business_time(utc_ts).cast("date")


def business_date_at(instant: datetime | None = None) -> date:
    """Return the business date at ``instant`` (default: now). Naive datetimes are treated as UTC."""
    instant = instant or datetime.now(UTC)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=UTC)
    return instant.astimezone(timezone(timedelta(hours=BUSINESS_OFFSET_HOURS))).date()


def business_day_start(day: date) -> datetime:
    """Return the start of a business day as a naive UTC datetime."""
    return datetime(day.year, day.month, day.day) - timedelta(
        hours=BUSINESS_OFFSET_HOURS
    )


def try_subtract_duration(timestamp: datetime, duration: timedelta) -> datetime | None:
    """Return ``timestamp - duration``, or None if the result would be at or before ``datetime.min``."""
    return timestamp - duration if timestamp - datetime.min > duration else None


def micros_between(start: Column, end: Column) -> Column:
    """Return microseconds from ``start`` to ``end``. Unlike ``timestampdiff``, this ignores the session time zone."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_micros(utc_ts: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return micros_between(time_literal(_EPOCH), utc_ts)


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC TIMESTAMP_NTZ."""
    return time_literal(_EPOCH) + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_to_micros(duration)} microseconds"
