"""Date and time arithmetic in UTC.

Spark's date functions and interval arithmetic depend on the session time zone. These helpers use
epoch microseconds instead, so results are consistent across sessions and unaffected by daylight
saving time.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
LAST_NIGHT_HOUR = 5


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(micros(to_utc(dt) - EPOCH)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift the timestamp by exactly `duration`."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _floor_micros(timestamp: Column | str, interval: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return epoch_micros - F.pmod(epoch_micros, micros(interval))


def slot(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the interval containing the timestamp, counted from the epoch."""
    return F.call_function(
        "div", _floor_micros(timestamp, interval), F.lit(micros(interval))
    )


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate the timestamp to the start of its interval."""
    return F.timestamp_micros(_floor_micros(timestamp, interval))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return period_start(timestamp, HOUR)


def date_of(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(slot(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the timestamp, from 0 to 23."""
    return F.pmod(slot(timestamp, HOUR), 24)


def is_night(timestamp: Column | str) -> Column:
    """Return whether the timestamp is between midnight and 06:00 UTC, end exclusive."""
    return hour_of_day(timestamp) <= LAST_NIGHT_HOUR


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(slot(timestamp, DAY) + EPOCH.weekday(), 7)


def weekday_name(day_of_week: Column) -> Column:
    """Return the full English name of a `weekday` number."""
    return F.get(F.expr(f"array{WEEKDAYS}"), day_of_week.cast("int"))
