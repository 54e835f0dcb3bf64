"""UTC time arithmetic at microsecond precision.

Spark's calendar functions and interval addition depend on the session time zone. These helpers
use microseconds since the Unix epoch instead, so results are the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultcast.functions.numbers import ColumnOrName, as_column, ceil_div, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

UNITS = {"d": DAY, "h": HOUR, "m": MINUTE, "s": SECOND, "us": MICROSECOND}


def utc_datetime(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def count_steps(duration: timedelta, step: timedelta) -> int:
    """Return the number of steps in ``duration``, which must be a positive multiple of ``step``."""
    if duration <= timedelta(0) or duration % step:
        raise ValueError(f"{duration} is not a positive multiple of the step {step}")
    return duration // step


def duration_label(duration: timedelta) -> str:
    """Format a duration as a short label for column names, such as ``3d`` or ``90m``."""
    return next(
        f"{duration // unit}{suffix}"
        for suffix, unit in UNITS.items()
        if not duration % unit
    )


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add a duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of units."""
    return elapsed_micros(start, end) / to_micros(unit)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def epoch_hours(ts: ColumnOrName) -> Column:
    """Convert a timestamp to fractional hours since the Unix epoch."""
    return F.unix_micros(ts) / to_micros(HOUR)


def bucket_index(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(width))


def ceil_bucket_index(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the first bucket that starts at or after ``ts``."""
    return ceil_div(F.unix_micros(ts), to_micros(width))


def bucket_start(index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of the bucket at ``index``."""
    return F.timestamp_micros(as_column(index).cast("bigint") * to_micros(width))


def day_index_to_date(index: ColumnOrName) -> Column:
    """Convert a daily bucket index to a date."""
    return F.date_from_unix_date(as_column(index).cast("int"))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return day_index_to_date(bucket_index(ts, DAY))


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return bucket_start(F.unix_date(date), DAY)


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing ``ts``."""
    return F.trunc(utc_date(ts), "week")


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the UTC month containing ``ts``."""
    return F.trunc(utc_date(ts), "month")
