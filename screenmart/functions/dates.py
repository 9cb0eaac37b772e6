"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_or_now(dt: datetime | None = None) -> Column:
    """Return ``dt`` as a timestamp column, defaulting to the query start time."""
    return F.current_timestamp() if dt is None else F.lit(to_utc(dt))


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of the timestamp."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function(
            "div", micros - F.pmod(micros, micros_per_day), micros_per_day
        ).cast("int")
    )


def utc_month(timestamp: str | Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def to_date_key(date: str | Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)
