"""Time arithmetic on naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def to_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def from_micros(col: Column) -> Column:
    """Inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", col, F.expr(_EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, keeping sign."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond fractions."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def floor_hour(col: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to its hour."""
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def floor_hour_value(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def format_local(col: Column, tz: str, pattern: str) -> Column:
    """Print a naive UTC timestamp as wall time in zone ``tz``."""
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(tz), col), pattern)


def event_time(col: Column) -> Column:
    """A zoned timestamp with the same epoch microseconds as naive UTC ``col``.

    Watermarks need zoned timestamps; casting would read the wall time in the session
    zone, so the instant is built from the microseconds instead.
    """
    return F.timestamp_micros(to_micros(col))


def day_of_event(col: Column) -> Column:
    """UTC calendar day of a zoned event-time column, whatever the session zone."""
    return F.to_date(from_micros(F.unix_micros(col)))
