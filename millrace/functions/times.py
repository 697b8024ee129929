"""Arithmetic on ``timestamp_ntz`` columns in UTC.

These expressions are independent of the session time zone. Jobs use them instead of ``date_trunc``
and casts to ``timestamp``, which depend on it and give incorrect results around DST transitions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    window,
)

from millrace.functions.values import floor_divide

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def period_start(time_col: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time_col``.

    Spark allows one time window per ``select`` or ``groupBy``, and drops rows with null timestamps.
    """
    return window(time_col, format_duration(duration))["start"]


def period_number(time_col: Column, duration: timedelta) -> Column:
    """Return the index of the period containing ``time_col``, starting at 0 at the Unix epoch.

    Arithmetic on these indices is much faster than on timestamps.
    """
    return floor_divide(
        micros(time_col - timestamp_literal(EPOCH)), duration // MICROSECOND
    )


def numbered_period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start of the period with the given `period_number`."""
    return timestamp_literal(EPOCH) + lit(duration) * period_index


def date_of(time_col: str) -> Column:
    return col(time_col).cast("date")


def in_range(time_col: str, start: datetime, end: datetime) -> Column:
    """Check whether ``time_col`` is in [start, end)."""
    return (col(time_col) >= timestamp_literal(start)) & (
        col(time_col) < timestamp_literal(end)
    )


def on_dates(time_col: str, dates: Collection[date | None]) -> Column:
    """Check whether ``time_col`` falls on any of ``dates``; None matches null timestamps."""
    matches_null = col(time_col).isNull() if None in dates else lit(False)
    day_starts = sorted(datetime(day.year, day.month, day.day) for day in dates if day)
    if not day_starts:
        return matches_null
    # Unlike the IN filter, the range predicate is pushed down to the scan for file skipping.
    in_bounds = col(time_col).between(
        timestamp_literal(day_starts[0]),
        timestamp_literal(day_starts[-1] + (DAY - MICROSECOND)),
    )
    in_dates = unix_date(date_of(time_col)).isin(
        [(start - EPOCH).days for start in day_starts]
    )
    return matches_null | (in_bounds & in_dates)


def micros(interval: Column) -> Column:
    """Return the exact length of a day-time interval in microseconds."""
    whole_seconds = interval.cast("bigint")
    fraction = interval - whole_seconds.cast("interval second")
    return whole_seconds * 1_000_000 + (fraction * 1_000_000).cast("bigint")


def length_in(interval: Column, unit: timedelta) -> Column:
    """Return the length of a day-time interval in ``unit``, including the fractional part."""
    return micros(interval) / (unit // MICROSECOND)


def to_instant(time_col: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return timestamp_micros(micros(time_col - timestamp_literal(EPOCH)))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_literal(EPOCH) + lit(MICROSECOND) * unix_micros(instant)
