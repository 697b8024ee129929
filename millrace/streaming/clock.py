"""Event-time watermarks for the library's ``timestamp_ntz`` columns.

Spark only supports watermarks on ``timestamp`` columns, and initializes them to 1970-01-01. A
machine whose clock was reset can report earlier times, which would be dropped as late even in the
first batch. The watermark column is therefore shifted exactly 2000 years ahead of event time. This
offset never appears in stored rows, but does appear in the watermark in Spark's progress reports.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, window

from millrace.functions.times import (
    EPOCH,
    format_duration,
    from_instant,
    timestamp_literal,
    to_instant,
)
from millrace.operators.windows import Windows

CLOCK_COLUMN = "stream_clock"
CLOCK_OFFSET = timedelta(days=730_485)


def with_event_clock(readings: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Add `CLOCK_COLUMN` and set a watermark on it with the given delay."""
    shifted_time = to_instant(col("event_time") + lit(CLOCK_OFFSET))
    return readings.withColumn(CLOCK_COLUMN, shifted_time).withWatermark(
        CLOCK_COLUMN, format_duration(watermark_delay)
    )


def clock_windows(windows: Windows) -> Column:
    """Return a window expression on `CLOCK_COLUMN` equivalent to ``windows`` in event time."""
    offset = CLOCK_OFFSET % windows.slide
    return window(
        CLOCK_COLUMN,
        format_duration(windows.size),
        format_duration(windows.slide),
        format_duration(offset),
    )


def clock_to_event_time(shifted_time: Column) -> Column:
    return from_instant(shifted_time) - lit(CLOCK_OFFSET)


def decode_reported_watermark(watermark: Column) -> Column:
    """Convert a progress report's watermark to UTC, removing `CLOCK_OFFSET` if present.

    The result is null until the query has set its first watermark.
    """
    utc_time = from_instant(watermark)
    is_shifted = utc_time > timestamp_literal(EPOCH + CLOCK_OFFSET / 2)
    return when(is_shifted, clock_to_event_time(watermark)).when(
        utc_time > timestamp_literal(EPOCH), utc_time
    )
