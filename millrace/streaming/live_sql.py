"""Run user-supplied SQL over the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    MILLISECOND,
    format_duration,
    from_instant,
    period_start,
    to_instant,
)
from millrace.operators.windows import WATERMARK_DELAY
from millrace.streaming.consumer import Consumer, Intake, OutputMode, Sink
from millrace.topic import codec

LIVE_VIEW = "live_readings"

FLEET_LEVELS_SQL = f"""
SELECT window.start AS window_start, device_type, sensor_type,
       count(*) AS message_count, count(sensor_val) AS value_count,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val
FROM {LIVE_VIEW}
GROUP BY window(event_time, '10 seconds'), device_type, sensor_type
"""


def run_live_sql(decoded: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` over `LIVE_VIEW`, a streaming view of valid and null-valued readings.

    The view's ``event_time`` is truncated to milliseconds and has a five-second watermark delay.
    Its type is ``timestamp``, the only type Spark supports watermarks on. Watermarks start at the
    Unix epoch, so readings before 1970 are always late. Result timestamps are returned as
    timezone-naive UTC.
    """
    event_timestamp = to_instant(period_start("event_time", MILLISECOND))
    readings = codec.select_valid_readings(decoded, with_valueless=True).withColumn(
        "event_time", event_timestamp
    )
    readings.withWatermark(
        "event_time", format_duration(WATERMARK_DELAY)
    ).createOrReplaceTempView(LIVE_VIEW)
    result = decoded.sparkSession.sql(sql)
    timestamp_columns = [name for name, dtype in result.dtypes if dtype == "timestamp"]
    return result.withColumns(
        {name: from_instant(col(f"`{name}`")) for name in timestamp_columns}
    )


def start_live_sql(
    consumer: Consumer,
    sql: str,
    *sinks: Sink,
    mode: OutputMode = "append",
    intake: Intake | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes the result of `run_live_sql` to ``sinks``.

    Args:
        mode: "append" emits each row once it is final, so aggregations require a window on
            ``event_time``. "update" emits every change.
    """
    return consumer.start_derived(
        "live-sql",
        lambda decoded: run_live_sql(decoded, sql),
        *sinks,
        intake=intake,
        mode=mode,
    )
