"""Streaming window aggregations over the sensor topic, by event time and by processing time."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import EPOCH, MINUTE, from_instant
from millrace.operators.windows import (
    WATERMARK_DELAY,
    LEVELS,
    TUMBLING_MINUTES,
    Aggregate,
    Windows,
    as_aggregate_rows,
)
from millrace.schemas import TYPED_SERIES_KEY
from millrace.sources.tables import KeyedTable
from millrace.streaming.clock import (
    clock_windows,
    clock_to_event_time,
    with_event_clock,
)
from millrace.streaming.consumer import Consumer, Intake, Sink, run_concurrently
from millrace.topic import codec

MAX_CLOCK_LEAD = MINUTE


def start_event_windows(
    consumer: Consumer,
    windows: Windows,
    aggregate_table: KeyedTable,
    *extra_sinks: Sink,
    watermark_delay: timedelta = WATERMARK_DELAY,
    levels: Aggregate = LEVELS,
    skip_future: bool = False,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Start a query that inserts each event-time window once, after the watermark passes its end.

    A single future-dated reading can advance the watermark and make all other readings late.
    ``skip_future`` prevents this by dropping readings whose event time is more than
    `MAX_CLOCK_LEAD` ahead of their ingestion time.
    """

    def aggregate(decoded: DataFrame) -> DataFrame:
        readings = codec.select_valid_readings(decoded)
        if skip_future:
            max_allowed_time = col("ingest_ts") + lit(MAX_CLOCK_LEAD)
            readings = readings.filter(col("event_time") <= max_allowed_time)
        summaries = (
            with_event_clock(readings, watermark_delay)
            .groupBy(clock_windows(windows), *TYPED_SERIES_KEY)
            .agg(*levels.summarize())
            .withColumn("window_start", clock_to_event_time(col("window.start")))
        )
        return _finalize_aggregates(summaries, windows, levels)

    def write_batch(batch_df: DataFrame) -> None:
        sinks = aggregate_table.insert_new, *extra_sinks
        run_concurrently(consumer.spark, *(partial(sink, batch_df) for sink in sinks))

    return consumer.start_derived(
        f"event-{windows.label}", aggregate, write_batch, intake=intake
    )


def start_wall_clock_windows(
    consumer: Consumer,
    aggregate_table: KeyedTable,
    *extra_sinks: Sink,
    windows: Windows = TUMBLING_MINUTES,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Start a query that inserts each processing-time window once, when it ends.

    The watermark only advances when rows arrive, so a heartbeat row is added to every micro-batch.
    This closes the last window even if the topic is idle.
    """
    if consumer.interval is None:
        raise ValueError("windows of the wall clock need a consumer that keeps running")
    rate_reader = consumer.spark.readStream.format("rate-micro-batch")
    heartbeats = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()

    def aggregate(decoded: DataFrame) -> DataFrame:
        summaries = (
            codec.select_valid_readings(decoded, with_valueless=True)
            .select(*TYPED_SERIES_KEY, "sensor_val")
            .unionByName(heartbeats, allowMissingColumns=True)
            .withColumn("processed", current_timestamp())
            .withWatermark("processed", "0 seconds")
            .groupBy(windows.containing("processed"), *TYPED_SERIES_KEY)
            .agg(*LEVELS.summarize(), count("device_id").alias("real"))
            .withColumn("window_start", from_instant(col("window.start")))
        )
        # A filter on a grouping column would be pushed down and remove the heartbeats too early.
        return _finalize_aggregates(summaries.filter(col("real") > 0), windows)

    sinks = aggregate_table.insert_new, *extra_sinks
    return consumer.start_derived("wall-clock", aggregate, *sinks, intake=intake)


def stop_when_drained(
    query: StreamingQuery, windows: Windows = TUMBLING_MINUTES
) -> None:
    """Stop a processing-time query once it has written the windows for all consumed messages."""
    last_window_end = timedelta(0)
    try:
        while not query.awaitTermination(1):
            for progress in query.recentProgress:
                if progress.sources[0].numInputRows:
                    processed_at = _parse_time_since_epoch(
                        progress.eventTime.get("max", progress.timestamp)
                    )
                    last_window_end = (
                        processed_at - processed_at % windows.slide + windows.size
                    )
                elif (
                    _parse_time_since_epoch(progress.eventTime["watermark"])
                    >= last_window_end
                ):
                    return
    finally:
        query.stop()


def _parse_time_since_epoch(utc_timestamp: str) -> timedelta:
    return datetime.fromisoformat(utc_timestamp.removesuffix("Z")) - EPOCH


def _finalize_aggregates(
    summaries: DataFrame, windows: Windows, levels: Aggregate = LEVELS
) -> DataFrame:
    return as_aggregate_rows(summaries.select("*", *levels.finish()), windows)
