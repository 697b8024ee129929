"""A recovery drill: fail ingestion between a batch write and its checkpoint commit, then restart.

Run it against new storage or a new Spark version to verify that restarts cause no data loss or
duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.schemas import SERIES_KEY
from millrace.sources.tables import KeyedTable
from millrace.streaming.arrival_minutes import start_arrival_windows
from millrace.streaming.consumer import Consumer, Sink, await_queries
from millrace.streaming.ingest import start_raw_ingest
from millrace.topic.quarantine import BadMessageError


class PlannedStop(RuntimeError):
    """Raised to fail a query after a batch is written but before its checkpoint is committed."""


def fail_after_batches(num_batches: int) -> Sink:
    """Return a sink that raises `PlannedStop` after ``num_batches`` batches.

    Place it last, so that the other sinks write the batch before the failure.
    """
    batch_counter = count(1)

    def inject_failure(_batch_df: DataFrame) -> None:
        if next(batch_counter) == num_batches:
            raise PlannedStop(f"stopping after {num_batches} batches")

    return inject_failure


def await_injected_failure(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise


def run_restart_drill(
    consumer: Consumer,
    raw: KeyedTable,
    aggregates: KeyedTable,
    quarantine: KeyedTable,
    batches_before_stop: int,
) -> DataFrame:
    """Fail and restart raw ingestion and arrival-minute aggregation; summarize both per sensor."""

    def start_queries(should_fail: bool) -> list[StreamingQuery]:
        def build_failure_sinks() -> list[Sink]:
            return [fail_after_batches(batches_before_stop)] if should_fail else []

        return [
            start_raw_ingest(consumer, raw, quarantine, *build_failure_sinks()),
            start_arrival_windows(
                consumer, aggregates, *build_failure_sinks(), with_valueless=False
            ),
        ]

    for query in start_queries(should_fail=True):
        await_injected_failure(query)
    await_queries(*start_queries(should_fail=False))

    readings_by_sensor = raw.read().groupBy(*SERIES_KEY)
    windows_by_sensor = aggregates.read().groupBy(*SERIES_KEY)
    raw_stats = readings_by_sensor.agg(
        F.count("*").alias("raw_rows"), avg("sensor_val").alias("raw_mean")
    )
    window_stats = windows_by_sensor.agg(
        F.count("*").alias("window_rows"),
        F.sum("reading_count").alias("counted_messages"),
        F.max("max_val").alias("max_val"),
    )
    return raw_stats.join(window_stats, list(SERIES_KEY), "full")


def run_strict_mode_drill(
    start: Callable[..., StreamingQuery],
    consumer: Consumer,
    aggregates: KeyedTable,
    quarantine: KeyedTable,
) -> DataFrame:
    """Run a job in strict mode until it fails on a bad message, then resume in quarantine mode.

    Returns:
        The stored aggregates per minute and sensor type, with the partition and offset of the
        message that caused the failure and the number of quarantined messages.
    """
    partition = offset = None
    try:
        await_queries(start(consumer, aggregates, quarantine, strict=True))
    except StreamingQueryException as error:
        if not (position := BadMessageError.position_in(error)):
            raise
        partition, offset = position
        await_queries(start(consumer, aggregates, quarantine, strict=False))
    grouped_windows = aggregates.read().groupBy("window_start", "sensor_type")
    return grouped_windows.agg(
        F.count("*").alias("window_rows"),
        F.sum("reading_count").alias("counted_messages"),
        F.max("max_val").alias("max_val"),
        lit(partition).cast("int").alias("failed_partition"),
        lit(offset).cast("bigint").alias("failed_offset"),
        lit(quarantine.read().count()).cast("bigint").alias("quarantined_messages"),
    )
