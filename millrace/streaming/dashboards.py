"""Streaming jobs that maintain dashboard tables of the plant's current state."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    session_window,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import (
    EPOCH,
    MINUTE,
    SECOND,
    format_duration,
    timestamp_literal,
    period_start,
)
from millrace.operators.joins import join_lookup
from millrace.operators.keys import deduplicate_by_key
from millrace.operators.windows import WATERMARK_DELAY
from millrace.schemas import (
    ARRIVAL_ORDER,
    READING_KEY,
    READINGS,
    SERIES_KEY,
    TableSchema,
)
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import KeyedTable
from millrace.streaming.clock import CLOCK_COLUMN, with_event_clock
from millrace.streaming.consumer import Consumer
from millrace.topic.quarantine import deduplicate_readings

SESSION_GAP = 30 * SECOND
UNKNOWN_LOCATION = "unknown"

LATEST_READINGS = replace(READINGS, key=SERIES_KEY, time_column=None)

SESSIONS = TableSchema(
    columns={
        "device_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "reading_count": "bigint",
        "sensor_count": "bigint",
    },
    key=("device_id", "started_at"),
    time_column="started_at",
    date_column="start_date",
)

LOCATED_READINGS = TableSchema(
    columns={
        "event_time": "timestamp_ntz",
        "device_id": "bigint",
        "sensor_type": "string",
        "sensor_val": "double",
        "home_location": "string",
    },
    key=READING_KEY,
    time_column="event_time",
)

LOCATION_MINUTES = TableSchema(
    columns={
        "window_start": "timestamp_ntz",
        "home_location": "string",
        "sensor_type": "string",
        "reading_count": "bigint",
        "device_count": "bigint",
        "average_val": "double",
        "max_val": "double",
    },
    key=("window_start", "home_location", "sensor_type"),
    time_column="window_start",
    date_column="window_date",
)


def start_latest_readings(
    consumer: Consumer, latest_table: KeyedTable
) -> StreamingQuery:
    """Upsert the latest reading for each sensor, breaking event-time ties by earliest arrival."""
    readings = consumer.readings().withColumn(
        "age", timestamp_literal(EPOCH) - col("event_time")
    )
    latest_df = deduplicate_by_key(
        readings, SERIES_KEY, ["age", *ARRIVAL_ORDER]
    ).select(*READINGS.columns)
    return consumer.start("latest", latest_df, latest_table.upsert, mode="update")


def start_sessions(
    consumer: Consumer, sessions_table: KeyedTable, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Insert each machine's operating sessions as they close. Inactivity over ``gap`` ends one."""
    sessions_df = (
        with_event_clock(consumer.readings(), WATERMARK_DELAY)
        .groupBy("device_id", session_window(CLOCK_COLUMN, format_duration(gap)))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("reading_count"),
            size(collect_set("sensor_type")).alias("sensor_count"),
        )
    )
    return consumer.start(
        "sessions", sessions_df.select(*SESSIONS.columns), sessions_table.insert_new
    )


def start_location_minutes(
    consumer: Consumer,
    machines: DataFrame,
    enriched_table: ParquetTable,
    aggregates_table: KeyedTable,
) -> StreamingQuery:
    """Maintain per-minute aggregates of deduplicated readings by configured machine location.

    Streaming state could neither identify the first of two duplicates nor count distinct machines
    exactly for arbitrarily late readings. Instead, the first delivery of each reading is stored in
    ``enriched_table``, from which each batch recomputes only the dashboard rows it affects.
    """
    key_cols = LOCATION_MINUTES.key
    locations = machines.select(
        "device_id", col("device_location").alias("home_location")
    )

    def process_batch(batch_df: DataFrame) -> None:
        enriched_df = join_lookup(batch_df, locations, ["device_id"], "left")
        enriched_df = enriched_df.fillna({"home_location": UNKNOWN_LOCATION})
        enriched_table.insert_new(deduplicate_readings(enriched_df))
        window_start = period_start("event_time", MINUTE)
        affected_keys = (
            enriched_df.withColumn("window_start", window_start)
            .select(*key_cols)
            .distinct()
        )
        candidates_df = enriched_table.read_near(batch_df, MINUTE).withColumn(
            "window_start", window_start
        )
        grouped = join_lookup(
            candidates_df, affected_keys, key_cols, "left_semi"
        ).groupBy(*key_cols)
        aggregates_table.upsert(
            grouped.agg(
                count("*").alias("reading_count"),
                count_distinct("device_id").alias("device_count"),
                avg("sensor_val").alias("average_val"),
                F.max("sensor_val").alias("max_val"),
            )
        )

    readings = consumer.readings().select(*ARRIVAL_ORDER, *READING_KEY, "sensor_val")
    return consumer.start("location-minutes", readings, process_batch)
