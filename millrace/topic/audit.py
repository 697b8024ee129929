"""Topic audits covering payload quality, message distribution and ingestion completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    octet_length,
    percentile_approx,
    struct,
)

from millrace.functions.times import MINUTE, SECOND, micros, period_start
from millrace.operators.blocks import split_groups
from millrace.operators.footprints import (
    build_pushdown_filter,
    compute_hourly_scan_bounds,
)
from millrace.operators.json_objects import explode_json_fields
from millrace.operators.sizes import fits_broadcast
from millrace.schemas import ARRIVAL_ORDER, READING_KEY
from millrace.scratch import materialize
from millrace.topic import codec
from millrace.topic.quarantine import deduplicate_readings

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return one row per duplicated reading key, with its delivery and distinct value counts."""
    delivery = struct(*ARRIVAL_ORDER, "sensor_val")
    by_value = readings.groupBy(*READING_KEY, "sensor_val").agg(
        count("*").alias("deliveries"),
        F.min(delivery).alias("first"),
        F.max(delivery).alias("last"),
    )
    first_delivery = F.min("first")
    last_delivery = F.max("last")
    by_key = by_value.groupBy(*READING_KEY).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("distinct_values"),
        first_delivery["sensor_val"].alias("first_val"),
        last_delivery["sensor_val"].alias("last_val"),
        first_delivery["ingest_ts"].alias("first_arrival"),
        last_delivery["ingest_ts"].alias("last_arrival"),
    )
    return by_key.filter(col("deliveries") > 1)


def summarize_partition_health(messages: DataFrame) -> DataFrame:
    """Summarize load, missing offsets, invalid messages and key mismatches per topic partition."""
    is_valid = col("reason").isNull()
    key_matches_device = col("msg_key").eqNullSafe(col("device_id").cast("string"))
    per_second_stats = (
        codec.decode(messages)
        .groupBy("topic_partition", period_start("ingest_ts", SECOND).alias("second"))
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("bytes"),
            F.min("topic_offset").alias("first"),
            F.max("topic_offset").alias("last"),
            count_if(~is_valid).alias("invalid"),
            count_if(is_valid & ~key_matches_device).alias("miskeyed"),
        )
    )
    return per_second_stats.groupBy("topic_partition").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - (F.sum("messages") - 1) - F.min("first")).alias(
            "missing_offsets"
        ),
        F.sum("invalid").alias("invalid_messages"),
        F.sum("miskeyed").alias("miskeyed_messages"),
        F.max("messages").alias("peak_per_second"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges, with the arrival times before and after."""
    blocks = split_groups(
        messages.select(*ARRIVAL_ORDER), ["topic_partition"], ["topic_offset"]
    )
    next_message = lead(struct("topic_offset", "ingest_ts")).over(blocks.window)
    offset = col("topic_offset")
    next_offset = col("following.topic_offset")
    return (
        blocks.with_neighbours({"following": next_message}, reach=1)
        .filter(next_offset - 1 > offset)
        .select(
            "topic_partition",
            (offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            col("ingest_ts").alias("arrival_before"),
            col("following.ingest_ts").alias("arrival_after"),
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by name and value type to detect schema drift."""
    fields = explode_json_fields(messages, col("msg_value"))
    return fields.groupBy("field_name", "json_type").agg(
        count("*").alias("message_count"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
        col("field_name").isin(*codec.MESSAGE_FIELDS).alias("declared"),
    )


def compute_ingestion_completeness(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile deduplicated sent readings with the raw table, per arrival minute and partition."""
    deduplicated = materialize(
        deduplicate_readings(sent.select(*ARRIVAL_ORDER, *READING_KEY, "sensor_val"))
    )
    scan_bounds = compute_hourly_scan_bounds(
        deduplicated, "event_time", "device_id"
    ).collect()
    candidates = stored.filter(
        build_pushdown_filter(scan_bounds, "event_time", "device_id")
    )
    if fits_broadcast(deduplicated):
        candidates = candidates.join(
            broadcast(deduplicated.select(*READING_KEY)), list(READING_KEY), "left_semi"
        )
    stored_values = candidates.select(
        *READING_KEY, struct("sensor_val").alias("stored")
    )
    is_stored = col("stored").isNotNull()
    values_match = col("sensor_val").eqNullSafe(col("stored.sensor_val"))
    return (
        deduplicated.join(stored_values, list(READING_KEY), "left")
        .groupBy(
            period_start("ingest_ts", MINUTE).alias("arrival_minute"), "topic_partition"
        )
        .agg(
            count("*").alias("sent_readings"),
            count_if(values_match).alias("stored_same"),
            count_if(is_stored & ~values_match).alias("stored_different"),
            count_if(~is_stored).alias("not_stored"),
        )
    )


def summarize_arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50 and p99 arrival delay per machine."""
    delay = micros(col("ingest_ts") - col("event_time")).alias("delay")
    percentiles = percentile_approx("delay", [0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        readings.select("device_id", delay)
        .groupBy("device_id")
        .agg(
            count("*").alias("message_count"),
            F.min("delay").alias("min_delay_us"),
            F.max("delay").alias("max_delay_us"),
            percentiles[0].alias("p50_delay_us"),
            percentiles[1].alias("p99_delay_us"),
        )
    )


def find_hot_keys(messages: DataFrame, share_denominator: int = 100) -> DataFrame:
    """Return the keys that account for at least ``1 / share_denominator`` of all keyed messages.

    Key cardinality is roughly the number of machines, so exact counts with map-side aggregation
    cost no more than a sketch would.
    """
    counts = (
        messages.filter(col("msg_key").isNotNull())
        .groupBy("msg_key")
        .agg(count("*").alias("estimated_messages"))
    )
    total = counts.select(F.sum("estimated_messages")).scalar()
    is_hot_key = col("estimated_messages") * share_denominator >= col("total_messages")
    return counts.withColumn("total_messages", total).filter(is_hot_key)
