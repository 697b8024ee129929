"""Fleet reports: active machines, location history, registry mismatches and data completeness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from millrace.functions.times import (
    HOUR,
    date_of,
    in_range,
    length_in,
    timestamp_literal,
)
from millrace.functions.values import is_finite
from millrace.operators.blocks import split_groups
from millrace.operators.runs import collapse_runs
from millrace.schemas import SERIES_KEY, TYPED_SERIES_KEY, TableSchema

# 2 ** 14 registers keep the distinct count error within about 1%.
SKETCH_PRECISION = 14

DAILY_MACHINE_SKETCHES = TableSchema(
    columns={
        "reading_date": "date",
        "sensor_type": "string",
        "row_count": "bigint",
        "machines": "binary",
    },
    key=("reading_date", "sensor_type"),
)


def compute_location_periods(readings: DataFrame) -> DataFrame:
    """Build each machine's location history (SCD Type 2), with no gaps or overlaps."""
    with_location = readings.filter(col("device_location") != "")
    deduplicated = with_location.groupBy("device_id", "event_time").agg(
        F.min("device_location").alias("device_location")
    )
    blocks = split_groups(
        deduplicated, ["device_id"], ["event_time"], like=with_location
    )
    periods = collapse_runs(blocks, "device_location").withColumnRenamed(
        "started_at", "event_time"
    )
    period_blocks = blocks.cut_alike(periods)
    next_period_start = lead("event_time").over(period_blocks.window)
    return period_blocks.with_neighbours(
        {"valid_to": next_period_start}, reach=1
    ).select(
        "device_id",
        col("event_time").alias("valid_from"),
        "valid_to",
        "device_location",
        col("row_count").alias("instant_count"),
    )


def find_registry_issues(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Find unregistered or non-reporting machines, type mismatches and unregistered sensors.

    Returns the affected row count and last-seen time per machine and issue.
    """
    observed = readings.groupBy(*TYPED_SERIES_KEY).agg(
        count("*").alias("rows"), F.max("event_time").alias("last_seen")
    )
    registry = machines.select(
        "device_id", col("device_type").alias("listed_type"), "sensor_types"
    )
    is_registered_sensor = array_contains(
        "sensor_types", col("sensor_type")
    ).eqNullSafe(True)
    mismatches = array(
        when(col("device_type") != col("listed_type"), "type_differs"),
        when(~is_registered_sensor, "unlisted_sensor"),
    )
    issues = (
        when(col("listed_type").isNull(), lit(["unregistered"]))
        .when(col("rows").isNull(), lit(["silent"]))
        .otherwise(array_compact(mismatches))
    )
    return (
        observed.join(registry, "device_id", "full")
        .withColumn("issue", explode(issues))
        .groupBy("device_id", "issue")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("affected_rows"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_missing_hours(
    readings: DataFrame, machines: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the hours in [start, end) for which a registered sensor has no finite value.

    Each series is aggregated to an array of its reported hours, so the full grid of expected hours
    is never materialized or shuffled.
    """
    hour_index = (
        floor(length_in(col("event_time") - timestamp_literal(start), HOUR))
        .cast("int")
        .alias("hour")
    )
    hourly_counts = (
        readings.filter(in_range("event_time", start, end))
        .groupBy(*SERIES_KEY, hour_index)
        .agg(
            count("*").alias("rows"),
            (count_if(is_finite("sensor_val")) > 0).alias("usable"),
        )
    )
    invalid_hours = collect_list(when(~col("usable"), struct("hour", "rows")))
    reported_hours = hourly_counts.groupBy(*SERIES_KEY).agg(
        collect_list(when(col("usable"), col("hour"))).alias("usable"),
        map_from_entries(invalid_hours).alias("unusable"),
    )
    sensor_type = explode(array_distinct(array_compact("sensor_types"))).alias(
        "sensor_type"
    )
    expected = sequence(lit(0), lit((end - start) // HOUR - 1))
    return (
        machines.select("device_id", sensor_type)
        .join(reported_hours, list(SERIES_KEY), "left")
        .withColumn(
            "hour", explode(coalesce(array_except(expected, "usable"), expected))
        )
        .select(
            *SERIES_KEY,
            (timestamp_literal(start) + lit(HOUR) * col("hour")).alias("hour_start"),
            coalesce(try_element_at("unusable", "hour"), lit(0)).alias("unusable_rows"),
        )
    )


def build_daily_machine_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the reporting machines per date and sensor type."""
    # Counting is much cheaper than updating a sketch, so pre-aggregate to one row per machine.
    counts = readings.groupBy(
        date_of("event_time").alias("reading_date"), *SERIES_KEY
    ).count()
    return counts.groupBy("reading_date", "sensor_type").agg(
        F.sum("count").alias("row_count"),
        hll_sketch_agg("device_id", SKETCH_PRECISION).alias("machines"),
    )


def estimate_active_machines(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct machine counts per sensor type."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("reading_date", "age").alias("reading_date"), "sensor_type")
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("machines"))).alias(
                "devices_day"
            ),
            hll_sketch_estimate(hll_union_agg("machines")).alias("devices_week"),
        )
        .filter(col("row_count").isNotNull())
    )
