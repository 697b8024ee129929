"""Analysis of out-of-range readings: alarm episodes, machine rankings and co-occurring alarms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    row_number,
    when,
)

from millrace.condition.specs import (
    is_out_of_range,
    lower_limit,
    upper_limit,
    with_spec,
)
from millrace.functions.times import HOUR, date_of, period_start
from millrace.operators.blocks import split_groups
from millrace.operators.overlaps import group_by_shared_items
from millrace.operators.runs import collapse_runs
from millrace.operators.series import filter_finite_readings
from millrace.schemas import READING_KEY, SERIES_KEY


def alarm_readings(readings: DataFrame, specs: DataFrame) -> DataFrame:
    return with_spec(filter_finite_readings(readings), specs).filter(is_out_of_range())


def find_alarm_episodes(
    readings: DataFrame, specs: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find runs of consecutive readings that violate the same limit, with each run's peak value."""
    value, sign = col("sensor_val"), col("side")
    signed_readings = (
        with_spec(filter_finite_readings(readings), specs)
        .withColumn(
            "side", when(value > upper_limit(), 1).when(value < lower_limit(), -1)
        )
        .select(*READING_KEY, sign, (value * sign).alias("outward"))
    )
    blocks = split_groups(signed_readings, SERIES_KEY, ["event_time"], like=readings)
    return collapse_runs(blocks, "side", max_gap=max_gap, maxima=["outward"]).select(
        *SERIES_KEY,
        "started_at",
        "ended_at",
        when(sign > 0, "high").otherwise("low").alias("direction"),
        col("row_count").alias("reading_count"),
        (col("outward") * sign).alias("peak_val"),
    )


def rank_worst_machines(
    readings: DataFrame, specs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` machines per date, ranked by the number of hours with an alarm."""
    hour_bitmask = bit_or(expr("shiftleft(1, hour(event_time))"))
    rank_window = Window.partitionBy("reading_date").orderBy(
        desc("alarm_hours"), desc("alarm_readings"), "device_id"
    )
    return (
        alarm_readings(readings, specs)
        .groupBy(date_of("event_time").alias("reading_date"), "device_id")
        .agg(
            bit_count(hour_bitmask).cast("bigint").alias("alarm_hours"),
            count("*").alias("alarm_readings"),
        )
        .withColumn("day_rank", row_number().over(rank_window))
        .filter(col("day_rank") <= top_n)
        .select(
            "reading_date", "day_rank", "device_id", "alarm_hours", "alarm_readings"
        )
    )


def group_co_alarming_machines(
    readings: DataFrame, specs: DataFrame, min_cooccurrences: int = 3
) -> DataFrame:
    """Group machines whose alarms repeatedly share the same hour, location and sensor type."""
    alarms = (
        alarm_readings(readings, specs)
        .filter(col("device_location") != "")
        .withColumn("hour_start", period_start("event_time", HOUR))
    )
    cooccurrence_key = ["device_location", "hour_start", "sensor_type"]
    return group_by_shared_items(
        alarms, "device_id", cooccurrence_key, min_cooccurrences
    )
