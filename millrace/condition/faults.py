"""Fault analysis: breakdown frequency and the sensor readings that precede faults."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from millrace.condition.alarms import alarm_readings
from millrace.functions.times import HOUR, period_start
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings
from millrace.operators.trailing import compute_trailing_aggregates
from millrace.schemas import SERIES_KEY

LEAD_UP = 6 * HOUR


def summarize_pre_fault_readings(
    faults: DataFrame, readings: DataFrame, lookback: timedelta = LEAD_UP
) -> DataFrame:
    """Aggregate each sensor's values over the ``lookback`` window before each fault.

    A fault with no readings in that window still produces one row.
    """
    values = filter_finite_readings(readings)
    value = col("sensor_val")
    # Join each fault only to sensors that reported in its `lookback`-sized bucket or the previous one.
    active_sensors = (
        values.select(*SERIES_KEY, period_start("event_time", lookback).alias("period"))
        .withColumn("period", explode(array("period", col("period") + lit(lookback))))
        .distinct()
    )
    fault_events = faults.select(
        "fault_id",
        "device_id",
        col("fault_time").alias("event_time"),
        period_start("fault_time", lookback).alias("period"),
    )
    probes = join_lookup(fault_events, active_sensors, ["device_id", "period"]).drop(
        "period"
    )
    aggregates = {
        "reading_count": ("sum", lit(1)),
        "value_sum": ("sum", value),
        "min_val": ("min", value),
        "max_val": ("max", value),
        "last": ("max", struct("event_time", value)),
    }
    stats = compute_trailing_aggregates(
        probes, values, SERIES_KEY, lookback, aggregates, include_end=False
    )
    stats = stats.dropna(subset="reading_count")
    return fault_events.join(stats, ["fault_id", "device_id"], "left").select(
        "fault_id",
        "sensor_type",
        "device_id",
        coalesce("reading_count", lit(0)).alias("reading_count"),
        (col("value_sum") / col("reading_count")).alias("average_val"),
        "min_val",
        "max_val",
        col("last.sensor_val").alias("last_val"),
    )


def compute_reliability(faults: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each machine's operating hours, breakdowns and mean time between failures (MTBF).

    An operating hour is any clock hour in which the machine has at least one reading.
    """
    operating_hours = _machine_hours(readings, "event_time").groupBy("device_id")
    fault_hours = _machine_hours(faults, "fault_time").groupBy("device_id")
    return (
        operating_hours.agg(count("*").alias("operating_hours"))
        .join(fault_hours.agg(count("*").alias("breakdowns")), "device_id", "full")
        .fillna(0, ["operating_hours", "breakdowns"])
        .withColumn(
            "hours_between_breakdowns", try_divide("operating_hours", "breakdowns")
        )
    )


def evaluate_warning_quality(
    faults: DataFrame,
    readings: DataFrame,
    specs: DataFrame,
    horizon: timedelta = LEAD_UP,
) -> DataFrame:
    """Compute the precision and recall of alarms as breakdown predictors, per sensor type.

    A machine's alarm hour is confirmed if a breakdown follows within ``horizon``, and that
    breakdown then counts as announced. Both sides are deduplicated to hourly grain before the
    join, so an alarm matches at most one row per hour of the horizon.
    """
    breakdowns = _machine_hours(faults, "fault_time")
    hour = col("hour_start")
    hours_before = array(
        *(hour - lit(lag * HOUR) for lag in range(1, horizon // HOUR + 1))
    )
    pre_fault_hours = breakdowns.select(
        "device_id", hour.alias("breakdown"), explode(hours_before).alias("hour_start")
    )
    alarms = _machine_hours(
        alarm_readings(readings, specs), "event_time", "sensor_type"
    )
    confirmed_hour = when(col("breakdown").isNotNull(), hour)
    total_breakdowns = breakdowns.select(count("*")).scalar()
    return (
        alarms.join(pre_fault_hours, ["device_id", "hour_start"], "left")
        .groupBy("sensor_type")
        .agg(
            count_distinct("device_id", hour).alias("alarm_hours"),
            count_distinct("device_id", confirmed_hour).alias("confirmed_hours"),
            count_distinct("device_id", "breakdown").alias("announced_breakdowns"),
        )
        .withColumn("confirmed_share", col("confirmed_hours") / col("alarm_hours"))
        .withColumn(
            "announced_share", try_divide("announced_breakdowns", total_breakdowns)
        )
    )


def _machine_hours(df: DataFrame, time_col: str, *extra_keys: str) -> DataFrame:
    """Return each machine's distinct clock hours, so faults in one hour count as one breakdown."""
    hour = period_start(time_col, HOUR).alias("hour_start")
    return df.select("device_id", hour, *extra_keys).distinct()
