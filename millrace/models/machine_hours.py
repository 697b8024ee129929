"""Hourly features per machine: point-in-time sensor condition, fault history and the next fault."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    stddev,
    try_divide,
)

from millrace.functions.times import DAY, HOUR, period_number, period_start
from millrace.functions.values import clamp, finite_or_null
from millrace.operators.series import filter_finite_readings, when_sensor_type
from millrace.schemas import MAIN_SENSORS, READING_KEY

BASELINE_DAYS = 7
# Clip z-scores to this magnitude to limit the influence of a single spike.
SPIKE_LIMIT = 3
# Windows for averaging a sensor's z-score, in hours before the current one. Recent windows capture
# a build-up; those from a day ago distinguish it from daily seasonality and older level shifts.
FEATURE_WINDOWS = {
    "now": (0, 0),
    "recent": (2, 0),
    "earlier": (8, 3),
    "past_day": (35, 12),
    "cycle": (26, 23),
}
CONDITION_FEATURES = tuple(
    f"{sensor}_{window_name}"
    for sensor in MAIN_SENSORS
    for window_name in FEATURE_WINDOWS
)
# The history needed for one hour's features: the windows plus the baselines of their dates.
FEATURE_LOOKBACK = (BASELINE_DAYS + 3) * DAY


def build_hourly_features(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Build features for each machine hour with a finite reading, as of its end, ``scored_at``.

    Readings are aggregated by hour first, so window sizes do not depend on the sampling rate.

    Returns:
        `CONDITION_FEATURES`, ``hours_seen``, ``faults_seen`` and ``last_fault``, which use only
        data before ``scored_at``, and ``next_fault``, the first fault at or after that time.
    """
    ascending_window = Window.partitionBy("device_id").orderBy("hour")
    descending_window = Window.partitionBy("device_id").orderBy(desc("hour"))
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        f"{name}_{window_name}": avg(name).over(
            ascending_window.rangeBetween(-max_lag, -min_lag)
        )
        for name in MAIN_SENSORS
        for window_name, (max_lag, min_lag) in FEATURE_WINDOWS.items()
    }
    return (
        _normalize_to_baseline(_aggregate_hourly(readings, faults))
        .select(
            "device_id",
            (col("hour_start") + lit(HOUR)).alias("scored_at"),
            *(coalesce(mean, lit(0.0)).alias(name) for name, mean in features.items()),
            count_if("reported").over(ascending_window).alias("hours_seen"),
            count("first_report").over(ascending_window).alias("faults_seen"),
            F.max("last_report").over(ascending_window).alias("last_fault"),
            F.min("first_report").over(future_window).alias("next_fault"),
            "reported",
        )
        .filter("reported")
        .drop("reported")
    )


def feature_vector(*extra_features: Column) -> Column:
    """Assemble the condition features and any extra features into a Spark ML vector."""
    return array_to_vector(array(*CONDITION_FEATURES, *extra_features))


def _aggregate_hourly(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Aggregate main sensor means and fault reports for each machine hour that has either.

    Reports within one hour count as one breakdown, since a breakdown may be reported twice.
    """
    finite_readings = filter_finite_readings(readings).select(
        *READING_KEY, "sensor_val"
    )
    fault_reports = faults.select(
        "device_id", col("fault_time").alias("event_time"), "fault_time"
    )
    return (
        finite_readings.unionByName(fault_reports, allowMissingColumns=True)
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            (count("sensor_val") > 0).alias("reported"),
            *(avg(when_sensor_type(name)).alias(name) for name in MAIN_SENSORS),
            F.min("fault_time").alias("first_report"),
            F.max("fault_time").alias("last_report"),
        )
        .withColumn("hour", period_number(col("hour_start"), HOUR))
    )


def _normalize_to_baseline(hourly_df: DataFrame) -> DataFrame:
    """Convert each main sensor to a clipped z-score against the machine's own preceding days.

    All hours of a date share their baseline, so Spark computes it once per date.
    """
    by_date = Window.partitionBy("device_id").orderBy(floor(col("hour") / 24))
    baseline = by_date.rangeBetween(-BASELINE_DAYS, -1)
    z_scores = {
        name: try_divide(
            col(name) - avg(name).over(baseline), stddev(name).over(baseline)
        )
        for name in MAIN_SENSORS
    }
    clipped = {
        name: clamp(finite_or_null(name), -SPIKE_LIMIT, SPIKE_LIMIT)
        for name in z_scores
    }
    return hourly_df.withColumns(z_scores).withColumns(clipped)
