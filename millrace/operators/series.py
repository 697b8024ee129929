"""Common transformations of raw readings, shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from millrace.functions.times import HOUR, period_start
from millrace.functions.values import is_finite
from millrace.schemas import MAIN_SENSORS, SERIES_KEY


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_finite("sensor_val"))


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average the finite values per series and ``hour_start`` as ``hourly_val``.

    A series yields 8,760 rows per year regardless of sampling rate, so the result is safe to window
    or collect per series.
    """
    hour_start = period_start("event_time", HOUR).alias("hour_start")
    by_hour = filter_finite_readings(readings).groupBy(*SERIES_KEY, hour_start)
    return by_hour.agg(avg("sensor_val").alias("hourly_val"))


def when_sensor_type(sensor_type: str, value: Column | str = "sensor_val") -> Column:
    """Return ``value`` for rows matching ``sensor_type``, and null otherwise."""
    column = col(value) if isinstance(value, str) else value
    return when(col("sensor_type") == sensor_type, column)


def pivot_complete_readings(
    readings: DataFrame, sensors: Sequence[str] = MAIN_SENSORS
) -> DataFrame:
    """Pivot ``sensors`` to columns per device and timestamp, keeping rows where all are finite."""
    return (
        filter_finite_readings(readings)
        .filter(col("sensor_type").isin(*sensors))
        .groupBy("device_id", "event_time")
        .agg(*(F.max(when_sensor_type(name)).alias(name) for name in sensors))
        .dropna(subset=list(sensors))
    )
