"""Time series transforms for charts and other tools: resample, downsample, smooth and pivot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.functions.times import HOUR, MINUTE, length_in, period_start
from millrace.functions.values import finite_or_null
from millrace.operators.blocks import split_groups
from millrace.operators.recurrence import State, with_recurrence
from millrace.operators.series import (
    filter_finite_readings,
    compute_hourly_means,
    when_sensor_type,
)
from millrace.operators.shipping import register_pickle_by_value
from millrace.schemas import MAIN_SENSORS, SERIES_KEY

register_pickle_by_value(__name__)


def pivot_and_forward_fill(
    readings: DataFrame,
    sensors: Sequence[str] = MAIN_SENSORS,
    max_staleness: timedelta = MINUTE,
) -> DataFrame:
    """Pivot sensors into columns, with one row per device and event time.

    Each sensor's latest finite value is forward-filled for up to ``max_staleness``.
    """
    value = finite_or_null("sensor_val")
    event_time = col("event_time")
    pivoted_df = readings.groupBy("device_id", event_time).agg(
        count(value).alias("sensors_reported"),
        *(F.max(when_sensor_type(name, value)).alias(name) for name in sensors),
    )
    latest_aggs = {
        name: (
            "max",
            when(col(name).isNotNull(), struct(event_time, col(name).alias("value"))),
        )
        for name in sensors
    }
    filled_df = split_groups(
        pivoted_df, ["device_id"], ["event_time"], like=readings
    ).running(latest_aggs)
    cutoff = event_time - lit(max_staleness)
    sensor_cols = [
        when(col(name)["event_time"] >= cutoff, col(name)["value"]).alias(name)
        for name in sensors
    ]
    return filled_df.select("device_id", event_time, "sensors_reported", *sensor_cols)


def resample_hourly(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each series to hourly means, linearly interpolating gaps up to ``max_gap_hours``."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    hour, value, step, distance = map(
        col, ("hour_start", "hourly_val", "step", "distance")
    )
    hours_to_fill = when(distance - 1 <= max_gap_hours, distance - 1).otherwise(0)
    interpolated_value = value + (col("next_val") - value) * step / distance
    return (
        compute_hourly_means(readings)
        .withColumn("next_val", lead(value).over(series_window))
        .withColumn(
            "distance",
            length_in(lead(hour).over(series_window) - hour, HOUR).cast("int"),
        )
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            *SERIES_KEY,
            (hour + lit(HOUR) * step).alias("hour_start"),
            when(step > 0, interpolated_value).otherwise(value).alias("hourly_val"),
            (step > 0).alias("interpolated"),
        )
    )


def downsample_for_chart(
    readings: DataFrame, bucket_size: timedelta = 6 * HOUR
) -> DataFrame:
    """Keep the first, last, min and max reading per bucket (M4) to preserve the plotted shape."""
    point = struct("event_time", "sensor_val").alias("point")
    min_point, max_point = (
        F.min(struct(sign * col("sensor_val"), point))["point"] for sign in (1, -1)
    )
    points = array_distinct(array(F.min(point), F.max(point), min_point, max_point))
    return (
        filter_finite_readings(readings)
        .groupBy(
            *SERIES_KEY, period_start("event_time", bucket_size).alias("bucket_start")
        )
        .agg(points.alias("points"))
        .select(*SERIES_KEY, inline("points"), "bucket_start")
    )


def with_ewma(readings: DataFrame, weight: float = 0.2) -> DataFrame:
    """Add an exponentially weighted moving average per series, using ``weight`` as alpha."""
    finite_df = filter_finite_readings(readings).select(
        *SERIES_KEY, "event_time", "sensor_val"
    )
    blocks = split_groups(finite_df, SERIES_KEY, ["event_time"])
    return with_recurrence(
        blocks, "sensor_val", partial(_ewma_step, weight=weight), "smoothed_val"
    )


def _ewma_step(
    values: np.ndarray, state: State, weight: float
) -> tuple[np.ndarray, State]:
    seeded_values = pd.Series(np.concatenate([state or (), values]))
    averages = seeded_values.ewm(alpha=weight, adjust=False).mean().to_numpy()
    return averages[-len(values) :], (averages[-1],)


def draw_stratified_sample(
    readings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` finite readings per series, with inverse probability weights.

    Readings are ranked by a hash of their key, so the sample does not depend on row order.
    Spark keeps only the top-ranked rows of each series in every task before the shuffle.
    """
    finite_df = filter_finite_readings(readings).select(
        *SERIES_KEY, "event_time", "sensor_val"
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    key_hash = xxhash64(lit(seed), *SERIES_KEY, "event_time")
    ranked_df = finite_df.withColumn(
        "place", row_number().over(series_window.orderBy(key_hash, "event_time"))
    )
    counts_df = finite_df.groupBy(*SERIES_KEY).agg(count("*").alias("series_rows"))
    return (
        ranked_df.where(col("place") <= sample_size)
        .join(counts_df, list(SERIES_KEY))
        .select(
            *SERIES_KEY,
            row_number().over(series_window.orderBy("event_time")).alias("draw_number"),
            "event_time",
            "sensor_val",
            "series_rows",
            (col("series_rows") / least("series_rows", lit(sample_size))).alias(
                "sample_weight"
            ),
        )
    )
