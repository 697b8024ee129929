"""Pairwise correlation between sensors on the same machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from millrace.functions.values import correlation
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings
from millrace.schemas import READING_KEY, SERIES_KEY


def compute_sensor_correlations(
    readings: DataFrame, min_samples: int = 30
) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair on a machine over shared timestamps.

    Values are grouped by machine and timestamp, so group size is bounded by the machine's sensor
    count. Pairs are partially aggregated in the task that generates them. Sensors with fewer than
    ``min_samples`` values are filtered out first, so spurious sensor names cannot inflate a group.
    """
    values = filter_finite_readings(readings).select(*READING_KEY, "sensor_val")
    sparse = (
        values.groupBy(*SERIES_KEY)
        .count()
        .filter(col("count") < min_samples)
        .drop("count")
    )
    sensors = sort_array(collect_list(struct("sensor_type", "sensor_val")))
    remaining_sensors = F.slice("sensors", col("index") + 2, size("sensors"))
    return (
        join_lookup(values, sparse, SERIES_KEY, "left_anti")
        .groupBy("device_id", "event_time")
        .agg(sensors.alias("sensors"))
        .select("device_id", "sensors", posexplode("sensors").alias("index", "a"))
        .select("device_id", "a", explode(remaining_sensors).alias("b"))
        .groupBy(
            "device_id",
            col("a.sensor_type").alias("sensor_a"),
            col("b.sensor_type").alias("sensor_b"),
        )
        .agg(
            count("*").alias("pair_count"),
            correlation("a.sensor_val", "b.sensor_val").alias("correlation"),
        )
        .filter(col("pair_count") >= min_samples)
    )
