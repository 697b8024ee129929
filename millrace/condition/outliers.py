"""Outlier detection against a sensor's recent history or its peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from millrace.condition.baselines import OUTLIER_SDS, z_score
from millrace.functions.times import date_of
from millrace.functions.values import finite_or_null
from millrace.operators.blocks import split_groups
from millrace.operators.joins import join_lookup
from millrace.operators.medians import aggregate_with_median
from millrace.operators.runs import collapse_runs
from millrace.operators.series import filter_finite_readings
from millrace.schemas import READING_KEY, SERIES_KEY
from millrace.scratch import materialize

PEER_OUTLIER_MADS = 5
# Keeps rounding errors from counting as deviations when most peers have identical values.
PEER_TOLERANCE = 1e-6


def find_rolling_outliers(readings: DataFrame, window_size: int = 30) -> DataFrame:
    """Find outlier readings by their z-score against the preceding ``window_size`` values."""
    values = filter_finite_readings(readings).select(
        *SERIES_KEY, "event_time", "sensor_val"
    )
    blocks = split_groups(values, SERIES_KEY, ["event_time"], like=readings)
    trailing_window = blocks.window.rowsBetween(-window_size, -1)
    baseline = {
        "baseline_mean": avg("sensor_val").over(trailing_window),
        "baseline_sd": stddev_samp("sensor_val").over(trailing_window),
        "known": count("*").over(trailing_window),
    }
    return (
        blocks.with_neighbours(baseline, reach=-window_size)
        .withColumn("z_score", z_score())
        .filter((col("known") == window_size) & (F.abs("z_score") > OUTLIER_SDS))
        .drop("known")
    )


def find_stuck_runs(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs in which a sensor repeatedly reported the same finite value."""
    # Adding zero normalizes -0.0 to 0.0, so a run containing both has a single value.
    values = readings.select(
        *READING_KEY, (finite_or_null("sensor_val") + 0.0).alias("stuck_val")
    )
    blocks = split_groups(values, SERIES_KEY, ["event_time"])
    return collapse_runs(blocks, "stuck_val", min_rows=min_length).select(
        *SERIES_KEY,
        "started_at",
        "ended_at",
        "stuck_val",
        col("row_count").alias("reading_count"),
    )


def compare_with_peers(readings: DataFrame, min_peers: int = 5) -> DataFrame:
    """Compare each machine's daily mean with the median for all machines of its type.

    Outliers are flagged using the median absolute deviation (MAD). Peer groups grow with the
    fleet, so their medians are joined back instead of computed with a window function.
    """
    peer_keys = ["reading_date", "device_type", "sensor_type"]
    daily_means = materialize(
        filter_finite_readings(readings)
        .withColumn("reading_date", date_of("event_time"))
        .groupBy(*peer_keys, "device_id")
        .agg(avg("sensor_val").alias("day_mean"))
    )
    peer_count = count("*").alias("peer_count")
    peer_medians = aggregate_with_median(
        daily_means, peer_keys, "day_mean", "peer_median", peer_count
    )
    abs_deviation = F.abs(col("day_mean") - col("peer_median"))
    deviations = join_lookup(
        daily_means, peer_medians.filter(col("peer_count") >= min_peers), peer_keys
    )
    deviations = materialize(deviations.withColumn("distance", abs_deviation))
    peer_mads = aggregate_with_median(deviations, peer_keys, "distance", "peer_mad")
    is_outlier = col("distance") > PEER_OUTLIER_MADS * col("peer_mad") + PEER_TOLERANCE
    return join_lookup(deviations, peer_mads, peer_keys).select(
        *daily_means.columns,
        "peer_count",
        "peer_median",
        "peer_mad",
        is_outlier.alias("is_outlier"),
    )
