"""Built-in reports over the snapshot tables.

Statistics include only finite values: null, NaN and infinity indicate a failed measurement.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import HOUR
from millrace.operators.series import filter_finite_readings
from millrace.operators.windows import Aggregate, Windows, aggregate_by_window
from millrace.reports import fleet, shaping, stored_windows, summaries
from millrace.reports.correlation import compute_sensor_correlations
from millrace.schemas import AGGREGATES, READINGS
from millrace.sources.snapshot import AS_OF, HISTORY_START, Data, Snapshot, Workspace

SLIDING_SIX_HOURS = Windows(size=6 * HOUR, slide=HOUR)


def latest_ten_readings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ten latest raw readings."""
    return summaries.get_latest_rows(Snapshot(spark, data).readings, READINGS)


def latest_ten_aggregates(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ten latest stored window aggregates."""
    return summaries.get_latest_rows(Snapshot(spark, data).aggregates, AGGREGATES)


def daily_sensor_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each sensor's daily counts, mean, min, max, median, spread, first and last values."""
    return summaries.compute_daily_statistics(Snapshot(spark, data).readings)


def time_weighted_daily(spark: SparkSession, data: Data) -> DataFrame:
    """Compute time-weighted daily averages, so that bursts do not outweigh hourly samples."""
    return summaries.compute_time_weighted_means(Snapshot(spark, data).readings)


def fleet_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up sensor statistics by location and machine type, with subtotals and fleet totals."""
    return summaries.roll_up_fleet_levels(Snapshot(spark, data).readings)


def approx_daily_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate fleet-wide daily percentiles per sensor type, for setting alarm thresholds."""
    return summaries.compute_daily_percentiles(Snapshot(spark, data).readings)


def custom_window_aggregate(
    spark: SparkSession,
    data: Data,
    *,
    windows: Windows = SLIDING_SIX_HOURS,
    aggregate: Aggregate = summaries.SIGNAL_ENERGY,
) -> DataFrame:
    """Compute a custom window aggregate; by default signal energy over six hours, sliding hourly."""
    return aggregate_by_window(
        filter_finite_readings(Snapshot(spark, data).readings), windows, aggregate
    )


def stored_aggregates_hourly(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up stored minute aggregates to hours, weighted by count, without reading raw data."""
    return stored_windows.roll_up_minutes_to_hours(Snapshot(spark, data).aggregates)


def window_family_agreement(spark: SparkSession, data: Data) -> DataFrame:
    """Audit the aggregate table by comparing the sliding and tumbling windows for each minute.

    This detects windows that one job missed and min/max values that were initialized to zero.
    """
    return stored_windows.compare_window_types(Snapshot(spark, data).aggregates)


def stored_window_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find gaps in each series' stored windows to identify backfill ranges, flagging pauses."""
    return stored_windows.find_window_gaps(Snapshot(spark, data).aggregates)


def machine_wide_rows(spark: SparkSession, data: Data) -> DataFrame:
    """Pivot temperature, vibration and pressure per timestamp, forward-filling short gaps."""
    return shaping.pivot_and_forward_fill(Snapshot(spark, data).readings)


def hourly_gap_fill(spark: SparkSession, data: Data) -> DataFrame:
    """Resample each sensor to an hourly series, interpolating gaps of up to six hours."""
    return shaping.resample_hourly(Snapshot(spark, data).readings)


def chart_downsample(spark: SparkSession, data: Data) -> DataFrame:
    """Downsample each sensor's readings for charts, preserving peaks and troughs."""
    return shaping.downsample_for_chart(Snapshot(spark, data).readings)


def exponential_smoothing(spark: SparkSession, data: Data) -> DataFrame:
    """Return each finite reading with its sensor's exponentially weighted moving average."""
    return shaping.with_ewma(Snapshot(spark, data).readings)


def sample_per_series(spark: SparkSession, data: Data, *, seed: int = 0) -> DataFrame:
    """Sample 20 random readings per sensor, so that high-frequency sensors do not dominate."""
    return shaping.draw_stratified_sample(Snapshot(spark, data).readings, seed=seed)


def sensor_pair_correlation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the Pearson correlation of each pair of sensors on the same machine."""
    return compute_sensor_correlations(Snapshot(spark, data).readings)


def location_history(spark: SparkSession, data: Data) -> DataFrame:
    """Derive each machine's location history from the locations in its readings."""
    return fleet.compute_location_periods(Snapshot(spark, data).readings)


def registry_mismatches(spark: SparkSession, data: Data) -> DataFrame:
    """Find mismatches between the stored readings and the machine registry."""
    snapshot = Snapshot(spark, data)
    return fleet.find_registry_issues(snapshot.readings, snapshot.machines)


def missing_hourly_readings(
    spark: SparkSession,
    data: Data,
    *,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Find hours with no finite value for a registered sensor, by default in the last seven days."""
    snapshot = Snapshot(spark, data)
    return fleet.find_missing_hours(snapshot.readings, snapshot.machines, start, end)


def approx_active_machines(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate daily and trailing-week distinct machines per sensor type from stored sketches."""
    daily_sketches = fleet.build_daily_machine_sketches(Snapshot(spark, data).readings)
    sketch_table = Workspace(spark).table(
        "sketches", fleet.DAILY_MACHINE_SKETCHES, daily_sketches
    )
    return fleet.estimate_active_machines(sketch_table.read())
