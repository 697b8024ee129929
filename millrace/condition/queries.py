"""Predefined condition monitoring queries over snapshot tables.

A sensor's nominal range is the nominal mean of its type plus or minus three standard deviations.
Null, NaN and infinite values are ignored unless a query states otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.condition import alarms, baselines, faults, oscillations, outliers, shifts
from millrace.sources.snapshot import HOLDOUT_START, Data, Snapshot


def out_of_range_episodes(spark: SparkSession, data: Data) -> DataFrame:
    """Group out-of-range readings into episodes with a start, an end and a peak.

    An episode ends at an in-range reading, a reading beyond the opposite limit, or a two-hour gap.
    """
    snapshot = Snapshot(spark, data)
    return alarms.find_alarm_episodes(snapshot.readings, snapshot.specs)


def worst_machines_by_day(spark: SparkSession, data: Data) -> DataFrame:
    """Return the top ten machines per day by number of hours with out-of-range readings.

    Hour count takes precedence over reading count to avoid bias toward high sampling rates.
    """
    snapshot = Snapshot(spark, data)
    return alarms.rank_worst_machines(snapshot.readings, snapshot.specs)


def co_alarm_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group machines that repeatedly go out of range together, suggesting a common cause.

    Two machines are linked by three alarms in the same hour, location and sensor type. Each group
    is a connected component of the resulting graph.
    """
    snapshot = Snapshot(spark, data)
    return alarms.group_co_alarming_machines(snapshot.readings, snapshot.specs)


def rolling_outliers(spark: SparkSession, data: Data) -> DataFrame:
    """Find readings more than three standard deviations from their sensor's last 30 values."""
    return outliers.find_rolling_outliers(Snapshot(spark, data).readings)


def stuck_sensor_runs(spark: SparkSession, data: Data) -> DataFrame:
    """Find runs in which a sensor reported the same value at least five consecutive times.

    A non-finite value ends a run; a time gap does not.
    """
    return outliers.find_stuck_runs(Snapshot(spark, data).readings)


def peer_deviation(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each machine's daily sensor level with other machines of the same type.

    Medians prevent a faulty machine from skewing the baseline. A level is an outlier if it is more
    than five median absolute deviations from the median of at least five peers.
    """
    return outliers.compare_with_peers(Snapshot(spark, data).readings)


def sigma_clipped_baselines(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each sensor's mean and standard deviation with up to ten sigma-clipping passes."""
    return baselines.clipped_baselines(Snapshot(spark, data).readings)


def cusum_shift_alarms(spark: SparkSession, data: Data) -> DataFrame:
    """Detect small, sustained shifts from the nominal mean using cumulative sums (CUSUM).

    The sums accumulate the excess over one nominal standard deviation, so they detect shifts that
    stay within the nominal range. A sum above five raises an alarm and resets both sums.
    """
    snapshot = Snapshot(spark, data)
    return shifts.detect_cusum_alarms(snapshot.readings, snapshot.specs)


def distribution_shift(
    spark: SparkSession, data: Data, *, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Measure the drift between each sensor's earlier and recent value distributions.

    The metric is the exact Kolmogorov-Smirnov distance: 0 for no change, 1 for no overlap.
    """
    return shifts.compute_ks_distances(Snapshot(spark, data).readings, split)


def level_change_points(spark: SparkSession, data: Data) -> DataFrame:
    """Find the hours at which sustained level shifts began, e.g. after recalibration or damage."""
    snapshot = Snapshot(spark, data)
    return shifts.detect_level_changes(snapshot.readings, snapshot.specs)


def oscillation_periods(spark: SparkSession, data: Data) -> DataFrame:
    """Find the dominant period (10 to 200 seconds) per sensor and hour to detect periodic load."""
    return oscillations.find_dominant_periods(Snapshot(spark, data).readings)


def fault_lead_up(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize a machine's readings per sensor for the six hours before each reported fault."""
    snapshot = Snapshot(spark, data)
    return faults.summarize_pre_fault_readings(snapshot.faults, snapshot.readings)


def machine_reliability(spark: SparkSession, data: Data) -> DataFrame:
    """Compute mean operating hours between failures (MTBF) per machine to prioritize overhauls."""
    snapshot = Snapshot(spark, data)
    return faults.compute_reliability(snapshot.faults, snapshot.readings)


def alarm_warning_quality(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the precision and recall of alarms as fault predictors, per sensor type.

    This shows which limits are actionable and which only cause alarm fatigue.
    """
    snapshot = Snapshot(spark, data)
    return faults.evaluate_warning_quality(
        snapshot.faults, snapshot.readings, snapshot.specs
    )
