"""Test that models outperform simple baselines on the holdout period without data leakage."""

import math
import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.functions.times import DAY, HOUR, timestamp_literal
from millrace.models import breakdowns, clusters, queries, trends
from millrace.models.machine_hours import build_hourly_features
from millrace.schemas import MAIN_SENSORS, READINGS
from millrace.sources.snapshot import AS_OF, HOLDOUT_START, Snapshot
from tests.support import (
    assert_same_rows,
    load_finite_series,
    make_df,
    reading,
    collect_rows,
    read_table_rows,
    write_snapshot,
)

LEVELS_SCHEMA = (
    "device_id bigint, temp_level double, vibration_level double, pressure_level double"
)


@pytest.fixture(scope="module")
def wearing_plant(tmp_path_factory) -> str:
    """Write a synthetic snapshot whose sensor values rise for 12 hours before each fault."""
    rng, readings, faults = random.Random(0), [], []
    for device in range(40):
        fault_hours = sorted(rng.sample(range(-330, 200), 2 + device % 8)) + [500]
        faults += [(device, AS_OF + hour * HOUR) for hour in fault_hours]
        for hour in range(-336, 0):
            wear = (
                max(
                    0,
                    12
                    - min(
                        fault_hour - hour
                        for fault_hour in fault_hours
                        if fault_hour > hour
                    ),
                )
                / 3
            )
            for sensor in MAIN_SENSORS:
                readings.append(
                    reading(AS_OF + hour * HOUR, device, rng.gauss(wear, 1), sensor)
                )
    fault_rows = [(index, *fault, None, None) for index, fault in enumerate(faults)]
    snapshot_dir = tmp_path_factory.mktemp("wearing")
    return write_snapshot(
        snapshot_dir, machine_sensors=readings, machine_faults=fault_rows
    )


def hours_to_next_fault(snapshot_dir: str):
    faults = read_table_rows(snapshot_dir, "machine_faults")

    def get_hours_to_fault(device: int, time: datetime) -> float:
        fault_times = [row[2] for row in faults if row[1] == device and row[2] >= time]
        return (min(fault_times, default=datetime.max) - time) / HOUR

    return get_hours_to_fault


def compute_pairwise_auc(
    positive_scores: list[float], negative_scores: list[float]
) -> float:
    return (
        float(np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) + 1)
        / 2
    )


def test_risk_model_meets_holdout_auc_threshold(spark, plant_dir):
    scored_df = queries.fault_risk_model(spark, plant_dir)
    rows = collect_rows(scored_df)
    auc = compute_pairwise_auc(
        [risk for *_, label, risk in rows if label],
        [risk for *_, label, risk in rows if not label],
    )
    assert auc >= 0.7
    assert breakdowns.report_risk_quality(scored_df) == pytest.approx(auc, abs=0.01)


def test_risk_model_scores_and_labels_every_holdout_hour_on_edge_case_data(
    spark, awkward_dir
):
    get_hours_to_fault = hours_to_next_fault(awkward_dir)
    scoring_keys = {
        (device, time.replace(minute=0, second=0, microsecond=0) + HOUR)
        for (device, _), points in load_finite_series(awkward_dir).items()
        for time, _ in points
    }
    holdout_keys = [
        key for key in scoring_keys if HOLDOUT_START <= key[1] <= AS_OF - 6 * HOUR
    ]
    expected = [(*key, get_hours_to_fault(*key) < 6) for key in holdout_keys]
    rows = collect_rows(queries.fault_risk_model(spark, awkward_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= risk <= 1 for *_, risk in rows)


def test_predicts_risk_and_remaining_life_without_fault_history(spark, tmp_path):
    rows = [reading(AS_OF - hour * HOUR) for hour in range(1, 100)]
    snapshot_dir = write_snapshot(tmp_path, machine_sensors=rows)
    risks = [
        risk for *_, risk in collect_rows(queries.fault_risk_model(spark, snapshot_dir))
    ]
    assert len(risks) == 43 and all(0 < risk < 0.1 for risk in risks)
    [(*_, lower, median, upper)] = collect_rows(
        queries.remaining_life_estimate(spark, snapshot_dir)
    )
    assert 0 < lower < median < upper < math.inf


def test_features_do_not_leak_future_data(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    cutoff = timestamp_literal(HOLDOUT_START)

    def build_features_up_to_cutoff(readings_df, faults_df):
        features_df = build_hourly_features(readings_df, faults_df).drop("next_fault")
        return features_df.filter(col("scored_at") <= cutoff)

    past_readings_df = snapshot.readings.filter(col("event_time") < cutoff)
    past_faults_df = snapshot.faults.filter(col("fault_time") < cutoff)
    full_data_features_df = build_features_up_to_cutoff(
        snapshot.readings, snapshot.faults
    )
    assert_same_rows(
        build_features_up_to_cutoff(past_readings_df, past_faults_df),
        full_data_features_df,
    )


def test_life_model_meets_holdout_auc_and_interval_coverage_thresholds(
    spark, wearing_plant
):
    snapshot = Snapshot(spark, wearing_plant)
    cutoff = AS_OF - 3 * DAY
    features_df = build_hourly_features(snapshot.readings, snapshot.faults)
    model = breakdowns.fit_life_model(features_df, cutoff)
    predictions_df = breakdowns.predict_remaining_life(
        features_df.filter(col("scored_at") > timestamp_literal(cutoff)), model
    )

    get_hours_to_fault = hours_to_next_fault(wearing_plant)
    outcomes = [
        (get_hours_to_fault(*row[:2]), *row[-3:])
        for row in collect_rows(predictions_df)
    ]
    surviving_medians = [median for actual, _, median, _ in outcomes if actual >= 6]
    failing_medians = [median for actual, _, median, _ in outcomes if actual < 6]
    assert compute_pairwise_auc(surviving_medians, failing_medians) > 0.8
    assert (
        statistics.fmean(
            lower <= actual <= upper for actual, lower, _, upper in outcomes
        )
        > 0.6
    )


def test_clusters_are_compact_deterministic_and_labelled_by_min_device_id(
    spark, plant_dir
):
    rows = sorted(collect_rows(queries.machine_behaviour_clusters(spark, plant_dir)))
    devices, labels = (np.array([row[column] for row in rows]) for column in (0, 4))
    points = np.array([row[1:4] for row in rows])
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(rows)), np.searchsorted(cluster_ids, labels)
    ]

    assert [devices[labels == cluster_id].min() for cluster_id in cluster_ids] == list(
        cluster_ids
    ) and len(cluster_ids) == 4
    assert [row[5] for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(queries.machine_behaviour_clusters(spark, plant_dir), rows)


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    rows = [
        (device, float(device % distinct), 0.0, 0.0) for device in range(3 * distinct)
    ]
    actual_df = clusters.cluster_machines(make_df(spark, LEVELS_SCHEMA, rows))
    assert_same_rows(actual_df, [(*row, row[0] % distinct, 0.0) for row in rows])


def test_virtual_sensor_is_fitted_only_when_solution_is_unique(spark, tmp_path):
    generators_by_type = {
        "Exact": lambda n: (1.0 + 2 * n - 3 * (n % 5), float(n), float(n % 5)),
        "Steady": lambda n: (58.1, float(n), float(n % 5)),
        "Collinear": lambda n: (float(n % 7), float(n), 2.0 * n),
    }
    rows = [
        reading(HOLDOUT_START - (n + 1) * HOUR, device, value, sensor)
        for device, generate_values in enumerate(generators_by_type.values())
        for n in range(30)
        for sensor, value in zip(MAIN_SENSORS, generate_values(n))
    ]
    machines = [
        (device, machine_type, None, None)
        for device, machine_type in enumerate(generators_by_type)
    ]
    snapshot_dir = write_snapshot(tmp_path, machine_sensors=rows, machines=machines)
    expected = [
        ("Exact", 30, 0, 1.0, 2.0, -3.0, 0.0, None),
        ("Steady", 30, 0, 58.1, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(queries.virtual_sensor_model(spark, snapshot_dir), expected)


def test_forecast_outperforms_mean_baseline(spark, plant_dir):
    rows = collect_rows(
        queries.next_day_forecast(spark, plant_dir).dropna(subset="actual_val")
    )
    for sensor in MAIN_SENSORS:
        actual, baseline, forecast = np.array(
            [row[3:] for row in rows if row[1] == sensor]
        ).T
        assert np.median(abs(forecast - actual)) <= 0.85 * np.median(
            abs(baseline - actual)
        )


def test_forecast_requires_24_hours_of_history_and_excludes_target_day_from_fit(spark):
    history = [reading(AS_OF - hour * HOUR, 1, 5.0) for hour in range(1, 25)]
    short_history = [reading(AS_OF - hour * HOUR, 2, 5.0) for hour in range(1, 24)]
    edge_cases = [
        reading(AS_OF - 30 * HOUR, 2, math.nan),
        reading(AS_OF + timedelta(minutes=70), 1, 99.0),
    ]
    forecast_df = trends.forecast_day(
        make_df(spark, READINGS, history + short_history + edge_cases), AS_OF
    )
    expected = [
        (1, "probe", AS_OF + n * HOUR, {1: 99.0}.get(n), 5.0, 5.0) for n in range(24)
    ]
    assert_same_rows(forecast_df, expected)
