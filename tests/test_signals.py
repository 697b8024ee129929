"""Test time series operations against sequential reference implementations."""

import math
from itertools import groupby

import numpy as np
import pytest

from millrace.condition import shifts
from millrace.condition.queries import oscillation_periods
from millrace.models.diagnosis import report_accuracy
from millrace.models.queries import fault_kind_diagnosis
from millrace.plans.queries import deadband_compression
from tests.support import (
    assert_same_rows,
    at,
    load_finite_series,
    reading,
    collect_rows,
    read_table_rows,
    write_snapshot,
)


def apply_deadband_sequentially(snapshot_dir):
    specs = read_table_rows(snapshot_dir, "sensor_specs")
    deadbands = {
        name: stddev / 2 + 1e-6
        for name, _, mean, stddev in specs
        if math.isfinite(mean + stddev) and stddev > 0
    }
    readings = read_table_rows(snapshot_dir, "machine_sensors")
    rows = sorted(
        (device, sensor, time, value) for time, device, _, sensor, value, _ in readings
    )
    compressed = []
    for _, daily_rows in groupby(rows, key=lambda row: (*row[:2], row[2].date())):
        last_stored_value = None
        for device, sensor, time, value in daily_rows:
            error = (
                math.nan
                if None in (value, last_stored_value)
                else abs(value - last_stored_value)
            )
            if error <= deadbands.get(sensor, -1):
                compressed[-1][4:] = (
                    compressed[-1][4] + 1,
                    time,
                    max(compressed[-1][6], error),
                )
            else:
                compressed.append([device, sensor, time, value, 1, time, 0.0])
                last_stored_value = value
    return compressed


def compute_least_squares_shares(points):
    seconds = np.array([(time - points[0][0]).total_seconds() for time, _ in points])
    values = np.array([value for _, value in points])
    values -= values.mean()
    r2_by_period = {}
    for period in range(10, min(200, int(seconds[-1])) + 1):
        phase = 2 * np.pi * seconds / period
        design_matrix = np.column_stack(
            [np.ones(len(phase)), np.cos(phase), np.sin(phase)]
        )
        fitted = design_matrix @ np.linalg.lstsq(design_matrix, values, rcond=1e-9)[0]
        r2_by_period[period] = fitted @ fitted / (values @ values)
    return r2_by_period


@pytest.mark.parametrize(
    ("session", "data"),
    [
        ("spark", "plant_dir"),
        ("huge_spark", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
)
def test_deadband_matches_sequential_pass(request, session, data):
    session, snapshot_dir = map(request.getfixturevalue, (session, data))
    assert_same_rows(
        deadband_compression(session, snapshot_dir),
        apply_deadband_sequentially(snapshot_dir),
    )


@pytest.mark.parametrize("session", ["spark", "huge_spark"])
def test_dominant_periods_match_least_squares_fit(request, tmp_path, session):
    rng = np.random.default_rng(0)
    irregular_times = np.unique(rng.uniform(0, 5000, 300).round(3))
    series = {
        1: (
            irregular_times,
            1e6
            + np.sin(2 * np.pi * irregular_times / 47)
            + rng.normal(0, 0.5, len(irregular_times)),
        ),
        2: (np.arange(60) * 10.0, rng.normal(size=60) + np.resize([2, -2], 60)),
        3: (np.arange(30) * 0.5, rng.normal(size=30)),
        4: (np.arange(29) * 2.0, rng.normal(size=29)),
        5: (np.arange(40) * 2.0, np.ones(40)),
        6: (np.arange(40) * 0.2, rng.normal(size=40)),
    }
    rows = [
        reading(at(t), key, float(v))
        for key, pair in series.items()
        for t, v in zip(*pair)
    ]
    snapshot_dir = write_snapshot(
        tmp_path, machine_sensors=[*rows, reading(at(99.5), 4, math.nan)]
    )
    actual = collect_rows(
        oscillation_periods(request.getfixturevalue(session), snapshot_dir)
    )
    assert sorted(row[0] for row in actual) == [1, 1, 2, 3]
    for device, sensor, hour, count, period, r2 in actual:
        points = [
            point
            for point in load_finite_series(snapshot_dir)[device, sensor]
            if point[0].hour == hour.hour
        ]
        r2_by_period = compute_least_squares_shares(points)
        assert count == len(points) and (device != 1 or period == 47)
        assert r2 == pytest.approx(r2_by_period[period]) == max(r2_by_period.values())


@pytest.mark.parametrize("state", [None, (4.5, 0.0), (0.3, 2.0)])
@pytest.mark.parametrize("spread", [0.5, 1.5, 4.0])
def test_cusum_fast_path_matches_full_scan(state, spread):
    z_scores = np.random.default_rng(1).normal(0, spread, 50_000)
    z_scores[7_000:9_000] += 2.5
    z_scores[[100, 101, 30_000]] = 1e300, -1e300, np.inf
    expected = np.full(len(z_scores), np.nan)
    expected_state = shifts._scan_segment(z_scores, *(state or (0.0, 0.0)), expected)
    signals, actual_state = shifts._compute_cusum_signals(z_scores, state)
    assert (
        np.array_equal(signals, expected, equal_nan=True)
        and actual_state == expected_state
    )


def test_diagnosis_meets_accuracy_threshold(spark, data_root):
    predictions_df = fault_kind_diagnosis(spark, str(data_root / "sf0.1"))
    assert report_accuracy(predictions_df) >= 0.75
    assert (
        predictions_df.filter("confidence BETWEEN 0 AND 1").count()
        == predictions_df.count()
    )


@pytest.mark.parametrize("kind", ["seal_leak", None])
def test_diagnosis_requires_only_one_labelled_report(spark, tmp_path, kind):
    fault_rows = [(1, 1, at(-10 * 86_400), kind, None), (2, 9, at(0), "other", None)]
    predictions_df = fault_kind_diagnosis(
        spark, write_snapshot(tmp_path, machine_faults=fault_rows)
    )
    assert (2, 9, "other", kind, kind and 1.0) in collect_rows(predictions_df)
