"""Test queries with no SQL equivalent against Python reference implementations or error bounds."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from millrace.condition import baselines, shifts
from millrace.condition import queries as condition
from millrace.reports import fleet, shaping, summaries
from millrace.reports import queries as reports
from millrace.schemas import READINGS, SPECS
from millrace.topic import queries as topic
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    load_finite_series,
    make_df,
    reading,
    collect_rows,
    read_table_rows,
)

HOUR, DAY = 3600, 86_400
VALID_SPECS = {
    name: (mean, stddev) for name, _, mean, stddev in awkward.SENSOR_SPEC_ROWS[:4]
}


@pytest.fixture(params=["spark", "huge_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def series(awkward_dir):
    return load_finite_series(awkward_dir)


def assert_near_quantile(estimate, values, quantile):
    """Assert that the estimate is an input value with a rank error of at most 0.5% plus one row."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_exponential_smoothing(session, awkward_dir, series):
    expected = []
    for key, points in series.items():
        smoothed = points[0][1]
        for time, value in points:
            smoothed = 0.2 * value + 0.8 * smoothed
            expected.append((*key, time, value, smoothed))
    assert_same_rows(reports.exponential_smoothing(session, awkward_dir), expected)


def test_cusum_alarms(session, awkward_dir, series):
    expected = []
    for (device, sensor), points in series.items():
        if sensor not in VALID_SPECS:
            continue
        mean, stddev = VALID_SPECS[sensor]
        sums = {"high": 0.0, "low": 0.0}
        for time, value in points:
            z_score = (value - mean) / stddev
            sums["high"] = max(0.0, sums["high"] + z_score - 1)
            sums["low"] = max(0.0, sums["low"] - z_score - 1)
            side = max(sums, key=sums.get)
            if sums[side] > 5.000001:
                expected.append((device, sensor, time, side, sums[side]))
                sums = dict.fromkeys(sums, 0.0)
    assert expected
    assert_same_rows(condition.cusum_shift_alarms(session, awkward_dir), expected)


def clipped(values: list[float]) -> tuple:
    inliers, iterations = values, 0
    while iterations < 10 and len(set(inliers)) > 1:
        mean, stddev = statistics.fmean(inliers), statistics.stdev(inliers)
        next_inliers = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    clipped_stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    return (
        len(values),
        len(inliers),
        iterations,
        statistics.fmean(inliers),
        clipped_stddev,
    )


def test_clipped_baselines(session, awkward_dir, series):
    expected = [
        (*key, *clipped([value for _, value in points]))
        for key, points in series.items()
    ]
    assert_same_rows(condition.sigma_clipped_baselines(session, awkward_dir), expected)


def test_clipping_stops_after_ten_iterations_and_skips_constant_series(session):
    values_by_device = {
        1: [0.0, 1.0] * 30 + [10.0**power for power in range(2, 14)],
        2: [0.1] * 70,
    }
    rows = [
        reading(at(n), device, x)
        for device in values_by_device
        for n, x in enumerate(values_by_device[device])
    ]
    expected = [
        (device, "probe", *clipped(values))
        for device, values in values_by_device.items()
    ]
    assert [row[4] for row in expected] == [10, 0]
    assert_same_rows(
        baselines.clipped_baselines(make_df(session, READINGS, rows)), expected
    )


def find_best_splits(values: list[float], min_gain: float) -> list[int]:
    def compute_gain(split):
        mean_diff = statistics.fmean(values[:split]) - statistics.fmean(values[split:])
        return split * (len(values) - split) / len(values) * mean_diff**2

    split = max(range(24, len(values) - 23), key=compute_gain, default=None)
    if split is None or compute_gain(split) <= min_gain:
        return []
    right_splits = [
        split + offset for offset in find_best_splits(values[split:], min_gain)
    ]
    return [*find_best_splits(values[:split], min_gain), split, *right_splits]


def test_level_change_points(spark, awkward_dir, series):
    expected = []
    for (device, sensor), points in series.items():
        by_hour = defaultdict(list)
        for time, value in points:
            by_hour[time.replace(minute=0, second=0, microsecond=0)].append(value)
        hours = list(by_hour)
        hourly_means = [statistics.fmean(values) for values in by_hour.values()]
        _, stddev = VALID_SPECS.get(sensor, (0, math.inf))
        boundaries = [
            0,
            *find_best_splits(hourly_means, 25 * stddev**2),
            len(hourly_means),
        ]
        for start, split, end in zip(boundaries, boundaries[1:], boundaries[2:]):
            segment_means = statistics.fmean(
                hourly_means[start:split]
            ), statistics.fmean(hourly_means[split:end])
            expected.append((device, sensor, hours[split], *segment_means))
    assert expected
    assert_same_rows(condition.level_change_points(spark, awkward_dir), expected)


def test_two_level_shifts_produce_two_change_points(spark):
    levels = [0.0] * 30 + [9.0] * 24 + [0.0] * 30
    rows = [reading(at(hour * HOUR), value=level) for hour, level in enumerate(levels)]
    specs_df = make_df(spark, SPECS, [("probe", None, 0.0, 1.0)])
    expected = [
        (1, "probe", at(30 * HOUR), 0.0, 9.0),
        (1, "probe", at(54 * HOUR), 9.0, 0.0),
    ]
    assert_same_rows(
        shifts.detect_level_changes(make_df(spark, READINGS, rows), specs_df), expected
    )


def test_samples_have_exact_sizes_and_are_independent_of_row_order(
    spark, awkward_dir, series
):
    sample = sorted(collect_rows(reports.sample_per_series(spark, awkward_dir)))
    for key, points in series.items():
        sampled_rows = [row[2:] for row in sample if row[:2] == key]
        sample_size = min(20, len(points))
        sampled_points = [row[1:3] for row in sampled_rows]
        assert [row[0] for row in sampled_rows] == list(range(1, sample_size + 1))
        assert sampled_points == sorted(set(sampled_points) & set(points))
        assert {row[3:] for row in sampled_rows} == {
            (len(points), len(points) / sample_size)
        }

    reordered_df = make_df(
        spark, READINGS, read_table_rows(awkward_dir, "machine_sensors")[::-1]
    )
    assert_same_rows(
        shaping.draw_stratified_sample(reordered_df.repartition(5)), sample
    )


def test_sampling_is_not_biased_by_event_time(spark):
    rows = [
        reading(at(second), device) for device in range(100) for second in range(100)
    ]
    times = collect_rows(
        shaping.draw_stratified_sample(make_df(spark, READINGS, rows)).select(
            "event_time"
        )
    )
    assert 0.46 < statistics.fmean(time < at(50) for (time,) in times) < 0.54


def test_daily_percentiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(0)
    values_by_sensor = {
        "many": [rng.expovariate(1) for _ in range(30_000)],
        "few": [2.0, 1.0, 2.0],
    }
    rows = [
        reading(at(n), value=value, sensor=sensor)
        for sensor, values in values_by_sensor.items()
        for n, value in enumerate(values + awkward.EDGE_CASE_VALUES[:4])
    ]
    report = collect_rows(
        summaries.compute_daily_percentiles(
            make_df(spark, READINGS, rows).repartition(9)
        )
    )
    assert {row[1]: row[2] for row in report} == {"many": 30_000, "few": 3}
    for _, sensor, _, *estimates in report:
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(estimate, values_by_sensor[sensor], quantile)


def test_arrival_delays_have_exact_min_max_and_approximate_percentiles(
    spark, awkward_dir
):
    arrival_times = {
        row[:2]: row[2] for row in read_table_rows(awkward_dir, "machine_readings")
    }
    delays_by_device = defaultdict(list)
    for partition, offset, time, device, *_ in collect_rows(
        topic.decode_readings(spark, awkward_dir)
    ):
        delays_by_device[device].append(
            (arrival_times[partition, offset] - time) // timedelta(microseconds=1)
        )

    report = collect_rows(topic.approx_arrival_delays(spark, awkward_dir))
    expected = [
        (device, len(delays), min(delays), max(delays))
        for device, delays in delays_by_device.items()
    ]
    assert_same_rows([row[:4] for row in report], expected)
    for device, *_, median, p99 in report:
        assert_near_quantile(median, delays_by_device[device], 0.5)
        assert_near_quantile(p99, delays_by_device[device], 0.99)


def assert_active_machines(report, readings):
    devices_by_day_sensor = defaultdict(list)
    for time, device, _, sensor, *_ in readings:
        devices_by_day_sensor[time.date(), sensor].append(device)
    row_counts = [
        (*key, len(devices)) for key, devices in devices_by_day_sensor.items()
    ]
    assert_same_rows([row[:3] for row in report], row_counts)
    for day, sensor, _, daily_active, weekly_active in report:
        daily_devices = [
            devices_by_day_sensor.get((day - timedelta(days_ago), sensor), [])
            for days_ago in range(7)
        ]
        assert daily_active == pytest.approx(
            len(set(daily_devices[0])), rel=0.05, abs=2
        )
        assert weekly_active == pytest.approx(
            len(set().union(*daily_devices)), rel=0.05, abs=2
        )


def test_active_machine_counts_on_edge_case_data(spark, awkward_dir):
    report = collect_rows(reports.approx_active_machines(spark, awkward_dir))
    assert_active_machines(report, read_table_rows(awkward_dir, "machine_sensors"))


def test_active_machine_counts_on_large_fleet_with_churn(spark):
    days = [0, 1, 6, 7, 20]
    rows = [reading(at(day * DAY), 2000 * day + n) for day in days for n in range(6000)]
    sketches_df = fleet.build_daily_machine_sketches(make_df(spark, READINGS, rows))
    assert_active_machines(
        collect_rows(fleet.estimate_active_machines(sketches_df)), rows
    )
