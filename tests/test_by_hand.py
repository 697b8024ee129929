"""Query tests on small inputs with hand-computed results, independent of the reference SQL."""

from millrace.condition import queries as condition
from millrace.reports import queries as reports
from millrace.topic import queries as topic
from tests.support import (
    assert_same_rows,
    at,
    make_message_json,
    reading,
    write_snapshot,
)

SECONDS_PER_HOUR = 3600


def messages(*events):
    """Build single-partition message rows from (arrival second, device, event second) tuples."""
    return [
        (
            0,
            offset,
            at(arrival_second),
            None,
            make_message_json(device, "probe", 1.0, at(event_second)),
        )
        for offset, (arrival_second, device, event_second) in enumerate(events)
    ]


def faults(*events):
    return [
        (fault_id, device, at(second), None, None)
        for fault_id, (device, second) in enumerate(events)
    ]


def test_reports_short_and_long_window_gaps(spark, tmp_path):
    series_key = ("tumbling", 1, "Lathe", "probe")
    stored_rows = [
        (at(60 * minute), *series_key, 1.0, 1.0, 1.0, 1) for minute in (0, 1, 3, 23)
    ]
    gaps_df = reports.stored_window_gaps(
        spark, write_snapshot(tmp_path, sensor_aggregates=stored_rows)
    )
    short_gap = (at(60), at(180), 1, 120.0, False)
    long_gap = (at(180), at(1380), 19, 1200.0, True)
    assert_same_rows(gaps_df, [(*series_key, *short_gap), (*series_key, *long_gap)])


def test_device_with_fast_clock_advances_watermark(spark, tmp_path):
    message_rows = messages((0, 1, 0), (1, 2, 9), (2, 1, 2), (4, 1, 4), (5, 1, 5))
    leaders_df = topic.watermark_leaders(
        spark, write_snapshot(tmp_path, machine_readings=message_rows)
    )
    assert_same_rows(leaders_df, [(1, 1, 0, 0.0), (2, 3, 2, 8.0)])


def test_offset_gaps_are_detected_per_partition(spark, tmp_path):
    partition_offsets = [(0, 3), (0, 4), (0, 8), (1, 20), (1, 22)]
    message_rows = [
        (partition, offset, at(offset), None, None)
        for partition, offset in partition_offsets
    ]
    gaps_df = topic.topic_offset_gaps(
        spark, write_snapshot(tmp_path, machine_readings=message_rows)
    )
    assert_same_rows(gaps_df, [(0, 5, 7, at(4), at(8)), (1, 21, 21, at(20), at(22))])


def test_faults_in_same_hour_count_as_one_breakdown(spark, tmp_path):
    readings = [
        reading(at(second)) for second in (0, 1, SECONDS_PER_HOUR, 5 * SECONDS_PER_HOUR)
    ] + [reading(at(0), 2)]
    fault_rows = faults((1, 10), (1, 20), (1, 9 * SECONDS_PER_HOUR), (3, 0))
    snapshot_dir = write_snapshot(
        tmp_path, machine_sensors=readings, machine_faults=fault_rows
    )
    expected = [(1, 3, 2, 1.5), (2, 1, 0, None), (3, 0, 1, 0.0)]
    assert_same_rows(condition.machine_reliability(spark, snapshot_dir), expected)


def test_alarm_matches_only_same_machine_faults_in_next_six_hours(spark, tmp_path):
    values_by_hour = {0: 9.0, 1: 9.0, 2: 1.0, 20: 9.0}
    snapshot_dir = write_snapshot(
        tmp_path,
        machine_sensors=[
            reading(at(hour * SECONDS_PER_HOUR), value=value)
            for hour, value in values_by_hour.items()
        ],
        sensor_specs=[("probe", None, 0.0, 1.0)],
        machine_faults=faults(
            (1, 7 * SECONDS_PER_HOUR),
            (1, 19 * SECONDS_PER_HOUR),
            (2, 21 * SECONDS_PER_HOUR),
            (1, 30 * SECONDS_PER_HOUR),
        ),
    )
    quality_df = condition.alarm_warning_quality(spark, snapshot_dir)
    assert_same_rows(quality_df, [("probe", 3, 1, 1, 1 / 3, 1 / 4)])


def test_clock_skew_is_estimated_from_low_latency_messages(spark, tmp_path):
    delayed_events = [(100, 1, 100 - delay) for delay in (0, 30, *range(40, 59))]
    message_rows = messages(*delayed_events, (0, 2, 2), (1, 3, 0))
    corrected_df = topic.clock_skew_correction(
        spark, write_snapshot(tmp_path, machine_readings=message_rows)
    )
    shifts_df = corrected_df.select("device_id", "clock_shift_us").distinct()
    assert_same_rows(shifts_df, [(1, 30_000_000), (2, -2_000_000), (3, 0)])
    assert corrected_df.filter("device_id = 2").first().corrected_time == at(0)
