"""Tests for column expressions on timestamps, message fields and numeric values."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql.functions import col, unix_millis

from millrace.functions import fields, times, values
from tests.awkward import EDGE_CASE_TIMESTAMPS
from tests.support import assert_same_rows, make_df, collect_rows

TIMESTAMPS = [
    *EDGE_CASE_TIMESTAMPS,
    datetime(1, 1, 2, 0, 0, 0, 1),
    datetime(9999, 12, 30, 23, 59, 59, 999_999),
]


def evaluate(spark, dtype, inputs, expression):
    df = make_df(spark, f"x {dtype}", [(value,) for value in inputs])
    return [result for (result,) in collect_rows(df.select(expression(col("x"))))]


def test_periods_are_epoch_aligned_regardless_of_session_timezone(spark):
    for duration in (times.MILLISECOND, 10 * times.SECOND, 6 * times.HOUR, times.DAY):
        starts = evaluate(
            spark,
            "timestamp_ntz",
            TIMESTAMPS,
            lambda x: times.period_start(x, duration),
        )
        assert starts == [ts - (ts - times.EPOCH) % duration for ts in TIMESTAMPS]


def test_instant_conversion_matches_epoch_millis_and_round_trips(spark):
    millis = evaluate(
        spark, "timestamp_ntz", TIMESTAMPS, lambda x: unix_millis(times.to_instant(x))
    )
    assert millis == [(ts - times.EPOCH) // times.MILLISECOND for ts in TIMESTAMPS]

    def round_trip(ts):
        return times.from_instant(times.to_instant(ts))

    assert evaluate(spark, "timestamp_ntz", TIMESTAMPS, round_trip) == TIMESTAMPS


def test_intervals_preserve_microsecond_precision(spark):
    def to_epoch_micros(ts):
        return times.micros(ts - times.timestamp_literal(times.EPOCH))

    expected = [(ts - times.EPOCH) // timedelta(microseconds=1) for ts in TIMESTAMPS]
    assert evaluate(spark, "timestamp_ntz", TIMESTAMPS, to_epoch_micros) == expected


def test_date_filter_can_match_null_timestamps(spark):
    df = make_df(spark, "x timestamp_ntz", [(ts,) for ts in [*TIMESTAMPS, None]])
    for dates in (
        [],
        [None],
        [date(2025, 3, 11), date(1901, 2, 3)],
        [date(1970, 1, 1), None],
    ):
        expected = [(ts,) for ts in [*TIMESTAMPS, None] if (ts and ts.date()) in dates]
        assert_same_rows(df.filter(times.on_dates("x", dates)), expected)


def test_timestamps_round_trip_through_iso_format(spark):
    iso_strings = evaluate(spark, "timestamp_ntz", TIMESTAMPS, fields.format_time)
    assert iso_strings == [ts.isoformat() for ts in TIMESTAMPS]
    assert evaluate(spark, "string", iso_strings, fields.parse_time) == TIMESTAMPS


def test_lenient_timestamp_parsing_converts_to_utc(spark):
    cases = {
        "2025-06-09 23:58:00": datetime(2025, 6, 9, 23, 58),
        "2025-06-09T23:58:00.5Z": datetime(2025, 6, 9, 23, 58, 0, 500_000),
        "2025-06-09T23:58:00+05:30": datetime(2025, 6, 9, 18, 28),
        "2025-06-09T23:58:00-00:45": datetime(2025, 6, 10, 0, 43),
        "2025-06-09T23:58:00+18:01": None,
        "0001-01-01T00:00:00+01:00": None,
        "2025-06-09": None,
    }
    assert evaluate(spark, "string", cases, fields.parse_loose_time) == list(
        cases.values()
    )


def test_only_finite_json_numbers_are_parsed(spark):
    valid_cases = {"-1.5e2": -150.0, "0": 0.0}
    invalid_cases = dict.fromkeys(
        ["01", "1.", " 1", "1e999", "NaN", "Infinity", "1d", "", None]
    )
    cases = valid_cases | invalid_cases
    assert evaluate(spark, "string", cases, fields.parse_number) == list(cases.values())


def test_nan_and_infinities_become_null(spark):
    inputs = [1.5, -0.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, "double", inputs, values.finite_or_null) == [
        1.5,
        0.0,
        *[None] * 4,
    ]


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = make_df(
        spark, "x double, y double", [(0.1, float(n)) for n in range(100)]
    ).repartition(7)
    assert collect_rows(
        df.agg(values.sample_sd("x"), values.correlation("x", "y"))
    ) == [(0.0, None)]
