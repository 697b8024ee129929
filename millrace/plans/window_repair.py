"""Auditing and repair of stored window aggregates using their source readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when, zeroifnull

from millrace.functions.times import period_start
from millrace.functions.values import any_null, any_of, nearly_equal
from millrace.operators.footprints import (
    build_pushdown_filter,
    compute_hourly_scan_bounds,
)
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings
from millrace.operators.windows import (
    SLIDING_MINUTES,
    TUMBLING_MINUTES,
    as_aggregate_rows,
    aggregate_by_window,
)
from millrace.schemas import AGGREGATES, READING_KEY, READINGS, SERIES_KEY
from millrace.scratch import materialize
from millrace.sources.tables import KeyedTable
from millrace.topic import lateness

TOLERANCE = 1e-6
WINDOW_KEY = list(AGGREGATES.key)
VALUE_COLUMNS = ("average_val", "min_val", "max_val")


def repair_late_windows(
    topic_readings: DataFrame, raw: KeyedTable, aggregates: KeyedTable
) -> None:
    """Recompute and upsert the sliding windows affected by late arrivals in ``topic_readings``.

    The topic identifies the affected windows but may no longer retain their earlier readings, so
    those come from the raw table. A stored window is left unchanged if its reading count exceeds
    the count recomputed from both sources.
    """
    topic_readings = materialize(topic_readings)
    affected = materialize(
        lateness.recompute_incomplete_windows(topic_readings).select(WINDOW_KEY)
    )
    if affected.isEmpty():
        return
    raw_only = _get_readings_for_windows(affected, raw).join(
        topic_readings, list(READING_KEY), "left_anti"
    )
    readings = raw_only.unionByName(topic_readings.select(*READINGS.columns))
    recomputed = as_aggregate_rows(
        aggregate_by_window(readings, SLIDING_MINUTES), SLIDING_MINUTES
    )
    stored_counts = _read_rows_near_windows(aggregates, affected).select(
        *WINDOW_KEY, col("reading_count").alias("had")
    )
    corrected = (
        recomputed.join(affected, WINDOW_KEY, "left_semi")
        .join(stored_counts, WINDOW_KEY, "left")
        .filter(col("reading_count") >= zeroifnull("had"))
    )
    aggregates.upsert(materialize(corrected))


def event_minutes(readings: DataFrame) -> DataFrame:
    """Aggregate complete, finite readings into one-minute tumbling event-time windows."""
    valid = filter_finite_readings(readings.filter(~any_null(READINGS.required)))
    return as_aggregate_rows(
        aggregate_by_window(valid, TUMBLING_MINUTES), TUMBLING_MINUTES
    )


def audit_minutes(readings: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Find the one-minute event-time windows where ``aggregates`` does not match ``readings``.

    Returns:
        The recomputed window, the stored ``previous_count``, and the ``finding``: 'missing',
        'unbacked' (no source readings remain), 'count_differs' or 'values_differ'.
    """
    tumbling = aggregates.filter(col("window_type") == TUMBLING_MINUTES.label)
    stored = tumbling.select(
        *WINDOW_KEY, struct("reading_count", *VALUE_COLUMNS).alias("before")
    )
    recomputed_count = col("reading_count")
    previous_count = col("before.reading_count")
    mismatches = (
        ~nearly_equal(col(name), col("before")[name], TOLERANCE)
        for name in VALUE_COLUMNS
    )
    finding = (
        when(previous_count.isNull(), "missing")
        .when(recomputed_count.isNull(), "unbacked")
        .when(recomputed_count != previous_count, "count_differs")
        .when(any_of(mismatches), "values_differ")
    )
    return (
        event_minutes(readings)
        .join(stored, WINDOW_KEY, "full")
        .select(
            *AGGREGATES.columns,
            finding.alias("finding"),
            previous_count.alias("previous_count"),
        )
        .dropna(subset="finding")
    )


def audit_and_repair(readings: DataFrame, aggregates: KeyedTable) -> DataFrame:
    """Upsert the windows flagged by `audit_minutes`.

    'unbacked' windows are left unchanged because their source readings may have expired.

    Returns:
        Each finding, with the values stored in the table after the repair.
    """
    findings = materialize(audit_minutes(readings, aggregates.read()))
    aggregates.upsert(findings.filter(col("finding") != "unbacked"))
    repaired = aggregates.read().select(*WINDOW_KEY, "reading_count", *VALUE_COLUMNS)
    report = findings.select(*WINDOW_KEY, "finding", "previous_count").join(
        repaired, WINDOW_KEY
    )
    return report.drop("window_type")


def _get_readings_for_windows(windows: DataFrame, raw: KeyedTable) -> DataFrame:
    """Return the raw readings for the series and clock minutes that sliding ``windows`` overlap."""
    size = SLIDING_MINUTES.size
    first_minute = period_start("window_start", size)
    join_keys = windows.select(
        *SERIES_KEY,
        explode(array(first_minute, first_minute + lit(size))).alias("minute"),
    )
    candidates = _read_rows_near_windows(raw, windows).withColumn(
        "minute", period_start("event_time", size)
    )
    return join_lookup(
        candidates, join_keys.distinct(), join_keys.columns, "left_semi"
    ).drop("minute")


def _read_rows_near_windows(table: KeyedTable, windows: DataFrame) -> DataFrame:
    """Read a superset of the same machines' rows within one window length of each window start."""
    time_col = table.layout.time_column
    size = SLIDING_MINUTES.size
    window_starts = windows.select("device_id", col("window_start").alias(time_col))
    min_start, max_start = window_starts.agg(F.min(time_col), F.max(time_col)).first()
    bounds = compute_hourly_scan_bounds(
        window_starts, time_col, "device_id", margin=size
    ).collect()
    return table.read_between(min_start, max_start + size).filter(
        build_pushdown_filter(bounds, time_col, "device_id")
    )
