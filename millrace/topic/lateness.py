"""Deterministic watermark simulation and late data analysis over a recorded topic.

A stream advances its watermark once per micro-batch, so the rows it drops depend on batch
boundaries. These functions model the limiting case of a per-message watermark: the maximum event
time of all messages that arrived earlier, minus the watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from millrace.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    length_in,
    period_number,
    period_start,
)
from millrace.operators.blocks import split_groups
from millrace.operators.windows import (
    WATERMARK_DELAY,
    SLIDING_MINUTES,
    as_aggregate_rows,
    merge_windows,
    explode_panes_to_windows,
    summarize_panes,
)
from millrace.schemas import ARRIVAL_ORDER, SERIES_KEY, TYPED_SERIES_KEY
from millrace.scratch import materialize

CANDIDATE_DELAYS = (0, 5, 15, 60, 300, 3600)
WINDOWS_PER_READING = SLIDING_MINUTES.size // SLIDING_MINUTES.slide


def with_watermark(
    readings: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Add the ``watermark`` in effect when each reading arrived (null for the first reading).

    Arrival order spans the whole topic, so the running maximum is computed in blocks.
    """
    blocks = split_groups(materialize(readings), keys=[], order=ARRIVAL_ORDER)
    with_running_max = blocks.running(
        {"watermark": ("max", col("event_time"))}, include_current=False
    )
    return with_running_max.withColumn("watermark", col("watermark") - lit(delay))


def trace_watermarks(readings: DataFrame) -> DataFrame:
    """Return each reading with its watermark, at the millisecond precision that streams use."""
    reading_columns = [*SERIES_KEY, "sensor_val", "event_time"]
    truncated = readings.withColumn(
        "event_time", period_start("event_time", MILLISECOND)
    )
    watermarked = with_watermark(truncated.select(*ARRIVAL_ORDER, *reading_columns))
    return watermarked.select(
        *ARRIVAL_ORDER, *reading_columns, col("watermark").alias("current_watermark")
    )


def summarize_lateness_by_machine(readings: DataFrame) -> DataFrame:
    """Summarize each machine's late readings and the sliding windows they missed."""
    watermarked = _with_missed_windows(
        readings.select(*ARRIVAL_ORDER, "device_id", "event_time")
    )
    is_late = col("event_time") <= col("watermark")
    max_lateness = F.max(when(is_late, col("watermark") - col("event_time")))
    return watermarked.groupBy("device_id").agg(
        count("*").alias("reading_count"),
        count_if(is_late).alias("late_readings"),
        count_if(col("missed") == WINDOWS_PER_READING).alias("dropped_readings"),
        F.sum("missed").alias("missed_windows"),
        length_in(max_lateness, SECOND).alias("max_lateness_seconds"),
    )


def summarize_lateness_by_cause(
    readings: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count total and late messages, grouped by the machine that set their watermark.

    The reading with the latest event time so far sets the watermark, with ties broken by highest
    ``device_id``. ``max_lead_seconds`` is the maximum of event time minus ingestion time over the
    readings that set it.
    """
    arrivals = materialize(readings.select(*ARRIVAL_ORDER, "device_id", "event_time"))
    clock_lead = (col("event_time") - col("ingest_ts")).alias("lead")
    with_running_max = split_groups(arrivals, keys=[], order=ARRIVAL_ORDER).running(
        {"newest": ("max", struct("event_time", "device_id", clock_lead))},
        include_current=False,
    )
    is_late = col("event_time") <= col("newest.event_time") - lit(delay)
    return (
        with_running_max.filter(col("newest").isNotNull())
        .groupBy(col("newest.device_id").alias("device_id"))
        .agg(
            count("*").alias("messages_led"),
            count_if(is_late).alias("readings_made_late"),
            length_in(F.max("newest.lead"), SECOND).alias("max_lead_seconds"),
        )
    )


def simulate_emitted_windows(readings: DataFrame) -> DataFrame:
    """Aggregate each closed sliding window from only the readings that arrived before it closed."""
    readings = materialize(readings.drop("device_location"))
    final_watermark = readings.select(
        F.max("event_time") - lit(WATERMARK_DELAY)
    ).scalar()
    is_closed = col("window_start") + lit(SLIDING_MINUTES.size) <= final_watermark
    on_time_panes = _summarize_windows(readings).filter(~col("too_late"))
    return as_aggregate_rows(
        merge_windows(on_time_panes, SLIDING_MINUTES).filter(is_closed), SLIDING_MINUTES
    )


def recompute_incomplete_windows(readings: DataFrame) -> DataFrame:
    """Recompute sliding windows that missed late readings, counting those in ``added_readings``."""
    late_count = F.sum(when(col("too_late"), col("row_count")))
    summaries = _summarize_windows(readings.drop("device_location"))
    windows = merge_windows(summaries, SLIDING_MINUTES, added_readings=late_count)
    incomplete = windows.filter(col("added_readings") > 0)
    return as_aggregate_rows(incomplete, SLIDING_MINUTES, "added_readings")


def compare_watermark_delays(
    readings: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count late readings and those dropped from one-minute windows, for each delay in seconds."""
    max_event_time = col("watermark")
    minute_end = period_start("event_time", MINUTE) + lit(MINUTE)
    arrivals = readings.select(*ARRIVAL_ORDER, "device_id", "event_time")
    lags = with_watermark(arrivals, delay=timedelta(0)).select(
        "device_id",
        (max_event_time - col("event_time")).alias("lag"),
        (max_event_time - minute_end).alias("minute_lag"),
    )
    count_exprs = [count("*").alias("readings")]
    result_structs = []
    for index, seconds in enumerate(delays):
        late_column = f"late_{index}"
        lost_column = f"lost_{index}"
        delay = lit(seconds * SECOND)
        count_exprs.append(count_if(col("lag") >= delay).alias(late_column))
        count_exprs.append(count_if(col("minute_lag") >= delay).alias(lost_column))
        result_structs.append(
            struct(
                lit(seconds).alias("delay_seconds"),
                _sum_or_zero("readings").alias("reading_count"),
                _sum_or_zero(late_column).alias("late_readings"),
                _sum_or_zero(lost_column).alias("lost_readings"),
                count_if(col(lost_column) > 0).alias("affected_devices"),
            )
        )
    by_machine = lags.groupBy("device_id").agg(*count_exprs)
    return by_machine.agg(array(*result_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))


def _with_missed_windows(readings: DataFrame) -> DataFrame:
    """Add ``watermark`` and ``missed``, the number of a reading's windows already closed."""
    watermark = col("watermark")
    event_time = col("event_time")
    slide = SLIDING_MINUTES.slide
    slides_behind = period_number(watermark, slide) - period_number(event_time, slide)
    missed_count = when(
        event_time < watermark, least(slides_behind, lit(WINDOWS_PER_READING))
    )
    return with_watermark(readings).withColumn("missed", missed_count.otherwise(0))


def _summarize_windows(readings: DataFrame) -> DataFrame:
    """Return pane summaries per sliding window, flagged ``too_late`` if it had already closed.

    A late reading always misses its earliest windows, so panes only need to track the missed count.
    """
    readings = materialize(readings)
    watermarked = _with_missed_windows(readings)
    panes = summarize_panes(
        watermarked, SLIDING_MINUTES.pane, keys=[*TYPED_SERIES_KEY, "missed"]
    )
    is_too_late = col("window_rank") < col("missed")
    return explode_panes_to_windows(panes, SLIDING_MINUTES, like=readings).withColumn(
        "too_late", is_too_late
    )
