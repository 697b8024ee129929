"""Aggregates computed in batch from stored raw readings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, lit

from millrace.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    in_range,
    period_number,
    period_start,
)
from millrace.operators.series import filter_finite_readings
from millrace.operators.sizes import estimate_task_count, tasks_sized_for
from millrace.operators.windows import (
    LEVELS,
    SLIDING_MINUTES,
    as_aggregate_rows,
    summarize_panes,
    aggregate_by_window,
)
from millrace.schemas import TYPED_SERIES_KEY, TableSchema
from millrace.sources.tables import KeyedTable

# Each grain's duration is a multiple of the stored pane duration.
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

PANES = TableSchema(
    columns={
        "pane_start": "timestamp_ntz",
        "device_id": "bigint",
        "device_type": "string",
        "sensor_type": "string",
        "value_sum": "double",
        "value_count": "bigint",
        "least_val": "double",
        "greatest_val": "double",
        "row_count": "bigint",
    },
    key=("pane_start", *TYPED_SERIES_KEY),
    time_column="pane_start",
)


def store_panes(readings: DataFrame, panes: KeyedTable) -> None:
    """Upsert the sum, min, max and count of the finite readings in each 10-second pane."""
    with tasks_sized_for(readings):
        panes.upsert(
            summarize_panes(filter_finite_readings(readings), SLIDING_MINUTES.pane)
        )


def roll_up(panes: DataFrame, grains: Mapping[str, timedelta] = GRAINS) -> DataFrame:
    """Roll up the panes' partial aggregates to every grain in one scan and one shuffle.

    Panes are repartitioned by series and time bucket before being exploded per grain. Buckets
    align with every grain, and their pane count is bounded regardless of the series' event rate.
    """
    bucket_size = (
        math.lcm(*(duration // MICROSECOND for duration in grains.values()))
        * MICROSECOND
    )
    num_partitions = estimate_task_count(
        panes.sparkSession, panes.count() * len(grains)
    )
    panes = panes.withColumn(
        "_stretch", period_number(F.col("pane_start"), bucket_size)
    )
    panes = panes.repartition(num_partitions, *TYPED_SERIES_KEY, "_stretch")
    for grain, duration in grains.items():
        panes = panes.withColumn(grain, period_start("pane_start", duration))
    period_starts = create_map(
        *(col for grain in grains for col in (lit(grain), F.col(grain)))
    )
    group_cols = ["grain", "period_start", *TYPED_SERIES_KEY]
    return (
        panes.select("*", explode(period_starts).alias("grain", "period_start"))
        .groupBy(*group_cols, "_stretch")
        .agg(*LEVELS.merge())
        .select(*group_cols, *LEVELS.finish())
    )


def backfill_sliding(
    readings: DataFrame, aggregates: KeyedTable, start: datetime, end: datetime
) -> None:
    """Recompute the sliding windows that start in [start, end) and upsert them."""
    input_readings = readings.filter(
        in_range("event_time", start, end + SLIDING_MINUTES.size)
    )
    windows = aggregate_by_window(
        filter_finite_readings(input_readings), SLIDING_MINUTES
    )
    windows_in_range = windows.filter(in_range("window_start", start, end))
    with tasks_sized_for(readings):
        aggregates.upsert(as_aggregate_rows(windows_in_range, SLIDING_MINUTES))
