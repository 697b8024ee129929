"""Batch tumbling and sliding window aggregates, built from mergeable partial aggregates.

Rows are pre-aggregated per pane, the largest period that never crosses a window boundary.
Overlapping windows then replicate the partials instead of the rows, after the final shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, window

from millrace.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    format_duration,
    numbered_period_start,
    period_number,
    period_start,
)
from millrace.functions.values import floor_divide
from millrace.operators.sizes import estimate_task_count
from millrace.schemas import AGGREGATES, TYPED_SERIES_KEY

# Number of consecutive windows per key that are computed together in one task.
WINDOWS_PER_CHUNK = 1000


@dataclass(frozen=True)
class Windows:
    """Windows [start, start + size) that start at multiples of ``slide`` since the Unix epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def label(self) -> str:
        return "tumbling" if self.slide == self.size else "sliding"

    @property
    def pane(self) -> timedelta:
        return (
            math.gcd(self.size // MICROSECOND, self.slide // MICROSECOND) * MICROSECOND
        )

    def containing(self, time_col: Column | str) -> Column:
        """Return the windows containing ``time_col`` as (start, end) structs, one row each."""
        return window(time_col, format_duration(self.size), format_duration(self.slide))


@dataclass(frozen=True)
class Aggregate:
    """An aggregate that can be computed by merging partial results.

    Attributes:
        partials: Maps each partial column to ("sum", "min" or "max", SQL expression over a row).
        results: Maps each output column to a SQL expression over the merged partial columns.
    """

    partials: Mapping[str, tuple[str, str]]
    results: Mapping[str, str]

    def summarize(self) -> list[Column]:
        return [
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in self.partials.items()
        ]

    def merge(self) -> list[Column]:
        return [
            F.expr(f"{func}({name}) AS {name}")
            for name, (func, _) in self.partials.items()
        ]

    def finish(self) -> list[Column]:
        return [F.expr(f"{expr} AS {name}") for name, expr in self.results.items()]


SLIDING_MINUTES = Windows(size=MINUTE, slide=10 * SECOND)
TUMBLING_MINUTES = Windows(size=MINUTE, slide=MINUTE)
# How far a reading may lag behind the latest event time before its windows are finalized.
WATERMARK_DELAY = 5 * SECOND

# Mean, min and max of the non-null values, plus the total row count.
LEVELS = Aggregate(
    partials={
        "value_sum": ("sum", "sensor_val"),
        "value_count": ("sum", "IF(sensor_val IS NULL, 0, 1)"),
        "least_val": ("min", "sensor_val"),
        "greatest_val": ("max", "sensor_val"),
        "row_count": ("sum", "1"),
    },
    results={
        "average_val": "try_divide(value_sum, value_count)",
        "min_val": "least_val",
        "max_val": "greatest_val",
        "reading_count": "row_count",
    },
)

# Legacy stored windows initialized min and max to zero; this reproduces them for comparison.
ZERO_SEEDED_LEVELS = replace(
    LEVELS,
    results={
        **LEVELS.results,
        "min_val": "least(least_val, 0D)",
        "max_val": "greatest(greatest_val, 0D)",
    },
)


def summarize_panes(
    df: DataFrame,
    pane_size: timedelta,
    aggregate: Aggregate = LEVELS,
    keys: Sequence[str] = TYPED_SERIES_KEY,
) -> DataFrame:
    """Compute partial aggregates per key and ``pane_start``, based on ``event_time``."""
    pane_start = period_start("event_time", pane_size).alias("pane_start")
    return df.groupBy(pane_start, *keys).agg(*aggregate.summarize())


def explode_panes_to_windows(
    panes: DataFrame,
    windows: Windows,
    keys: Sequence[str] = TYPED_SERIES_KEY,
    like: DataFrame | None = None,
) -> DataFrame:
    """Replicate each pane's partial aggregates for every window that covers it.

    Panes are first repartitioned by key and chunk, so `merge_windows` finds all rows for a window
    in one partition. A chunk has a fixed number of panes, even for a hot key. The task count is
    based on the exploded row count, which the shuffle size does not reflect.

    Args:
        like: A DataFrame that is cheaper to count than ``panes`` and has at least as many rows,
            such as its source.

    Returns:
        The exploded rows. ``window_rank`` numbers each pane's windows from 0, earliest first.
    """
    size = windows.size // windows.pane
    slide = windows.slide // windows.pane
    pane, first, last = map(col, ("_pane", "_first_window", "_last_window"))
    chunk_ids = sequence(
        *(floor_divide(bound, WINDOWS_PER_CHUNK) for bound in (first, last))
    )
    chunk_start = col("_stretch") * WINDOWS_PER_CHUNK
    window_ids = sequence(
        greatest(first, chunk_start), least(last, chunk_start + WINDOWS_PER_CHUNK - 1)
    )
    estimated_rows = (panes if like is None else like).count() * math.ceil(size / slide)
    return (
        panes.withColumn("_pane", period_number(col("pane_start"), windows.pane))
        .withColumn("_first_window", floor_divide(pane - size, slide) + 1)
        .withColumn("_last_window", floor_divide(pane, slide))
        .withColumn("_stretch", explode(chunk_ids))
        .repartition(
            estimate_task_count(panes.sparkSession, estimated_rows), *keys, "_stretch"
        )
        .withColumn("_window", explode(window_ids))
        .withColumn("window_rank", col("_window") - first)
    )


def merge_windows(
    exploded_df: DataFrame,
    windows: Windows,
    aggregate: Aggregate = LEVELS,
    keys: Sequence[str] = TYPED_SERIES_KEY,
    **extra_aggs: Column,
) -> DataFrame:
    """Merge the output of `explode_panes_to_windows` into per-window results and ``extra_aggs``."""
    extra_cols = [expr.alias(name) for name, expr in extra_aggs.items()]
    merged_df = exploded_df.groupBy(*keys, "_stretch", "_window").agg(
        *aggregate.merge(), *extra_cols
    )
    window_start = numbered_period_start(col("_window"), windows.slide).alias(
        "window_start"
    )
    return merged_df.select(window_start, *keys, *aggregate.finish(), *extra_aggs)


def aggregate_by_window(
    df: DataFrame,
    windows: Windows,
    aggregate: Aggregate = LEVELS,
    keys: Sequence[str] = TYPED_SERIES_KEY,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate`` per key and ``window_start``, based on ``event_time``.

    For overlapping windows, tasks are sized by counting ``df``, or ``like`` if provided.
    """
    panes = summarize_panes(df, windows.pane, aggregate, keys)
    if windows.pane == windows.size:
        return panes.select(
            col("pane_start").alias("window_start"), *keys, *aggregate.finish()
        )
    exploded_df = explode_panes_to_windows(
        panes, windows, keys, like=df if like is None else like
    )
    return merge_windows(exploded_df, windows, aggregate, keys)


def as_aggregate_rows(
    stats_df: DataFrame, windows: Windows, *extra_cols: str
) -> DataFrame:
    """Add ``window_type`` and cast to the aggregate table schema, keeping ``extra_cols``."""
    columns = [
        col(name).cast(data_type) for name, data_type in AGGREGATES.columns.items()
    ]
    return stats_df.withColumn("window_type", lit(windows.label)).select(
        *columns, *extra_cols
    )
