"""Runs of consecutive rows in the same state (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from millrace.operators.blocks import BLOCK, Blocks


def collapse_runs(
    blocks: Blocks,
    state_col: str,
    *,
    max_gap: timedelta | None = None,
    min_rows: int = 1,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``state_col``.

    Runs are detected within each block. Only a block's first and last segments are then compared
    with those of other blocks, to merge runs that cross a block boundary.

    Args:
        blocks: Rows ordered by a single time column that is unique within a group.
        max_gap: Maximum time between consecutive rows in the same run.
        min_rows: Minimum run length; shorter runs are dropped.
        maxima: Columns whose maximum per run is returned under the same name.

    Returns:
        The keys, ``state_col``, ``started_at``, ``ended_at``, ``row_count`` and ``maxima``.
    """
    time = col(*blocks.order)
    block_window = blocks.window
    df = blocks.rows.withColumns(
        {"started_at": time, "ended_at": time, "row_count": lit(1)}
    )
    df = df.withColumns(
        {
            "_opens": lag(time).over(block_window).isNull(),
            "_closes": lead(time).over(block_window).isNull(),
            "_continues": _continues(block_window, state_col, max_gap),
        }
    )
    is_boundary = (col(BLOCK) > 0) & (col("_opens") | col("_closes"))
    runs = _merge(
        df.filter(col(state_col).isNotNull() | is_boundary), block_window, maxima
    )

    has_min_rows = col("row_count") >= min_rows
    if blocks.any_split:
        # An interior segment is already a complete run, so it gets its own window partition.
        interior_key = when(~is_boundary, col("started_at"))
        segments = runs.filter(has_min_rows | is_boundary).withColumn(
            "_inner", interior_key
        )
        window = Window.partitionBy(*blocks.keys, "_inner").orderBy("started_at")
        is_adjacent = col("_opens") & lag("_closes").over(window)
        segments = segments.withColumn(
            "_continues", is_adjacent & _continues(window, state_col, max_gap)
        )
        runs = _merge(segments, window, maxima)

    runs = runs.filter(col(state_col).isNotNull() & has_min_rows)
    return runs.select(
        *blocks.keys, state_col, "started_at", "ended_at", "row_count", *maxima
    )


def _continues(window: WindowSpec, state_col: str, max_gap: timedelta | None) -> Column:
    same_state = col(state_col) == lag(state_col).over(window)
    if max_gap is None:
        return same_state
    return same_state & (
        col("started_at") <= lag("ended_at").over(window) + lit(max_gap)
    )


def _merge(segments: DataFrame, window: WindowSpec, maxima: Sequence[str]) -> DataFrame:
    """Return the last segment of each run, with aggregates for the entire run.

    Uses running aggregates over the sorted segments. A groupBy would hold all of a task's runs in
    memory, and a frequently changing state produces about as many runs as rows.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_run_start = ~coalesce("_continues", lit(False))
    row_count = col("row_count")

    def value_at_run_start(value: Column) -> Column:
        return last(when(is_run_start, value), ignorenulls=True).over(cumulative_window)

    position_cols = {
        "_run": count_if(is_run_start).over(cumulative_window),
        "_reached": F.sum(row_count).over(cumulative_window),
        "_ends": lead(is_run_start, default=True).over(window),
    }
    aggregate_cols = {
        "started_at": value_at_run_start(col("started_at")),
        "_opens": value_at_run_start(col("_opens")),
        "row_count": col("_reached") - value_at_run_start(col("_reached") - row_count),
        # Structs compare by run number first, so the maximum always comes from the current run.
        **{
            name: F.max(struct("_run", name)).over(cumulative_window)[name]
            for name in maxima
        },
    }
    return (
        segments.withColumns(position_cols).withColumns(aggregate_cols).filter("_ends")
    )
