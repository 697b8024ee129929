"""Trailing window aggregates evaluated at given timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from millrace.functions.times import micros, period_start
from millrace.operators.blocks import split_groups
from millrace.operators.joins import join_lookup
from millrace.scratch import materialize


def compute_trailing_aggregates(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    aggregates: Mapping[str, tuple[str, Column]],
    *,
    include_end: bool,
) -> DataFrame:
    """For each probe row, aggregate the events with matching keys in its ``lookback`` window.

    A range join would pair every probe with every nearby event, which is quadratic for a hot key.
    Instead, time is bucketed into periods of length ``lookback``. Each window then consists of the
    head of the probe's period and the tail of the previous one, computed as forward and backward
    running aggregates. The cost is linear in the number of probes and events.

    Args:
        probes: Distinct rows with the keys and ``event_time``; all columns are preserved.
        events: Rows with the keys and ``event_time``.
        aggregates: Maps each output name to ("sum", "min" or "max", expression over ``events``).
            The result is null for a probe with no matching events.
        include_end: Whether to include events at the probe's timestamp. The start of the window
            is always inclusive.
    """
    group_cols = [*keys, "_period", "_is_tail"]
    probe_passes = _duplicate_for_passes(
        materialize(probes), lookback, tail_shift=timedelta(0)
    ).select(
        *group_cols,
        "_position",
        when(col("_is_tail") | lit(include_end), 1).otherwise(-1).alias("_tie"),
        struct(*probes.columns).alias("_probe"),
    )
    event_passes = _duplicate_for_passes(events, lookback, tail_shift=lookback).select(
        *group_cols,
        "_position",
        lit(0).alias("_tie"),
        *(expr.alias(name) for name, (_, expr) in aggregates.items()),
    )
    probe_groups = probe_passes.select(*group_cols).distinct()
    timeline = join_lookup(
        event_passes, probe_groups, group_cols, "left_semi"
    ).unionByName(probe_passes, allowMissingColumns=True)
    # Salt with a hash so that probes with the same timestamp can be split across blocks.
    timeline = materialize(timeline.withColumn("_spread", F.hash("_probe")))
    running_aggs = split_groups(
        timeline, group_cols, ["_position", "_tie", "_spread"]
    ).running({name: (func, col(name)) for name, (func, _) in aggregates.items()})
    return (
        running_aggs.filter(col("_tie") != 0)
        .select("_probe.*", *aggregates)
        .groupBy(*probes.columns)
        .agg(
            *(
                F.expr(f"{func}({name}) AS {name}")
                for name, (func, _) in aggregates.items()
            )
        )
    )


def _duplicate_for_passes(
    df: DataFrame, lookback: timedelta, tail_shift: timedelta
) -> DataFrame:
    """Emit each row twice: once for the forward pass over a period, once for the backward pass."""
    start = col("_period")
    is_tail = col("_is_tail")
    offset = micros(col("event_time") - start)
    return (
        df.withColumn("_period", period_start("event_time", lookback))
        .withColumn("_position", offset)
        .withColumn("_is_tail", explode(lit([False, True])))
        .withColumns(
            {
                "_period": when(is_tail, start + lit(tail_shift)).otherwise(start),
                "_position": when(is_tail, -1).otherwise(1) * col("_position"),
            }
        )
    )
