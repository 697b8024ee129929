"""Pushdown filters for looking up the keys of a small batch in a large table.

A micro-batch holds the latest readings of all machines, and may include a week of data replayed by
one restarted machine. A single time range covering both would scan that week for the whole fleet,
so hours that contain only a few machines are also filtered by device ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from millrace.functions.times import HOUR, period_start

# Limits on the size of the filter. Exceeding them only makes it less selective.
MAX_LISTED_DEVICES = 200
MAX_CLAUSES = 64


def compute_hourly_scan_bounds(
    df: DataFrame,
    time_col: str,
    device_col: str | None,
    *group_cols: Column,
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Compute scan bounds per group and hour, padding each timestamp in ``df`` by ``margin``.

    Returns:
        ``group_cols`` plus, as strings, ``first`` and ``last`` time and ``devices`` (if few).
    """
    timestamp = col(time_col)
    bound_cols = ("_from", "_to")
    ranges = df.filter(timestamp.isNotNull()).withColumns(
        dict.fromkeys(bound_cols, timestamp)
    )
    if margin:
        padded = {"_from": timestamp - lit(margin), "_to": timestamp + lit(margin)}
        ranges = ranges.withColumns(padded).withColumn(
            time_col, explode(array(*bound_cols))
        )
    ids = sort_array(collect_set(device_col or lit(None).cast("long"))).cast(
        "array<string>"
    )
    hourly_bounds = ranges.groupBy(
        *group_cols, period_start(time_col, HOUR).alias("hour")
    ).agg(
        F.min("_from").cast("string").alias("first"),
        F.max("_to").cast("string").alias("last"),
        when(size(ids).between(1, MAX_LISTED_DEVICES), array_join(ids, ",")).alias(
            "devices"
        ),
    )
    return hourly_bounds.drop("hour")


def build_pushdown_filter(
    bounds: Sequence[Row], time_col: str, device_col: str | None
) -> Column:
    """Build a pushdown filter covering at least the ranges from `compute_hourly_scan_bounds`."""
    device_lists = {hour.devices for hour in bounds if hour.devices}
    merged_ids = None
    if len(device_lists) > MAX_CLAUSES // 2:
        merged_ids = ",".join(
            sorted({device for ids in device_lists for device in ids.split(",")})
        )
    ranges: dict[tuple[str | None, str], tuple[str, str]] = {}
    for hour in bounds:
        key = (
            (merged_ids or hour.devices, "")
            if hour.devices
            else (None, hour.first.split()[0])
        )
        start, end = ranges.get(key, (hour.first, hour.last))
        ranges[key] = min(start, hour.first), max(end, hour.last)
    if len(ranges) > MAX_CLAUSES:
        return lit(True)
    clauses = [
        f"{time_col} >= TIMESTAMP_NTZ'{start}' AND {time_col} <= TIMESTAMP_NTZ'{end}'"
        + (f" AND {device_col} IN ({devices})" if devices else "")
        for (devices, _), (start, end) in ranges.items()
    ]
    return expr(" OR ".join(clauses) or "false")
