"""Per-sensor baselines (mean and standard deviation) computed from historical readings."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    nullif,
    pandas_udf,
    try_divide,
)

from millrace.functions.times import timestamp_literal
from millrace.functions.values import sample_sd
from millrace.operators.blocks import rows_per_task
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings
from millrace.operators.shipping import register_pickle_by_value
from millrace.schemas import SERIES_KEY, TableSchema
from millrace.scratch import materialize

register_pickle_by_value(__name__)

OUTLIER_SDS = 3
MAX_CLIP_ITERATIONS = 10

BASELINES = TableSchema(
    columns={
        "device_id": "bigint",
        "sensor_type": "string",
        "baseline_mean": "double",
        "baseline_sd": "double",
    },
    key=SERIES_KEY,
)

_CLIPPED = TableSchema(
    columns={
        "value_count": "bigint",
        "kept_count": "bigint",
        "clip_rounds": "int",
        "clipped_mean": "double",
        "clipped_sd": "double",
    }
)


def z_score() -> Column:
    """Return the value's z-score against its baseline, or null if the standard deviation is zero."""
    return try_divide(col("sensor_val") - col("baseline_mean"), "baseline_sd")


def history_baselines(
    readings: DataFrame, end: datetime, min_values: int = 30
) -> DataFrame:
    """Compute each series' mean and standard deviation from readings before ``end``.

    Constant series and those with fewer than ``min_values`` finite values are excluded.
    """
    return (
        filter_finite_readings(readings)
        .where(col("event_time") < timestamp_literal(end))
        .groupBy(*SERIES_KEY)
        .agg(
            avg("sensor_val").alias("baseline_mean"),
            sample_sd("sensor_val").alias("baseline_sd"),
            count("*").alias("value_count"),
        )
        .where((col("value_count") >= min_values) & (col("baseline_sd") > 0))
        .select(*BASELINES.columns)
    )


def clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute each series' mean and standard deviation after iterative sigma clipping.

    Rows are counted per series first. A series within the `rows_per_task` limit is clipped in a
    single task. Larger series are never collected: each iteration is one distributed aggregation.
    """
    values = filter_finite_readings(readings).select(*SERIES_KEY, "sensor_val")
    max_rows = rows_per_task(readings.sparkSession, readings.count())
    large_series = materialize(
        values.groupBy(*SERIES_KEY).count().where(col("count") > max_rows).drop("count")
    )
    clip_udf = pandas_udf(_clip_lists, _CLIPPED.ddl)
    clipped = (
        join_lookup(values, large_series, SERIES_KEY, "left_anti")
        .groupBy(*SERIES_KEY)
        .agg(collect_list("sensor_val").alias("values"))
        .select(*SERIES_KEY, clip_udf("values").alias("clipped"))
        .select(*SERIES_KEY, "clipped.*")
    )
    if large_series.isEmpty():
        return clipped
    large_series_values = join_lookup(values, large_series, SERIES_KEY, "left_semi")
    return clipped.unionByName(_clip_by_aggregation(large_series_values))


def _clip_lists(lists: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(_clip, lists), columns=range(5))


def _clip(values: np.ndarray) -> tuple:
    inliers, iterations = values, 0
    while iterations < MAX_CLIP_ITERATIONS and np.ptp(inliers) > 0:
        next_inliers = inliers[
            np.abs(inliers - inliers.mean()) <= OUTLIER_SDS * inliers.std(ddof=1)
        ]
        if len(next_inliers) in (0, len(inliers)):
            break
        inliers, iterations = next_inliers, iterations + 1
    stddev = (
        None
        if len(inliers) == 1
        else inliers.std(ddof=1) if np.ptp(inliers) > 0 else 0.0
    )
    return len(values), len(inliers), iterations, inliers.mean(), stddev


def _clip_by_aggregation(readings: DataFrame) -> DataFrame:
    """Sigma-clip each series using distributed aggregations.

    The inliers always form an interval, so a lower and upper bound per series identify them.
    """
    values = materialize(readings.select(*SERIES_KEY, "sensor_val"))
    mean = avg("sensor_val")
    stddev = sample_sd("sensor_val")
    threshold = OUTLIER_SDS * nullif(stddev, lit(0.0))
    statistics = [
        count("*").alias("kept_count"),
        mean.alias("clipped_mean"),
        stddev.alias("clipped_sd"),
        greatest(mean - threshold, F.min("sensor_val")).alias("low"),
        least(mean + threshold, F.max("sensor_val")).alias("high"),
        (
            (F.min("sensor_val") < mean - threshold)
            | (F.max("sensor_val") > mean + threshold)
        )
        .eqNullSafe(True)
        .alias("has_outliers"),
    ]
    initial_cols = {"value_count": col("kept_count"), "clip_rounds": lit(0)}
    state = materialize(
        values.groupBy(*SERIES_KEY).agg(*statistics).withColumns(initial_cols)
    )
    for _ in range(MAX_CLIP_ITERATIONS):
        if state.where("has_outliers").isEmpty():
            break
        updated_state = (
            join_lookup(values, state.where("has_outliers"), SERIES_KEY)
            .where(col("sensor_val").between(col("low"), col("high")))
            .groupBy(
                *SERIES_KEY,
                "value_count",
                (col("clip_rounds") + 1).alias("clip_rounds"),
            )
            .agg(*statistics)
        )
        state = materialize(updated_state.unionByName(state.where("NOT has_outliers")))
    return state.select(*SERIES_KEY, *_CLIPPED.columns)
