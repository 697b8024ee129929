"""Dominant periods of unevenly sampled, high-rate readings, using a least-squares periodogram.

Fitting a constant plus a sinusoid needs only a few sums per period. These sums are mergeable, so a
high-volume sensor's hour is split into slices of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    flatten,
    pmod,
    struct,
    xxhash64,
)

from millrace.functions.times import HOUR, micros, period_start
from millrace.operators.blocks import rows_per_task
from millrace.operators.joins import join_lookup
from millrace.operators.series import filter_finite_readings
from millrace.operators.shipping import register_pickle_by_value
from millrace.operators.sizes import get_shuffle_partitions
from millrace.schemas import SERIES_KEY

register_pickle_by_value(__name__)

MICROS = 1_000_000
PERIOD_SECONDS = np.arange(10, 201)
MIN_VALUES = 30
SLICE_VALUES = 4_096
# Eigenvectors of the sinusoid terms with per-sample variance below this are excluded from the fit.
FLATNESS_TOLERANCE = 1e-13


def find_dominant_periods(readings: DataFrame) -> DataFrame:
    """Return the best-fitting period and its explained variance ratio for each series and hour.

    An hour needs at least `MIN_VALUES` finite values that are not all equal. Only periods that fit
    between its first and last sample are considered.
    """
    group_keys = [*SERIES_KEY, "hour_start"]
    value = col("sensor_val")
    hour = period_start("event_time", HOUR)
    values = filter_finite_readings(readings).select(
        *SERIES_KEY,
        hour.alias("hour_start"),
        micros(col("event_time") - hour).alias("time"),
        value,
    )
    hourly_stats = (
        values.groupBy(group_keys)
        .agg(
            F.count("*").alias("value_count"),
            (F.max("time") - F.min("time")).alias("span"),
            (F.min(value) / 2).alias("low"),
            (F.max(value) / 2).alias("high"),
        )
        .filter((col("value_count") >= MIN_VALUES) & (col("low") < col("high")))
        .filter(col("span") >= int(PERIOD_SECONDS[0]) * MICROS)
    )
    slice_size = min(SLICE_VALUES, rows_per_task(readings.sparkSession, 0))
    num_slices = ceil(col("value_count") / slice_size)
    scaled = (value / 2 - col("low")) / (col("high") - col("low")) - 0.5
    # Slices are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    slices = (
        join_lookup(values, hourly_stats, group_keys)
        .withColumns({"slice": pmod(xxhash64("time"), num_slices), "y": scaled})
        .repartition(
            get_shuffle_partitions(readings.sparkSession), *group_keys, "slice"
        )
        .groupBy(*group_keys, "value_count", "span", "slice")
        .agg(collect_list(struct("time", "y")).alias("samples"))
    )
    fit_schema = "period_seconds int, explained_share double"

    def select_fit(df: DataFrame, best_fit: Column) -> DataFrame:
        return df.withColumn("best", best_fit).select(
            *group_keys, "value_count", "best.*"
        )

    partial_sums = (
        slices.filter(num_slices > 1)
        .withColumn("sums", arrow_udf(_slice_sums, "array<double>")("samples"))
        .groupBy(*group_keys, "value_count", "span")
        .agg(flatten(collect_list("sums")).alias("sums"))
    )
    single_slice_fits = select_fit(
        slices.filter(num_slices == 1),
        arrow_udf(_fit_samples, fit_schema)("samples", "span"),
    )
    return single_slice_fits.union(
        select_fit(partial_sums, arrow_udf(_fit_sums, fit_schema)("sums", "span"))
    )


def _regression_sums(samples: pa.ListScalar) -> np.ndarray:
    """Compute the Gram matrix of (1, cosine, sine, value) for each candidate period."""
    time, y = map(np.asarray, samples.values.flatten())
    periods = PERIOD_SECONDS[:, None] * MICROS
    phase = time % periods * (2 * np.pi / periods)
    terms = np.stack(np.broadcast_arrays(1.0, np.cos(phase), np.sin(phase), y), axis=1)
    return terms @ terms.transpose(0, 2, 1)


def _fit_best_period(sums: np.ndarray, span: int) -> dict:
    sums = sums[PERIOD_SECONDS * MICROS <= span]
    count = sums[0, 0, 0]
    centred_sums = sums[:, 1:, 1:] - sums[:, 1:, :1] * sums[:, :1, 1:] / count
    eigenvalues, eigenvectors = np.linalg.eigh(centred_sums[:, :2, :2])
    projections = np.einsum("pij,pi->pj", eigenvectors, centred_sums[:, :2, 2])
    explained = projections**2 / np.where(
        eigenvalues > FLATNESS_TOLERANCE * count, eigenvalues, np.inf
    )
    r_squared = (explained.sum(axis=1) / centred_sums[:, 2, 2]).clip(0, 1)
    return {
        "period_seconds": PERIOD_SECONDS[r_squared.argmax()],
        "explained_share": r_squared.max(),
    }


def _fit_periods(all_sums, spans: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"period_seconds": pa.int32(), "explained_share": pa.float64()}
    )
    return pa.array(
        list(map(_fit_best_period, all_sums, spans.to_pylist())), result_type
    )


def _slice_sums(samples: pa.Array) -> pa.Array:
    return pa.array(
        [_regression_sums(row).ravel() for row in samples], pa.list_(pa.float64())
    )


def _fit_samples(samples: pa.Array, spans: pa.Array) -> pa.Array:
    return _fit_periods(map(_regression_sums, samples), spans)


def _fit_sums(sums: pa.Array, spans: pa.Array) -> pa.Array:
    shape = -1, len(PERIOD_SECONDS), 4, 4
    return _fit_periods(
        (np.asarray(row.values).reshape(shape).sum(axis=0) for row in sums), spans
    )
