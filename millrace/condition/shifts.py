"""Detection of sustained shifts in a sensor's level or distribution."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    inline,
    least,
    pandas_udf,
    size,
    sort_array,
    struct,
    when,
)

from millrace.condition.specs import z_score, with_spec
from millrace.functions.times import timestamp_literal
from millrace.operators.blocks import split_groups
from millrace.operators.joins import join_lookup
from millrace.operators.recurrence import State, with_recurrence
from millrace.operators.series import filter_finite_readings, compute_hourly_means
from millrace.operators.shipping import register_pickle_by_value
from millrace.schemas import SERIES_KEY

register_pickle_by_value(__name__)

# CUSUM slack and alarm threshold, in nominal standard deviations. The threshold is slightly
# above 5 so that floating-point error cannot trigger an alarm for a sum of exactly 5.
CUSUM_SLACK = 1
CUSUM_THRESHOLD = 5.000001
ROUNDING_MARGIN = 1e-6
# With fewer segments than this, per-step NumPy overhead outweighs the benefit of vectorizing.
MIN_VECTORIZED_SEGMENTS = 32

# Minimum segment length in observed hours, and minimum split gain in nominal variances.
MIN_SEGMENT_HOURS = 24
MIN_GAIN_VARIANCES = 25


def detect_cusum_alarms(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Return the readings that trigger a two-sided CUSUM alarm, resetting after each alarm."""
    z_scores = with_spec(filter_finite_readings(readings), specs).select(
        *SERIES_KEY, "event_time", z_score().alias("offset")
    )
    blocks = split_groups(z_scores, SERIES_KEY, ["event_time"], like=readings)
    signal = col("signal")
    return (
        with_recurrence(blocks, "offset", _compute_cusum_signals, "signal")
        .where(signal.isNotNull())
        .select(
            *SERIES_KEY,
            "event_time",
            when(signal > 0, "high").otherwise("low").alias("direction"),
            F.abs(signal).alias("cusum_val"),
        )
    )


def _compute_cusum_signals(
    offsets: np.ndarray, state: State
) -> tuple[np.ndarray, State]:
    """Return the signals (high sum or negated low sum at alarms, else NaN) and final state."""
    signals = np.full(len(offsets), np.nan)
    pos, ends = _find_candidate_segments(offsets, state or (0.0, 0.0))
    high, low = np.where(pos == 0, np.c_[list(state or (0.0, 0.0))], 0.0)
    final_state = (0.0, 0.0)
    # Segments are independent, so vectorize each step across all of them.
    while len(pos) > MIN_VECTORIZED_SEGMENTS:
        high = np.maximum(0.0, high + offsets[pos] - CUSUM_SLACK)
        low = np.maximum(0.0, low - offsets[pos] - CUSUM_SLACK)
        is_alarm = np.maximum(high, low) > CUSUM_THRESHOLD
        signals[pos[is_alarm]] = np.where(high > low, high, -low)[is_alarm]
        high[is_alarm] = low[is_alarm] = 0.0
        pos += 1
        if pos[-1] == len(offsets):
            final_state = high[-1].item(), low[-1].item()
        high, low, pos, ends = (values[pos < ends] for values in (high, low, pos, ends))
    for start, end, *sums in zip(pos, ends, high.tolist(), low.tolist()):
        segment_state = _scan_segment(offsets[start:end], *sums, signals[start:end])
        final_state = segment_state if end == len(offsets) else final_state
    return signals, final_state


def _find_candidate_segments(
    offsets: np.ndarray, state: State
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of segments that may contain an alarm, plus the last one.

    CUSUM without resets has a closed form and is an upper bound on the actual sums. Where both
    bounds are zero despite the rounding margin, the actual sums are too, and a new segment begins.
    """
    # An offset this large triggers an alarm from any state, so clipping keeps the bounds valid.
    limit = 2 * (CUSUM_THRESHOLD + CUSUM_SLACK)
    increments = (
        np.outer([1, -1], offsets.clip(-limit, limit)) - CUSUM_SLACK + ROUNDING_MARGIN
    )
    cumsums = np.cumsum(increments, axis=1) + np.c_[list(state)]
    upper_bound = (cumsums - np.minimum.accumulate(np.minimum(cumsums, 0), axis=1)).max(
        axis=0
    )
    starts = np.append(0, np.flatnonzero(upper_bound[:-1] == 0) + 1)
    is_candidate = np.maximum.reduceat(upper_bound, starts) > CUSUM_THRESHOLD
    is_candidate[-1] = True
    return starts[is_candidate], np.append(starts[1:], len(offsets))[is_candidate]


def _scan_segment(
    offsets: np.ndarray, high: float, low: float, signals: np.ndarray
) -> State:
    """Run scalar CUSUM on a segment left by the vectorized pass, updating ``signals`` in place."""
    for index, offset in enumerate(offsets.tolist()):
        high = max(0.0, high + offset - CUSUM_SLACK)
        low = max(0.0, low - offset - CUSUM_SLACK)
        if max(high, low) > CUSUM_THRESHOLD:
            signals[index] = high if high > low else -low
            high = low = 0.0
    return high, low


def compute_ks_distances(
    readings: DataFrame, split: datetime, min_values: int = 20
) -> DataFrame:
    """Compute each series' exact Kolmogorov-Smirnov distance, before versus after ``split``."""
    finite_df = filter_finite_readings(readings)
    is_earlier = col("event_time") < timestamp_literal(split)
    earlier_count = count_if(is_earlier)
    recent_count = count_if(~is_earlier)
    totals = (
        finite_df.groupBy(*SERIES_KEY)
        .agg(earlier_count.alias("earlier_count"), recent_count.alias("recent_count"))
        .where(least("earlier_count", "recent_count") >= min_values)
    )
    counts = finite_df.groupBy(*SERIES_KEY, "sensor_val").agg(
        earlier_count.alias("earlier"), recent_count.alias("recent")
    )
    cumulative_counts = split_groups(
        counts, SERIES_KEY, ["sensor_val"], like=finite_df
    ).running({period: ("sum", col(period)) for period in ("earlier", "recent")})
    cdf_diff = col("earlier") / col("earlier_count") - col("recent") / col(
        "recent_count"
    )
    return (
        join_lookup(cumulative_counts, totals, SERIES_KEY)
        .groupBy(*totals.columns)
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
    )


def detect_level_changes(readings: DataFrame, specs: DataFrame) -> DataFrame:
    """Detect change points in each series by binary segmentation of its hourly means."""
    sorted_hours = sort_array(collect_list(struct("hour_start", "hourly_val")))
    series = (
        compute_hourly_means(readings)
        .groupBy(*SERIES_KEY)
        .agg(sorted_hours.alias("hours"))
    )
    change_points_udf = pandas_udf(
        _find_change_points_batch,
        "array<struct<position:int, mean_before:double, mean_after:double>>",
    )
    min_gain = MIN_GAIN_VARIANCES * col("nominal_sd") ** 2
    return (
        with_spec(series.where(size("hours") >= 2 * MIN_SEGMENT_HOURS), specs)
        .select(
            *SERIES_KEY,
            "hours",
            inline(change_points_udf("hours.hourly_val", min_gain)),
        )
        .select(
            *SERIES_KEY,
            get("hours", "position")["hour_start"].alias("change_hour"),
            "mean_before",
            "mean_after",
        )
    )


def _find_change_points_batch(lists: pd.Series, min_gains: pd.Series) -> pd.Series:
    return pd.Series(map(_find_change_points, lists, min_gains))


def _find_change_points(levels: np.ndarray, min_gain: float) -> list[dict]:
    change_points = []
    pending_segments = [(0, len(levels))]
    while pending_segments:
        start, end = pending_segments.pop()
        if left_size := _find_best_split(levels[start:end], min_gain):
            change_points.append(start + left_size)
            pending_segments += [(start, start + left_size), (start + left_size, end)]
    change_points.sort()
    means = [segment.mean() for segment in np.split(levels, change_points)]
    return [
        {"position": position, "mean_before": before, "mean_after": after}
        for position, before, after in zip(change_points, means, means[1:])
    ]


def _find_best_split(levels: np.ndarray, min_gain: float) -> int | None:
    """Return the split index with the highest gain, or None if no gain exceeds ``min_gain``."""
    left_sizes = np.arange(MIN_SEGMENT_HOURS, len(levels) - MIN_SEGMENT_HOURS + 1)
    residual_sums = np.cumsum(levels - levels.mean())[left_sizes - 1]
    gains = residual_sums**2 * len(levels) / (left_sizes * (len(levels) - left_sizes))
    if not gains.max(initial=0) > min_gain:
        return None
    # Treat gains within floating-point tolerance as ties and choose the earliest split.
    return int(
        left_sizes[np.argmax(np.isclose(gains, gains.max(), rtol=1e-12, atol=0))]
    )
