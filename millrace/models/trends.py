"""Long-term drift trends and day-ahead forecasts for each sensor."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    pandas_udf,
    posexplode,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
)

from millrace.functions.times import DAY, HOUR, in_range, length_in, timestamp_literal
from millrace.operators.series import compute_hourly_means
from millrace.operators.shipping import register_pickle_by_value
from millrace.schemas import SERIES_KEY

register_pickle_by_value(__name__)

MIN_HOURS = 24
PROFILE_HISTORY = 7 * DAY


def fit_drift_trends(readings: DataFrame, now: datetime) -> DataFrame:
    """Fit a least-squares line to each series' hourly means and estimate its level at ``now``."""
    series_window = Window.partitionBy(*SERIES_KEY)
    level, day = col("hourly_val"), col("day")
    coefficients = {
        "slope_per_day": regr_slope(level, day).over(series_window),
        "current_level": regr_intercept(level, day).over(series_window),
    }
    # Compute residuals per row, since subtracting variances loses precision on a close fit.
    residual = level - (col("current_level") + col("slope_per_day") * day)
    return (
        compute_hourly_means(readings)
        .withColumn("day", length_in(col("hour_start") - timestamp_literal(now), DAY))
        .withColumns(coefficients)
        .groupBy(*SERIES_KEY, *coefficients)
        .agg(
            count("*").alias("hour_count"), sqrt(avg(residual**2)).alias("residual_rms")
        )
        .where(col("hour_count") >= MIN_HOURS)
        .select(*SERIES_KEY, "hour_count", *coefficients, "residual_rms")
    )


def forecast_day(readings: DataFrame, day: datetime) -> DataFrame:
    """Forecast the 24 hours from midnight ``day`` using earlier readings, and include the actuals.

    The forecast is the series' latest level plus its daily seasonal profile from the past week.
    Both are medians, so they are robust to spikes and breakdowns. ``baseline_val`` is the mean of
    all earlier hours, a naive forecast for comparison.
    """
    hours = compute_hourly_means(
        readings.where(col("event_time") < timestamp_literal(day + DAY))
    )
    level = col("hourly_val")
    is_past = col("hour_start") < timestamp_literal(day)
    in_last_week = in_range("hour_start", day - PROFILE_HISTORY, day)
    hour_of_day = F.hour("hour_start").alias("hour_of_day")
    entry = struct("hour_start", hour_of_day, level)
    series = hours.groupBy(*SERIES_KEY).agg(
        avg(when(is_past, level)).alias("baseline_val"),
        sort_array(collect_list(when(in_last_week, entry))).alias("week"),
        map_from_entries(
            collect_list(when(~is_past, struct(hour_of_day, level)))
        ).alias("actual"),
    )
    forecast = pandas_udf(_forecast_batch, "array<double>")(
        "week.hour_of_day", "week.hourly_val"
    )
    return (
        series.where(size("week") >= MIN_HOURS)
        .select("*", posexplode(forecast).alias("hour_of_day", "forecast_val"))
        .select(
            *SERIES_KEY,
            (timestamp_literal(day) + lit(HOUR) * col("hour_of_day")).alias(
                "hour_start"
            ),
            try_element_at("actual", "hour_of_day").alias("actual_val"),
            "baseline_val",
            "forecast_val",
        )
    )


def _forecast_batch(hours_of_day: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series(map(_forecast, hours_of_day, levels))


def _forecast(hours_of_day: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Forecast 24 hourly values from at least `MIN_HOURS` time-ordered hourly means."""
    days = np.array_split(levels, len(levels) // MIN_HOURS)
    deviations = np.concatenate([day - np.median(day) for day in days])
    profile = np.zeros(24)
    for hour in range(24):
        window_values = deviations[(hours_of_day - hour + 1) % 24 <= 2]
        profile[hour] = np.median(window_values) if len(window_values) else 0
    return np.median((levels - profile[hours_of_day])[-MIN_HOURS:]) + profile
