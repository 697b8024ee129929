"""Reports computed from the aggregate table, without scanning raw readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, extract, lead, lit, when

from millrace.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    length_in,
    micros,
    period_start,
)
from millrace.functions.values import finite_or_null, is_finite, nearly_equal
from millrace.operators.blocks import split_groups
from millrace.operators.windows import SLIDING_MINUTES, TUMBLING_MINUTES
from millrace.schemas import AGGREGATES, TYPED_SERIES_KEY

AGREEMENT_TOLERANCE = 1e-6
# A longer gap between windows probably means that the machine was off.
PAUSE_THRESHOLD = 15 * MINUTE


def roll_up_minutes_to_hours(aggregates: DataFrame) -> DataFrame:
    """Roll up one-minute tumbling windows to hours. Sliding windows overlap, so are excluded."""
    reading_count = col("reading_count")
    weight = when(is_finite("average_val"), reading_count)
    return (
        aggregates.filter((col("window_type") == "tumbling") & (reading_count > 0))
        .groupBy(
            period_start("window_start", HOUR).alias("hour_start"), *TYPED_SERIES_KEY
        )
        .agg(
            count("*").alias("window_count"),
            F.sum(reading_count).alias("reading_count"),
            (F.sum(col("average_val") * weight) / F.sum(weight)).alias("average_val"),
            F.min(finite_or_null("min_val")).alias("min_val"),
            F.max(finite_or_null("max_val")).alias("max_val"),
        )
    )


def compare_window_types(aggregates: DataFrame) -> DataFrame:
    """Compare the sliding and tumbling windows that start on each minute boundary."""
    window_types = ("sliding", "tumbling")

    def get_metric(window_type: str, metric: str) -> Column:
        return F.max(when(col("window_type") == window_type, col(metric)))

    def differs(metric: str) -> Column:
        return ~nearly_equal(
            *(get_metric(window_type, metric) for window_type in window_types),
            AGREEMENT_TOLERANCE,
        )

    sliding_count, tumbling_count = (
        get_metric(window_type, "reading_count") for window_type in window_types
    )
    status = (
        when(tumbling_count.isNull(), "only_sliding")
        .when(sliding_count.isNull(), "only_tumbling")
        .when(sliding_count != tumbling_count, "count_differs")
        .when(differs("min_val") | differs("max_val"), "extremes_differ")
        .when(differs("average_val"), "average_differs")
        .otherwise("same")
    )
    is_minute_aligned = extract(lit("seconds"), "window_start") == 0
    return (
        aggregates.filter(col("window_type").isin(*window_types) & is_minute_aligned)
        .groupBy("window_start", *TYPED_SERIES_KEY)
        .agg(
            sliding_count.alias("sliding_count"),
            tumbling_count.alias("tumbling_count"),
            status.alias("status"),
        )
    )


def find_window_gaps(
    aggregates: DataFrame, pause_threshold: timedelta = PAUSE_THRESHOLD
) -> DataFrame:
    """Find window gaps in each series, flagging those over ``pause_threshold`` as likely pauses."""
    window_type = col("window_type")
    slide = when(window_type == SLIDING_MINUTES.label, SLIDING_MINUTES.slide).when(
        window_type == TUMBLING_MINUTES.label, TUMBLING_MINUTES.slide
    )
    group_keys = ["window_type", *TYPED_SERIES_KEY]
    blocks = split_groups(
        aggregates.select(*AGGREGATES.key), group_keys, ["window_start"]
    )
    next_start = lead("window_start").over(blocks.window)
    gap = col("window_after") - col("window_start")
    return (
        blocks.with_neighbours({"window_after": next_start}, reach=1)
        .filter(gap > slide)
        .select(
            *group_keys,
            col("window_start").alias("window_before"),
            "window_after",
            (ceil(micros(gap) / micros(slide)) - 1).alias("missing_windows"),
            length_in(gap, SECOND).alias("gap_seconds"),
            (gap > lit(pause_threshold)).alias("likely_pause"),
        )
    )
