"""Summaries of the raw readings per day, per sensor and across the fleet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from millrace.functions.times import HOUR, date_of, micros
from millrace.functions.values import finite_or_null, sample_sd
from millrace.operators.blocks import split_groups
from millrace.operators.medians import aggregate_with_median
from millrace.operators.series import filter_finite_readings
from millrace.operators.windows import LEVELS, Aggregate
from millrace.schemas import READING_KEY, SERIES_KEY, TableSchema

# The relative rank error of approximate percentiles is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Signal energy and peak metrics for vibration analysis. Also an example of a custom `Aggregate`.
SIGNAL_ENERGY = Aggregate(
    partials={
        "values": ("sum", "1"),
        "square_sum": ("sum", "sensor_val * sensor_val"),
        "low": ("min", "sensor_val"),
        "high": ("max", "sensor_val"),
    },
    results={
        "reading_count": "values",
        "rms_val": "sqrt(square_sum / values)",
        "peak_to_peak": "high - low",
        "crest_factor": "coalesce(try_divide(greatest(high, -low), sqrt(square_sum / values)), 0D)",
    },
)


def get_latest_rows(df: DataFrame, layout: TableSchema, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows, breaking ties by the remaining key columns."""
    tiebreakers = [name for name in layout.key if name != layout.time_column]
    return df.orderBy(desc(layout.time_column), *tiebreakers).limit(limit)


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute daily counts, mean, min, max, exact median, stddev, first and last per series."""
    cleaned_df = readings.withColumns(
        {
            "reading_date": date_of("event_time"),
            "sensor_val": finite_or_null("sensor_val"),
        }
    )
    valid_reading_time = when(col("sensor_val").isNotNull(), col("event_time"))
    group_keys = ["reading_date", *SERIES_KEY]
    leading_aggs = {
        "row_count": count("*"),
        "value_count": count("sensor_val"),
        "average_val": avg("sensor_val"),
        "min_val": F.min("sensor_val"),
        "max_val": F.max("sensor_val"),
    }
    trailing_aggs = {
        "sd_val": sample_sd("sensor_val"),
        "first_val": min_by("sensor_val", valid_reading_time),
        "last_val": max_by("sensor_val", valid_reading_time),
    }
    agg_exprs = [
        expr.alias(name) for name, expr in (leading_aggs | trailing_aggs).items()
    ]
    summary_df = aggregate_with_median(
        cleaned_df, group_keys, "sensor_val", "median_val", *agg_exprs
    )
    return summary_df.select(*group_keys, *leading_aggs, "median_val", *trailing_aggs)


def compute_time_weighted_means(
    readings: DataFrame, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute daily time-weighted means per series.

    Each value is carried forward until the next reading, for at most ``max_hold``, which must
    not exceed 24 hours.
    """
    finite_df = filter_finite_readings(readings).select(*READING_KEY, "sensor_val")
    blocks = split_groups(finite_df, SERIES_KEY, ["event_time"])
    start = col("event_time")
    end = col("held_until")
    held_until = least(lead(start).over(blocks.window), start + lit(max_hold))
    event_date = date_of("event_time")
    next_midnight = (event_date + 1).cast("timestamp_ntz")
    daily_intervals = array(
        struct(
            event_date.alias("reading_date"),
            (least(end, next_midnight) - start).alias("held"),
        ),
        struct(
            (event_date + 1).alias("reading_date"), (end - next_midnight).alias("held")
        ),
    )
    weight = micros(col("held"))
    return (
        blocks.with_neighbours({"held_until": held_until}, reach=1)
        .select(*SERIES_KEY, "sensor_val", inline(daily_intervals))
        .filter(col("held") > lit(timedelta(0)))
        .groupBy(*SERIES_KEY, "reading_date")
        .agg(
            (F.sum(weight) / 1e6).alias("covered_seconds"),
            (F.sum(col("sensor_val") * weight) / F.sum(weight)).alias(
                "weighted_average"
            ),
        )
    )


def roll_up_fleet_levels(readings: DataFrame) -> DataFrame:
    """Aggregate each sensor type by location and device type, with subtotals and a fleet total."""
    sensor = "sensor_type"
    location = "device_location"
    device_type = "device_type"
    # Pre-aggregate per device so the four grouping sets expand summaries, not raw readings.
    by_device = filter_finite_readings(readings).groupBy(
        sensor, location, device_type, "device_id"
    )
    grouping_sets = [
        [sensor, location, device_type],
        [sensor, location],
        [sensor, device_type],
        [sensor],
    ]
    breakdown = lit(["location_and_type", "location", "type", "fleet"])[grouping_id()]
    return (
        by_device.agg(*LEVELS.summarize())
        .groupingSets(grouping_sets, sensor, location, device_type)
        .agg(
            breakdown.alias("breakdown"),
            count_distinct("device_id").alias("device_count"),
            *LEVELS.merge(),
        )
        .select("*", *LEVELS.finish())
        .select(
            *(sensor, "breakdown", location, device_type),
            *("reading_count", "device_count", "average_val", "min_val", "max_val"),
        )
    )


def compute_daily_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate fleet-wide percentiles per sensor type and date using mergeable sketches."""
    estimates = percentile_approx(
        "sensor_val", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        filter_finite_readings(readings)
        .groupBy(date_of("event_time").alias("reading_date"), "sensor_type")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
