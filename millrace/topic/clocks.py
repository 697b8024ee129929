"""Estimate each machine's clock skew from arrival times and correct its event times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from millrace.functions.times import MICROSECOND, SECOND, micros
from millrace.operators.blocks import split_groups
from millrace.operators.joins import join_lookup
from millrace.schemas import SERIES_KEY, TOPIC_POSITION
from millrace.scratch import materialize

# Skew is estimated as the 1/N quantile of arrival delay, where latency is assumed to be negligible.
SKEW_QUANTILE_DENOMINATOR = 20
# Smaller skew is indistinguishable from network latency.
MIN_CLOCK_CORRECTION = SECOND


def correct_clock_skew(readings: DataFrame) -> DataFrame:
    """Shift each machine's event times by the exact 5th percentile of its arrival delays."""
    delay = micros(col("ingest_ts") - col("event_time")).alias("delay")
    with_delay = materialize(
        readings.select(*TOPIC_POSITION, *SERIES_KEY, "sensor_val", "event_time", delay)
    )
    delay_counts = with_delay.groupBy("device_id", "delay").count()
    ranked = split_groups(
        delay_counts, ["device_id"], ["delay"], like=with_delay
    ).running({"rank": ("sum", col("count"))})
    totals = with_delay.groupBy("device_id").agg(count("*").alias("messages"))
    estimated_skew = F.min("delay")
    shift = when(
        F.abs(estimated_skew) > MIN_CLOCK_CORRECTION // MICROSECOND, estimated_skew
    ).otherwise(0)
    shifts = (
        join_lookup(ranked, totals, ["device_id"])
        .filter(col("rank") * SKEW_QUANTILE_DENOMINATOR >= col("messages"))
        .groupBy("device_id")
        .agg(shift.alias("clock_shift_us"))
    )
    corrected_time = col("event_time") + lit(MICROSECOND) * col("clock_shift_us")
    return join_lookup(with_delay, shifts, ["device_id"]).select(
        *with_delay.drop("delay").columns,
        "clock_shift_us",
        corrected_time.alias("corrected_time"),
    )
