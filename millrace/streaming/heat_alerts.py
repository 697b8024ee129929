"""Alerts for machines that report a high temperature shortly after a high vibration."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.condition.specs import upper_limit, with_spec
from millrace.functions.times import SECOND, period_start
from millrace.operators.joins import join_lookup
from millrace.operators.trailing import compute_trailing_aggregates
from millrace.schemas import TEMPERATURE, TOPIC_POSITION, VIBRATION, TableSchema
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import KeyedTable
from millrace.streaming.consumer import Consumer

HEAT_DELAY = 10 * SECOND

_MESSAGE_COLUMNS = {
    "topic_partition": "int",
    "topic_offset": "bigint",
    "device_id": "bigint",
    "event_time": "timestamp_ntz",
}
HIGH_READINGS = TableSchema(
    columns={**_MESSAGE_COLUMNS, "sensor_type": "string", "sensor_val": "double"},
    key=TOPIC_POSITION,
    time_column="event_time",
)
HEAT_ALERTS = TableSchema(
    columns={**_MESSAGE_COLUMNS, "temp_val": "double", "max_vibration": "double"},
    key=TOPIC_POSITION,
    time_column="event_time",
)


def start_heat_alerts(
    consumer: Consumer,
    specs: DataFrame,
    high_readings: ParquetTable,
    alerts: KeyedTable,
    lookback: timedelta = HEAT_DELAY,
) -> StreamingQuery:
    """Upsert one alert per high temperature that follows a high vibration within ``lookback``.

    Readings above the upper limit are stored in ``high_readings``, so the two may arrive in either
    order and any number of batches apart. A higher vibration that arrives later updates the alert.
    """

    def process_batch(batch_df: DataFrame) -> None:
        above_limit = with_spec(batch_df, specs).filter(
            col("sensor_val") > upper_limit()
        )
        new_df = materialize(above_limit.select(*HIGH_READINGS.columns))
        if not new_df.isEmpty():
            high_readings.insert_new(new_df)
            alerts.upsert(
                _recompute_affected_alerts(
                    new_df, high_readings.read_near(new_df, 2 * lookback), lookback
                )
            )

    readings = consumer.readings().filter(
        col("sensor_type").isin(TEMPERATURE, VIBRATION)
    )
    return consumer.start(
        "heat-alerts", readings.select(*HIGH_READINGS.columns), process_batch
    )


def _recompute_affected_alerts(
    new_df: DataFrame, nearby_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Recompute the alerts in each new reading's time bucket and in the following bucket."""
    period = period_start("event_time", lookback).alias("period")
    current_and_next = explode(array("period", col("period") + lit(lookback)))
    affected_periods = (
        new_df.select("device_id", period)
        .withColumn("period", current_and_next)
        .distinct()
    )
    temperatures = nearby_df.filter(col("sensor_type") == TEMPERATURE).select(
        *_MESSAGE_COLUMNS, col("sensor_val").alias("temp_val"), period
    )
    with_max_vibration = compute_trailing_aggregates(
        join_lookup(
            temperatures, affected_periods, ["device_id", "period"], "left_semi"
        ).drop("period"),
        nearby_df.filter(col("sensor_type") == VIBRATION),
        ["device_id"],
        lookback,
        {"max_vibration": ("max", col("sensor_val"))},
        include_end=True,
    )
    return with_max_vibration.filter(col("max_vibration").isNotNull())
