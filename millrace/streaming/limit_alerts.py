"""Limit alerts with hysteresis: raised outside a sensor's range, cleared within a narrower one.

Each sensor's state is stored in a table rather than in a per-key stateful operator. Batches can
then use ordinary DataFrame operations, which can split a hot key's backlog across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from millrace.condition.specs import deviation, is_out_of_range, with_spec
from millrace.operators.blocks import split_groups
from millrace.operators.joins import join_lookup
from millrace.schemas import ARRIVAL_ORDER, READING_KEY, SERIES_KEY, TableSchema
from millrace.scratch import materialize
from millrace.sources.tables import KeyedTable
from millrace.streaming.consumer import Consumer

CLEARING_SDS = 2

LIMIT_ALERTS = TableSchema(
    columns={
        "device_id": "bigint",
        "sensor_type": "string",
        "event_time": "timestamp_ntz",
        "alert_state": "string",
        "sensor_val": "double",
    },
    key=READING_KEY,
    time_column="event_time",
)

LIMIT_STATES = TableSchema(
    columns={
        "device_id": "bigint",
        "sensor_type": "string",
        "seen_until": "timestamp_ntz",
        "last_state": "string",
    },
    key=SERIES_KEY,
)


def start_limit_alerts(
    consumer: Consumer, specs: DataFrame, states: KeyedTable, alerts: KeyedTable
) -> StreamingQuery:
    """Append each sensor's alert state transitions to ``alerts``.

    Alerts are written before states to keep retries idempotent. A batch retried before its states
    were saved produces the same transitions; one retried afterwards has no newer readings to apply.
    """

    def process_batch(batch_df: DataFrame) -> None:
        readings = join_lookup(
            with_spec(batch_df, specs), states.read(), SERIES_KEY, "left"
        )
        changes = materialize(_detect_state_changes(readings, batch_df))
        alerts.insert_new(changes)
        states.upsert(_compute_next_states(readings, changes))

    readings = consumer.readings().select(*ARRIVAL_ORDER, *READING_KEY, "sensor_val")
    return consumer.start("limit-alerts", readings, process_batch)


def _detect_state_changes(readings: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return readings that change the alert state, skipping duplicate and out-of-order ones."""
    sensor_blocks = split_groups(readings, SERIES_KEY, ARRIVAL_ORDER, like=batch_df)
    with_running_max = sensor_blocks.running(
        {"newest": ("max", col("event_time"))}, include_current=False
    )
    max_seen_time = greatest("newest", "seen_until")
    alert_state = when(is_out_of_range(), "raised").when(
        deviation() <= CLEARING_SDS * col("nominal_sd"), "cleared"
    )
    # Values between the two thresholds do not change the state, so they can be dropped.
    candidates = (
        with_running_max.filter(
            max_seen_time.isNull() | (col("event_time") > max_seen_time)
        )
        .withColumn("alert_state", alert_state)
        .dropna(subset="alert_state")
    )
    blocks = sensor_blocks.cut_alike(candidates)
    previous_state = coalesce(
        lag("alert_state").over(blocks.window), "last_state", lit("cleared")
    )
    with_previous = blocks.with_neighbours({"previous": previous_state}, reach=-1)
    return with_previous.filter(col("alert_state") != col("previous")).select(
        *LIMIT_ALERTS.columns
    )


def _compute_next_states(readings: DataFrame, changes: DataFrame) -> DataFrame:
    latest_times = readings.groupBy(*SERIES_KEY, "last_state").agg(
        F.max(greatest("event_time", "seen_until")).alias("seen_until")
    )
    latest_states = changes.groupBy(*SERIES_KEY).agg(
        max_by("alert_state", "event_time").alias("outcome")
    )
    return latest_times.join(latest_states, list(SERIES_KEY), "left").select(
        *SERIES_KEY, "seen_until", coalesce("outcome", "last_state").alias("last_state")
    )
