"""Alerts for machines that stop sending, using the latest arrival time as the current time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import SECOND, period_start
from millrace.schemas import TableSchema
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import KeyedTable
from millrace.streaming.consumer import Consumer

SILENCE_THRESHOLD = 30 * SECOND

LAST_SEEN = TableSchema(
    columns={"device_id": "bigint", "last_heard": "timestamp_ntz"},
    key=("device_id",),
)

SILENCES = TableSchema(
    columns={**LAST_SEEN.columns, "heard_again": "timestamp_ntz"},
    key=("device_id", "last_heard"),
    time_column="last_heard",
    date_column="silence_date",
)


def start_silence_alerts(
    consumer: Consumer,
    last_heard: KeyedTable,
    silences: ParquetTable,
    longest_pause: timedelta = SILENCE_THRESHOLD,
) -> StreamingQuery:
    """Open an alert when a machine is inactive beyond ``longest_pause``; close it when it resumes.

    Timeouts are detected as soon as other machines' messages advance the current time. A lagging
    topic partition can cause a false positive, which is deleted once it catches up. Alerts are
    written before ``last_heard``, so a retried batch causes no missing or spurious alerts.
    """

    def process_batch(batch_df: DataFrame) -> None:
        changes = materialize(
            _detect_silence_changes(batch_df, last_heard.read(), longest_pause)
        )
        silences.upsert(changes.filter(~col("refuted")))
        if not (false_positives := changes.filter("refuted")).isEmpty():
            silences.delete_keys(false_positives)
        last_heard.upsert(
            batch_df.groupBy("device_id").agg(F.max("ingest_ts").alias("last_heard"))
        )

    arrivals = consumer.readings().select("device_id", "ingest_ts")
    return consumer.start("silence-alerts", arrivals, process_batch)


def _detect_silence_changes(
    batch_df: DataFrame, last_seen_df: DataFrame, longest_pause: timedelta
) -> DataFrame:
    """Return the alerts a batch opens, closes or retracts, given each machine's last-seen time."""
    # Gaps within a bucket cannot exceed longest_pause, so only its first and last arrivals matter.
    buckets = batch_df.groupBy(
        "device_id", period_start("ingest_ts", longest_pause).alias("slot")
    ).agg(
        F.min("ingest_ts").alias("first_heard"), F.max("ingest_ts").alias("last_heard")
    )
    previous_activity = last_seen_df.withColumn("first_heard", col("last_heard"))
    activity = buckets.unionByName(previous_activity, allowMissingColumns=True)
    device_window = Window.partitionBy("device_id").orderBy("last_heard", "first_heard")

    deadline = col("last_heard") + lit(longest_pause)
    current_time = batch_df.select(F.max("ingest_ts")).scalar()
    previous_time = last_seen_df.select(F.max("last_heard")).scalar()
    has_ended = col("heard_again") > deadline
    is_newly_overdue = (current_time > deadline) & (
        previous_time.isNull() | (previous_time <= deadline)
    )
    has_started = col("heard_again").isNull() & is_newly_overdue
    was_open = col("slot").isNull() & (previous_time > deadline)
    is_false_positive = was_open & (col("heard_again") > col("last_heard")) & ~has_ended
    return (
        activity.withColumn("heard_again", lead("first_heard").over(device_window))
        .filter(has_started | has_ended | is_false_positive)
        .select(*SILENCES.columns, is_false_positive.eqNullSafe(True).alias("refuted"))
    )
