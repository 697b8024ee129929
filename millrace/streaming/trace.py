"""A live debug view of the topic that shows each reading with the watermark at its arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.windows import WATERMARK_DELAY
from millrace.schemas import TOPIC_POSITION, TableSchema
from millrace.scratch import materialize
from millrace.sources.tables import KeyedTable
from millrace.streaming.batch_log import BatchLog
from millrace.streaming.consumer import Consumer
from millrace.topic import lateness

TRACED_READINGS = TableSchema(
    columns={
        "topic_partition": "int",
        "topic_offset": "bigint",
        "ingest_ts": "timestamp_ntz",
        "device_id": "bigint",
        "sensor_type": "string",
        "sensor_val": "double",
        "event_time": "timestamp_ntz",
        "current_watermark": "timestamp_ntz",
    },
    key=TOPIC_POSITION,
    time_column="ingest_ts",
    date_column="arrival_date",
)

# Single-row table that persists the watermark between batches.
WATERMARK_STATE = TableSchema(
    columns={"id": "int", "watermark": "timestamp_ntz"}, key=("id",)
)


def start_watermark_trace(
    consumer: Consumer, reached: KeyedTable, traced: KeyedTable
) -> StreamingQuery:
    """Store and log each valid or null-valued reading with its watermark.

    The watermark advances per message, so the trace is independent of batch boundaries. Rows are
    written before the watermark in ``reached`` is updated, so a retried batch cannot change them.
    """
    log_batch = BatchLog.of(consumer)

    def process_batch(batch_df: DataFrame) -> None:
        previous_watermark = reached.read().select(F.max("watermark")).scalar()
        current_watermark = greatest("current_watermark", previous_watermark)
        traced_df = materialize(
            lateness.trace_watermarks(batch_df).withColumn(
                "current_watermark", current_watermark
            )
        )
        traced.insert_new(traced_df)
        log_batch(traced_df)
        next_watermark = greatest(
            "current_watermark", col("event_time") - lit(WATERMARK_DELAY)
        )
        reached.upsert(
            traced_df.select(
                lit(0).alias("id"), F.max(next_watermark).alias("watermark")
            )
        )

    readings = consumer.readings(with_valueless=True).drop(
        "device_type", "device_location"
    )
    return consumer.start("watermark-trace", readings, process_batch)
