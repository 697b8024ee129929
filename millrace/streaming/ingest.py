"""Topic ingestion: write valid readings to the raw table and quarantine all other messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from millrace.schemas import READINGS, TableSchema
from millrace.sources.tables import KeyedTable
from millrace.streaming.consumer import Branch, Consumer, Intake, Sink, run_concurrently
from millrace.topic import codec
from millrace.topic.quarantine import deduplicate_readings, set_aside

CONSUMPTION_STATS = TableSchema(
    columns={
        "topic_partition": "int",
        "consumed_messages": "bigint",
        "first_offset": "bigint",
        "last_offset": "bigint",
        "valid_readings": "bigint",
    },
    key=("topic_partition",),
)


def raw_intake(
    raw: KeyedTable, quarantine: KeyedTable, *extra_sinks: Sink, strict: bool = False
) -> Intake:
    """Return an intake that inserts the first reading for each key, however late it arrives.

    Readings are deduplicated against the target table, so no streaming state or watermark is
    needed. With ``strict``, a bad message fails the job before its batch is written.
    """

    def write_batch(batch_df: DataFrame) -> None:
        rejected = codec.rejected(batch_df)
        readings = deduplicate_readings(codec.select_valid_readings(batch_df)).select(
            *READINGS.columns
        )
        if strict:
            set_aside(rejected, quarantine, strict=True)
        writes = partial(quarantine.insert_new, rejected), partial(
            raw.insert_new, readings
        )
        run_concurrently(batch_df.sparkSession, *writes)

    return lambda decoded: Branch(decoded, [write_batch, *extra_sinks])


def quarantine_intake(
    quarantine: KeyedTable, *, needs_value: bool, strict: bool = False
) -> Intake:
    """Return an intake that quarantines rejected messages or, with ``strict``, fails on the first.

    Args:
        needs_value: Whether to also reject messages without a sensor value.
    """
    sink = partial(set_aside, quarantine=quarantine, strict=strict)
    return lambda decoded: Branch(
        codec.rejected(decoded, with_valueless=needs_value), [sink]
    )


def start_raw_ingest(
    consumer: Consumer,
    raw: KeyedTable,
    quarantine: KeyedTable,
    *extra_sinks: Sink,
    strict: bool = False,
) -> StreamingQuery:
    """Start `raw_intake` as a standalone streaming query."""
    branch = raw_intake(raw, quarantine, *extra_sinks, strict=strict)(
        consumer.decoded()
    )
    return consumer.start("raw", branch.rows, *branch.sinks)


def start_consumption_stats(
    consumer: Consumer, stats_table: KeyedTable
) -> StreamingQuery:
    """Track the count and offset range of consumed messages per topic partition."""
    partition_stats = (
        consumer.decoded()
        .groupBy("topic_partition")
        .agg(
            count("*").alias("consumed_messages"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            count_if(col("reason").isNull()).alias("valid_readings"),
        )
    )
    return consumer.start("tally", partition_stats, stats_table.upsert, mode="update")
