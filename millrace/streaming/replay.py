"""Record the topic as JSON Lines files and replay recordings into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_replace, when
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import date_of
from millrace.operators.sizes import tasks_sized_for
from millrace.schemas import READINGS
from millrace.scratch import materialize
from millrace.topic import codec


def write_message_lines(
    messages: DataFrame, output_dir: str, min_files: int = 1
) -> None:
    """Write one line per non-null payload to a new directory, replacing line breaks with spaces."""
    payloads = messages.select("msg_value").dropna()
    lines = payloads.select(regexp_replace("msg_value", r"[\r\n]", " "))
    lines.write.option(
        "maxRecordsPerFile", max(1, -(-payloads.count() // min_files))
    ).text(output_dir)


def start_replay(
    spark: SparkSession,
    recording_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int,
) -> StreamingQuery:
    """Decode recorded files not yet tracked in ``checkpoint_dir`` and write them to ``target_dir``.

    Lines have no deduplication key, so this uses Spark's file sink, whose metadata log commits each
    batch exactly once. Readings and bad lines are partitions of the same sink, so they are
    committed atomically.
    """
    lines = (
        spark.readStream.schema("msg_value string")
        .option("maxFilesPerTrigger", files_per_batch)
        .text(recording_dir)
        .select("msg_value", col("_metadata.file_name").alias("source_file"))
    )
    is_invalid = col("reason").isNotNull()
    classified = codec.decode(lines).withColumns(
        {
            "msg_value": when(is_invalid, col("msg_value")),
            "outcome": when(is_invalid, "quarantined").otherwise("reading"),
            "reading_date": when(~is_invalid, date_of("event_time")),
        }
    )
    return (
        classified.writeStream.partitionBy("outcome", "reading_date")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(target_dir, format="parquet")
    )


def read_replayed_readings(spark: SparkSession, target_dir: str) -> DataFrame:
    return _read_by_outcome(spark, target_dir, "reading").select(*READINGS.columns)


def count_copies(readings: DataFrame) -> DataFrame:
    """Return each distinct reading with its occurrence count in ``copies``.

    Most readings are unique, so each task holds nearly all the rows it scans while aggregating.
    """
    with tasks_sized_for(readings):
        return materialize(
            readings.groupBy(*readings.columns).agg(count("*").alias("copies"))
        )


def read_quarantined_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    return _read_by_outcome(spark, target_dir, "quarantined").select(
        "source_file", "msg_value", "reason"
    )


def _read_by_outcome(spark: SparkSession, target_dir: str, outcome: str) -> DataFrame:
    schema = (
        f"{READINGS.ddl}, source_file string, msg_value string, reason string,"
        " outcome string, reading_date date"
    )
    return (
        spark.read.schema(schema).parquet(target_dir).filter(col("outcome") == outcome)
    )
