"""The sensor topic, backed by Kafka or emulated by a directory of Parquet files."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, pmod, substring_index

from millrace.functions.times import (
    EPOCH,
    MICROSECOND,
    MILLISECOND,
    from_instant,
    timestamp_literal,
)
from millrace.operators.blocks import BLOCK, FIRST_BLOCK, split_groups
from millrace.operators.sizes import repartition_small_scan
from millrace.schemas import ARRIVAL_ORDER, MESSAGES, READING_KEY, TOPIC_POSITION
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.sources.files import StoragePath
from millrace.sources.staging import StagedFolder
from millrace.topic.codec import encode

# Where a consumer without a checkpoint starts: the earliest or latest offset, or an arrival time.
StartPosition = Literal["earliest", "latest"] | datetime


class Topic(Protocol):
    spark: SparkSession

    def read(self) -> DataFrame:
        """Return all messages currently in the topic."""

    def stream(self, checkpoint: str) -> DataFrame:
        """Stream the messages. Progress saved in ``checkpoint`` overrides the start position."""

    def backlogs(
        self, checkpoint: str, query_name: str, batches: Sequence[Mapping]
    ) -> list[int]:
        """Return the consumer lag, in messages, after each of ``batches``.

        Args:
            query_name: The name of the query's subdirectory under ``checkpoint``.
            batches: Spark's progress reports for this source.
        """

    def publish(self, readings: DataFrame) -> None:
        """Publish readings keyed and partitioned by device, in event-time order per device."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. Newer files must hold later arrivals.

    Attributes:
        files_per_batch: The maximum number of files per micro-batch. Defaults to all new files.
        partitions: The number of topic partitions that `publish` distributes devices across.
    """

    spark: SparkSession
    path: str
    start: StartPosition = "earliest"
    files_per_batch: int | None = None
    partitions: int = 3

    def read(self) -> DataFrame:
        return self._spread(self._scan())

    def stream(self, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGES.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        root = self._root
        # The file stream source only accepts directories and globs, so use a glob for a single file.
        pattern = (
            f"{root.parent.as_glob()}/{{{root.name}}}"
            if root.is_file()
            else root.as_glob()
        )
        return self._spread(self._from_start(reader.parquet(pattern), checkpoint))

    def backlogs(
        self, checkpoint: str, query_name: str, batches: Sequence[Mapping]
    ) -> list[int]:
        """Compute consumer lag from the source log, which records the batch that read each file."""
        source_log = (
            StoragePath.of(self.spark, checkpoint) / query_name / "sources" / "0"
        )
        file_batches = (
            self.spark.read.json(source_log.as_glob(), "path string, batchId bigint")
            .groupBy(substring_index("path", "/", -1).alias("file_name"))
            .agg(F.min("batchId").alias("taken_by"))
        )
        end_offsets = [
            (batch["endOffset"] or {}).get("logOffset", -1) for batch in batches
        ]
        messages = self._from_start(self._scan(), checkpoint)
        file_names = pa.array(
            [path.rpartition("/")[2] for path in messages.inputFiles()], pa.string()
        )
        consumed_files = file_batches.filter(col("taken_by") <= min(end_offsets))
        all_files = self.spark.createDataFrame(pa.table({"file_name": file_names}))
        pending_files = [
            name
            for (name,) in all_files.join(
                consumed_files, "file_name", "left_anti"
            ).collect()
        ]
        # Spark applies file name filters to the file listing, so consumed files are never opened.
        file_name = col("_metadata.file_name")
        file_counts = (
            messages.filter(file_name.isin(pending_files))
            .groupBy(file_name.alias("file_name"))
            .count()
        )
        batch_counts = (
            file_counts.join(file_batches, "file_name", "left")
            .groupBy("taken_by")
            .sum("count")
            .collect()
        )
        return [
            sum(n for batch_id, n in batch_counts if batch_id is None or batch_id > end)
            for end in end_offsets
        ]

    def publish(self, readings: DataFrame) -> None:
        topic_dir = StagedFolder(self._root, depth=0)
        topic_dir.settle()
        last_offset = self._greatest("topic_offset") if topic_dir.files() else None
        first_offset = 0 if last_offset is None else last_offset + 1
        partition = pmod(F.hash("device_id"), self.partitions)
        partitioned_df = readings.withColumn("topic_partition", partition)
        numbered_df = split_groups(
            partitioned_df, ["topic_partition"], READING_KEY
        ).running({"position": ("sum", lit(1))})
        messages = encode(numbered_df).withColumns(
            {
                "topic_offset": col("position") - 1 + first_offset,
                "ingest_ts": from_instant(current_timestamp()),
            }
        )
        with topic_dir.change() as change:
            messages.select(*MESSAGES.columns).write.parquet(str(change.incoming))

    @property
    def _root(self) -> StoragePath:
        return StoragePath.of(self.spark, self.path)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES.ddl).parquet(self.path)

    def _spread(self, messages: DataFrame) -> DataFrame:
        return repartition_small_scan(
            messages, self._root.total_bytes(), TOPIC_POSITION
        )

    def _greatest(self, column: str):
        return self._scan().agg(F.max(column)).first()[0]

    def _from_start(self, messages: DataFrame, checkpoint: str) -> DataFrame:
        """Skip messages before the start position, which is saved on a consumer's first run."""
        start_file = StoragePath.of(self.spark, checkpoint) / "start"
        if not start_file.exists():
            start_file.write_text(self._first_arrival().isoformat())
        start_time = datetime.fromisoformat(start_file.read_text())
        if start_time == datetime.min:
            return messages
        return messages.filter(col("ingest_ts") >= timestamp_literal(start_time))

    def _first_arrival(self) -> datetime:
        if isinstance(self.start, datetime):
            return self.start
        max_ingest_ts = self._greatest("ingest_ts") if self.start == "latest" else None
        return max_ingest_ts + MICROSECOND if max_ingest_ts else datetime.min


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector and uses record timestamps as arrival times.

    Attributes:
        options: Extra connector options, such as ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    servers: str
    name: str = "machine-readings"
    start: StartPosition = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self._connection, subscribe=self.name
        )
        return normalize_kafka_records(reader.load())

    def stream(self, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.stream_options())
        return normalize_kafka_records(reader.load())

    def stream_options(self) -> dict[str, str]:
        if isinstance(self.start, datetime):
            start_options = {
                "startingTimestamp": str((self.start - EPOCH) // MILLISECOND),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            start_options = {"startingOffsets": self.start}
        # Split hot topic partitions across multiple tasks.
        partition_options = {
            "minPartitions": str(self.spark.sparkContext.defaultParallelism)
        }
        return {
            "subscribe": self.name,
            **start_options,
            **partition_options,
            **self._connection,
        }

    def backlogs(
        self, checkpoint: str, query_name: str, batches: Sequence[Mapping]
    ) -> list[int]:
        def compute_lag(batch: Mapping) -> int:
            latest_offsets = batch["latestOffset"][self.name]
            end_offsets = batch["endOffset"][self.name]
            return sum(
                offset - end_offsets.get(partition, 0)
                for partition, offset in latest_offsets.items()
            )

        return [compute_lag(batch) for batch in batches]

    def publish(self, readings: DataFrame) -> None:
        """Publish with one producer per device at a time, as Kafka only keeps order per producer.

        A device with too many readings for one task is sent in consecutive time slices.
        """
        blocks = split_groups(readings, ["device_id"], ["event_time"])
        if not blocks.any_split:
            self._send(readings)
            return
        with scratch_scope():
            slices_dir = str(create_scratch_folder(self.spark, "slices") / "rows")
            sliced_df = blocks.rows.withColumn("slice", col(BLOCK) - col(FIRST_BLOCK))
            sliced_df.write.partitionBy("slice").parquet(slices_dir)
            materialized_df = self.spark.read.schema(sliced_df.schema).parquet(
                slices_dir
            )
            for slice_index in range(blocks.most_cuts + 1):
                self._send(materialized_df.filter(col("slice") == slice_index))

    def _send(self, readings: DataFrame) -> None:
        sorted_df = readings.repartition("device_id").sortWithinPartitions(*READING_KEY)
        records = encode(sorted_df).selectExpr("msg_key AS key", "msg_value AS value")
        producer_options = {
            "kafka.acks": "all",
            "kafka.compression.type": "gzip",
            "kafka.linger.ms": "10",
        }
        records.write.format("kafka").options(
            **producer_options | self._connection, topic=self.name
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the library's message schema."""
    return records.select(
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        from_instant(col("timestamp")).alias("ingest_ts"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def replay_in_batches(
    messages: DataFrame, output_dir: str, batches: int
) -> FolderTopic:
    """Copy messages to a new topic that replays them by arrival in ``batches`` micro-batches."""
    spark = messages.sparkSession
    num_files = batches * spark.sparkContext.defaultParallelism
    messages.repartitionByRange(num_files, *ARRIVAL_ORDER).write.parquet(output_dir)
    root = StoragePath.of(spark, output_dir)
    part_files = sorted(root.glob("part-*"), key=lambda name: int(name.split("-")[1]))
    # The file stream source processes files by modification time, oldest first.
    base_mtime = int(time.time()) - len(part_files)
    for index, name in enumerate(part_files):
        (root / name).set_modified((base_mtime + index) * 1000)
    return FolderTopic(
        spark, output_dir, files_per_batch=math.ceil(len(part_files) / batches)
    )
