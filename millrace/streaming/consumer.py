"""Start streaming queries on the topic and fan out their micro-batches to multiple sinks."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from millrace.schemas import TOPIC_POSITION
from millrace.scratch import create_scratch_folder, scratch_scope
from millrace.session import session_defaults
from millrace.sources.topics import Topic
from millrace.topic import codec

# Sinks must be idempotent, since a batch may be replayed after a restart.
Sink = Callable[[DataFrame], None]
Watcher = Callable[[Sequence[StreamingQuery]], None]
OutputMode = Literal["append", "update"]

# Spark keeps progress for only a query's last 100 batches, so poll before entries are evicted.
WATCH_SECONDS = 30

STREAM_SETTINGS = {
    # Keep window state off-heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Pre-aggregate a high-volume machine's readings into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Avoid a sort when writing a batch partitioned by branch.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_batch_number: ContextVar[int] = ContextVar("batch_number")


def batch_number() -> int:
    """Return the current batch ID from within a sink. A replayed batch keeps its ID."""
    return _batch_number.get()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent batch steps concurrently, since a small write leaves most cores idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class Branch:
    """One output DataFrame of a job and the sinks it is written to, in order."""

    rows: DataFrame
    sinks: Sequence[Sink]

    def deliver(self) -> None:
        for sink in self.sinks:
            sink(self.rows)


# Builds the branch that handles the decoded messages before any derived output is written.
Intake = Callable[[DataFrame], Branch]


@dataclass(frozen=True)
class Consumer:
    """One job's subscription to the topic.

    Attributes:
        checkpoint: The directory on shared storage for the job's progress and state. A job
            restarted with the same checkpoint resumes where it stopped.
        interval: The trigger interval, such as "1 second". If unset, the job processes all
            available messages and then stops.
    """

    topic: Topic
    checkpoint: str
    interval: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.topic.spark

    def decoded(self) -> DataFrame:
        """Return a stream of all messages, each with its parsed reading or rejection reason."""
        # The raw payload is most of a message's size and is only needed for quarantine.
        invalid_payload = when(col("reason").isNotNull(), col("msg_value"))
        return codec.decode(self.topic.stream(self.checkpoint)).withColumn(
            "msg_value", invalid_payload
        )

    def readings(self, *, with_valueless: bool = False) -> DataFrame:
        """Return a stream of valid readings."""
        return codec.select_valid_readings(
            self.decoded(), with_valueless=with_valueless
        )

    def start(
        self, name: str, df: DataFrame, *sinks: Sink, mode: OutputMode = "append"
    ) -> StreamingQuery:
        """Compute each batch of ``df`` once and write it to all ``sinks``, in order.

        The query checkpoints to the subdirectory ``name`` under the consumer's checkpoint.
        """
        return self.start_branches(name, [Branch(df, sinks)], mode)

    def start_derived(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        *sinks: Sink,
        intake: Intake | None,
        mode: OutputMode = "append",
    ) -> StreamingQuery:
        """Like `start`, but apply ``transform`` to the decoded messages and write ``intake`` first.

        Both branches share one query, so the topic is read, parsed and checkpointed only once.
        """
        decoded_df = self.decoded()
        if intake is None:
            return self.start(name, transform(decoded_df), *sinks, mode=mode)
        # Spark reuses a shuffle exchange only if it is identical in both branches. An observed
        # metric that references every column prevents per-branch column pruning.
        invalid_count = count(
            when(col("reason").isNotNull(), struct(*decoded_df.columns))
        )
        # Hash the position, or Spark would skip the shuffle for input already partitioned by it.
        shuffled_df = decoded_df.repartition(xxhash64(*TOPIC_POSITION))
        shared_df = shuffled_df.observe("messages", invalid_count.alias("defective"))
        return self.start_branches(
            name, [intake(shared_df), Branch(transform(shared_df), sinks)], mode
        )

    def start_branches(
        self, name: str, branches: Sequence[Branch], mode: OutputMode
    ) -> StreamingQuery:
        """Compute all ``branches`` in one job per batch and write non-empty ones to their sinks."""
        renamed_dfs = [
            branch.rows.toDF(
                *(
                    f"_{branch_id}_{col_index}"
                    for col_index in range(len(branch.rows.columns))
                )
            )
            for branch_id, branch in enumerate(branches)
        ]
        tagged_dfs = [
            df.withColumn("branch", lit(branch_id))
            for branch_id, df in enumerate(renamed_dfs)
        ]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            _batch_number.set(batch_id)
            with scratch_scope():
                batch_dir = create_scratch_folder(self.spark, "batch")
                batch_df.write.partitionBy("branch").parquet(
                    str(batch_dir), mode="append"
                )
                for branch_id, branch in enumerate(branches):
                    if (branch_dir := batch_dir / f"branch={branch_id}").exists():
                        branch_df = self.spark.read.schema(
                            renamed_dfs[branch_id].schema
                        ).parquet(str(branch_dir))
                        Branch(
                            branch_df.toDF(*branch.rows.columns), branch.sinks
                        ).deliver()

        checkpoint_location = f"{self.checkpoint}/{name}"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            union_df.writeStream.foreachBatch(write_batch)
            .outputMode(mode)
            .queryName(checkpoint_location)
            .option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
        )
        with session_defaults(self.spark, self._settings(mode)):
            return writer.start()

    def _settings(self, mode: str) -> dict[str, str]:
        settings = dict(STREAM_SETTINGS)
        # No-data batches are only needed to emit closed windows; update mode emits immediately.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            mode == "append"
        )
        # Every batch checkpoints every state partition, and the partition count is fixed when a
        # query first starts. On a fixed-size cluster, one per core is better than the default 200.
        if (
            self.spark.conf.get("spark.dynamicAllocation.enabled", "false").lower()
            != "true"
        ):
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        return settings


def await_queries(*queries: StreamingQuery, watch: Watcher | None = None) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    ``watch`` is called with the queries every `WATCH_SECONDS` and once at the end.
    """
    last_watched_at = time.monotonic()
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            if watch and time.monotonic() - last_watched_at >= WATCH_SECONDS:
                watch(queries)
                last_watched_at = time.monotonic()
    finally:
        for query in queries:
            query.stop()
        if watch:
            watch(queries)
