"""Broadcast and partitioning heuristics based on DataFrame size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.session import set_defaults

MIB = 1024 * 1024
BROADCAST_BYTES_SETTING = "spark.millrace.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * MIB
MAX_BROADCAST_ROWS = 500_000
TINY_BYTES = MIB // 8
# A Parquet row group is read by one task, even if cores are idle. Most are at least this large.
ROW_GROUP_BYTES = 4 * MIB
WORTH_A_TASK_BYTES = MIB // 8
TASK_ROWS_SETTING = "spark.millrace.taskRows"
# Grouping or sorting this many readings takes a few hundred MB.
DEFAULT_TASK_ROWS = 1_000_000
# Above this limit, task size grows instead of task count.
MAX_TASKS = 50_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate, which is derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the broadcast thresholds for size and row count.

    Parquet compresses a reading to a few bytes, so rows are also counted unless the input is tiny.
    """
    threshold = rows.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    size = estimated_bytes(rows)
    return size <= int(threshold) and (
        size <= TINY_BYTES or rows.count() <= MAX_BROADCAST_ROWS
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to use all cores and fit each partition in memory."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    required_tasks = min(math.ceil(row_count / rows_per_task), MAX_TASKS)
    return max(required_tasks, spark.sparkContext.defaultParallelism)


@contextmanager
def tasks_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions by the largest row count among ``tables``.

    Spark sizes partitions by compressed bytes, so one task may have to group up to 20 million
    readings. User-provided settings are preserved, and none of these settings affects results.
    """
    spark = tables[0].sparkSession
    num_tasks = estimate_task_count(spark, max(table.count() for table in tables))
    num_partitions = max(num_tasks, get_shuffle_partitions(spark))
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    }
    # `session_defaults` would block other threads until the jobs finish.
    applied_settings = set_defaults(spark, settings)
    try:
        yield
    finally:
        for name in applied_settings:
            spark.conf.unset(name)


def repartition_small_scan(
    rows: DataFrame, file_bytes: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition a small scan by ``keys`` before costly per-row work; leave large scans as is."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_tasks = min(num_cores, file_bytes // WORTH_A_TASK_BYTES)
    scan_tasks = file_bytes // ROW_GROUP_BYTES + 1
    return (
        rows.repartition(target_tasks, *keys)
        if target_tasks >= 2 * scan_tasks
        else rows
    )
