"""Batch jobs that run on copies of the snapshot tables.

Each job returns the rows it wrote or a report. `millrace.commands` runs the same jobs against a
deployed plant's tables.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit, zeroifnull

from millrace.functions.times import date_of
from millrace.functions.values import finite_or_null
from millrace.plans import deadband, lake, nightly, reconcile, retention, rollups
from millrace.plans.publish import publish_history
from millrace.schemas import AGGREGATES, LAKE, QUARANTINE, READINGS
from millrace.sources.snapshot import (
    AS_OF,
    HISTORY_START,
    NIGHTLY_RUN,
    Data,
    Snapshot,
    Workspace,
)
from millrace.sources.topics import FolderTopic
from millrace.streaming.consumer import Consumer
from millrace.topic import codec


def nightly_lake_export_job(spark: SparkSession, data: Data) -> DataFrame:
    """Export the full raw table to a date-partitioned lake and return the exported rows."""
    lake_table = Workspace(spark).table("lake", LAKE)
    nightly.export(Snapshot(spark, data).readings, lake_table)
    return lake_table.read().withColumn("reading_date", date_of("event_time"))


def nightly_verified_flow(spark: SparkSession, data: Data) -> DataFrame:
    """Run the nightly flow: check source and target, overwrite the lake, and verify its contents.

    A failed export is retried, and a failed verification raises an error. Returns per-date row
    counts for the old lake, the source and the new lake.
    """
    snapshot = Snapshot(spark, data)
    lake_table = Workspace(spark).table("lake", LAKE, snapshot.lake)
    return nightly.export_and_verify(snapshot.source("machine_sensors"), lake_table)


def changed_dates_export_job(spark: SparkSession, data: Data) -> DataFrame:
    """Sync a copy of the lake with the raw table by overwriting only the changed date partitions.

    A typical nightly run rewrites a few partitions out of 90. Returns the outcome for each date.
    """
    snapshot = Snapshot(spark, data)
    lake_table = Workspace(spark).table("lake", LAKE, snapshot.lake)
    return nightly.export_changed_dates(snapshot.source("machine_sensors"), lake_table)


def topic_to_lake_job(
    spark: SparkSession, data: Data, *, now: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Run the full pipeline: ingest the topic, apply retention, then export and verify the lake.

    Returns the lake's row count, newly ingested row count, distinct machine count and mean value
    per date and sensor type.
    """
    snapshot = Snapshot(spark, data)
    workspace = Workspace(spark)
    raw = workspace.table("raw", READINGS, snapshot.readings)
    target = workspace.table("lake", LAKE)
    consumer = Consumer(snapshot.topic, workspace.path("checkpoint"))
    nightly.topic_to_lake(
        consumer, raw, workspace.table("quarantine", QUARANTINE), target, now
    )
    group_cols = date_of("event_time").alias("reading_date"), "sensor_type"
    # Rows are immutable and retention drops whole dates, so the count delta is the new rows.
    initial_counts = snapshot.readings.groupBy(*group_cols).agg(
        count("*").alias("known_rows")
    )
    summary = (
        target.read()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("lake_rows"),
            count_distinct("device_id").alias("device_count"),
            avg(finite_or_null("sensor_val")).alias("average_val"),
        )
    )
    new_rows = (col("lake_rows") - zeroifnull("known_rows")).alias("new_rows")
    return summary.join(initial_counts, ["reading_date", "sensor_type"], "left").select(
        "reading_date",
        "sensor_type",
        "lake_rows",
        new_rows,
        "device_count",
        "average_val",
    )


def history_publish_job(
    spark: SparkSession, data: Data, *, end: datetime = AS_OF
) -> DataFrame:
    """Publish the last seven days of readings as JSON messages keyed by device.

    This bootstraps a new consumer with history. Returns the messages, read back and decoded.
    """
    topic = FolderTopic(spark, Workspace(spark).path("topic"))
    publish_history(Snapshot(spark, data).readings, topic, end)
    return codec.decode(topic.read()).select("msg_key", "msg_value", *READINGS.columns)


def retention_job(
    spark: SparkSession,
    data: Data,
    *,
    now: datetime = NIGHTLY_RUN,
    days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Drop raw and aggregate date partitions that are entirely older than ``days`` (default 90).

    No other partition is read or rewritten. Returns before and after row counts per table and date.
    """
    snapshot = Snapshot(spark, data)
    workspace = Workspace(spark)

    def apply_retention(table_name: str) -> DataFrame:
        source = snapshot.source(table_name)
        table = workspace.table(table_name, source.layout, source.read())
        report = retention.apply_retention_with_audit(table, now, days)
        return report.select(lit(table_name).alias("table_name"), "*")

    return apply_retention("machine_sensors").unionByName(
        apply_retention("sensor_aggregates")
    )


def downsample_before_expiry(
    spark: SparkSession, data: Data, *, now: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Archive readings older than 90 days as hourly summaries, then delete only those readings.

    This preserves long-term trends beyond the retention period. Returns the archive.
    """
    workspace = Workspace(spark)
    raw = workspace.table("raw", READINGS, Snapshot(spark, data).readings)
    archive = workspace.table("archive", retention.HOURLY_ARCHIVE)
    journal = workspace.table("journal", retention.ARCHIVE_JOURNAL)
    retention.archive_and_expire(raw, archive, journal, now)
    return archive.read()


def deadband_compression(spark: SparkSession, data: Data) -> DataFrame:
    """Store only readings that differ from the last stored one by over half a nominal deviation.

    Returns the compressed table, where each row includes the number of readings it represents.
    """
    snapshot = Snapshot(spark, data)
    table = Workspace(spark).table("compressed", deadband.COMPRESSED)
    deadband.write_compressed(snapshot.readings, snapshot.specs, table)
    return table.read()


def lake_time_range_read(
    spark: SparkSession,
    data: Data,
    *,
    start: datetime = datetime(2025, 6, 5, 6),
    end: datetime = datetime(2025, 6, 7, 18),
) -> DataFrame:
    """Read the lake rows in [start, end), pruning date partitions outside the range."""
    lake_table = Workspace(spark).table("lake", LAKE, Snapshot(spark, data).lake)
    return lake_table.read_between(start, end)


def lake_verification_by_date(spark: SparkSession, data: Data) -> DataFrame:
    """Count the lake's missing, extra, duplicate and changed keys per date versus the raw table."""
    snapshot = Snapshot(spark, data)
    return reconcile.count_defects_by_date(snapshot.readings, snapshot.lake)


def lake_row_differences(spark: SparkSession, data: Data) -> DataFrame:
    """Return readings that differ between the raw table and the lake, with the mismatch type."""
    snapshot = Snapshot(spark, data)
    return reconcile.find_mismatched_keys(snapshot.readings, snapshot.lake)


def lake_incremental_merge(spark: SparkSession, data: Data) -> DataFrame:
    """Upsert the raw table into a copy of the lake, retaining rows deleted from the source.

    Returns the merged lake, each row marked as inserted, updated, unchanged or kept.
    """
    snapshot = Snapshot(spark, data)
    lake_table = Workspace(spark).table("lake", LAKE, snapshot.lake)
    return lake.merge_into_lake(snapshot.readings, lake_table)


def lake_repair_compaction(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate a corrupted lake to one row per key, without reading its source.

    Incomplete and conflicting rows are quarantined. Returns the repaired lake, with the number of
    identical rows that each row replaces.
    """
    workspace = Workspace(spark)
    repaired = workspace.table("lake", lake.REPAIRED_LAKE)
    quarantine = workspace.table("quarantine", lake.LAKE_QUARANTINE)
    lake.repair_lake(Snapshot(spark, data).lake, repaired, quarantine)
    return repaired.read()


def pane_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Store 10-second partial aggregates once and roll them up to minute, hour and day grains.

    Panes hold sums rather than means, so every grain matches a direct aggregation.
    """
    panes = Workspace(spark).table("panes", rollups.PANES)
    rollups.store_panes(Snapshot(spark, data).readings, panes)
    return rollups.roll_up(panes.read())


def sliding_history_backfill(
    spark: SparkSession,
    data: Data,
    *,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Recompute the sliding windows in a time range from raw readings and upsert them.

    This backfills data that the stream never received or dropped as late. Returns the
    sliding-window rows in that range from a copy of the aggregate table.
    """
    snapshot = Snapshot(spark, data)
    aggregates = Workspace(spark).table("aggregates", AGGREGATES, snapshot.aggregates)
    rollups.backfill_sliding(snapshot.readings, aggregates, start, end)
    return aggregates.read_between(start, end).filter(col("window_type") == "sliding")
