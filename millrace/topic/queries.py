"""Predefined queries over a snapshot's recorded topic.

See `millrace.topic.codec` for validation rules and `millrace.topic.lateness` for watermark
semantics. Redelivered messages are not deduplicated unless a query states otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.windows import (
    SLIDING_MINUTES,
    ZERO_SEEDED_LEVELS,
    as_aggregate_rows,
    aggregate_by_window,
)
from millrace.schemas import AGGREGATES, QUARANTINE, READINGS
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable
from millrace.sources.snapshot import Data, Snapshot, Workspace
from millrace.topic import audit, clocks, codec, lateness
from millrace.topic.quarantine import redrive, set_aside


def decode_readings(spark: SparkSession, data: Data) -> DataFrame:
    """Decode each valid message into a typed reading with its topic partition and offset."""
    return _load_valid_readings(spark, data).drop("ingest_ts")


def quarantine_messages(
    spark: SparkSession, data: Data, *, strict: bool = False
) -> DataFrame:
    """Quarantine invalid messages, unmodified and with a reason, so they cannot block ingestion.

    Returns the quarantine table. With ``strict``, raises on the first invalid message instead.
    """
    return _build_quarantine_table(Workspace(spark), data, strict=strict).read()


def quarantine_redrive(spark: SparkSession, data: Data) -> DataFrame:
    """Redrive quarantined messages with repairable timestamp or number formats.

    Handles a decimal comma, a space in place of the T separator and a time zone; values are never
    inferred. Returns the readings moved from quarantine into a raw table.
    """
    workspace = Workspace(spark)
    quarantine = _build_quarantine_table(workspace, data)
    return redrive(quarantine, workspace.table("raw", READINGS)).drop("ingest_ts")


def sliding_zero_seeded(spark: SparkSession, data: Data) -> DataFrame:
    """Compute sliding aggregates with min and max seeded at zero, to compare with legacy rows."""
    readings = _load_valid_readings(spark, data)
    messages = Snapshot(spark, data).messages
    aggregates = aggregate_by_window(
        readings, SLIDING_MINUTES, ZERO_SEEDED_LEVELS, like=messages
    )
    return as_aggregate_rows(aggregates, SLIDING_MINUTES)


def sliding_late_dropped(spark: SparkSession, data: Data) -> DataFrame:
    """Simulate a streaming consumer's sliding aggregates, dropping late data for closed windows."""
    return lateness.simulate_emitted_windows(_load_valid_readings(spark, data))


def late_window_repair(spark: SparkSession, data: Data) -> DataFrame:
    """Recompute the sliding windows that closed before all their readings arrived.

    Upserts only those windows into an aggregate table and returns them, each with its count of
    missed readings.
    """
    corrected = materialize(
        lateness.recompute_incomplete_windows(_load_valid_readings(spark, data))
    )
    Workspace(spark).table("aggregates", AGGREGATES).upsert(corrected)
    return corrected


def watermark_trace(spark: SparkSession, data: Data) -> DataFrame:
    """Return each valid or valueless message with the watermark at its arrival, for debugging."""
    decoded = codec.decode(_load_messages(spark, data))
    return lateness.trace_watermarks(
        codec.select_valid_readings(decoded, with_valueless=True)
    ).drop("ingest_ts")


def late_readings_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report late readings, dropped readings and missed windows per machine."""
    return lateness.summarize_lateness_by_machine(_load_valid_readings(spark, data))


def watermark_leaders(spark: SparkSession, data: Data) -> DataFrame:
    """Report which machines advance the watermark and how many late readings each causes.

    The watermark is global, so one fast clock can close windows early for all other machines.
    """
    return lateness.summarize_lateness_by_cause(_load_valid_readings(spark, data))


def watermark_delay_tradeoff(spark: SparkSession, data: Data) -> DataFrame:
    """Compare candidate watermark delays by dropped readings and affected machines."""
    return lateness.compare_watermark_delays(_load_valid_readings(spark, data))


def duplicate_deliveries(spark: SparkSession, data: Data) -> DataFrame:
    """Find readings delivered more than once and report whether their values conflict."""
    return audit.find_duplicate_readings(_load_valid_readings(spark, data))


def topic_partition_health(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize load, missing offsets, invalid messages and key mismatches per topic partition."""
    return audit.summarize_partition_health(_load_messages(spark, data))


def topic_offset_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find each partition's offset gaps and when they occurred, to trace lost messages."""
    return audit.find_offset_gaps(Snapshot(spark, data).messages)


def payload_field_census(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the JSON fields and value types that producers send, to detect schema drift."""
    return audit.profile_json_fields(_load_messages(spark, data))


def topic_store_completeness(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile sent readings with the raw table per minute and partition, to locate data loss."""
    return audit.compute_ingestion_completeness(
        _load_valid_readings(spark, data), Snapshot(spark, data).readings
    )


def approx_arrival_delays(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate arrival delay percentiles per machine, to detect high latency and clock skew."""
    return audit.summarize_arrival_delays(_load_valid_readings(spark, data))


def clock_skew_correction(spark: SparkSession, data: Data) -> DataFrame:
    """Correct event times for each machine's clock skew, so readings fall into the right windows.

    Skew is estimated as the 5th percentile of the machine's arrival delays, and is corrected only
    if its magnitude exceeds one second.
    """
    return clocks.correct_clock_skew(_load_valid_readings(spark, data))


def approx_chatty_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Find hot keys that account for at least 1% of keyed messages and cause partition skew."""
    return audit.find_hot_keys(Snapshot(spark, data).messages)


def _load_messages(spark: SparkSession, data: Data) -> DataFrame:
    return Snapshot(spark, data).topic.read()


def _load_valid_readings(spark: SparkSession, data: Data) -> DataFrame:
    return codec.valid_readings(_load_messages(spark, data))


def _build_quarantine_table(
    workspace: Workspace, data: Data, strict: bool = False
) -> ParquetTable:
    quarantine = workspace.table("quarantine", QUARANTINE)
    rejected = codec.rejected(codec.decode(_load_messages(workspace.spark, data)))
    set_aside(rejected, quarantine, strict=strict)
    return quarantine
