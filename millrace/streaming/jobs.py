"""The main streaming jobs. Each is a single query that parses the topic once for all its sinks."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from millrace.operators.windows import (
    LEVELS,
    SLIDING_MINUTES,
    TUMBLING_MINUTES,
    ZERO_SEEDED_LEVELS,
)
from millrace.sources.tables import KeyedTable
from millrace.streaming.arrival_minutes import start_arrival_windows
from millrace.streaming.batch_log import BatchLog
from millrace.streaming.consumer import Consumer
from millrace.streaming.ingest import quarantine_intake, raw_intake
from millrace.streaming.windows import start_event_windows


def start_sliding_job(
    consumer: Consumer,
    raw: KeyedTable,
    aggregates: KeyedTable,
    quarantine: KeyedTable,
    *,
    strict: bool = False,
    zero_seeded: bool = False,
    skip_future: bool = False,
) -> StreamingQuery:
    """Store all raw readings, and store and log 60-second aggregates that slide every 10 seconds.

    The raw branch has no watermark, so it retains late readings that the windows drop.

    Args:
        strict: Fail on a bad message instead of quarantining it.
        zero_seeded: Initialize min and max aggregates to zero, matching legacy rows.
        skip_future: Exclude readings with far-future timestamps (clock skew) from the windows.
    """
    return start_event_windows(
        consumer,
        SLIDING_MINUTES,
        aggregates,
        BatchLog.of(consumer),
        levels=ZERO_SEEDED_LEVELS if zero_seeded else LEVELS,
        skip_future=skip_future,
        intake=raw_intake(raw, quarantine, strict=strict),
    )


def start_tumbling_job(
    consumer: Consumer,
    aggregates: KeyedTable,
    quarantine: KeyedTable,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Upsert and log aggregates per arrival minute. Counts include messages without a value."""
    intake = quarantine_intake(quarantine, needs_value=False, strict=strict)
    return start_arrival_windows(
        consumer, aggregates, BatchLog.of(consumer), intake=intake
    )


def start_event_minutes_job(
    consumer: Consumer,
    aggregates: KeyedTable,
    quarantine: KeyedTable,
    *,
    strict: bool = False,
) -> StreamingQuery:
    """Store aggregates for each closed one-minute event-time window."""
    intake = quarantine_intake(quarantine, needs_value=True, strict=strict)
    return start_event_windows(consumer, TUMBLING_MINUTES, aggregates, intake=intake)
