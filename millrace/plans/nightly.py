"""Nightly export of the raw table to the lake."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from millrace.functions.times import date_of
from millrace.plans.reconcile import (
    compare_checksums,
    collect_matching_dates,
    count_mismatches_by_date,
)
from millrace.plans.retention import (
    RETENTION_DAYS,
    archive_and_expire,
    drop_expired_dates,
)
from millrace.retry import Retry
from millrace.scratch import materialize
from millrace.sources.console import log_preview
from millrace.sources.tables import KeyedTable, ReplaceableTable, Table
from millrace.streaming.consumer import Consumer, await_queries
from millrace.streaming.ingest import start_raw_ingest

log = logging.getLogger(__name__)

CHECK_RETRY = Retry(retries=3, pause_seconds=20)
EXPORT_RETRY = Retry(retries=3, pause_seconds=30)


class VerificationError(RuntimeError):
    """Raised when the lake's contents do not match the exported data."""


def export(readings: DataFrame, lake: ReplaceableTable) -> None:
    """Log a preview of ``readings``, then overwrite the entire lake with them."""
    log_preview(readings)
    lake.overwrite(readings)
    log.info("replaced the lake at %s", lake)


def verify(readings: DataFrame, lake: Table) -> DataFrame:
    """Compare the lake with ``readings`` and return per-date counts; raise on any mismatch."""
    report = count_mismatches_by_date(readings, lake.read())
    failure_totals = report.filter(~col("verified")).agg(
        count("*"), F.sum("mismatched_rows")
    )
    num_dates, num_rows = failure_totals.first()
    if num_dates:
        raise VerificationError(
            f"{lake} differs from its source in {num_rows} rows on {num_dates} dates"
        )
    return report


def export_and_verify(
    source: Table,
    lake: ReplaceableTable,
    check_retry: Retry = CHECK_RETRY,
    export_retry: Retry = EXPORT_RETRY,
) -> DataFrame:
    """Check both tables are reachable, overwrite the lake, and verify it against the extract.

    Returns:
        Previous, extracted, written and mismatched row counts per date in the source or old lake.
    """
    check_retry.run(f"reaching {source}", source.check_reachable)
    check_retry.run(f"reaching {lake}", lake.create)
    by_date = lake.read().groupBy(date_of("event_time").alias("old_date"))
    previous_counts = materialize(by_date.agg(count("*").alias("previous_rows")))

    def extract_and_export() -> DataFrame:
        readings = source.extract()
        export(readings, lake)
        return readings

    report = verify(export_retry.run("the export", extract_and_export), lake)
    count_cols = ["previous_rows", "source_rows", "lake_rows", "mismatched_rows"]
    return (
        previous_counts.join(
            report, col("old_date").eqNullSafe(col("reading_date")), "full"
        )
        .select(
            coalesce("reading_date", "old_date").alias("reading_date"),
            *count_cols,
            "verified",
        )
        .fillna(0)
        .fillna(True)
    )


def export_changed_dates(source: Table, lake: ReplaceableTable) -> DataFrame:
    """Overwrite only the changed dates, producing the same lake contents as a full export.

    Returns:
        For each date in the source or old lake, the row counts before and after and the
        ``action``: 'unchanged', 'added', 'dropped' or 'replaced'.
    """
    source.check_reachable()
    lake.create()
    readings = source.extract()
    checksums = compare_checksums(readings, lake.read())
    changed_dates = collect_matching_dates(checksums, ~col("agree"))
    lake.replace_dates(changed_dates, readings)
    log.info("rewrote %d dates of the lake at %s", len(changed_dates), lake)
    verify(readings, lake)
    action = (
        when(col("agree"), "unchanged")
        .when(col("lake_rows") == 0, "added")
        .when(col("source_rows") == 0, "dropped")
        .otherwise("replaced")
    )
    return checksums.select(
        "reading_date",
        col("lake_rows").alias("rows_before"),
        col("source_rows").alias("rows_after"),
        action.alias("action"),
    )


def topic_to_lake(
    consumer: Consumer,
    raw_table: KeyedTable,
    quarantine: KeyedTable,
    lake: ReplaceableTable,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Ingest the topic backlog, drop expired dates, then export and verify the raw table."""
    await_queries(start_raw_ingest(consumer, raw_table, quarantine))
    drop_expired_dates(raw_table, now, retention_days)
    readings = raw_table.extract()
    export(readings, lake)
    return verify(readings, lake)


def run_nightly_maintenance(
    raw_table: KeyedTable,
    archive: KeyedTable,
    journal: ReplaceableTable,
    lake: ReplaceableTable,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive and delete expired readings, sync the rest to the lake, and verify the result.

    Each reading ends up exactly once in either the archive or the lake. The job is idempotent.
    """
    archive_and_expire(raw_table, archive, journal, now, retention_days)
    return export_changed_dates(raw_table, lake)
