"""Data retention: deleting and archiving expired rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, try_divide

from millrace.functions.times import DAY, HOUR, date_of, period_start
from millrace.functions.values import finite_or_null
from millrace.schemas import READING_KEY, TYPED_SERIES_KEY, TableSchema
from millrace.scratch import materialize
from millrace.sources.tables import KeyedTable, ReplaceableTable

RETENTION_DAYS = 90

HOURLY_ARCHIVE = TableSchema(
    columns={
        "hour_start": "timestamp_ntz",
        "device_id": "bigint",
        "device_type": "string",
        "sensor_type": "string",
        "row_count": "bigint",
        "value_count": "bigint",
        "average_val": "double",
        "min_val": "double",
        "max_val": "double",
    },
    key=("hour_start", *TYPED_SERIES_KEY),
    time_column="hour_start",
)
# Undo log for an in-progress run: the previous state of each archive row being updated, and the
# event time of the latest reading merged into it.
ARCHIVE_JOURNAL = replace(
    HOURLY_ARCHIVE,
    columns={**HOURLY_ARCHIVE.columns, "event_time": "timestamp_ntz"},
    time_column=None,
)
HOUR_KEY = list(HOURLY_ARCHIVE.key)


def drop_expired_dates(
    table: KeyedTable, now: datetime, days: int = RETENTION_DAYS
) -> None:
    """Drop date partitions entirely older than ``days``, leaving other partitions untouched."""
    table.delete_before(datetime.combine((now - days * DAY).date(), time.min))


def apply_retention_with_audit(
    table: KeyedTable, now: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop expired date partitions and return the before and after row counts per date."""

    def count_rows_by_date(count_col: str) -> DataFrame:
        grouped = table.read().groupBy(
            date_of(table.layout.time_column).alias("partition_date")
        )
        return grouped.agg(count("*").alias(count_col))

    counts_before = materialize(count_rows_by_date("rows_before"))
    drop_expired_dates(table, now, days)
    report = counts_before.join(
        count_rows_by_date("rows_after"), "partition_date", "left"
    )
    return report.withColumn("dropped", col("rows_after").isNull()).fillna(
        {"rows_after": 0}
    )


def compute_hourly_summaries(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute archive rows: the row count and finite-value statistics per hour and sensor."""
    value = finite_or_null("sensor_val")
    grouped = readings.groupBy(
        period_start("event_time", HOUR).alias("hour_start"), *TYPED_SERIES_KEY
    )
    return grouped.agg(
        count("*").alias("row_count"),
        count(value).alias("value_count"),
        avg(value).alias("average_val"),
        F.min(value).alias("min_val"),
        F.max(value).alias("max_val"),
        *extra_aggs,
    )


def archive_and_expire(
    raw: KeyedTable,
    archive: KeyedTable,
    journal: ReplaceableTable,
    now: datetime,
    days: int = RETENTION_DAYS,
) -> None:
    """Archive the complete hours older than ``days``, then delete their raw readings.

    Late readings are merged into already archived hours. The ``journal`` records the previous
    state of those hours, so retrying an interrupted run does not double-count readings.
    """
    cutoff = (now - days * DAY).replace(minute=0, second=0, microsecond=0)
    if last_pending_hour := journal.read().agg(F.max("hour_start")).first()[0]:
        cutoff = max(cutoff, last_pending_hour + HOUR)
    # A stream may write late readings concurrently; they must also be archived before the delete.
    while (
        _archive(raw, archive, journal, cutoff)
        != raw.read_between(datetime.min, cutoff).count()
    ):
        continue
    raw.delete_before(cutoff)
    journal.overwrite(journal.read().limit(0))


def _archive(
    raw: KeyedTable, archive: KeyedTable, journal: ReplaceableTable, cutoff: datetime
) -> int:
    """Merge the raw readings before ``cutoff`` into the archive and return their count."""
    expired = raw.read_between(datetime.min, cutoff)
    hourly = materialize(
        compute_hourly_summaries(expired, F.max("event_time").alias("event_time"))
    )
    first_hour, reading_count = hourly.agg(
        F.min("hour_start"), F.sum("row_count")
    ).first()
    if not reading_count:
        return 0
    previous = archive.read_between(first_hour, cutoff)

    # If all journaled readings still exist, the last attempt never reached the delete, so restart
    # from the journaled state.
    pending = journal.read()
    if (
        not pending.isEmpty()
        and pending.join(expired, list(READING_KEY), "left_anti").isEmpty()
    ):
        previous = previous.join(pending, HOUR_KEY, "left_anti").unionByName(
            pending.drop("event_time")
        )
    previous = materialize(
        hourly.select(*HOUR_KEY, "event_time").join(previous, HOUR_KEY, "left")
    )
    journal.overwrite(previous)

    value_count = F.sum("value_count")
    grouped = hourly.unionByName(previous).groupBy(HOUR_KEY)
    archive.upsert(
        grouped.agg(
            F.sum("row_count").alias("row_count"),
            value_count.alias("value_count"),
            try_divide(F.sum(expr("average_val * value_count")), value_count).alias(
                "average_val"
            ),
            F.min("min_val").alias("min_val"),
            F.max("max_val").alias("max_val"),
        )
    )
    return reading_count
