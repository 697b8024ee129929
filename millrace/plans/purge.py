"""Discovery of retired (soft-deleted) files whose grace period has expired.

Retention and overwrites move files from earlier runs to a table's ``_retired`` folder to allow
rollback. The library never deletes files written by another run. It only lists the folders eligible
for purging, and leaves deletion to the storage system's own tooling or lifecycle rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    regexp_extract,
    struct,
    to_date,
    when,
    zeroifnull,
)

from millrace.functions.times import DAY, date_of
from millrace.scratch import materialize
from millrace.sources.files import StoragePath
from millrace.sources.parquet import ParquetTable
from millrace.sources.snapshot import Workspace
from millrace.sources.staging import RETIRED_DIR

GRACE_DAYS = 7


def list_purgeable_folders(
    table: ParquetTable, now: datetime, grace_days: int = GRACE_DAYS
) -> list[StoragePath]:
    """List the folders retired at least ``grace_days`` ago. They contain no live rows."""
    return [
        change.folder
        for time, change in table.retirements()
        if time + grace_days * DAY <= now
    ]


def read_retired_rows(table: ParquetTable) -> DataFrame:
    """Read the retired rows that are still recoverable, with their ``retired_on`` date."""
    paths = [
        change.removed.as_glob()
        for _, change in table.retirements()
        if change.removed.exists()
    ]
    reader = table.spark.read.schema(table.layout.ddl).option(
        "recursiveFileLookup", "true"
    )
    date_str = regexp_extract("_metadata.file_path", rf".*/{RETIRED_DIR}/(\d{{8}})T", 1)
    return reader.parquet(*paths).select(
        "*", to_date(date_str, "yyyyMMdd").alias("retired_on")
    )


def purge_with_audit(
    table: ParquetTable,
    workspace: Workspace,
    now: datetime,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Run a trial purge on a table that the current run created in ``workspace``.

    Returns:
        For each ``partition_date`` and retirement date, the stored row counts before and after
        the purge, and the ``storage_state``: 'live', 'retired' or 'purged'.
    """

    def count_stored_rows(count_col: str) -> DataFrame:
        df = read_retired_rows(table).unionByName(
            table.read(), allowMissingColumns=True
        )
        key = struct(
            date_of(table.layout.time_column).alias("partition_date"), "retired_on"
        )
        return materialize(
            df.groupBy(key.alias("place")).agg(count("*").alias(count_col))
        )

    counts_before = count_stored_rows("written_rows")
    for folder in list_purgeable_folders(table, now, grace_days):
        workspace.discard(folder)
    storage_state = (
        when(col("stored_rows").isNull(), "purged")
        .when(col("place.retired_on").isNull(), "live")
        .otherwise("retired")
    )
    return counts_before.join(count_stored_rows("stored_rows"), "place", "left").select(
        "place.partition_date",
        "written_rows",
        "place.retired_on",
        storage_state.alias("storage_state"),
        zeroifnull("stored_rows").alias("stored_rows"),
    )
