"""Tables stored as plain date-partitioned Parquet directories.

Any engine can read them between writes. Only this module's readers wait for an in-progress commit
or recover an interrupted one; other readers may see duplicate rows or missing partitions meanwhile.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    struct,
)

from millrace.functions.times import DAY, MICROSECOND, in_range, on_dates
from millrace.operators.footprints import (
    build_pushdown_filter,
    compute_hourly_scan_bounds,
)
from millrace.operators.joins import join_sparse, split_by_bloom_filter
from millrace.operators.keys import conform_to_schema
from millrace.operators.sizes import (
    MIB,
    TINY_BYTES,
    estimated_bytes,
    fits_broadcast,
    tasks_sized_for,
)
from millrace.schemas import TableSchema
from millrace.scratch import materialize, scratch_scope
from millrace.session import session_defaults
from millrace.sources.files import StoragePath
from millrace.sources.staging import StagedChange, ConcurrentChangeError, StagedFolder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum attempts for a keyed write that conflicts with concurrent writers.
WRITE_ATTEMPTS = 10
# Files below this size are compaction candidates, and writes below it need no skew handling.
SMALL_BYTES = 8 * MIB
# Skip the shuffle on write if the output files would average at least this many rows.
GOOD_FILE_ROWS = 250_000


class ParquetTable:
    """A table with idempotent keyed writes that touch as few files as possible.

    Supports concurrent writers. A keyed write is retried if it hits a conflict in a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSchema,
        run_time: datetime | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.root = StoragePath.of(spark, path)
        self._folder = StagedFolder(self.root, len(layout.partitions), run_time)

    def __str__(self) -> str:
        return str(self.root)

    def check_reachable(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self}")

    def exists(self) -> bool:
        return self.root.exists()

    def create(self) -> None:
        self.root.make_folder()

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        values = (entry.partition("=")[2] for entry in self._entries())
        return [
            date.fromisoformat(value)
            for value in values
            if value not in ("", NULL_PARTITION)
        ]

    def retirements(self) -> list[tuple[datetime, StagedChange]]:
        """Return (timestamp, change) pairs for changes whose removed files are still retained."""
        return self._folder.retirements()

    def read(self) -> DataFrame:
        return self._scan([""] if self._entries() else []).select(*self.layout.columns)

    def extract(self) -> DataFrame:
        """Return a snapshot. A plain read suffices because a DataFrame lists its files once."""
        return self.read()

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with a timestamp in [start, end), without listing files in other partitions."""
        last_day = (end - MICROSECOND).date()
        days = [day for day in self.dates() if start.date() <= day <= last_day]
        df = self._scan(self._date_folders(days)).select(*self.layout.columns)
        return df.filter(in_range(self.layout.time_column, start, end))

    def read_near(self, df: DataFrame, margin: timedelta) -> DataFrame:
        """Read a superset of the rows whose timestamp is within ``margin`` of any row in ``df``."""
        folders, scan_filter = self._footprint(df, None, margin)
        existing_df = self._scan(
            [folder for folder in folders if (self.root / folder).exists()]
        )
        return existing_df.filter(scan_filter).select(*self.layout.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. No files are moved until the new ones are fully written."""
        with self._folder.change(whole_folders=True) as change:
            self._write(df, change, shuffle=not self._is_clustered(df))
            change.outgoing = self._entries()

    def replace_dates(self, days: Sequence[date | None], df: DataFrame) -> None:
        """Overwrite the partitions for ``days`` with the rows of ``df`` on those dates."""
        replacement_df = df.filter(on_dates(self.layout.time_column, days))
        # Without a shuffle, the tasks that scan the rows also sort them.
        with self._folder.change(whole_folders=True) as change, tasks_sized_for(df):
            self._write(
                replacement_df, change, shuffle=not self._is_clustered(replacement_df)
            )
            change.outgoing = sorted(
                set(self._date_folders(days)) & set(self._entries())
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        with self._folder.change() as change:
            self._write(df, change)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows with new keys, reading only existing keys within the batch's scan bounds."""
        key_cols = list(self.layout.key)

        def stage_change(change: StagedChange) -> None:
            if (existing_df := self._consult(df, change)) is None:
                self._write(df, change)
                return
            existing_df = existing_df.select(key_cols)
            if estimated_bytes(existing_df) > SMALL_BYTES and fits_broadcast(df):
                # Broadcast the small batch to prefilter the existing keys and avoid shuffling them.
                existing_df = existing_df.join(
                    broadcast(df.select(key_cols)), key_cols, "left_semi"
                )
            self._write(df.join(existing_df, key_cols, "left_anti"), change)

        self._keyed_change(stage_change)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by appending them and rewriting only the files with matching keys."""

        def stage_change(change: StagedChange) -> None:
            self._write(df, change)
            if self._entries():
                self._remove_keys(self._scan([""], root=change.incoming), change)

        self._keyed_change(stage_change)

    def delete_keys(self, df: DataFrame) -> None:
        """Delete the rows whose key and timestamp match a row in ``df``."""
        self._keyed_change(lambda change: self._remove_keys(df, change))

    def drop_dates(self, days: Sequence[date]) -> None:
        """Drop whole partitions without reading or writing any rows."""
        if days:
            with self._folder.change() as change:
                change.outgoing = self._date_folders(days)

    def delete_before(self, cutoff: datetime) -> None:
        """Delete rows older than ``cutoff``, rewriting at most the partition that contains it."""
        midnight = datetime.combine(cutoff.date(), time.min)
        expired_days = [day for day in self.dates() if day < cutoff.date()]
        if cutoff == midnight or self.read_between(midnight, cutoff).isEmpty():
            self.drop_dates(expired_days)
        else:
            self.replace_dates(
                [*expired_days, cutoff.date()],
                self.read_between(cutoff, midnight + DAY),
            )

    def compact(self, before: date = date.max) -> None:
        """Compact small files from streaming writes on dates prior to ``before``.

        The table's contents are unchanged.
        """
        existing_df = self._scan(
            self._date_folders([day for day in self.dates() if day < before])
        )
        # Spark evaluates the file size filter against its listing, so large files are never opened.
        small_file_rows = existing_df.filter(col("_metadata.file_size") < SMALL_BYTES)
        small_files_df = self._files_of(
            small_file_rows.select("*", "_metadata.file_name")
        )
        file_count = count("*").over(Window.partitionBy("folder"))
        candidates_df = small_files_df.withColumn("siblings", file_count).filter(
            col("siblings") > 1
        )
        if files := _collect_file_paths(candidates_df):
            with self._folder.change() as change:
                self._write(self._scan(files), change)
                change.outgoing = files

    def _keyed_change(self, stage_change: Callable[[StagedChange], None]) -> None:
        for attempts_left in reversed(range(WRITE_ATTEMPTS)):
            try:
                with self._folder.change() as change:
                    change.consulted = set()
                    stage_change(change)
                return
            except ConcurrentChangeError:
                if not attempts_left:
                    raise

    def _consult(self, df: DataFrame, change: StagedChange) -> DataFrame | None:
        """Return a superset of the rows with a key in ``df``, or None if no file can contain one.

        Records the read set on ``change`` for conflict detection.
        """
        if not self._entries():
            return None
        folders, scan_filter = self._footprint(df, self.layout.device_column)
        change.consulted = self._folder.files_in(folders)
        nonempty_folders = sorted(set(map(posixpath.dirname, change.consulted)))
        return (
            self._scan(nonempty_folders).filter(scan_filter)
            if nonempty_folders
            else None
        )

    def _remove_keys(self, df: DataFrame, change: StagedChange) -> None:
        """Stage a rewrite of the files that contain keys from ``df``, dropping matching rows."""
        key_cols = list(self.layout.key)
        if (existing_df := self._consult(df, change)) is None:
            return
        with scratch_scope():
            existing_df = existing_df.select("*", "_metadata.file_name")
            smaller_df, larger_df = sorted(
                (df.select(key_cols), existing_df), key=estimated_bytes
            )
            if (
                estimated_bytes(larger_df) > SMALL_BYTES
                and estimated_bytes(smaller_df) > TINY_BYTES
            ):
                larger_df, _ = split_by_bloom_filter(larger_df, smaller_df, key_cols)
            matched_df = materialize(larger_df.join(smaller_df, key_cols))
            change.outgoing = _collect_file_paths(self._files_of(matched_df))
            if change.outgoing:
                affected_df = self._scan(change.outgoing).select(*self.layout.columns)
                retained_df = join_sparse(
                    affected_df,
                    matched_df.select(key_cols).distinct(),
                    key_cols,
                    "left_anti",
                )
                self._write(retained_df, change)

    def _is_clustered(self, df: DataFrame) -> bool:
        """Return whether each task holds few dates, as when ``df`` comes from a time range scan.

        The check reads one column and can save a nightly export from shuffling all the others.
        """
        if not self.layout.partitions or estimated_bytes(df) < SMALL_BYTES:
            return False
        partition = struct(*self._partition_values()).alias("partition")
        rows_per_file = df.groupBy(spark_partition_id(), partition).count()
        extra_files = count("*") - count_distinct("partition")
        return bool(
            rows_per_file.agg(extra_files * GOOD_FILE_ROWS <= F.sum("count")).first()[0]
        )

    def _write(
        self, df: DataFrame, change: StagedChange, *, shuffle: bool = True
    ) -> None:
        partition_cols = list(self.layout.partitions)
        output_df = conform_to_schema(df, self.layout)
        if partition_cols and estimated_bytes(df) < SMALL_BYTES:
            # File creation dominates small writes, and Spark would otherwise run it in one task.
            output_df = output_df.repartition(self._cores, *partition_cols)
        elif shuffle:
            # Small partitions get one file, and large ones are split into evenly sized files.
            output_df = output_df.hint("rebalance", *partition_cols)
        # Sort so that readers can skip data using Parquet page statistics.
        sort_cols = [
            self.layout.device_column,
            self.layout.time_column or self.layout.key[0],
        ]
        writer = output_df.sortWithinPartitions(
            *partition_cols, *filter(None, sort_cols)
        ).write
        writer.partitionBy(partition_cols).parquet(str(change.incoming), mode="append")

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _entries(self) -> list[str]:
        """List the top-level partition directories and data files."""
        self._folder.settle()
        return self.root.glob(f"{{{self.layout.date_column}=*,[^_.]*.parquet}}")

    def _date_folders(self, days: Sequence[date | None]) -> list[str]:
        return [f"{self.layout.date_column}={day or NULL_PARTITION}" for day in days]

    def _partition_values(self) -> list[Column]:
        return [
            F.expr(expr).alias(name) for name, expr in self.layout.partitions.items()
        ]

    def _partition_folder(self) -> Column:
        """Build the ``folder`` column, the partition path derived from `_partition_values`."""
        segments = [
            F.expr(f"'{name}=' || coalesce(CAST({name} AS STRING), '{NULL_PARTITION}')")
            for name in self.layout.partitions
        ]
        return concat_ws("/", *segments).alias("folder")

    def _files_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct ``folder`` and ``file_name`` pairs of stored rows.

        ``df`` must include a ``file_name`` column.
        """
        files_df = df.select(*self._partition_values(), "file_name").distinct()
        return files_df.select(self._partition_folder(), "file_name")

    def _scan(self, paths: Sequence[str], root: StoragePath | None = None) -> DataFrame:
        """Read the files in ``paths``, which are relative to ``root`` (default: the table root)."""
        reader = self.spark.read.schema(self.layout.ddl).option(
            "recursiveFileLookup", "true"
        )
        # By default Spark would launch one task for each directory that it lists.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(self._cores)
        }
        with session_defaults(self.spark, listing_conf):
            return reader.parquet(
                *(((root or self.root) / path).as_glob() for path in paths)
            )

    def _footprint(
        self, df: DataFrame, device: str | None, margin: timedelta = timedelta(0)
    ) -> tuple[set[str], Column]:
        """Return the partitions within ``margin`` of any row in ``df``, and a pushdown filter."""
        time_col = self.layout.time_column
        if time_col is None or not self._entries():
            return {""}, lit(True)
        bounds = compute_hourly_scan_bounds(
            df, time_col, device, *self._partition_values(), margin=margin
        )
        bounds = bounds.select(
            self._partition_folder(), "first", "last", "devices"
        ).collect()
        return {row.folder for row in bounds}, build_pushdown_filter(
            bounds, time_col, device
        )


def _collect_file_paths(files: DataFrame) -> list[str]:
    return [posixpath.join(row.folder, row.file_name) for row in files.collect()]
