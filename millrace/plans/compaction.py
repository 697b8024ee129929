"""Compaction of the small files produced by streaming writes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from millrace.functions.times import date_of
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable


def compact_with_audit(table: ParquetTable, today: date = date.max) -> DataFrame:
    """Compact dates prior to ``today``; return per-date file and row counts before and after."""

    def count_files_and_rows(suffix: str) -> DataFrame:
        return (
            table.read()
            .groupBy(date_of(table.layout.time_column).alias("partition_date"))
            .agg(
                count_distinct("_metadata.file_path").alias(f"files_{suffix}"),
                count("*").alias(f"rows_{suffix}"),
            )
        )

    counts_before = materialize(count_files_and_rows("before"))
    table.compact(today)
    return counts_before.join(count_files_and_rows("after"), "partition_date", "full")
