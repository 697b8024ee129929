"""Reconciliation of the lake against its raw source table.

The two sides are unioned and grouped instead of joined. Partial aggregation then collapses any
number of duplicate lake rows before the shuffle, and nulls and NaN compare as equal without
special handling.

A row-level comparison shuffles both tables. The nightly jobs expect most dates to match, so they
first compare checksums in a single scan, then compare rows only for the mismatched dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    expr,
    isnull,
    lit,
    shiftleft,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from millrace.functions.times import date_of, on_dates
from millrace.functions.values import any_null
from millrace.schemas import READING_KEY, READINGS
from millrace.scratch import materialize


def compare_checksums(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return per-date source and lake row counts and whether the checksums match (``agree``).

    A 64-bit hash of each row is added for the source and subtracted for the lake, so the result is
    order-independent. The probability of an undetected difference is about one in 2 ** 64.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    row_hash = xxhash64(*READINGS.columns, *(isnull(name) for name in READINGS.columns))
    in_source = col("in_source")
    sign = when(in_source, 1).otherwise(-1)
    # Sum the 32-bit halves separately to leave headroom in a bigint. Overflow counts as a mismatch.
    hash_halves = (shiftright(shiftleft(row_hash, bits), 32) for bits in (0, 32))
    high_matches, low_matches = (
        try_sum(sign * half).eqNullSafe(0) for half in hash_halves
    )
    return materialize(
        _union_with_source_flag(source, lake)
        .groupBy(date_of("event_time").alias("reading_date"))
        .agg(
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("lake_rows"),
            (high_matches & low_matches & (F.sum(sign) == 0)).alias("agree"),
        )
    )


def collect_matching_dates(
    checksums: DataFrame, condition: Column
) -> list[date | None]:
    """Collect the dates in a `compare_checksums` result that satisfy ``condition``."""
    return [
        day for (day,) in checksums.filter(condition).select("reading_date").collect()
    ]


def compare_rows(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each distinct reading with its ``source_copies`` and ``lake_copies`` counts."""
    grouped = _union_with_source_flag(source, lake).groupBy(*READINGS.columns)
    return grouped.agg(
        count_if(col("in_source")).alias("source_copies"),
        count_if(~col("in_source")).alias("lake_copies"),
    )


def compare_keys(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return each reading key with its source and lake row counts, source value and ``status``.

    The status is 'null_key', 'missing' (source only), 'extra' (lake only), 'changed' (at least one
    lake row differs), 'repeated' (exact duplicates in the lake) or 'same'.
    """
    in_source = col("in_source")
    payload = struct(*(name for name in READINGS.columns if name not in READING_KEY))
    key_stats = (
        _union_with_source_flag(source, lake)
        .groupBy(*READING_KEY)
        .agg(
            count_if(in_source).alias("source_copies"),
            count_if(~in_source).alias("lake_copies"),
            (F.min(payload) != F.max(payload)).alias("has_rivals"),
            F.max(when(in_source, col("sensor_val"))).alias("source_val"),
        )
    )
    status = (
        when(any_null(READING_KEY), "null_key")
        .when(col("lake_copies") == 0, "missing")
        .when(col("source_copies") == 0, "extra")
        .when(col("has_rivals"), "changed")
        .when(col("lake_copies") > 1, "repeated")
        .otherwise("same")
    )
    return key_stats.withColumn("status", status).drop("has_rivals")


def find_mismatched_keys(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the non-null reading keys whose rows differ between the source and the lake."""
    mismatched = compare_keys(source, lake).filter(
        ~col("status").isin("same", "null_key")
    )
    return mismatched.select(*READING_KEY, "status", "source_val", "lake_copies")


def count_defects_by_date(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return per-date source and lake row counts and a count for each defect type."""
    status = col("status")
    lake_copies = col("lake_copies")
    return (
        compare_keys(source, lake)
        .groupBy(date_of("event_time").alias("reading_date"))
        .agg(
            *_row_totals(),
            F.sum(when(status == "null_key", lake_copies).otherwise(0)).alias(
                "null_key_rows"
            ),
            count_if(status == "missing").alias("missing_keys"),
            count_if(status == "extra").alias("extra_keys"),
            count_if((status != "null_key") & (lake_copies > 1)).alias("repeated_keys"),
            count_if(status == "changed").alias("changed_keys"),
            every(status == "same").alias("verified"),
        )
    )


def count_mismatches_by_date(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return per-date counts of source rows, lake rows and rows unmatched on the other side."""
    checksums = compare_checksums(source, lake)
    report = (
        checksums.filter("agree")
        .drop("agree")
        .withColumn("mismatched_rows", expr("0L"))
    )
    if mismatched_dates := collect_matching_dates(checksums, ~col("agree")):
        date_filter = on_dates("event_time", mismatched_dates)
        mismatch_count = F.sum(F.abs(col("source_copies") - col("lake_copies")))
        report = report.unionByName(
            compare_rows(source.filter(date_filter), lake.filter(date_filter))
            .groupBy(date_of("event_time").alias("reading_date"))
            .agg(*_row_totals(), mismatch_count.alias("mismatched_rows"))
        )
    return report.withColumn("verified", col("mismatched_rows") == 0)


def _union_with_source_flag(source: DataFrame, lake: DataFrame) -> DataFrame:
    flagged_source = source.select(*READINGS.columns, lit(True).alias("in_source"))
    return flagged_source.union(lake.select(*READINGS.columns, lit(False)))


def _row_totals() -> list[Column]:
    return [
        F.sum("source_copies").alias("source_rows"),
        F.sum("lake_copies").alias("lake_rows"),
    ]
