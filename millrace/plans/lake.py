"""Merge and repair jobs that maintain the lake without a full reload from the source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from millrace.functions.times import on_dates
from millrace.functions.values import any_null
from millrace.operators.joins import join_lookup, join_sparse
from millrace.operators.sizes import tasks_sized_for
from millrace.plans.reconcile import (
    compare_checksums,
    compare_keys,
    collect_matching_dates,
)
from millrace.schemas import LAKE, READING_KEY, READINGS
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import KeyedTable, ReplaceableTable

# Lake schema that also records how many times each row occurred before deduplication.
REPAIRED_LAKE = replace(READINGS, columns={**READINGS.columns, "copies": "bigint"})
LAKE_QUARANTINE = replace(
    LAKE, columns={**REPAIRED_LAKE.columns, "reason": "string"}, time_column=None
)


def merge_into_lake(source: DataFrame, lake: KeyedTable) -> DataFrame:
    """Upsert ``source`` into the lake, preserving rows whose keys are not in the source.

    Keys are compared only on dates with mismatched checksums, up to the lake's latest event time
    across those dates. Only new or changed rows are written; other files and dates are untouched.

    Returns:
        The merged lake, with the ``merge_action`` applied to each row.
    """
    checksums = compare_checksums(source, lake.read())
    in_source = col("source_rows") > 0
    is_stale = on_dates(
        "event_time", collect_matching_dates(checksums, in_source & ~col("agree"))
    )
    only_in_lake = on_dates("event_time", collect_matching_dates(checksums, ~in_source))
    has_null_key = any_null(READING_KEY)
    action = col("merge_action")
    is_newer = (
        is_stale
        & ~has_null_key
        & _is_after_max_event_time(lake.read().filter(is_stale))
    )
    candidates_df = source.filter(is_stale & ~is_newer)
    with tasks_sized_for(source, lake.read()):
        actions_df = materialize(
            _compute_merge_actions(candidates_df, lake.read().filter(is_stale))
        )
        changed_keys = actions_df.filter(action != "kept")
        changed_df = join_sparse(candidates_df, changed_keys, READING_KEY, "left_semi")
        lake.upsert(source.filter(is_newer).unionByName(changed_df))
        merged_df = join_sparse(lake.read(), actions_df, READING_KEY, "left")
    default_action = (
        when(has_null_key | only_in_lake, "kept")
        .when(is_newer, "inserted")
        .otherwise("unchanged")
    )
    return merged_df.select(
        *READINGS.columns, coalesce(action, default_action).alias("merge_action")
    )


def _is_after_max_event_time(readings: DataFrame) -> Column:
    """Return whether ``event_time`` exceeds the maximum in ``readings`` (true if it is empty)."""
    max_time = readings.agg(F.max("event_time").cast("string")).first()[0]
    return (
        col("event_time") > lit(max_time).cast("timestamp_ntz")
        if max_time
        else lit(True)
    )


def _compute_merge_actions(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between the two tables, each with its ``merge_action``."""
    status = col("status")
    action = when(status == "missing", "inserted").when(status == "extra", "kept")
    mismatched_df = compare_keys(source, lake).filter(~status.isin("same", "null_key"))
    return mismatched_df.select(
        *READING_KEY, action.otherwise("updated").alias("merge_action")
    )


def repair_lake(
    df: DataFrame, lake: ReplaceableTable, quarantine: ParquetTable
) -> None:
    """Overwrite ``lake`` with the rows of ``df`` that satisfy the raw table's constraints.

    Exact duplicates are collapsed into one row. Rows missing a required value go to ``quarantine``,
    as do all conflicting versions of a key, since the correct one cannot be determined. ``df`` may
    be read from ``lake`` itself.
    """
    is_incomplete = any_null(READINGS.required)
    # Most rows and keys are unique, so a task holds nearly all of its input while grouping.
    with tasks_sized_for(df):
        deduped_df = materialize(
            df.groupBy(*READINGS.columns).agg(count("*").alias("copies"))
        )
        conflicting_keys = materialize(
            deduped_df.filter(~is_incomplete)
            .groupBy(*READING_KEY)
            .agg(count("*").alias("rivals"))
            .filter(col("rivals") > 1)
        )
    reason = when(is_incomplete, "a required column is null").when(
        col("rivals") > 1, "the key has several different rows"
    )
    flagged_df = join_lookup(deduped_df, conflicting_keys, READING_KEY, "left")
    flagged_df = flagged_df.withColumn("reason", reason)
    # A run interrupted before overwriting the lake may already have quarantined the same rows.
    rejected_df = flagged_df.dropna(subset="reason").select(*LAKE_QUARANTINE.columns)
    quarantine.append(rejected_df.subtract(quarantine.read()))
    lake.overwrite(flagged_df.filter(col("reason").isNull()))
