"""Per-minute aggregates by arrival time that never drop messages as late.

A topic partition may lag hours behind the others, so no watermark can tell when a minute is
complete. Running totals are therefore stored in a table, where old windows use no memory.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import period_start
from millrace.operators.windows import LEVELS, TUMBLING_MINUTES, as_aggregate_rows
from millrace.plans.rollups import PANES
from millrace.scratch import materialize
from millrace.sources.parquet import ParquetTable
from millrace.sources.tables import KeyedTable
from millrace.streaming.consumer import (
    Branch,
    Consumer,
    Intake,
    Sink,
    batch_number,
    run_concurrently,
)
from millrace.topic import codec

# `last_batch` is the ID of the last batch to update a total, which makes replays idempotent.
TOTALS = replace(PANES, columns={**PANES.columns, "last_batch": "bigint"})


def get_totals_table(consumer: Consumer) -> ParquetTable:
    """Return the mergeable totals table, stored with the checkpoint that defines its batch IDs."""
    return ParquetTable(consumer.spark, f"{consumer.checkpoint}/arrival-totals", TOTALS)


def start_arrival_windows(
    consumer: Consumer,
    aggregates_table: KeyedTable,
    *extra_sinks: Sink,
    with_valueless: bool = True,
    intake: Intake | None = None,
) -> StreamingQuery:
    """Start a query that upserts running totals per arrival minute after every batch."""
    totals_table = get_totals_table(consumer)

    def process_batch(decoded_df: DataFrame) -> None:
        readings = codec.select_valid_readings(
            decoded_df, with_valueless=with_valueless
        )
        updated_totals, *_ = run_concurrently(
            consumer.spark,
            lambda: materialize(
                _compute_updated_totals(readings, totals_table, batch_number())
            ),
            *([intake(decoded_df).deliver] if intake else []),
        )
        stats_df = updated_totals.select(
            "*", col("pane_start").alias("window_start"), *LEVELS.finish()
        )
        output_df = as_aggregate_rows(stats_df, TUMBLING_MINUTES)
        run_concurrently(
            consumer.spark,
            lambda: totals_table.upsert(updated_totals),
            lambda: aggregates_table.upsert(output_df),
        )
        Branch(output_df, extra_sinks).deliver()

    return consumer.start("arrival-minutes", consumer.decoded(), process_batch)


def _compute_updated_totals(
    readings: DataFrame, totals_table: ParquetTable, batch_id: int
) -> DataFrame:
    key_cols = list(TOTALS.key)
    is_current_batch = col("last_batch") == batch_id
    windowed_df = readings.withColumn(
        "pane_start", period_start("ingest_ts", TUMBLING_MINUTES.size)
    )
    batch_totals = windowed_df.groupBy(key_cols).agg(
        *LEVELS.summarize(), lit(batch_id).alias("last_batch")
    )
    if not totals_table.dates():
        return batch_totals
    existing_totals = totals_table.read_near(windowed_df, timedelta(0))
    return (
        batch_totals.join(
            existing_totals.filter(is_current_batch), key_cols, "left_anti"
        )
        .unionByName(existing_totals)
        .groupBy(key_cols)
        .agg(*LEVELS.merge(), F.max("last_batch").alias("last_batch"))
        .filter(is_current_batch)
    )
