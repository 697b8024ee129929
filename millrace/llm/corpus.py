"""Shared corpus utilities for document IDs, intermediate tables and training samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from millrace.llm.memory import arrow_batch_settings
from millrace.operators.sizes import fits_broadcast
from millrace.scratch import materialize, create_scratch_folder, scratch_scope
from millrace.session import session_defaults, set_defaults

STEP_SETTINGS = arrow_batch_settings() | {
    # A step's shuffle files are no longer needed once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Task output can depend on batch boundaries. If a task emits different rows when retried after
    # executor loss, Spark must rerun the downstream tasks that read the original output.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
# The JVM reads files through per-thread native buffers sized to the read request. A vectored read
# requests an entire column chunk, which here accounts for nearly all of the row group's bytes.
READ_SETTINGS = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 * 1024),
}


def configure_parquet_buffers(spark: SparkSession) -> None:
    """Configure small Parquet read buffers, unless the user has overridden these settings.

    The settings persist for the session because the caller decides when a DataFrame is evaluated.
    """
    overrides = {
        name for name in READ_SETTINGS if spark.conf.get(f"spark.hadoop.{name}", None)
    }
    set_defaults(
        spark, {name: READ_SETTINGS[name] for name in READ_SETTINGS.keys() - overrides}
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage to survive executor loss, and free shuffle files."""
    with session_defaults(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves the result, and delete the block's other tables on exit."""
    save_result = partial(
        _write_and_reload, str(create_scratch_folder(spark, "result") / "rows")
    )
    with scratch_scope():
        yield save_result


def _write_and_reload(location: str, rows: DataFrame) -> DataFrame:
    with session_defaults(rows.sparkSession, STEP_SETTINGS):
        rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its measured size allows; otherwise it is shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ID, preserving all columns.

    Rows with a null ID cannot be referenced and are dropped. Among duplicates, the row with the
    greatest ``content_col`` value is kept. Input without duplicates only costs a scan of its IDs.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return rows
    record = struct(rows["*"])
    max_record = max_by(record, struct(content_col, to_json(record))).alias("chosen")
    return stored(rows.groupBy(key).agg(max_record).select("chosen.*"))


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty, then `deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ID and anti-join against ``rejected``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    rejected_ids = broadcast_if_small(stored(rejected.select("doc_id")))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def held_out() -> Column:
    """Check whether a document is in the deterministic one-third holdout set for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> DataFrame:
    """Draw a seeded sample of whole labelled documents, capped by row count and total text bytes.

    Labels other than 0 and 1 are ignored. If a document has multiple labels, the maximum is used.
    Documents larger than a tenth of ``max_bytes`` are excluded.

    Returns:
        A DataFrame with ``doc_id``, ``text`` and ``label`` columns.
    """
    texts = texts_by_id(docs)
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    sizes = texts.select("doc_id", octet_length("text").alias("size"))
    sort_keys = [xxhash64("doc_id", lit(seed)), "doc_id"]
    sample = (
        sizes.filter(col("size") <= max_bytes // 10)
        .join(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
        )
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("filled", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("filled") <= max_bytes)
    )
    return texts.join(broadcast(stored(sample.select("doc_id", "label"))), "doc_id")
