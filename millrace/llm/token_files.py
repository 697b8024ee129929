"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A token file directory has two parts:

    pages/    one file for each range of document ids (a shard). A page holds whole documents: their
              ids and lengths, their packed blocks (see `millrace.llm.pfor`) and the block offsets
    shards/   each shard's start offset in the stream; written last, so it is the completion marker

Uncompressed Parquet is only a container format for the pages. It lets Spark commit them on any file
system and retry tasks after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from millrace.llm.arrays import sizes_to_offsets, chunk_slices, to_list_array
from millrace.llm.corpus import STEP_SETTINGS, broadcast_if_small, text_or_empty
from millrace.llm.pfor import BLOCK_IDS, PERCENTILE, pack, unpack
from millrace.llm.texts import Texts, text_batches
from millrace.llm.tokenizing import ID_DTYPE, Encoder
from millrace.operators.shipping import register_pickle_by_value
from millrace.session import session_defaults

register_pickle_by_value(__name__)

PAGES_SCHEMA = (
    "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "block_starts array<int>, blocks binary"
)
SHARDS_SCHEMA = "shard int, shard_start long"
PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
# Add shards to use idle cores, as long as each shard gets at least this much text.
MIN_SHARD_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization and storage layout options.

    Attributes:
        end_id: The end-of-document token id, appended to every document.
        special_as_text: Whether to encode special token strings in the input as ordinary text.
        percentile: The percentage of a block's ids that must fit in its bit width.
        page_ids: The maximum number of ids per page, unless a single document exceeds it.
        shard_bytes: The target number of input text bytes per file.
    """

    end_id: int = 0
    special_as_text: bool = False
    percentile: float = PERCENTILE
    page_ids: int = 2**17
    shard_bytes: int = 96 * 1024 * 1024

    def __post_init__(self) -> None:
        if not 0 < self.percentile <= 100:
            raise ValueError("percentile must be above 0 and at most 100")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, layout: TokenFormat = TokenFormat()
) -> None:
    """Tokenize each row's full ``text`` and write a new directory in ascending ``doc_id`` order.

    Every row is written, including duplicates, which a data mix uses for upsampling. Different
    texts with the same id are ordered deterministically, and null ids sort last. Null or empty text
    yields only the end id. Other columns are ignored, and an empty input yields an empty stream.

    Args:
        tokenizer_file: A local JSON file for the tokenizers library; only needed on the driver.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    text_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = text_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_shards = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_SHARD_BYTES
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    pages = (
        text_df.repartitionByRange(
            max(1, min_shards, -(-total_bytes // layout.shard_bytes)), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .withColumns({"shard": spark_partition_id(), "text": make_valid_utf8("text")})
        .mapInArrow(
            partial(_write_pages, definition=definition, layout=layout), PAGES_SCHEMA
        )
    )
    with session_defaults(spark, STEP_SETTINGS):
        pages.write.options(**PARQUET_WRITE_OPTIONS).parquet(f"{path}/pages")

    # An unpartitioned window is safe here because there is only one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = (
        _read_pages(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = coalesce(F.sum("n_ids").over(preceding_shards), lit(0)).alias(
        "shard_start"
    )
    shard_sizes.select("shard", shard_start).write.parquet(f"{path}/shards")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Decode all documents into ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    Args:
        as_bytes: Return the ids as little-endian 32-bit integers in a single binary value.
    """
    ids_type = "binary" if as_bytes else "array<long>"
    documents = _read_pages(spark, path).mapInArrow(
        partial(_read_documents, as_bytes=as_bytes),
        f"shard int, doc_id long, offset long, n_tokens long, ids {ids_type}",
    )
    return _with_stream_start(documents, path).select(
        "doc_id", "start", "n_tokens", "ids"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)``, decoding only the blocks that overlap it.

    Returns:
        One row per overlapping page, with the ``start`` and ``ids`` of its part of the range.
    """
    pages = _read_pages(spark, path)
    overlaps = greatest("start", lit(start)) < least(expr("start + n_ids"), lit(stop))
    shard_range = (
        _with_stream_start(pages, path)
        .filter(overlaps)
        .agg(F.min("shard"), F.max("shard"))
        .first()
    )
    matching_pages = _with_stream_start(
        pages.filter(col("shard").between(*shard_range)), path
    ).filter(overlaps)
    return matching_pages.mapInArrow(
        partial(_read_range, start=start, stop=stop), "start long, ids array<long>"
    )


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{path}/pages")


def _with_stream_start(df: DataFrame, path: str) -> DataFrame:
    """Add the global stream offset, ``start``, from each row's ``shard`` and local ``offset``."""
    shards = broadcast_if_small(
        df.sparkSession.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")
    )
    return df.join(shards, "shard").withColumn(
        "start", col("shard_start") + col("offset")
    )


def _write_pages(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, layout: TokenFormat
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value, layout.special_as_text)
    offset = 0
    for batch, texts in text_batches(batches):
        ids, doc_offsets = encoder.encode(texts)
        ids = np.insert(ids, doc_offsets[1:], layout.end_id)
        lengths = np.diff(doc_offsets) + 1
        doc_offsets = sizes_to_offsets(lengths)
        for page in chunk_slices(lengths, layout.page_ids):
            page_ids = ids[doc_offsets[page.start] : doc_offsets[page.stop]]
            blocks, block_starts = pack(page_ids, layout.percentile)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "n_ids": [len(page_ids)],
                    "doc_ids": to_list_array(
                        batch["doc_id"][page], [page.stop - page.start]
                    ),
                    "lengths": to_list_array(lengths[page], [page.stop - page.start]),
                    "block_starts": to_list_array(
                        block_starts.astype(np.int32), [len(block_starts)]
                    ),
                    "blocks": [blocks.tobytes()],
                }
            )
            offset += len(page_ids)
        pa.default_memory_pool().release_unused()


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _ids_of(page: pa.StructScalar, block_slice: slice = slice(None)) -> np.ndarray:
    payload = np.frombuffer(page["blocks"].as_buffer(), np.uint8)
    return unpack(
        payload, np.asarray(page["block_starts"].values, np.int64)[block_slice]
    )


def _read_documents(
    batches: Iterator[pa.RecordBatch], as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for page in _iter_pages(batches):
        ids = _ids_of(page)
        lengths = np.asarray(page["lengths"].values)
        doc_offsets = sizes_to_offsets(lengths)
        if as_bytes:
            id_bytes = ids.astype(ID_DTYPE, copy=False).view(np.uint8)
            ids_per_doc = Texts(id_bytes, doc_offsets * ID_DTYPE.itemsize).to_arrow()
        else:
            ids_per_doc = to_list_array(ids.astype(np.int64), lengths)
        yield pa.record_batch(
            {
                "shard": pa.repeat(page["shard"], len(lengths)),
                "doc_id": page["doc_ids"].values,
                "offset": page["offset"].as_py() + doc_offsets[:-1],
                "n_tokens": lengths,
                "ids": ids_per_doc,
            }
        )


def _read_range(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for page in _iter_pages(batches):
        page_start = page["start"].as_py()
        local_start = max(start - page_start, 0)
        local_stop = stop - page_start
        block_slice = slice(local_start // BLOCK_IDS, -(-local_stop // BLOCK_IDS))
        ids = _ids_of(page, block_slice)[local_start % BLOCK_IDS :][
            : local_stop - local_start
        ].astype(np.int64)
        yield pa.record_batch(
            {"start": [page_start + local_start], "ids": to_list_array(ids, [len(ids)])}
        )
