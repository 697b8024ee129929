"""Exact substring deduplication using suffix arrays and longest previous factors.

A corpus-wide suffix array would not fit on one machine, but it is not required. Suffixes with a
common prefix of ``min_bytes`` bytes have the same anchor (a minimizer; see `anchor_runs`), so the
array can be partitioned into buckets that are sorted independently:

1. Count the anchors without shuffling any text. A suffix with a unique anchor has no duplicates.
2. Shuffle the remaining suffixes to their buckets. Each run of consecutive suffixes is sent as one
   piece of text, and identical pieces are deduplicated, keeping the earliest position.
3. Split oversized buckets using longer anchors. The longest anchor is the whole window, which
   leaves one distinct suffix per bucket, so even very frequent substrings cannot cause skew.
4. Sort each bucket's suffixes and compute their longest previous factors. A factor shorter than
   ``min_bytes`` marks a first occurrence; all other suffixes are duplicates.

Hashes are only used for bucketing. Suffixes are compared by their bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    lead,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    chunk_slices,
    parent_indices,
    concat_ranges,
    sums,
)
from millrace.llm.corpus import broadcast_if_small, stored, texts_by_id, working_tables
from millrace.llm.suffixes import anchor_runs, longest_previous_factors
from millrace.llm.texts import Texts, text_batches
from millrace.operators.joins import join_lookup
from millrace.operators.shipping import register_pickle_by_value
from millrace.operators.sizes import get_shuffle_partitions

register_pickle_by_value(__name__)

MIN_BYTES = 100
MAX_MIN_BYTES = 2_000
# Buckets with more suffixes than this are split. A task also sorts about this many at once.
BUCKET_SUFFIXES = 32_768
# Target number of suffixes per shard, a group of buckets processed together by one task.
SHARD_SUFFIXES = 1_000_000
PIECE_BATCH_BYTES = 2 * 1024 * 1024

RUNS_SCHEMA = "anchor long, salt int, recurs boolean, doc_id long, start int, count int"
PIECES_SCHEMA = "anchor long, doc_id long, start int, text binary"
RANGES_SCHEMA = "doc_id long, start int, count int"


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that `remove_duplicate_substrings` modifies."""
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_MIN_BYTES}")
    with working_tables(docs.sparkSession) as persist_result:
        texts = texts_by_id(docs)
        candidates = stored(_runs_with_shared_anchors(texts, min_bytes))
        # Materialize the pieces to release the shuffled texts before the next shuffle.
        extract_pieces = partial(_extract_pieces, depth=min_bytes)
        pieces = stored(
            texts.join(candidates, "doc_id").mapInArrow(extract_pieces, PIECES_SCHEMA)
        )
        first_occurrences = _first_occurrences(
            _split_oversized_buckets(pieces, min_bytes, bucket_suffixes), min_bytes
        )
        return persist_result(
            _compute_duplicate_spans(
                candidates.select("doc_id", inline("runs")),
                first_occurrences,
                min_bytes,
            )
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurred earlier.

    Occurrences are ordered by document id, then by start offset, so there are no ties. They may
    overlap but never cross document boundaries. Null text is treated as empty, and long texts are
    never truncated. Rows with a null id are dropped and the rest are deduplicated by id (see
    `deduplicate_by_id`). Other columns are ignored, and empty input produces no rows.

    Returns:
        ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges), ``kept`` (the exact
        remaining bytes) and ``text`` (the same, with offsets rounded up to character boundaries).
    """
    texts = texts_by_id(docs)
    duplicate_spans = broadcast_if_small(
        find_duplicate_spans(texts, min_bytes, bucket_suffixes)
    )
    spans = coalesce("spans", array())
    return texts.join(duplicate_spans, "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        arrow_udf(_remove_byte_spans, "binary")("text", spans).alias("kept"),
        arrow_udf(_remove_character_spans, "string")("text", spans).alias("text"),
    )


def _anchor_lengths(depth: int) -> list[int]:
    """Return anchor lengths. Short ones give fewer, longer runs; long ones give smaller buckets."""
    return sorted({math.ceil(fraction * depth) for fraction in (0.32, 0.88, 1)})


def _runs_with_shared_anchors(texts: DataFrame, depth: int) -> DataFrame:
    """Return each document's ``runs`` of suffixes whose anchor occurs more than once."""
    runs = texts.mapInArrow(partial(_list_runs, depth=depth), RUNS_SCHEMA)
    anchor_count = F.count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        runs.withColumn("shared", col("recurs") | (anchor_count > 1))
        .filter("shared")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "count", "anchor"))).alias("runs"))
    )


def _list_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        runs = anchor_runs(texts, depth, _anchor_lengths(depth)[0])
        # One run per anchor and batch gets salt 0 so it can match across batches. The rest are
        # already known to recur, so they are salted to spread hot anchors across all tasks.
        salt = np.arange(1, len(runs.row) + 1, dtype=np.int32)
        salt[np.unique(runs.anchor, return_index=True)[1]] = 0
        yield pa.record_batch(
            {
                "anchor": runs.anchor,
                "salt": salt,
                "recurs": runs.recurs,
                "doc_id": batch["doc_id"].take(runs.row),
                "start": runs.start.astype(np.int32),
                "count": runs.count.astype(np.int32),
            }
        )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        row = parent_indices(np.asarray(pc.list_value_length(batch["runs"])))
        start, count, anchor = map(np.asarray, batch["runs"].flatten().flatten())
        columns = {
            "anchor": anchor,
            "doc_id": batch["doc_id"].take(row),
            "start": start,
        }
        yield from _with_bytes(
            columns, texts.data, texts.bounds[row] + start, count + depth - 1
        )


def _reanchor_pieces(
    batches: Iterator[pa.RecordBatch], depth: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        row, start, count, anchor, _ = anchor_runs(texts, depth, anchor_bytes)
        doc_offsets = (np.asarray(batch["start"])[row] + start).astype(np.int32)
        columns = {
            "anchor": anchor,
            "doc_id": batch["doc_id"].take(row),
            "start": doc_offsets,
        }
        yield from _with_bytes(
            columns, texts.data, texts.bounds[row] + start, count + depth - 1
        )


def _with_bytes(
    columns: dict, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    batch = pa.record_batch(columns)
    for chunk in chunk_slices(sizes, PIECE_BATCH_BYTES):
        pieces = Texts(
            data[concat_ranges(starts[chunk], sizes[chunk])],
            sizes_to_offsets(sizes[chunk]),
        )
        yield batch[chunk].append_column("text", pieces.to_arrow())


def _split_oversized_buckets(
    pieces: DataFrame, depth: int, bucket_suffixes: int
) -> DataFrame:
    """Deduplicate the pieces and split oversized buckets using progressively longer anchors."""
    finalized_dfs = []
    pieces = _deduplicate_pieces(pieces)
    for anchor_bytes in _anchor_lengths(depth)[1:]:
        bucket_sizes = pieces.groupBy("anchor").agg(
            F.sum(col("size") - depth + 1).alias("suffixes")
        )
        oversized_buckets = stored(
            bucket_sizes.filter(col("suffixes") > bucket_suffixes).select("anchor")
        )
        if oversized_buckets.isEmpty():
            break
        finalized_dfs.append(
            join_lookup(pieces, oversized_buckets, ["anchor"], "left_anti")
        )
        reanchored_pieces = join_lookup(
            pieces, oversized_buckets, ["anchor"], "left_semi"
        ).mapInArrow(
            partial(_reanchor_pieces, depth=depth, anchor_bytes=anchor_bytes),
            PIECES_SCHEMA,
        )
        pieces = _deduplicate_pieces(reanchored_pieces)
    return reduce(DataFrame.unionByName, finalized_dfs, pieces)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    earliest = F.min(struct("doc_id", "start")).alias("earliest")
    distinct_pieces = pieces.groupBy("anchor", "text").agg(earliest)
    return stored(
        distinct_pieces.select(
            "anchor", "earliest.*", length("text").alias("size"), "text"
        )
    )


def _first_occurrences(pieces: DataFrame, depth: int) -> DataFrame:
    """Return the ranges of suffixes whose first ``depth`` bytes have no earlier occurrence."""
    num_suffixes = pieces.agg(F.sum(col("size") - depth + 1)).first()[0] or 0
    parallelism = min(
        4 * get_shuffle_partitions(pieces.sparkSession), num_suffixes // BUCKET_SUFFIXES
    )
    num_shards = max(1, parallelism, num_suffixes // SHARD_SUFFIXES)
    return (
        pieces.withColumn("shard", pmod(xxhash64("anchor"), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(lambda shard: _sort_shard(shard, depth), RANGES_SCHEMA)
    )


def _sort_shard(shard: pa.Table, depth: int) -> pa.Table:
    # Suffixes in different buckets never fully match, so only the order within a bucket matters.
    shard = shard.sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )
    pieces = Texts.of(shard["text"])
    suffix_counts = pieces.sizes - depth + 1
    piece_indices = parent_indices(suffix_counts)
    starts = concat_ranges(pieces.bounds[:-1], suffix_counts)
    bucket_offsets = np.append(
        np.flatnonzero(change_mask(np.asarray(shard["anchor"]))), len(pieces)
    )
    suffix_offsets = sizes_to_offsets(suffix_counts)[bucket_offsets]

    is_first = np.empty(len(starts), bool)
    for chunk in chunk_slices(np.diff(suffix_offsets), BUCKET_SUFFIXES):
        suffix_slice = slice(suffix_offsets[chunk.start], suffix_offsets[chunk.stop])
        is_first[suffix_slice] = (
            longest_previous_factors(pieces.data, starts[suffix_slice], depth) < depth
        )

    range_starts = np.flatnonzero(change_mask(is_first) | change_mask(piece_indices))
    lengths = np.diff(np.append(range_starts, len(starts)))[is_first[range_starts]]
    range_starts = range_starts[is_first[range_starts]]
    piece_indices = piece_indices[range_starts]
    doc_offsets = (
        np.asarray(shard["start"])[piece_indices]
        + starts[range_starts]
        - pieces.bounds[piece_indices]
    )
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(piece_indices),
            "start": doc_offsets.astype(np.int32),
            "count": lengths.astype(np.int32),
        }
    )


def _compute_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, depth: int
) -> DataFrame:
    """Return the byte spans covered by candidate suffixes that are not first occurrences.

    Uses a sweep line: range endpoints become +1 and -1 deltas, most of which cancel out. Each
    remaining negative delta is then shifted to the end of the last duplicate window.
    """

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        endpoints = posexplode(array("start", col("start") + col("count"))).alias(
            "is_end", "at"
        )
        delta = sign * (1 - 2 * col("is_end"))
        return runs.select("doc_id", endpoints).select(
            "doc_id", "at", delta.alias("step")
        )

    offset_window = Window.partitionBy("doc_id").orderBy("at", desc("step"))
    return (
        to_deltas(candidates, 1)
        .union(to_deltas(first_occurrences, -1))
        .groupBy("doc_id", "at")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
        .withColumn("at", col("at") + when(col("step") < 0, depth - 1).otherwise(0))
        .withColumn("cover", F.sum("step").over(offset_window))
        .filter(col("cover") == greatest("step", lit(0)))
        .withColumn("end", lead("at").over(offset_window))
        .filter(col("step") > 0)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct(col("at").alias("start"), "end"))).alias(
                "spans"
            )
        )
    )


def _remove_byte_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    return _remove_spans(Texts.of(text), spans, whole_characters=False).to_arrow()


def _remove_character_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    return _remove_spans(Texts.of(text), spans, whole_characters=True).to_arrow(
        pa.string()
    )


def _remove_spans(texts: Texts, spans: pa.Array, whole_characters: bool) -> Texts:
    span_counts = np.asarray(pc.list_value_length(spans))
    row = parent_indices(span_counts)
    endpoints = np.column_stack(spans.flatten().flatten()) + texts.bounds[row, None]
    for _ in range(3 if whole_characters else 0):
        is_continuation_byte = texts.data.take(endpoints, mode="clip") & 0xC0 == 0x80
        endpoints += is_continuation_byte & (endpoints < texts.bounds[row + 1, None])
    segment_lengths = np.diff(
        np.concatenate([[0], endpoints.ravel(), [len(texts.data)]])
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = sums(
        endpoints[:, 1] - endpoints[:, 0], sizes_to_offsets(span_counts)
    )
    return Texts(texts.data[keep_mask], sizes_to_offsets(texts.sizes - removed_bytes))
