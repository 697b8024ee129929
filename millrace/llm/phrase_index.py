"""A positional inverted index over a corpus, for exact phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and stores the
sorted word positions of each of its terms. Building it requires no shuffle, and frequent terms are
spread across segments, so no term becomes a hot key.

A search computes each term's corpus frequency and routes a phrase only to the segments containing
its rarest term. That term's postings, minus its offset in the phrase, give the candidate start
positions. These are then intersected with the other terms' posting lists, rarest first.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_sort,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    translate,
    xxhash64,
)

from millrace.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    chunk_slices,
    flatten_list_array,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from millrace.llm.corpus import stored, texts_by_id
from millrace.llm.memory import arrow_batch_settings
from millrace.llm.texts import WORD_PATTERN, text_batches
from millrace.operators.joins import join_lookup
from millrace.operators.shipping import register_pickle_by_value
from millrace.session import session_defaults

register_pickle_by_value(__name__)

SEGMENT_BYTES = 4 * 1024 * 1024
# Approximate per-task limits: phrases searched per segment, and candidate starts held in memory.
BLOCK_PHRASES = 200_000
STARTS_PER_BATCH = 1_000_000

POSTINGS_SCHEMA = (
    "segment long, term string, frequency int, positions array<int>, "
    "doc_ids array<long>, lengths array<int>"
)
# Sentinel term for the row that lists a segment's documents; real terms are never empty.
DIRECTORY_TERM = ""
MATCHES_SCHEMA = "doc_id long, label string, start long, end long, exact boolean"
# Parquet's delta encoding halves the storage size of sorted positions.
DELTA_ENCODING = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
}


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted phrase index that is built once and reused across searches."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index every word of ``docs`` (``doc_id``, ``text``) and write to a new directory."""
        segments = texts_by_id(docs).mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), POSTINGS_SCHEMA
        )
        with session_defaults(docs.sparkSession, arrow_batch_settings(segment_bytes)):
            segments.write.options(**DELTA_ENCODING).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document."""
        directories = self.postings.filter(col("term") == DIRECTORY_TERM)
        doc_lengths = arrays_zip("doc_ids", col("lengths").cast("array<long>"))
        return directories.select(inline(doc_lengths)).toDF("doc_id", "n_words")

    def search(
        self, phrases: DataFrame, slop: int = 0, block_phrases: int = BLOCK_PHRASES
    ) -> DataFrame:
        """Find all occurrences of ``phrases`` (``label``, ``terms``; see `extract_terms`).

        Args:
            slop: Maximum total number of other words allowed between a phrase's terms. A proximity
                match must have the terms in order and must not contain a shorter match.

        Returns:
            ``doc_id``, ``label``, ``exact`` and the half-open word range [``start``, ``end``).
            Overlapping matches with the same ``label`` and ``exact`` values may be merged.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        plans = stored(
            self._rarest_first(phrases.select(col("label").cast("string"), "terms"))
        )
        num_blocks = max(1, math.ceil(plans.count() / block_phrases))
        plans = plans.withColumn(
            "block", pmod(xxhash64("terms", "label"), lit(num_blocks))
        )

        block_terms = plans.select(
            "block", explode(array_append("terms", DIRECTORY_TERM)).alias("term")
        )
        postings = join_lookup(
            self.postings.drop("frequency"), block_terms.distinct(), ["term"]
        )
        anchored = plans.withColumn("term", col("terms")[col("offsets")[0]])
        routed = join_lookup(
            self.postings.select("segment", "term"), anchored, ["term"]
        )
        # Both sides derive from the postings table, so rename to avoid ambiguous columns.
        routed = routed.withColumnsRenamed(
            {"segment": "to_segment", "block": "to_block"}
        )
        return (
            postings.groupBy("segment", "block")
            .cogroup(routed.drop("term").groupBy("to_segment", "to_block"))
            .applyInArrow(
                lambda postings, plans: _search_segment(postings, plans, slop),
                MATCHES_SCHEMA,
            )
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return phrases whose terms all occur, with ``offsets`` by ascending corpus frequency."""
        terms = stored(
            phrases.distinct().select("*", posexplode("terms").alias("offset", "term"))
        )
        counts = self.postings.filter(col("term") != DIRECTORY_TERM).select(
            "term", "frequency"
        )
        matched_counts = join_lookup(
            counts, terms.select("term").distinct(), ["term"], "left_semi"
        )
        frequencies = matched_counts.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        by_frequency = array_sort(collect_list(struct("frequency", "offset")))
        return (
            join_lookup(terms, frequencies, ["term"])
            .groupBy("label", "terms")
            .agg(by_frequency["offset"].alias("offsets"))
            .filter(size("offsets") == size("terms"))
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build index segments from documents, using each segment's first ``doc_id`` as its id."""
    for batch, texts in text_batches(batches, segment_bytes):
        words = texts.lowered().words()
        posting_keys = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        frequencies = np.append(words.frequencies, 0).astype(np.int32)
        directory_sizes = np.append(np.zeros(len(words.vocabulary), int), len(texts))
        terms = [words.vocabulary.to_arrow(pa.string()), pa.array([DIRECTORY_TERM])]
        yield pa.record_batch(
            {
                "segment": pa.repeat(batch["doc_id"][0], len(frequencies)),
                "term": pa.concat_arrays(terms),
                "frequency": frequencies,
                "positions": to_list_array(posting_keys.astype(np.int32), frequencies),
                "doc_ids": to_list_array(batch["doc_id"], directory_sizes),
                "lengths": to_list_array(words.sizes.astype(np.int32), directory_sizes),
            }
        )


class _Intersection:
    """Matches phrases within one segment by intersecting its posting lists."""

    def __init__(self, postings: pa.Table, plans: pa.Table):
        self.positions, sizes = flatten_list_array(postings["positions"])
        # Terms missing from the segment map to a trailing empty posting list.
        self.list_sizes = np.append(sizes, 0)
        self.list_starts = sizes_to_offsets(sizes)
        term_idx = pc.index_in(
            pc.list_flatten(plans["terms"]), postings["term"].combine_chunks()
        )
        self.terms = np.asarray(term_idx.fill_null(len(sizes)), np.int64)
        self.offsets, self.lengths = flatten_list_array(plans["offsets"])
        self.firsts = sizes_to_offsets(self.lengths)[:-1]
        self.anchors = self.terms[self.firsts + self.offsets[self.firsts]]
        # Pack all postings into sorted (term, position) keys, with a sentinel at each end.
        self.keys = np.concatenate(
            [[-(2**62)], parent_indices(sizes) << 32 | self.positions, [2**62]]
        )

    def matches(
        self, phrases: slice, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase index, first position and last position of each match."""
        counts = self.list_sizes[self.anchors[phrases]]
        phrase = parent_indices(counts) + phrases.start
        anchor_pos = self.positions[
            concat_ranges(self.list_starts[self.anchors[phrases]], counts)
        ]
        start = anchor_pos.astype(np.int64) - self.offsets[self.firsts[phrase]]
        for rank in range(1, self.lengths[phrases].max()):
            offset = self.offsets[
                self.firsts[phrase] + np.minimum(rank, self.lengths[phrase] - 1)
            ]
            within_slop = (
                self._next(phrase, offset, start + offset - slop)
                <= start + offset + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
        if slop:
            return self._shortest_matches(phrase, start, slop)
        return phrase, start, start + self.lengths[phrase] - 1

    def _shortest_matches(self, phrase: np.ndarray, start: np.ndarray, slop: int):
        """Find minimal matches: scan forward to the earliest end, then back to the latest start."""
        candidates = np.unique(
            ((phrase << 32) + np.maximum(start - np.c_[: slop + 1], 0)).ravel()
        )
        phrase, last = candidates >> 32, (candidates & 0xFFFFFFFF) - 1
        limit = last + self.lengths[phrase] + slop
        for offset in range(self.lengths[phrase].max(initial=0)):
            active = offset < self.lengths[phrase]
            last[active] = self._next(phrase[active], offset, last[active] + 1)
            phrase, last, limit = (
                values[last <= limit] for values in (phrase, last, limit)
            )
        first = last + 1
        for offset in reversed(range(self.lengths[phrase].max(initial=0))):
            active = offset < self.lengths[phrase]
            first[active] = self._next(phrase[active], offset, first[active], step=-1)
        return phrase, first, last

    def _next(
        self, phrase: np.ndarray, offset, position: np.ndarray, step: int = 0
    ) -> np.ndarray:
        """Return a term's first posting at or after ``position``, or the previous for step -1."""
        base = self.terms[self.firsts[phrase] + offset] << 32
        return self.keys[np.searchsorted(self.keys, base + position) + step] - base


def _search_segment(postings: pa.Table, plans: pa.Table, slop: int) -> pa.Table:
    doc_ids, _ = flatten_list_array(postings["doc_ids"])
    doc_starts = sizes_to_offsets(flatten_list_array(postings["lengths"])[0])
    plans = plans.sort_by("label")
    labels = plans["label"].combine_chunks().dictionary_encode(null_encoding="encode")
    label_codes = np.asarray(labels.indices, np.int64)
    intersection = _Intersection(postings, plans)

    match_batches = [np.empty((4, 0), np.int64)]
    for phrases in chunk_slices(
        intersection.list_sizes[intersection.anchors], STARTS_PER_BATCH
    ):
        phrase, first, last = intersection.matches(phrases, slop)
        doc_idx = np.searchsorted(doc_starts, first, "right") - 1
        group_key = 2 * label_codes[phrase] + (
            last - first + 1 == intersection.lengths[phrase]
        )
        matches = np.stack([group_key, doc_idx, first, last + 1])
        match_batches.append(
            _merge_overlaps(matches[:, last < doc_starts[doc_idx + 1]])
        )
    group_key, doc_idx, start, end = np.concatenate(match_batches, axis=1)
    return pa.table(
        {
            "doc_id": doc_ids[doc_idx],
            "label": labels.dictionary.take(group_key // 2),
            "start": start - doc_starts[doc_idx],
            "end": end - doc_starts[doc_idx],
            "exact": group_key % 2 == 1,
        }
    )


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges per group. The rows are group key, document index, start and end."""
    group_key, doc_idx, start, end = matches[:, np.lexsort(matches[[2, 0]])]
    max_end = np.maximum.accumulate(group_key << 32 | end) & 0xFFFFFFFF
    is_first = change_mask(group_key)
    is_first[1:] |= start[1:] >= max_end[:-1]
    return np.stack(
        [
            group_key[is_first],
            doc_idx[is_first],
            start[is_first],
            max_end[np.roll(is_first, -1)],
        ]
    )
