"""Verification of near-duplicate clusters without pairwise comparisons.

Jaccard distance satisfies the triangle inequality, so texts within half the maximum distance of a
centroid are all near-duplicates of each other. They form the cluster's core and need one comparison
each. The centroid (the shingles found in most of a small sample) affects only the size of the core.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number, xxhash64

from millrace.llm.arrays import (
    flatten_list_array,
    parent_indices,
    splitmix64,
    to_list_array,
)
from millrace.llm.corpus import broadcast_if_small, stored
from millrace.llm.minhash import Shingles
from millrace.llm.texts import Texts, text_slices
from millrace.operators.joins import join_lookup
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CENTROID_SAMPLE_SIZE = 7


def find_cores(
    texts: DataFrame, clusters: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the rows of ``clusters`` (``doc_id``, ``crowd``) that are in their cluster's core."""
    if clusters.isEmpty():
        return clusters
    members = stored(texts.join(broadcast_if_small(clusters), "doc_id"))
    sample_rank = row_number().over(
        Window.partitionBy("crowd").orderBy(xxhash64("doc_id"))
    )
    centroids = (
        members.withColumn("turn", sample_rank)
        .filter(col("turn") <= CENTROID_SAMPLE_SIZE)
        .groupBy("crowd")
        .applyInArrow(
            lambda sample: _compute_centroid(sample, shingle_words),
            "crowd long, centre array<long>",
        )
    )

    def compute_similarity(text: pa.Array, centroid: pa.Array) -> pa.Array:
        scores = [
            _centroid_similarity(text[chunk], centroid[chunk], shingle_words)
            for chunk in text_slices(text)
        ]
        return pa.array(np.concatenate([[], *scores]))

    is_core = (
        arrow_udf(compute_similarity, "double")("text", "centre") > (1 + threshold) / 2
    )
    return (
        join_lookup(members, stored(centroids), ["crowd"])
        .filter(is_core)
        .select(clusters.columns)
    )


def _distinct_shingles(
    text: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, shingle hash) pairs as two parallel arrays."""
    shingles = Shingles.of(Texts.of(text), shingle_words)
    row_indices = parent_indices(shingles.sizes)
    unique_indices = np.unique(
        shingles.hashes + splitmix64(row_indices), return_index=True
    )[1]
    return row_indices[unique_indices], shingles.hashes[unique_indices]


def _compute_centroid(sample: pa.Table, shingle_words: int) -> pa.Table:
    shingles, counts = np.unique(
        _distinct_shingles(sample["text"], shingle_words)[1], return_counts=True
    )
    centroid = shingles[2 * counts > sample.num_rows].view(np.int64)
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "centre": to_list_array(centroid, [len(centroid)]),
        }
    )


def _centroid_similarity(
    text: pa.Array, centroid: pa.Array, shingle_words: int
) -> np.ndarray:
    row_indices, shingles = _distinct_shingles(text, shingle_words)
    centroid_shingles, sizes = flatten_list_array(centroid)
    is_shared = np.isin(
        shingles + splitmix64(row_indices),
        centroid_shingles.view(np.uint64) + splitmix64(parent_indices(sizes)),
    )
    intersection = np.bincount(row_indices, is_shared, len(text))
    return intersection / (
        np.bincount(row_indices, minlength=len(text)) + sizes - intersection
    )
