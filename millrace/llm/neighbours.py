"""Approximate nearest neighbour search using multi-probe p-stable LSH with exact reranking.

Each vector is hashed to one bucket in each of a few tables. Queries are shuffled to the buckets
they probe, each task computes exact distances to its vectors in those buckets, and the per-task
top-k results are merged. Skewed buckets are split into slices, never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from millrace.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    flatten_list_array,
    concat_ranges,
    to_list_array,
)
from millrace.llm.corpus import broadcast_if_small, deduplicate_by_id, stored
from millrace.llm.multiprobe import LSHTables, tune_lsh_tables
from millrace.operators.joins import join_lookup
from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of queries a task generates probes for at a time.
PROBE_BATCH_SIZE = 64
PROBES_SCHEMA = (
    "query_id long, embedding array<double>, shard long, buckets array<long>"
)
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for tuning and searching an index.

    Attributes:
        neighbours: Number of neighbours to return per query.
        recall: Target recall for tuning.
        tuning_queries: Maximum number of tuning queries, each brute-forced against all vectors.
        tuning_vectors: Maximum number of vectors sampled to estimate bucket sizes.
        group_rows: Approximate limit on the vectors, and on the queries, a task holds at once.
    """

    neighbours: int = 10
    recall: float = 0.975
    tables: int = 4
    tuning_queries: int = 200
    tuning_vectors: int = 4_000
    group_rows: int = 4_096
    seed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of all valid ``vectors`` and their ``buckets`` in the tuned LSH ``tables``."""

    vectors: DataFrame
    tables: LSHTables
    settings: SearchSettings

    @classmethod
    def build(
        cls, df: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> NeighbourIndex:
        """Build an index from ``df`` (``vec_id``, ``embedding``). Only tuning uses a sample.

        Vectors are dropped if they are null, empty or all zeros, contain a null or non-finite
        value, or differ from the most common dimension. Rows with a null id are dropped and the
        rest are deduplicated (see `deduplicate_by_id`). Other columns are ignored. Searching an
        empty index returns no rows.
        """
        vectors = _select_valid_vectors(df)
        length_counts = vectors.groupBy(size("embedding").alias("length")).count()
        dimension, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = stored(vectors.filter(size("embedding") == dimension))
        tables = _tune_tables(vectors, dimension, num_vectors, settings)

        def assign_buckets(embedding: pa.Array) -> pa.Array:
            bucket_ids = tables.buckets(_to_matrix(embedding, dimension))
            return to_list_array(
                bucket_ids.ravel(), np.full(len(bucket_ids), settings.tables)
            )

        hashed = vectors.withColumn(
            "buckets", arrow_udf(assign_buckets, "array<long>")("embedding")
        )
        return cls(stored(hashed), tables, settings)

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate nearest neighbours of ``queries`` (``vec_id``, ``embedding``).

        A query never matches its own id. Queries with too few candidates fall back to brute-force
        search, so each gets the requested number of neighbours if the index has enough vectors.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id`` and the Euclidean ``distance`` in double
            precision. Ties are broken by ascending id.
        """
        queries = stored(self._as_queries(queries))
        k = self.settings.neighbours
        entries = stored(_select_candidates(self.vectors, k))
        shards = (
            math.ceil(entries.count() * self.settings.tables / self.settings.group_rows)
            or 1
        )
        entries = entries.select(
            "vec_id", "embedding", explode("buckets").alias("bucket")
        )
        entries = entries.withColumn("shard", pmod("bucket", lit(shards)))
        probes = queries.mapInArrow(
            partial(_probe, tables=self.tables, shards=shards), PROBES_SCHEMA
        )
        partition_plan = stored(_plan_shard_partitions(entries, probes, self.settings))
        entries, probes = (
            join_lookup(df, partition_plan, ["shard"]) for df in (entries, probes)
        )
        results = stored(_find_nearest(entries, probes, k))

        complete_ids = results.filter(col("rank") == k).select("query_id")
        fallback_queries = stored(queries.join(complete_ids, "query_id", "left_anti"))
        if fallback_queries.isEmpty():
            return results
        exact_results = _brute_force_search(
            self.vectors, fallback_queries, self.settings
        )
        return results.join(complete_ids, "query_id", "left_semi").unionByName(
            exact_results
        )

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, sample_size: int = 200
    ) -> float:
        """Estimate the recall of ``results`` by brute-force search on ``sample_size`` queries."""
        sampled = (
            self._as_queries(queries).orderBy(xxhash64("query_id")).limit(sample_size)
        )
        ground_truth = stored(
            _brute_force_search(self.vectors, stored(sampled), self.settings)
        )
        hits = results.join(
            broadcast_if_small(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        return hits / total if (total := ground_truth.count()) else 1.0

    def _as_queries(self, df: DataFrame) -> DataFrame:
        valid_df = _select_valid_vectors(df).filter(
            size("embedding") == len(self.tables.directions)
        )
        return valid_df.select(col("vec_id").alias("query_id"), _embedding_as_double())


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    valid_df = vectors.filter(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_id(valid_df, "vec_id", "embedding")


def _embedding_as_double() -> Column:
    return col("embedding").cast("array<double>").alias("embedding")


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return (
        flatten_list_array(column)[0].astype(np.float64).reshape(len(column), dimension)
    )


def _tune_tables(
    vectors: DataFrame, dimension: int, num_vectors: int, settings: SearchSettings
) -> LSHTables:
    random_order = [xxhash64("vec_id", lit(settings.seed)), "vec_id"]
    sample = stored(vectors.orderBy(*random_order).limit(settings.tuning_vectors))
    queries = sample.orderBy(*random_order).limit(settings.tuning_queries)
    queries = stored(
        queries.select(col("vec_id").alias("query_id"), _embedding_as_double())
    )
    ground_truth = broadcast(stored(_brute_force_search(vectors, queries, settings)))
    neighbours = vectors.join(ground_truth, "vec_id").toArrow()
    if not neighbours.num_rows:
        return LSHTables.draw(dimension, settings.tables, 1, 1.0, 1, settings.seed)
    sample = sample.toArrow().sort_by("vec_id")
    return tune_lsh_tables(
        _to_matrix(sample["embedding"], dimension),
        np.searchsorted(sample["vec_id"], neighbours["query_id"]),
        _to_matrix(neighbours["embedding"], dimension),
        num_vectors,
        settings.tables,
        settings.recall,
        settings.seed,
    )


def _select_candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in a top-k result.

    Ties are broken by ascending id, so only the first ``k + 1`` identical vectors are needed (one
    may be the query itself). Spark applies this limit both before and after the shuffle.
    """
    row_num = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_num).filter(col("place") <= k + 1).drop("place")
    )


def _probe(
    batches: Iterator[pa.RecordBatch], tables: LSHTables, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, listing the buckets to probe in that shard."""
    for batch in batches:
        for offset in range(0, batch.num_rows, PROBE_BATCH_SIZE):
            queries = batch.slice(offset, PROBE_BATCH_SIZE)
            probes = tables.probes(
                _to_matrix(queries["embedding"], len(tables.directions))
            )
            buckets = probes.transpose(0, 2, 1).reshape(queries.num_rows, -1)
            group_keys = (np.c_[: queries.num_rows] * shards + buckets % shards).ravel()
            order = np.argsort(group_keys, kind="stable")
            starts = np.flatnonzero(change_mask(group_keys[order]))
            query_idx, shard = np.divmod(group_keys[order][starts], shards)
            bucket_lists = to_list_array(
                buckets.ravel()[order], np.diff(np.append(starts, len(order)))
            )
            shard_queries = queries.take(query_idx).append_column(
                "shard", pa.array(shard)
            )
            yield shard_queries.append_column("buckets", bucket_lists)


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Find exact neighbours by assigning all vectors to one bucket that every query probes."""
    zero = lit(0).cast("long")
    num_slices, num_blocks = (
        df.count() // settings.group_rows + 1 for df in (vectors, queries)
    )
    partition_cols = {"shard": zero, "slice": lit(num_slices), "block": lit(num_blocks)}
    entries = vectors.select("vec_id", "embedding").withColumns(
        partition_cols | {"bucket": zero}
    )
    probes = queries.withColumns(partition_cols | {"buckets": array(zero)})
    return _find_nearest(entries, probes, settings.neighbours)


def _plan_shard_partitions(
    entries: DataFrame, probes: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Compute each shard's partition counts for entries (``slice``) and queries (``block``)."""

    def count_partitions(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("shard").agg(
            ceil(count("*") / settings.group_rows).alias(name)
        )

    return count_partitions(entries, "slice").join(
        count_partitions(probes, "block"), "shard"
    )


def _find_nearest(entries: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest entries in each query's probed buckets, ranked by distance.

    Both inputs must include the partition counts from `_plan_shard_partitions`. Rows are salted
    and replicated so that every slice in a shard is cogrouped with every block.
    """

    def salt_and_group(
        df: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.withColumn(salt_col, pmod(xxhash64(key), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .withColumn("group", concat_ws("/", "shard", "slice", "block"))
            .drop("shard", "slice", "block")
            .groupBy("group")
        )

    candidates = (
        salt_and_group(entries, "vec_id", "slice", "block")
        .cogroup(salt_and_group(probes, "query_id", "block", "slice"))
        .applyInArrow(
            lambda entries, probes: _rerank(entries, probes, k), NEIGHBOURS_SCHEMA
        )
    )
    # A vector found in multiple tables has the same distance each time, so duplicates share a rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(col("rank") <= k).distinct()


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest entries in each query's buckets by exact distance."""
    ids, first_idx, vec_idx = np.unique(
        entries["vec_id"], return_index=True, return_inverse=True
    )
    nearest_ids = [np.empty(0, np.int64)]
    nearest_distances = [np.empty(0)]
    counts = np.zeros(probes.num_rows, np.int64)
    if entries.num_rows:
        dimension = len(entries["embedding"][0])
        vectors = _to_matrix(entries["embedding"].take(first_idx), dimension)
        bucket_order = np.argsort(entries["bucket"])
        buckets = np.asarray(entries["bucket"])[bucket_order]
        vec_idx = vec_idx[bucket_order]
        probed_buckets, probe_counts = flatten_list_array(probes["buckets"])
        starts = np.searchsorted(buckets, probed_buckets)
        sizes = np.searchsorted(buckets, probed_buckets, "right") - starts
        probe_offsets = sizes_to_offsets(probe_counts)
        for query_idx, query in enumerate(_to_matrix(probes["embedding"], dimension)):
            probe_slice = slice(probe_offsets[query_idx], probe_offsets[query_idx + 1])
            rows = np.sort(
                vec_idx[concat_ranges(starts[probe_slice], sizes[probe_slice])]
            )
            rows = rows[
                change_mask(rows) & (ids[rows] != probes["query_id"][query_idx].as_py())
            ]
            diffs = vectors.take(rows, axis=0)
            diffs -= query
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            counts[query_idx] = len(top_k)
            nearest_ids.append(ids[rows[top_k]])
            nearest_distances.append(distances[top_k])
    return pa.table(
        {
            "query_id": np.repeat(np.asarray(probes["query_id"]), counts),
            "vec_id": np.concatenate(nearest_ids),
            "distance": np.concatenate(nearest_distances),
        }
    )
