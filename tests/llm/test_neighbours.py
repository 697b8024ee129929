import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm.multiprobe import LSHTables, generate_perturbations
from millrace.llm.neighbours import NeighbourIndex, SearchSettings
from millrace.llm.queries import nearest_embeddings
from tests.llm.samples import with_conflicting_columns


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def find_neighbours_brute_force(vectors, query_id, k=10):
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (math.dist(vectors[vec_id], vectors[query_id]), vec_id),
    )[:k]


def collect_neighbour_lists(neighbours_df, vectors):
    """Validate ranks and distances, then return the ordered neighbour IDs for each query."""
    neighbours = {}
    for query_id, rows in itertools.groupby(
        sorted(neighbours_df.collect()), key=lambda row: row[0]
    ):
        _, ranks, ids, distances, *_ = zip(*rows)
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert list(zip(distances, ids)) == sorted(set(zip(distances, ids)))
        expected_distances = [
            math.dist(vectors[query_id], vectors[vec_id]) for vec_id in ids
        ]
        assert distances == pytest.approx(expected_distances, rel=1e-12)
        neighbours[query_id] = list(ids)
    return neighbours


def compute_recall(neighbours, vectors):
    return np.mean(
        [
            vec_id in ids
            for query_id, ids in neighbours.items()
            for vec_id in find_neighbours_brute_force(vectors, query_id)
        ]
    )


def test_corpus_recall_meets_minimum(spark, data_root):
    rows = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    neighbours_df = nearest_embeddings(spark, str(data_root / "sf0.1"))
    neighbours = collect_neighbour_lists(neighbours_df, vectors)
    assert neighbours.keys() == {vec_id for vec_id in vectors if vec_id % 100 == 0}
    assert all(len(ids) == 10 for ids in neighbours.values())
    assert neighbours_df.first().recall == pytest.approx(
        compute_recall(neighbours, vectors)
    )
    assert neighbours_df.first().recall >= 0.9


def test_searches_clusters_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(15)
    points = rng.normal(size=(40, 16)).repeat(30, axis=0) * 5 + rng.normal(
        size=(1200, 16)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, vectors.items())
    index = NeighbourIndex.build(vectors_df, SearchSettings(group_rows=50))
    neighbours = collect_neighbour_lists(
        index.search(vectors_df.filter("vec_id % 10 = 0")), vectors
    )
    assert len(neighbours) == 120 and compute_recall(neighbours, vectors) >= 0.9
    assert all(
        neighbours[query_id] == find_neighbours_brute_force(vectors, query_id)
        for query_id in (0, 30, 900)
    )

    buckets = index.tables.buckets(points)
    probes = index.tables.probes(points[1::3])
    assert (
        np.median(
            [
                np.isin(buckets, query_probes).any(axis=1).mean()
                for query_probes in probes
            ]
        )
        < 0.25
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        -2: [0.0, -1.0],
        3: [1.0, 0.0],
        4: [9e9, 9e9],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 9_000,
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 10),
        (0, [1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows])
    neighbours = collect_neighbour_lists(
        NeighbourIndex.build(vectors_df).search(vectors_df), valid_vectors
    )
    assert neighbours == {
        query_id: find_neighbours_brute_force(valid_vectors, query_id)
        for query_id in valid_vectors
    }
    assert neighbours[0] == [3, -2, 1, 4]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    assert (
        NeighbourIndex.build(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, rows))
        .count()
        == 0
    )


def test_earlier_probes_have_higher_hit_rates():
    perturbations = generate_perturbations(6, 40)
    assert not perturbations[0].any() and perturbations[1].tolist() == [
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert len(np.unique(perturbations, axis=0)) == 40

    rng = np.random.default_rng(16)
    queries = rng.normal(size=(5_000, 32)) * 10
    tables = LSHTables.draw(32, tables=2, projections=6, width=20.0, probes=40, seed=0)
    nearby_points = queries + rng.normal(size=queries.shape)
    hits = tables.probes(queries) == tables.buckets(nearby_points)[..., None]
    binned_hit_rates = hits.mean(axis=(0, 1)).reshape(4, 10).sum(axis=1)
    assert np.all(np.diff(binned_hit_rates) < 0) and binned_hit_rates.sum() > 0.9
