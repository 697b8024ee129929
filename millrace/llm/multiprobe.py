"""P-stable LSH tables for Euclidean distance, with multi-probe bucket ordering.

A bucket is a grid cell over a few Gaussian projections (Datar et al., 2004). A near neighbour
outside the query's cell is most likely just across one of the nearest cell boundaries, so those
cells are probed first (Lv et al., "Multi-Probe LSH", 2007). This requires far fewer tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from millrace.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Tuning grid: projections per table, and cell widths as multiples of the neighbour distance.
PROJECTIONS = (2, 4, 6, 8, 12, 16, 24)
WIDTHS = (1.0, 1.5, 2.0, 3.0, 4.5, 8.0, 32.0)
MAX_PROBES = 512
# Approximate cost of probing one additional bucket, in distance computations.
PROBE_COST = 10


@dataclass(frozen=True)
class LSHTables:
    """Hash functions for a set of LSH tables, with arrays indexed by table and projection.

    Attributes:
        directions: Gaussian vectors divided by the cell width, with the dimension as first axis.
        strides: Bucket id increment for one step along each projection.
        moves: Perturbation vectors in probe order; see `generate_perturbations`.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    moves: np.ndarray

    @classmethod
    def draw(
        cls,
        dimension: int,
        tables: int,
        projections: int,
        width: float,
        probes: int,
        seed: int,
    ) -> LSHTables:
        rng = np.random.default_rng(seed)
        shape = (tables, projections)
        return cls(
            rng.normal(size=(dimension, *shape)) / width,
            rng.uniform(size=shape),
            rng.integers(2**63, size=shape),
            generate_perturbations(projections, probes),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return self._number(self._locate(vectors)[0])

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, by estimated success probability."""
        cell, cell_offset = self._locate(vectors)
        boundary_steps = np.where(cell_offset < 0.5, -self.strides, self.strides)
        boundary_order = np.argsort(np.minimum(cell_offset, 1 - cell_offset), axis=2)
        steps = np.take_along_axis(boundary_steps, boundary_order, axis=2)
        return self._number(cell)[:, :, None] + steps @ self.moves.T

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = np.tensordot(vectors, self.directions, 1) + self.shifts
        cell, cell_offset = np.divmod(projected.clip(-(2**62), 2**62), 1)
        return cell.astype(np.int64), cell_offset

    def _number(self, cell: np.ndarray) -> np.ndarray:
        return (cell * self.strides).sum(axis=2) + np.arange(len(self.strides))


def generate_perturbations(projections: int, probes: int) -> np.ndarray:
    """Return the top ``probes`` perturbations, ranked by expected squared distance from the query.

    Column ``j`` is the projection with the ``j``-th nearest cell boundary. Each entry crosses that
    boundary (1), the opposite one (-1) or neither (0). The first row is the query's own bucket.
    """
    deltas = np.zeros((1, 0), np.int64)
    scores = np.zeros(1)
    for rank in range(1, projections + 1):
        # Moments of the rank-th order statistic of distances uniform on [0, half a cell].
        mean = rank / (2 * (projections + 1))
        second_moment = mean * (rank + 1) / (2 * (projections + 2))
        scores = (
            scores[:, None] + [0, second_moment, 1 - 2 * mean + second_moment]
        ).ravel()
        deltas = np.column_stack(
            [deltas.repeat(3, axis=0), np.tile([0, 1, -1], len(deltas))]
        )
        best = np.argsort(scores, kind="stable")[:probes]
        deltas, scores = deltas[best], scores[best]
    return deltas


def tune_lsh_tables(
    sample: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    num_vectors: int,
    tables: int,
    target_recall: float,
    seed: int,
) -> LSHTables:
    """Grid-search for the lowest-cost tables that reach ``target_recall`` on known neighbours.

    If no configuration reaches the target, return the one with the highest recall.

    Args:
        sample: Sample of the ``num_vectors`` vectors, used to estimate bucket sizes.
        query_indices: For each row of ``neighbours``, the index of its query in ``sample``.
    """
    distances = np.linalg.norm(sample[query_indices] - neighbours, axis=1)
    scale = np.quantile(distances[distances > 0], 0.9) if distances.any() else 1.0
    queries, query_indices = np.unique(query_indices, return_inverse=True)

    def run_trial(
        projections: int, width: float
    ) -> tuple[tuple[float, float], LSHTables]:
        lsh = LSHTables.draw(
            sample.shape[1], tables, projections, width * scale, MAX_PROBES, seed
        )
        probes = lsh.probes(sample[queries])
        hits = (probes[query_indices] == lsh.buckets(neighbours)[:, :, None]).any(
            axis=1
        )
        cumulative_hits = np.logical_or.accumulate(hits, axis=1).sum(axis=0)
        target_hits = min(target_recall * len(query_indices), cumulative_hits[-1])
        probes = probes[:, :, : np.argmax(cumulative_hits >= target_hits) + 1]
        buckets = np.sort(lsh.buckets(sample), axis=None)
        bucket_sizes = np.searchsorted(buckets, probes, "right") - np.searchsorted(
            buckets, probes
        )
        num_candidates = bucket_sizes.sum() - tables * len(queries)
        cost = PROBE_COST * probes.size + num_candidates * num_vectors / len(sample)
        return (-target_hits, cost), replace(lsh, moves=lsh.moves[: probes.shape[2]])

    trials = (
        run_trial(projections, width) for projections in PROJECTIONS for width in WIDTHS
    )
    return min(trials, key=lambda result: result[0])[1]
