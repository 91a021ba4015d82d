"""Multi-probe LSH: hash tables of quantised Gaussian projections, and their probe sequences.

Based on Datar et al. (p-stable hashing) and Lv et al. (multi-probe). Vectors have unit length, so
Euclidean distance and cosine similarity give the same neighbour ranking.
"""

import heapq
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

# Quantisation cell width, as a multiple of the typical distance between neighbours.
_CELL_WIDTH = 3.0
_MAX_PROBES_PER_TABLE = 256
# The low bits of a bucket key hold the table index.
_TABLE_BITS = 8


@dataclass(frozen=True)
class HashFamily:
    """A family of p-stable LSH functions.

    A bucket key is a random linear combination of cell indices, so a perturbation adds a constant.
    """

    # Shape (dimension, table, projection); `offsets` and `multipliers` are (table, projection).
    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    # Number of buckets probed per query, across all tables.
    n_probes: int

    @classmethod
    def draw(
        cls, dimension: int, shape: tuple[int, int], radius: float, seed: int
    ) -> "HashFamily":
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimension, *shape)) / (_CELL_WIDTH * radius)
        multipliers = rng.integers(-(2**63), 2**63, shape) << _TABLE_BITS
        return cls(
            directions, rng.random(shape), multipliers, shape[0] * _MAX_PROBES_PER_TABLE
        )

    @classmethod
    def single_bucket(cls, dimension: int) -> "HashFamily":
        """Create a family with one table and no projections, so every vector is a candidate."""
        return cls.draw(dimension, (1, 0), radius=1.0, seed=0)

    def shards_of(self, keys: np.ndarray, shards_per_table: int) -> np.ndarray:
        """Map bucket keys to shard ids. Each shard holds buckets from a single table."""
        return (
            keys % 2**_TABLE_BITS * shards_per_table + (keys >> 32) % shards_per_table
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys_at(self._positions(unit_vectors))

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector, most likely to hold a neighbour first."""
        positions = self._positions(unit_vectors)
        logp_lower, logp_same, logp_upper = (
            _log_cell_probability(cell - positions % 1) for cell in (-1, 0, 1)
        )
        costs = np.concatenate([logp_same - logp_lower, logp_same - logp_upper], axis=2)
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]

        cost_order = costs.argsort(axis=2, kind="stable")
        perturbation_sets = _build_perturbation_sets(self.offsets.shape[1])
        neg_log_probs = np.take_along_axis(
            costs, cost_order, 2
        ) @ perturbation_sets - logp_same.sum(axis=2, keepdims=True)
        keys = np.take_along_axis(key_deltas, cost_order, 2) @ perturbation_sets
        keys += self._keys_at(positions)[:, :, None]
        probe_order = neg_log_probs.reshape(len(unit_vectors), -1).argsort(axis=1)[
            :, : self.n_probes
        ]
        return np.take_along_axis(keys.reshape(len(unit_vectors), -1), probe_order, 1)

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.tensordot(unit_vectors, self.directions, 1) + self.offsets

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        cells = np.floor(positions).astype(np.int64)
        return (cells * self.multipliers).sum(axis=2) + np.arange(len(self.offsets))


def tune_hash_family(
    queries: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
    n_tables: int,
    max_projections: int,
    seed: int,
) -> HashFamily:
    """Return the family with the most projections, then the fewest probes, that achieves `recall`.

    Row i of `neighbours` is a ground-truth neighbour of row i of `queries`. The search always
    succeeds, because a table with no projections has a single bucket.
    """
    radius = max(
        np.quantile(np.linalg.norm(queries - neighbours, axis=1), recall), 1e-3
    )
    for n_projections in range(max_projections, -1, -1):
        family = HashFamily.draw(
            queries.shape[1], (n_tables, n_projections), radius, seed
        )
        required_probes = [
            np.append(np.isin(family.probes(query[None])[0], keys), True).argmax() + 1
            for query, keys in zip(queries, family.keys(neighbours))
        ]
        n_probes = int(np.quantile(required_probes, recall, method="higher"))
        if n_probes <= family.n_probes:
            break
    return replace(family, n_probes=max(n_probes, n_tables))


def _log_cell_probability(cell_start: np.ndarray) -> np.ndarray:
    """Return the log probability that a neighbour is in the cell `cell_start` away from the query.

    The neighbour's offset is normally distributed with standard deviation 1 / width. The normal CDF
    is approximated by a logistic function.
    """
    cdf_lower, cdf_upper = (
        1 / (1 + np.exp(-1.702 * _CELL_WIDTH * x)) for x in (cell_start, cell_start + 1)
    )
    return np.log(cdf_upper - cdf_lower)


@cache
def _build_perturbation_sets(n_projections: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as 0/1 indicator columns.

    The first set is empty. Perturbations are ranked by distance to their cell boundary, so ranks r
    and 2n - 1 - r are opposite directions of the same projection and are mutually exclusive.
    """
    n_perturbations = 2 * n_projections
    selected = [()]
    heap = [(1, (0,))] * bool(n_perturbations)
    while heap and len(selected) < _MAX_PROBES_PER_TABLE:
        _, ranks = heapq.heappop(heap)
        if not any(n_perturbations - 1 - rank in ranks for rank in ranks):
            selected.append(ranks)
        if (next_rank := ranks[-1] + 1) < n_perturbations:
            for successor in ((*ranks[:-1], next_rank), (*ranks, next_rank)):
                heapq.heappush(
                    heap, (sum((rank + 1) ** 2 for rank in successor), successor)
                )
    return np.array(
        [np.isin(np.arange(n_perturbations), ranks) for ranks in selected], np.int64
    ).T
