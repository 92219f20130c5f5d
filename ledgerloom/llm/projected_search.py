"""Euclidean nearest-neighbour search within one index partition, using Gaussian projections.

The Gaussian distribution is 2-stable: the squared distance between two vectors' m projections,
divided by their true squared distance, follows a chi-square distribution with m degrees of freedom.
A search visits the leaves of a kd-tree over the projections, nearest first, and verifies candidates
by exact distance. It stops at the projected radius that contains, with the target probability, any
vector closer than the current k-th neighbour. (Based on Sun, Wang, Qin, Zhang and Lin, "SRS:
solving c-approximate nearest neighbor queries in high dimensional Euclidean space with a tiny
index", VLDB 2014.)
"""

import math
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, segment_ids, segment_positions
from ledgerloom.llm.kd_tree import KdTree

LEAF_SIZE = 128
# Each search round multiplies the total number of leaves a query has visited by this factor.
ROUND_GROWTH_FACTOR = 16
# Number of coordinate differences per batch when computing exact distances.
VERIFY_BATCH_VALUES = 1 << 18
# Upper bound on the relative error of a dot product, for up to a million dimensions.
_DOT_PRODUCT_TOLERANCE = 1e-9
# Relative tolerance for projections of identical vectors, which may differ in their last bits.
_ROUNDING_TOLERANCE = 1e-20
_NO_ID = np.iinfo(np.int64).max


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for even degrees of freedom ``dof``."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "Degrees must be positive and even, and the probability between 0 and 1"
        )

    def tail_probability(value: float) -> float:
        half = value / 2
        log_terms = (
            n * math.log(half) - math.lgamma(n + 1) - half for n in range(dof // 2)
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if tail_probability(mid) > 1 - probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class Projection:
    """A Gaussian random projection with a probabilistic bound on squared-distance distortion."""

    directions: np.ndarray
    stretch: float

    @classmethod
    def draw(
        cls, num_dims: int, num_projections: int, recall: float, seed: int
    ) -> "Projection":
        """Sample a projection that finds each true neighbour with probability ``recall``."""
        directions = np.random.default_rng(seed).standard_normal(
            (num_dims, num_projections)
        )
        return cls(directions, chi_square_quantile(recall, num_projections))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.directions

    def horizon(self, projected: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the squared radius in projected space at which each query can stop searching."""
        return self.stretch * distances**2 + _ROUNDING_TOLERANCE * np.square(
            projected
        ).sum(axis=1)


class PartitionIndex:
    """One partition's vectors and ids, with a kd-tree over the distinct vectors' projections.

    Identical vectors are deduplicated into one entry, so a query verifies them only once.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        vector_bytes = (
            np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        )
        _, unique_idx, entry_idx = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        self._ids = ids[np.lexsort((ids, entry_idx))]
        self._id_bounds = lengths_to_offsets(np.bincount(entry_idx))
        self._vectors = vectors[unique_idx]
        self._projection = projection
        self._projected = projection(self._vectors)
        self._tree, self._leaves = KdTree.fit(
            self._projected, len(unique_idx) / LEAF_SIZE
        )

    @property
    def leaves(self) -> int:
        """The number of leaves in the kd-tree."""
        return self._tree.leaves

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        max_distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's k nearest neighbours within its maximum distance, excluding itself.

        Returns the query ids, neighbour ids and distances.
        """
        projected = self._projection(queries)
        top_k = _TopKNeighbours(max_distances, k)
        squared_radii = self._projection.horizon(projected, max_distances)
        query_idx, leaf_idx, leaf_distances = self._tree.leaves_within(
            projected, squared_radii
        )
        for batch in _batch_leaf_visits(query_idx, leaf_idx):
            active = query_idx[
                batch[leaf_distances[batch] <= squared_radii[query_idx[batch]]]
            ]
            if not len(active):
                continue
            entries = self._leaves[leaf_idx[batch[0]]]
            is_candidate = _may_be_within_radius(
                projected[active], self._projected[entries], squared_radii[active]
            )
            active = active[is_candidate.any(axis=1)]
            is_candidate = is_candidate[is_candidate.any(axis=1)]
            rows, entry_idx, distances = self._verify(
                is_candidate, queries[active], entries, top_k.limits[active]
            )
            if len(rows):
                # Fetch k + 1 ids per entry, since one may be the query's own.
                pair_idx, ids = self._least_ids(entry_idx, k + 1)
                pair_queries = active[rows[pair_idx]]
                not_self = ids != query_ids[pair_queries]
                top_k.offer(
                    pair_queries[not_self], ids[not_self], distances[pair_idx][not_self]
                )
                squared_radii[active] = self._projection.horizon(
                    projected[active], top_k.limits[active]
                )
        found = np.isfinite(top_k.distances) & (
            top_k.distances <= top_k.limits[:, None]
        )
        return query_ids[found.nonzero()[0]], top_k.ids[found], top_k.distances[found]

    def _verify(
        self,
        is_candidate: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        max_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query index, entry index and exact distance for candidates possibly in range."""
        rows, cols = (
            is_candidate
            & _may_be_within_radius(queries, self._vectors[entries], max_distances**2)
        ).nonzero()
        entry_idx = entries[cols]
        squared_distances = np.empty(len(rows))
        batch_size = max(VERIFY_BATCH_VALUES // queries.shape[1], 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            squared_distances[batch] = np.square(
                queries[rows[batch]] - self._vectors[entry_idx[batch]]
            ).sum(axis=1)
        return rows, entry_idx, np.sqrt(squared_distances)

    def _least_ids(
        self, entries: np.ndarray, max_ids: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each entry's ``max_ids`` smallest ids, as (indices into ``entries``, ids)."""
        starts = self._id_bounds[entries]
        offsets = lengths_to_offsets(
            np.minimum(self._id_bounds[entries + 1] - starts, max_ids)
        )
        indices = segment_ids(offsets)
        return indices, self._ids[starts[indices] + segment_positions(offsets)]


class _TopKNeighbours:
    """Each query's current k nearest neighbours and its maximum distance for new candidates."""

    def __init__(self, max_distances: np.ndarray, k: int):
        self.limits = max_distances.copy()
        self.distances = np.full((len(max_distances), k), np.inf)
        self.ids = np.full((len(max_distances), k), _NO_ID)

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        rows, k = np.unique(query_idx), self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(rows, k), query_idx])
        ids = np.append(self.ids[rows], ids)
        distances = np.append(self.distances[rows], distances)
        order = np.lexsort((ids, distances, query_idx))
        nearest = order[np.searchsorted(query_idx[order], rows)[:, None] + np.arange(k)]
        self.ids[rows], self.distances[rows] = ids[nearest], distances[nearest]
        self.limits[rows] = np.minimum(self.limits[rows], self.distances[rows, -1])


def _batch_leaf_visits(query_idx: np.ndarray, leaf_idx: np.ndarray) -> list[np.ndarray]:
    """Batch (query, leaf) visits by round and leaf. Input must be sorted by query, then distance.

    Queries visit their nearest leaf in the first round and progressively more in each later round.
    """
    leaf_rank = segment_positions(lengths_to_offsets(np.bincount(query_idx)))
    round_idx = np.ceil(np.log2(leaf_rank + 1) / math.log2(ROUND_GROWTH_FACTOR)).astype(
        np.int64
    )
    batch_key = round_idx << 32 | leaf_idx
    order = np.argsort(batch_key, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(batch_key[order], prepend=-1)))[1:]


def _may_be_within_radius(
    centres: np.ndarray, points: np.ndarray, squared_radii: np.ndarray
):
    """Test all (centre, point) pairs by radius in one matrix product, with no false negatives."""
    # Recentre on one of the points to avoid losing precision on vectors far from the origin.
    centres, points = centres - points[0], points - points[0]
    centre_sq_norms, point_sq_norms = (
        (1 - _DOT_PRODUCT_TOLERANCE) * np.einsum("vd,vd->v", vectors, vectors)
        for vectors in (centres, points)
    )
    partial_sq_distances = centres @ (-2 * points.T)
    partial_sq_distances += point_sq_norms
    return ~(
        partial_sq_distances
        > ((1 + _DOT_PRODUCT_TOLERANCE) * squared_radii - centre_sq_norms)[:, None]
    )
