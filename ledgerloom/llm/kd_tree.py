"""A balanced kd-tree backed by NumPy arrays, with vectorized batch queries."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Internal nodes in heap order, each with a split axis, split value and bounds on that axis.

    Points equal to a split value may fall on either side, so duplicates cannot unbalance the tree.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, min_leaves: float
    ) -> tuple["KdTree", list[np.ndarray]]:
        """Build a tree and return it with the indexes of the points in each leaf.

        The tree has at least ``min_leaves`` leaves if there are enough points. Each node is split
        at the median of its highest-variance axis.
        """
        depth = min(
            math.ceil(math.log2(max(min_leaves, 1))),
            max(len(points), 1).bit_length() - 1,
        )
        num_internal = (1 << depth) - 1
        tree = cls(np.zeros(num_internal, np.int64), *np.zeros((3, num_internal)))
        root_bounds = np.full((points.shape[1], 2), [-np.inf, np.inf])
        nodes = [(np.arange(len(points)), root_bounds)]
        for node in range(num_internal):
            point_idx, bounds = nodes[node]
            axis = points[point_idx].var(axis=0).argmax()
            mid = len(point_idx) // 2
            point_idx = point_idx[np.argpartition(points[point_idx, axis], mid)]
            tree.axes[node], tree.cuts[node] = axis, points[point_idx[mid], axis]
            tree.lows[node], tree.highs[node] = bounds[axis]
            left_bounds = bounds.copy()
            right_bounds = bounds.copy()
            left_bounds[axis, 1] = right_bounds[axis, 0] = tree.cuts[node]
            nodes += [(point_idx[:mid], left_bounds), (point_idx[mid:], right_bounds)]
        return tree, [point_idx for point_idx, _ in nodes[num_internal:]]

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return len(self.axes) + 1

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            node = (
                2 * node + 1 + (points[point_idx, self.axes[node]] >= self.cuts[node])
            )
        return node - len(self.axes)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves whose regions come within each point's search radius.

        Return point indexes, leaf indexes and squared distances, sorted by point, then distance.
        """
        point_idx = np.arange(len(points))
        node = np.zeros_like(point_idx)
        sq_dist = np.zeros(len(points))
        for _ in range(len(self.axes).bit_length()):
            coord = points[point_idx, self.axes[node]]
            low = self.lows[node]
            split = self.cuts[node]
            high = self.highs[node]
            extents = (low, high), (low, split), (split, high)
            parent_sq, left_sq, right_sq = (
                (coord - coord.clip(*extent)) ** 2 for extent in extents
            )
            sq_dist = np.concatenate(
                [sq_dist + (left_sq - parent_sq), sq_dist + (right_sq - parent_sq)]
            )
            point_idx = np.tile(point_idx, 2)
            node = np.concatenate([2 * node + 1, 2 * node + 2])
            in_radius = sq_dist <= squared_radii[point_idx]
            point_idx = point_idx[in_radius]
            node = node[in_radius]
            sq_dist = sq_dist[in_radius]
        order = np.lexsort((sq_dist, point_idx))
        return point_idx[order], node[order] - len(self.axes), sq_dist[order]
