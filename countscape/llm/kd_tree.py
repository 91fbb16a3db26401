"""An array-backed, balanced kd-tree over a bounded set of low-dimensional points."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 64


@dataclass(frozen=True)
class KdTree:
    """A kd-tree in which node n has children 2n + 1 and 2n + 2. Leaves partition the whole space."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build a tree of the given depth, splitting at the median of the highest-variance axis."""
        n_internal = 2**depth - 1
        axes = np.zeros(n_internal, np.int64)
        splits = np.zeros(n_internal)
        highs = np.full((2 * n_internal + 1, points.shape[1]), np.inf)
        lows = -highs
        node_points = {0: points}
        for node in range(n_internal):
            subset = node_points.pop(node)
            left = 2 * node + 1
            right = 2 * node + 2
            axis = subset.var(axis=0).argmax() if len(subset) else 0
            median = np.median(subset[:, axis]) if len(subset) else 0
            split = np.clip(median, lows[node, axis], highs[node, axis])
            axes[node], splits[node] = axis, split
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis] = lows[right, axis] = split
            node_points[left], node_points[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
        return cls(depth, axes, splits, lows, highs)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf that contains each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)

    def leaves_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the leaves whose bounding boxes intersect the query ball, pruning other branches."""
        nodes = np.zeros(1, np.int64)
        for _ in range(self.depth):
            nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            nodes = nodes[self._squared_gaps(point, nodes) <= squared_radius]
        return nodes - len(self.axes)

    def leaf_gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return self._squared_gaps(point, slice(len(self.axes), None))

    def _squared_gaps(self, point: np.ndarray, nodes: np.ndarray | slice) -> np.ndarray:
        nearest = np.minimum(np.maximum(point, self.lows[nodes]), self.highs[nodes])
        return _squared_norms(point - nearest)


class PointIndex:
    """An incremental nearest-neighbour index backed by a kd-tree with small leaves."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._tree = KdTree.fit(points, (len(points) // LEAF_POINTS).bit_length())
        leaves = self._tree.leaf_of(points)
        ends = np.bincount(leaves, minlength=2**self._tree.depth).cumsum()
        self._members = np.split(np.argsort(leaves, kind="stable"), ends[:-1])

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield batches of (row indices, ascending squared distances, lower bound for the rest).

        Leaves are visited lazily, nearest first. A point is yielded once no unvisited leaf can
        contain a closer one.
        """
        leaf_distances = self._tree.leaf_gaps(query)
        leaves = np.argsort(leaf_distances).tolist()
        n_visited = 0
        rows = np.zeros(0, np.int64)
        distances = np.zeros(0)
        while n_visited < len(leaves):
            next_leaves = leaves[n_visited : 4 * n_visited + 8]
            n_visited += len(next_leaves)
            new_rows = np.concatenate([self._members[leaf] for leaf in next_leaves])
            rows = np.concatenate([rows, new_rows])
            offsets = self._points.take(new_rows, axis=0) - query
            distances = np.concatenate([distances, _squared_norms(offsets)])
            lower_bound = (
                leaf_distances[leaves[n_visited]] if n_visited < len(leaves) else np.inf
            )
            is_ready = distances <= lower_bound
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            yield rows[ready], distances[ready], lower_bound
            rows = rows[~is_ready]
            distances = distances[~is_ready]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
