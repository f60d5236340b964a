"""A vantage-point tree over 64-bit fingerprints, built and searched one level at a time.

Each node assigns points within its radius of the vantage point to its inner child and the rest
to its outer child. By the triangle inequality, a query can prune any subtree that lies beyond
the search radius. See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in
General Metric Spaces" (SODA 1993).

Hamming distances concentrate around their mean, so a search radius of three bits would cross
most split boundaries. A forest avoids that: each tree uses a disjoint range of the bits, and
two fingerprints within ``d`` bits differ by at most ``d // trees`` in at least one range.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from airstrata.llm.arrays import BucketIndex, splitmix64

BITS = 64
ALL_BITS = 2**BITS - 1

# Maximum number of (query, node) pairs processed at once.
_MAX_FRONTIER_SIZE = 2**16


class Metric(NamedTuple):
    """Hamming distance over the bits of ``mask``, with search radius ``reach``."""

    mask: int
    reach: int


def build_forest_metrics(max_distance: int, num_trees: int) -> list[Metric]:
    """Build one metric per tree, so any pair within ``max_distance`` is found by at least one."""
    bounds = [BITS * tree // num_trees for tree in range(num_trees + 1)]
    return [
        Metric(2**high - 2**low, max_distance // num_trees)
        for low, high in zip(bounds, bounds[1:])
    ]


class _Splits(NamedTuple):
    vantages: np.ndarray
    masks: np.ndarray
    reaches: np.ndarray
    radii: np.ndarray
    smaller_sides: np.ndarray


class VantageTree:
    """A vantage-point tree over distinct ``points``, with at most ``leaf_size`` points per leaf.

    Nodes split at the median distance under ``metric``. If that split is too unbalanced, the
    node falls back to all bits and a search radius of ``max_distance``.
    """

    def __init__(
        self, points: np.ndarray, metric: Metric, max_distance: int, leaf_size: int
    ):
        self.points = points
        self._max_distance = max_distance
        self.size = 1
        point_nodes = np.zeros(len(points), np.int64)
        point_ids = np.argsort(splitmix64(points))
        levels, inner_children = [], []
        level_start = 0
        while level_start < self.size:
            nodes = point_nodes[point_ids] - level_start
            counts = np.bincount(nodes, minlength=self.size - level_start)
            masked_splits = _compute_median_splits(
                points[point_ids], nodes, counts, metric
            )
            full_splits = _compute_median_splits(
                points[point_ids], nodes, counts, Metric(ALL_BITS, max_distance)
            )
            is_unbalanced = full_splits.smaller_sides > 4 * masked_splits.smaller_sides
            splits = _Splits(
                *(
                    np.where(is_unbalanced, *pair)
                    for pair in zip(full_splits, masked_splits)
                )
            )
            is_split = counts > leaf_size
            inner = np.where(is_split, self.size + 2 * np.cumsum(is_split) - 2, -1)
            levels.append(splits)
            inner_children.append(inner)
            point_ids = point_ids[is_split[nodes]]
            nodes = nodes[is_split[nodes]]
            point_nodes[point_ids] = inner[nodes] + (
                _signed_boundary_distances(splits, nodes, points[point_ids]) > 0
            )
            level_start = self.size
            self.size = self.size + 2 * int(is_split.sum())
        self._splits = _Splits(*map(np.concatenate, zip(*levels)))
        self._inner = np.concatenate(inner_children)
        self._leaves = BucketIndex(point_nodes, np.arange(len(points)), self.size)

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf in which each query would be stored."""
        nodes = np.zeros(len(queries), np.int64)
        while (active := np.flatnonzero(self._inner[nodes] >= 0)).size:
            is_outside = (
                _signed_boundary_distances(self._splits, nodes[active], queries[active])
                > 0
            )
            nodes[active] = self._inner[nodes[active]] + is_outside
        return nodes

    def overlapped_leaves(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, leaves) that the triangle inequality can't prune."""
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(nodes) > _MAX_FRONTIER_SIZE:
                stack += zip(np.array_split(query_ids, 2), np.array_split(nodes, 2))
            elif len(nodes):
                is_leaf = self._inner[nodes] < 0
                if is_leaf.any():
                    yield query_ids[is_leaf], nodes[is_leaf]
                query_ids = query_ids[~is_leaf]
                nodes = nodes[~is_leaf]
                margins = _signed_boundary_distances(
                    self._splits, nodes, queries[query_ids]
                )
                search_radii = self._splits.reaches[nodes]
                inner = self._inner[nodes]
                visit_inner = margins <= search_radii
                visit_outer = margins > -search_radii
                children = np.concatenate([inner[visit_inner], inner[visit_outer] + 1])
                stack.append(
                    (
                        np.concatenate(
                            [query_ids[visit_inner], query_ids[visit_outer]]
                        ),
                        children,
                    )
                )

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) for pairs within ``max_distance``.

        Only pairs that are also within the metric's search radius are guaranteed to be found.
        """
        for query_ids, leaves in self.overlapped_leaves(queries):
            for positions, point_ids in self._leaves.lookup(leaves):
                pair_query_ids = query_ids[positions]
                is_match = (
                    np.bitwise_count(queries[pair_query_ids] ^ self.points[point_ids])
                    <= self._max_distance
                )
                yield pair_query_ids[is_match], point_ids[is_match]


def _compute_median_splits(
    points: np.ndarray, nodes: np.ndarray, counts: np.ndarray, metric: Metric
) -> _Splits:
    """Find each node's most balanced split radius, using its first point as the vantage point."""
    vantages = np.zeros(len(counts), np.uint64)
    nonempty_nodes, first_indices = np.unique(nodes, return_index=True)
    vantages[nonempty_nodes] = points[first_indices]
    masks = np.full(len(counts), metric.mask, np.uint64)
    distances = np.bitwise_count((points ^ vantages[nodes]) & masks[nodes])
    histograms = np.bincount(
        nodes * (BITS + 1) + distances, minlength=len(counts) * (BITS + 1)
    )
    inner_counts = histograms.reshape(-1, BITS + 1).cumsum(axis=1)
    smaller_sides = np.minimum(inner_counts, counts[:, None] - inner_counts)
    search_radii = np.full(len(counts), metric.reach)
    split_radii = smaller_sides.argmax(axis=1)
    return _Splits(
        vantages, masks, search_radii, split_radii, smaller_sides.max(axis=1)
    )


def _signed_boundary_distances(
    splits: _Splits, nodes: np.ndarray, points: np.ndarray
) -> np.ndarray:
    distances = np.bitwise_count(
        (points ^ splits.vantages[nodes]) & splits.masks[nodes]
    )
    return distances - splits.radii[nodes]
