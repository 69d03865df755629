"""Vectorized k-d tree utilities for batch nearest-neighbour queries against one tile of the catalog.

Trees are complete and stored level by level: the children of node ``i`` are ``2i`` and ``2i + 1``.
Pairs such as (distance, rank) are encoded as complex numbers, which numpy compares lexicographically.
"""

from __future__ import annotations

import numpy as np

from wayfold.operators.nearest.search import SearchSpec

POINTS_PER_LEAF = 4


def make_sort_key(primary: np.ndarray, secondary: np.ndarray | float) -> np.ndarray:
    """Return composite keys that sort by ``primary``, then by ``secondary``."""
    keys = primary.astype(np.complex128)
    keys.imag = secondary
    return keys


def length(vectors: np.ndarray) -> np.ndarray:
    """Return Euclidean norms along the last axis, using the same arithmetic as the Spark expression."""
    with np.errstate(over="ignore"):
        return np.sqrt(
            sum(vectors[..., axis] ** 2 for axis in range(vectors.shape[-1]))
        )


class KdPartitioner:
    """Partitions space into ``2**depth`` leaves, with the given points distributed evenly among them."""

    def __init__(self, points: np.ndarray, depth: int):
        self.cuts = []
        self.order = np.arange(len(points))
        for level in range(depth):
            starts = self.starts(level)
            node_idx = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(points))
            )
            ordered_points = points[self.order]
            split_axis = (
                np.maximum.reduceat(ordered_points, starts) / 2
                - np.minimum.reduceat(ordered_points, starts) / 2
            ).argmax(axis=1)
            split_keys = self._along(ordered_points, split_axis[node_idx])
            sort_order = np.lexsort((split_keys, node_idx))
            self.order = self.order[sort_order]
            self.cuts.append(
                (split_axis, split_keys[sort_order][self.starts(level + 1)[1::2]])
            )

    def starts(self, level: int) -> np.ndarray:
        """Return the start offset in ``order`` of each node at the given level."""
        return np.arange(1 << level) * len(self.order) >> level

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node_idx = np.zeros(len(points), dtype=np.int64)
        for split_axis, threshold in self.cuts:
            node_idx = 2 * node_idx + (
                self._along(points, split_axis[node_idx]) >= threshold[node_idx]
            )
        return node_idx

    @staticmethod
    def _along(points: np.ndarray, axis: np.ndarray) -> np.ndarray:
        # Break ties on a second axis so that collinear points are still split evenly.
        row_offsets = np.arange(0, points.size, points.shape[1])
        return make_sort_key(
            points.take(row_offsets + axis), points.take(row_offsets + (axis == 0))
        )


class BoundingBoxTree:
    """A bounding box hierarchy over leaves, each with its point count and minimum rank."""

    def __init__(
        self, lower: np.ndarray, upper: np.ndarray, size: np.ndarray, rank: np.ndarray
    ):
        self.levels = []
        while len(size) > 1:
            self.levels.insert(0, (lower, upper, size, rank))
            lower = np.minimum(lower[::2], lower[1::2])
            upper = np.maximum(upper[::2], upper[1::2])
            size = size[::2] + size[1::2]
            rank = np.minimum(rank[::2], rank[1::2])

    def rivals(
        self,
        points: np.ndarray,
        home_leaf: np.ndarray,
        kth_best: np.ndarray,
        spec: SearchSpec,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find other leaves that may improve on ``kth_best``, the (distance, rank) found in ``home_leaf``.

        Returns (point, leaf) index pairs, sorted by point.
        """
        bound = make_sort_key(kth_best.real / spec.stretch, kth_best.imag)
        all_idx = np.arange(len(points))
        point_idx = node_idx = all_idx[:0]
        for height, (lower, upper, size, rank) in zip(
            reversed(range(len(self.levels))), self.levels
        ):
            # Visit the children of the remaining candidates, plus the sibling of the home leaf's ancestor at this level.
            point_idx = np.concatenate([point_idx, point_idx, all_idx])
            node_idx = np.concatenate(
                [2 * node_idx, 2 * node_idx + 1, (home_leaf >> height) ^ 1]
            )
            coords = points.take(point_idx, axis=0)
            lower_gap = lower.take(node_idx, axis=0) - coords
            upper_gap = coords - upper.take(node_idx, axis=0)
            min_distance = (
                length(np.maximum(np.maximum(lower_gap, upper_gap), 0)) - spec.slack
            )
            in_range_idx = np.flatnonzero(min_distance <= bound.real[point_idx])
            point_idx = point_idx[in_range_idx]
            node_idx = node_idx[in_range_idx]
            # If a box has enough points, the distance to its farthest corner is an upper bound on the result.
            max_distance = length(
                np.minimum(
                    lower_gap.take(in_range_idx, axis=0),
                    upper_gap.take(in_range_idx, axis=0),
                )
            )
            box_bound = make_sort_key(
                max_distance, rank[node_idx] if spec.count == 1 else np.inf
            )
            is_tighter = (box_bound < bound[point_idx]) & (size[node_idx] >= spec.count)
            np.minimum.at(bound, point_idx[is_tighter], box_bound[is_tighter])
            keep_mask = (
                make_sort_key(min_distance[in_range_idx], rank[node_idx])
                <= bound[point_idx]
            ) & (size[node_idx] > 0)
            point_idx = point_idx[keep_mask]
            node_idx = node_idx[keep_mask]
        sort_order = np.argsort(point_idx)
        return point_idx[sort_order], node_idx[sort_order]


class KdTree:
    """Nearest-neighbour index over a non-empty array of sites. Ties are broken by lowest site index."""

    def __init__(self, sites: np.ndarray, spec: SearchSpec):
        self.search = spec
        depth = max((len(sites) // POINTS_PER_LEAF).bit_length() - 1, 0)
        self.splits = KdPartitioner(sites, depth)
        order = self.splits.order
        starts = self.splits.starts(depth)
        leaf_sizes = np.diff(starts, append=len(sites))
        lower = np.minimum.reduceat(sites[order], starts)
        upper = np.maximum.reduceat(sites[order], starts)
        self.boxes = BoundingBoxTree(
            lower, upper, leaf_sizes, np.minimum.reduceat(order, starts)
        )
        # Pad leaves to a uniform width with a sentinel site at infinity.
        self.padding = len(sites)
        self.sites = np.vstack([sites, np.full(sites.shape[1], np.inf)])
        slots = np.arange(max(leaf_sizes.max(), spec.count))
        self.members = np.where(
            slots < leaf_sizes[:, None],
            order.take(starts[:, None] + slots, mode="clip"),
            self.padding,
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matching (point, site) index pairs, sorted by point, and each point's k-th best (distance, site)."""
        kth = self.search.count - 1
        all_idx = np.arange(len(points))
        home_leaf = self.splits.leaf_of(points)
        home_keys = self._measure(points, home_leaf)
        kth_best = np.partition(home_keys, kth, axis=1)[:, kth]
        point_idx, leaf_idx = self.boxes.rivals(
            points, home_leaf, kth_best, self.search
        )
        distance_keys = np.concatenate(
            [home_keys, self._measure(points[point_idx], leaf_idx)]
        )
        point_idx = np.repeat(
            np.concatenate([all_idx, point_idx]), distance_keys.shape[1]
        )
        point_idx, distance_keys = self._within(
            point_idx, distance_keys.ravel(), kth_best
        )
        sort_order = np.lexsort((distance_keys, point_idx))
        point_idx = point_idx[sort_order]
        distance_keys = distance_keys[sort_order]
        kth_best = distance_keys[np.searchsorted(point_idx, all_idx) + kth]
        point_idx, distance_keys = self._within(point_idx, distance_keys, kth_best)
        is_valid = distance_keys.imag != self.padding
        return (
            point_idx[is_valid],
            distance_keys.imag[is_valid].astype(np.int64),
            kth_best,
        )

    def _measure(self, points: np.ndarray, leaf_idx: np.ndarray) -> np.ndarray:
        members = self.members.take(leaf_idx, axis=0)
        return make_sort_key(
            length(points[:, None] - self.sites.take(members, axis=0)), members
        )

    def _within(
        self, point_idx: np.ndarray, distance_keys: np.ndarray, kth_best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = distance_keys - self.search.slack <= kth_best[point_idx]
        return point_idx[keep_mask], distance_keys[keep_mask]
