"""Cover tree construction and dual-tree traversal over unit vectors, within a single task.

Each level of a cover tree (Beygelzimer, Kakade and Langford, 2006) covers the points with balls of
half the radius of the level above, and keeps all centres of that level. In depth-first order, each
node is a contiguous range of points starting with its centre, so the tree is fully described by the
level at which each point first becomes a centre.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from martwright.llm.groups import DisjointSets

# The root has radius 2, which covers the unit sphere. At the last level every point is a centre.
MAX_LEVEL = 9

_CHUNK_SIZE = 128
# Well above the rounding error of a distance, so bounds alone never decide a borderline pair.
_TOLERANCE = 1e-6


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero rows without overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_radius(threshold: float) -> float:
    """Convert a cosine similarity to a Euclidean distance between unit vectors, plus tolerance."""
    return math.sqrt(2 - 2 * threshold) + _TOLERANCE


def build_tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's depth-first order and, in that order, each point's first level as a centre."""
    first_level = np.full(len(points), MAX_LEVEL)
    first_level[:1] = 0
    parents = np.zeros(len(points), np.int64)
    sort_keys = []
    for level in range(1, MAX_LEVEL):
        centres = _assign_centres(points, parents, radius=2 / 2**level)
        first_level[np.setdiff1d(centres, parents)] = level
        sort_keys.append(np.where(centres == parents, -1, centres))
        parents = centres
    order = np.lexsort([first_level, *reversed(sort_keys)])
    return order, first_level[order]


def _assign_centres(
    points: np.ndarray, parents: np.ndarray, radius: float
) -> np.ndarray:
    """Assign each point to its parent if within ``radius``, else to a greedily chosen centre."""
    min_cosine = 1 - radius * radius / 2
    centres = parents.copy()
    unassigned = np.flatnonzero(
        np.einsum("ij,ij->i", points, points[parents]) < min_cosine
    )
    while len(unassigned):
        candidates = unassigned[:_CHUNK_SIZE]
        covers = points[candidates] @ points[unassigned].T >= min_cosine
        covers &= parents[candidates, None] == parents[unassigned]
        uncovered = np.ones(len(unassigned), bool)
        for row, candidate in enumerate(candidates):
            if uncovered[row]:
                centres[unassigned[covers[row] & uncovered]] = candidate
                uncovered &= ~covers[row]
        unassigned = unassigned[uncovered]
    return centres


class TreeLevel(NamedTuple):
    """The nodes of one level. Node ``i`` holds the points ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    radii: np.ndarray
    weights: np.ndarray


class CoverTree:
    """A tree over points sorted by ``build_tree_order``. ``weights`` counts each point's copies."""

    def __init__(
        self, points: np.ndarray, first_level: np.ndarray, weights: np.ndarray
    ):
        self.points, self.weights = points, weights
        self.levels = []
        for level in range(MAX_LEVEL + 1):
            bounds = np.append(np.flatnonzero(first_level <= level), len(points))
            distances = np.linalg.norm(
                points - points[bounds[offsets_to_row_indices(bounds)]], axis=1
            )
            radii = np.maximum.reduceat(distances, bounds[:-1])
            self.levels.append(
                TreeLevel(bounds, radii, np.add.reduceat(weights, bounds[:-1]))
            )

    def __len__(self) -> int:
        return len(self.points)

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the index of each child's parent in ``nodes``."""
        parent_bounds = self.levels[level].bounds
        child_bounds = self.levels[level + 1].bounds
        starts, stops = (
            np.searchsorted(child_bounds, parent_bounds[i]) for i in (nodes, nodes + 1)
        )
        return concat_ranges(starts, stops - starts), offsets_to_row_indices(
            sizes_to_offsets(stops - starts)
        )

    def centres(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.levels[level].bounds[nodes]]


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(level, left nodes, right nodes)`` batches of node pairs whose points are all linked.

    Each pair of points with cosine similarity of at least ``threshold`` is covered exactly once.
    In a self-join, only pairs with left index <= right index are included.
    A node pair is pruned if its balls are farther apart than the search radius, accepted if they
    lie entirely within that radius of each other, and expanded otherwise.
    """
    search_radius = cosine_to_radius(threshold)

    def descend(
        level: int, rows: np.ndarray, columns: np.ndarray, parent_mask: np.ndarray
    ) -> Iterator:
        rows, parent_row = left.children(level - 1, rows)
        columns, parent_column = right.children(level - 1, columns)
        for start in range(0, len(rows), _CHUNK_SIZE):
            a = rows[start : start + _CHUNK_SIZE]
            pair_mask = parent_mask[parent_row[start : start + _CHUNK_SIZE]]
            column_mask = pair_mask.any(axis=0)[parent_column] & (
                (columns >= a[0]) | (left is not right)
            )
            b = columns[column_mask]
            pair_mask = pair_mask[:, parent_column[column_mask]]
            cosines = left.centres(level, a) @ right.centres(level, b).T
            if left is right:
                pair_mask &= a[:, None] <= b
                cosines[a[:, None] == b] = 1
            distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            radius_sums = (
                left.levels[level].radii[a, None] + right.levels[level].radii[b]
            )
            i, j = np.nonzero(pair_mask & (distances - radius_sums <= search_radius))

            is_point_pair = radius_sums[i, j] == 0
            within_radius = (
                distances[i, j] + radius_sums[i, j] <= search_radius - 2 * _TOLERANCE
            )
            is_linked = np.where(
                is_point_pair, cosines[i, j] >= threshold, within_radius
            )
            yield level, a[i[is_linked]], b[j[is_linked]]
            if (needs_expansion := ~is_linked & ~is_point_pair).any():
                expand_mask = np.zeros_like(pair_mask)
                expand_mask[i[needs_expansion], j[needs_expansion]] = True
                i = expand_mask.any(axis=1)
                j = expand_mask.any(axis=0)
                yield from descend(level + 1, a[i], b[j], expand_mask[i][:, j])

    root = np.zeros(1, np.int64)
    return descend(1, root, root, np.ones((1, 1), bool))


def summarize_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's total neighbour weight and the smallest index in its connected component.

    The right tree's points are indexed after the left tree's, unless they are the same tree.
    Linked nodes are counted and unioned as whole ranges, so point pairs are never enumerated.
    """
    right_offset = 0 if left is right else len(left)
    size = right_offset + len(right)
    # Use difference arrays so that updating a node's range only touches its two endpoints.
    weight_deltas = np.zeros(size + 1, np.int64)
    merge_deltas = np.zeros(size + 1, np.int64)
    components = DisjointSets(size)

    def update_ranges(
        bounds: np.ndarray, nodes: np.ndarray, weights: np.ndarray
    ) -> None:
        np.add.at(weight_deltas, bounds[nodes], weights)
        np.add.at(weight_deltas, bounds[nodes + 1], -weights)
        np.add.at(merge_deltas, bounds[nodes] + 1, 1)
        np.add.at(merge_deltas, bounds[nodes + 1], -1)

    for level, a, b in find_linked_nodes(left, right, threshold):
        left_level = left.levels[level]
        right_level = right.levels[level]
        update_ranges(left_level.bounds, a, right_level.weights[b])
        is_distinct = (a != b) | (left is not right)
        update_ranges(
            right_level.bounds + right_offset,
            b[is_distinct],
            left_level.weights[a[is_distinct]],
        )
        components.join(left_level.bounds[a], right_level.bounds[b] + right_offset)

    merge_indices = np.flatnonzero(np.cumsum(merge_deltas))
    components.join(merge_indices - 1, merge_indices)
    return (
        np.cumsum(weight_deltas[:-1]) - (left.weights if left is right else 0),
        components.roots,
    )
