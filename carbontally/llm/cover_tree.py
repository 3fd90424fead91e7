"""Cover trees over tiles of normalized vectors, and a dual-tree traversal that finds all similar pairs across two trees.

A cover tree (Beygelzimer, Kakade and Langford, 2006) has nested levels whose radii halve: a node's point is also its
first child, its children are separated by more than their level's radius, and each covers its descendants within that
radius. Levels with no splits are skipped. Distances are Euclidean between unit vectors, so a cosine similarity of
``c`` corresponds to a distance of ``sqrt(2 - 2c)``.

The traversal descends both trees at once (Curtin et al., 2013). It compares two sets of nodes with a single
matrix product, so it costs no more than a brute-force comparison even when little can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

from carbontally.llm.words import lengths_to_offsets, segment_sums

# Pad bounds by more than the rounding error of a distance, so they never decide a borderline case.
TOLERANCE = 1e-6
_LEAF_SIZE = 8
_CENTRE_BATCH_SIZE = 256
_PAIRS_AT_ONCE = 1 << 20


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def level_radius(radius: np.ndarray | float) -> np.ndarray:
    """Round ``radius`` up to a power of two."""
    return 2.0 ** np.ceil(np.log2(np.maximum(radius, TOLERANCE)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarities are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale nonzero vectors to unit length."""
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _deterministic_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity with a fixed summation order, so results do not depend on batching."""

    def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.cumsum(a * b, axis=1)[:, -1]

    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return rowwise_dot(left, right) / np.sqrt(
        rowwise_dot(left, left) * rowwise_dot(right, right)
    )


def _greedy_net(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the index of each point's covering centre. Centres include the first point and are more than ``radius`` apart."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.zeros(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_CENTRE_BATCH_SIZE]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for idx in np.flatnonzero(covers.any(axis=1)):
            if is_centre[idx]:
                is_centre &= ~covers[idx]
        centres = candidates[is_centre]
        cosines = points[uncovered] @ points[centres].T
        is_covered = (cosines >= min_cosine).any(axis=1)
        assignments[uncovered[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
        assignments[centres], is_covered[np.flatnonzero(is_centre)] = centres, True
        uncovered = uncovered[~is_covered]
    return assignments


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Node ``i`` covers ``vectors[starts[i]:ends[i]]``, the first of which is its point. Its children are the nodes in
    ``range(children[i], children[i + 1])``, and ``radii[i]`` is the distance to its furthest descendant. Each leaf
    holds one vector. ``order`` maps each vector to its index in the input.
    """

    vectors: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    children: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, min_radius: float) -> CoverTree:
        """Build a tree from one or more nonzero vectors. Nodes with a radius up to ``min_radius`` have only leaf children."""
        points = normalize_vectors(vectors)
        order = np.arange(len(vectors))
        starts, ends, children = [0], [len(points)], []
        radii = [
            float(cosine_to_distance((points @ points[0]).min())) * (len(points) > 1)
        ]
        while len(children) < len(starts):
            start, end, radius = (
                values[len(children)] for values in (starts, ends, radii)
            )
            children.append(len(starts))
            if end - start == 1:
                continue
            node_points = points[order[start:end]]
            split_into_leaves = end - start <= _LEAF_SIZE or radius <= max(
                min_radius, 4 * TOLERANCE
            )
            assignments = (
                np.arange(len(node_points))
                if split_into_leaves
                else _greedy_net(node_points, level_radius(radius - TOLERANCE) / 2)
            )
            child_order = np.lexsort(
                (assignments != np.arange(len(node_points)), assignments)
            )
            child_offsets = np.flatnonzero(assignments[child_order] == child_order)
            sizes = np.diff(child_offsets, append=len(node_points))
            distances = cosine_to_distance(
                np.einsum("ij,ij->i", node_points, node_points[assignments])
            )
            order[start:end] = order[start:end][child_order]
            starts += (start + child_offsets).tolist()
            ends += (start + child_offsets + sizes).tolist()
            radii += (
                np.maximum.reduceat(distances[child_order], child_offsets) * (sizes > 1)
            ).tolist()
        return cls(
            vectors[order],
            order,
            *map(np.array, (starts, ends, [*children, len(starts)], radii)),
        )

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.ends[nodes] - self.starts[nodes] == 1

    def descend(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the child count per node, treating a leaf as its own only child."""
        counts = self.children[nodes + 1] - self.children[nodes]
        first_children = np.where(counts > 0, self.children[nodes], nodes)
        counts = np.maximum(counts, 1)
        offsets = lengths_to_offsets(counts)
        return (
            np.repeat(first_children - offsets[:-1], counts) + np.arange(offsets[-1]),
            counts,
        )

    def heavy_nodes(self, min_size: int) -> np.ndarray:
        """Return non-root nodes covering at least ``min_size`` vectors, not counting those under deeper heavy nodes."""
        residual_sizes = self.ends - self.starts
        heavy = []
        for node in np.flatnonzero(residual_sizes >= max(min_size, 2))[:0:-1]:
            residual_sizes[node] = residual_sizes[
                self.children[node] : self.children[node + 1]
            ].sum()
            if residual_sizes[node] >= min_size:
                heavy.append(node)
                residual_sizes[node] = 0
        return np.array(heavy, np.int64)


def _compact_block(
    rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop empty rows and columns from a block of node pairs."""
    row_mask = pair_mask.any(axis=1)
    pair_mask = pair_mask[row_mask]
    column_mask = pair_mask.any(axis=0)
    return rows[row_mask], columns[column_mask], pair_mask.compress(column_mask, axis=1)


def _split_leaves_and_internal(
    tree: CoverTree, nodes: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the result of :meth:`CoverTree.descend` into leaves and internal nodes."""
    is_leaf = tree.is_leaf(nodes)
    return [
        (nodes[mask], segment_sums(mask, lengths_to_offsets(counts)))
        for mask in (is_leaf, ~is_leaf)
        if mask.any()
    ]


def _iter_child_pair_blocks(
    pair_mask: np.ndarray,
    rows: np.ndarray,
    row_counts: np.ndarray,
    columns: np.ndarray,
    column_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand the parents' ``pair_mask`` to their children, in blocks of bounded size. Siblings share most candidates."""
    parents = np.repeat(np.arange(len(row_counts)), row_counts)
    batch_size = int(np.clip(_PAIRS_AT_ONCE // len(columns), 1, _CENTRE_BATCH_SIZE))
    for start in range(0, len(rows), batch_size):
        low = parents[start]
        high = parents[min(start + batch_size, len(parents)) - 1] + 1
        column_mask = pair_mask[low:high].any(axis=0)
        expanded = np.repeat(
            pair_mask[low:high].compress(column_mask, axis=1),
            column_counts[column_mask],
            axis=1,
        )
        yield rows[start : start + batch_size], columns[
            np.repeat(column_mask, column_counts)
        ], expanded[parents[start : start + batch_size] - low]


class DualTraversal:
    """Dual-tree search for vector pairs from ``left`` and ``right`` with cosine similarity of at least ``threshold``."""

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self.left = left
        self.right = right
        self.threshold = threshold
        self.reach = float(cosine_to_distance(threshold))
        self.compared = 0
        """The node pairs whose distance has been computed so far."""
        self._left_points, self._right_points = (
            normalize_vectors(tree.vectors)[tree.starts] for tree in (left, right)
        )
        # With s = reach + left radius and r = right radius, distance <= s + r is equivalent to
        # cosine + s r + r^2 / 2 + s^2 / 2 - 1 >= 0, a dot product of the points augmented with three extra dimensions.
        search_radii = self.reach + TOLERANCE + left.radii
        radii = right.radii + TOLERANCE
        self._probes = np.float32(
            np.column_stack(
                [
                    self._left_points,
                    search_radii,
                    np.ones_like(search_radii),
                    search_radii**2 / 2 - 1,
                ]
            )
        )
        self._targets = np.float32(
            np.column_stack(
                [self._right_points, radii, radii**2 / 2, np.ones_like(radii)]
            )
        )
        self._rounding = (self._probes.shape[1] + 2) * 32 * np.finfo(np.float32).eps

    def linked_nodes(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of left nodes, right nodes and a mask of the node pairs whose descendants all match each other.

        Each matching vector pair belongs to exactly one such node pair, so dense clusters are never enumerated.
        """
        stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, 1), bool))]
        while stack:
            rows, columns, pair_mask = stack.pop()
            self.compared += pair_mask.size
            rows, columns, pair_mask = _compact_block(
                rows, columns, pair_mask & self._may_touch(rows, columns)
            )
            linked = self._wholly_linked(rows, columns, pair_mask)
            if linked.any():
                yield _compact_block(rows, columns, linked)
                pair_mask &= ~linked
            is_leaf = self.left.is_leaf(rows)
            is_internal = ~self.right.is_leaf(columns)
            stack += self._children(
                *_compact_block(rows[~is_leaf], columns, pair_mask[~is_leaf])
            )
            stack += self._children(
                *_compact_block(
                    rows[is_leaf], columns, pair_mask[is_leaf] & is_internal
                )
            )

    def _may_touch(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a mask of the node pairs whose distance is at most ``reach`` plus both covering radii."""
        return self._probes[rows] @ self._targets[columns].T >= -self._rounding

    def _wholly_linked(
        self, rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose distance plus both radii is within ``reach``. Exact for leaf pairs."""
        linked = np.zeros(pair_mask.shape, bool)
        has_small_radii = (self.left.radii[rows] <= self.reach)[:, None] & (
            self.right.radii[columns] <= self.reach
        )
        row_idx, column_idx, pair_mask = _compact_block(
            np.arange(len(rows)), np.arange(len(columns)), pair_mask & has_small_radii
        )
        rows, columns = rows[row_idx], columns[column_idx]
        cosines = self._left_points[rows] @ self._right_points[columns].T
        radii = self.left.radii[rows][:, None] + self.right.radii[columns]
        is_match = pair_mask & (
            cosine_to_distance(cosines) + radii <= self.reach - TOLERANCE
        )

        borderline = np.nonzero(
            pair_mask
            & ~is_match
            & self.left.is_leaf(rows)[:, None]
            & self.right.is_leaf(columns)
        )
        left_idx = self.left.starts[rows[borderline[0]]]
        right_idx = self.right.starts[columns[borderline[1]]]
        is_match[borderline] = (
            _deterministic_cosines(
                self.left.vectors[left_idx], self.right.vectors[right_idx]
            )
            >= self.threshold
        )
        linked[np.ix_(row_idx, column_idx)] = is_match
        return linked

    def _children(
        self, rows: np.ndarray, columns: np.ndarray, pair_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Yield blocks of child node pairs.

        In large levels, leaves go into separate blocks, which the bound prunes almost entirely. A single large-radius
        node among them would overlap every candidate and prevent the whole block from being pruned.
        """
        if not pair_mask.size:
            return
        left = self.left.descend(rows)
        right = self.right.descend(columns)
        if len(left[0]) * len(right[0]) <= _PAIRS_AT_ONCE:
            yield from _iter_child_pair_blocks(pair_mask, *left, *right)
            return
        for left_group, right_group in product(
            _split_leaves_and_internal(self.left, *left),
            _split_leaves_and_internal(self.right, *right),
        ):
            yield from _iter_child_pair_blocks(pair_mask, *left_group, *right_group)
