"""Nearest-neighbour search over a codebook using Orchard's algorithm (1991), with exact integer distances.

Each entry has a list of the other entries sorted by distance. For each point, the search scans the neighbour list of
the current best entry, restarts on a better entry's list as soon as it finds one, and skips visited entries. By the
triangle inequality, an entry more than twice the current distance from the best entry cannot beat or tie it, so the
scan stops at the first such entry. A closer initial guess shortens the search but never changes the result.
"""

from __future__ import annotations

import numpy as np

_POINT_BATCH_SIZE = 512
# Number of neighbours scanned per iteration, to amortize NumPy call overhead.
_STRIDE = 32


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _fastest_exact_type(points: np.ndarray, entries: np.ndarray) -> np.dtype:
    """Return the fastest exact dtype. Floats beat integers and are exact if all squared distances fit the mantissa."""
    max_distance = 4 * max(
        int(_squared_norms(vectors).max(initial=0)) for vectors in (points, entries)
    )
    exact_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if max_distance <= 2 ** (np.finfo(dtype).nmant + 1)
    )
    return np.dtype(next(exact_dtypes, np.result_type(points, entries)))


class _InitialGuessTree:
    """A k-d tree, split at the median of the widest dimension, that picks an initial guess without computing distances."""

    def __init__(self, entries: np.ndarray):
        self._depth = len(entries).bit_length() - 1 if entries.size else 0
        cells, split_dims, split_values = [np.arange(len(entries))], [], []
        for node in range(2**self._depth - 1):
            split_dim = np.ptp(entries[cells[node]], axis=0).argmax()
            left, right = np.array_split(
                cells[node][np.argsort(entries[cells[node], split_dim], kind="stable")],
                2,
            )
            cells += [left, right]
            split_dims.append(split_dim)
            split_values.append(entries[right[0], split_dim])
        self._components = np.array(split_dims, np.int64)
        self._cuts = np.array(split_values, entries.dtype)
        self._entries = np.array([cell[0] for cell in cells])

    def of(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for _ in range(self._depth):
            node = (
                2 * node
                + 1
                + (points[rows, self._components[node]] >= self._cuts[node])
            )
        return self._entries[node]


class OrchardIndex:
    """A non-empty codebook with sorted neighbour lists. Distances are squared, so the 2x pruning bound becomes 4x."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.compared = 0
        """Number of point-to-entry distances computed so far, excluding initial guesses."""
        self._guess = _InitialGuessTree(entries)
        pairwise_distances = np.stack(
            [_squared_norms(entries - entry) for entry in entries]
        )
        # Pad each list to a multiple of the stride with its own entry, which is always visited before the list is scanned.
        padding = np.repeat(
            np.arange(len(entries))[:, None], -len(entries) % _STRIDE, axis=1
        )
        neighbours = np.hstack(
            [np.argsort(pairwise_distances, axis=1, kind="stable"), padding]
        )
        self._strides = neighbours.shape[1] // _STRIDE
        self._neighbours = neighbours.reshape(-1, _STRIDE)
        self._gaps = np.take_along_axis(pairwise_distances, neighbours, axis=1).reshape(
            -1, _STRIDE
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and the squared distance. Ties go to the lowest index."""
        dtype = _fastest_exact_type(points, self.entries)
        entries = self.entries.astype(dtype)
        neighbour_distances = self._gaps.astype(dtype)
        batches = np.array_split(
            points.astype(dtype), len(points) // _POINT_BATCH_SIZE + 1
        )
        best, distance = map(
            np.concatenate,
            zip(
                *[self._walk(batch, entries, neighbour_distances) for batch in batches]
            ),
        )
        return best, distance.astype(np.int64) if dtype.kind == "f" else distance

    def _walk(
        self, points: np.ndarray, entries: np.ndarray, neighbour_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        index_bits = (len(entries) - 1).bit_length()
        active = np.arange(len(points))
        stride = np.zeros(len(points), np.int64)
        best = self._guess.of(points)
        best_distance = _squared_norms(points - entries[best])
        # Encode each (point, entry) pair as one integer: point index in the high bits, entry index in the low bits.
        visited = np.zeros(len(points) << index_bits, bool)
        visited[active << index_bits | best] = True
        while len(active):
            stride_rows = best[active] * self._strides + stride[active]
            # The bound is inclusive: an entry at exactly twice the distance may tie with the best and have a lower index.
            within_bound = (
                neighbour_distances.take(stride_rows, axis=0)
                <= 4 * best_distance[active, None]
            )
            pair_keys = self._neighbours.take(stride_rows, axis=0)
            pair_keys |= active[:, None] << index_bits
            pair_keys = pair_keys[within_bound & ~visited.take(pair_keys)]
            visited[pair_keys] = True
            self.compared += len(pair_keys)
            point_ids = pair_keys >> index_bits
            candidates = pair_keys & (1 << index_bits) - 1
            differences = points.take(point_ids, axis=0)
            differences -= entries.take(candidates, axis=0)
            distances = _squared_norms(differences)

            better = np.flatnonzero(distances <= best_distance.take(point_ids))
            better = better[
                (distances[better] < best_distance[point_ids[better]])
                | (candidates[better] < best[point_ids[better]])
            ]
            point_ids = point_ids[better]
            candidates = candidates[better]
            distances = distances[better]
            np.minimum.at(best_distance, point_ids, distances)
            best[point_ids] = len(entries)
            np.minimum.at(
                best,
                point_ids,
                np.where(
                    distances == best_distance[point_ids], candidates, len(entries)
                ),
            )
            stride[active] = np.where(
                within_bound[:, -1], stride[active] + 1, self._strides
            )
            stride[point_ids] = 0
            active = active[stride[active] < self._strides]
        return best, best_distance
