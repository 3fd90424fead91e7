"""Constant-time range minimum queries (Bender and Farach-Colton, 2000) and binary searches built on them."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Row ``k`` stores the minimum of the ``2**k`` values starting at each index. All queries are vectorized."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        rows = [values]
        for level in range(self.size.bit_length() - 1):
            row = rows[-1].copy()
            row[: -(1 << level)] = np.minimum(
                rows[-1][: -(1 << level)], rows[-1][1 << level :]
            )
            rows.append(row)
        self._rows = np.stack(rows)

    def minimum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum value in the inclusive index range ``[left, right]``."""
        level = np.frexp(right - left + 1)[1] - 1
        return np.minimum(
            self._rows[level, left], self._rows[level, right + 1 - (1 << level)]
        )

    def run_end(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the first index at or after ``start`` whose value is below ``threshold``, or ``size`` if none."""
        end = start
        for level in reversed(range(len(self._rows))):
            fits = end + (1 << level) <= self.size
            end = end + (
                (
                    fits & (self._rows[level, np.where(fits, end, 0)] >= threshold)
                ).astype(np.int64)
                << level
            )
        return end

    def run_start(self, end: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return one past the last index before ``end`` whose value is below ``threshold``, or 0 if none."""
        start = end
        for level in reversed(range(len(self._rows))):
            probe = start - (1 << level)
            start = np.where(
                (probe >= 0) & (self._rows[level, np.maximum(probe, 0)] >= threshold),
                probe,
                start,
            )
        return start
