"""Bin packing for one group of lengths: best-fit decreasing, improved by a swap-based local search.

The objective is the sum of squared bin loads. It increases whenever load moves from an emptier bin to a fuller one,
so it rewards every step towards emptying a bin, whereas the bin count rewards only the last. If no swap improves
the objective, an emptier bin may swap one item for two of the same total length, since small items are easier to place.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

_MAX_IDLE_PASSES = 2
_NEIGHBOURHOOD_SIZE = 600


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the tightest bin that fits it. Return bins of indexes into ``lengths``."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        position = bisect_left(open_bins, (lengths[item], 0))
        if position == len(open_bins):
            bins.append([])
            free_space, bin_id = capacity, len(bins) - 1
        else:
            free_space, bin_id = open_bins.pop(position)
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


class _BinPackingSearch:
    """Local search state: the bins and an index of their swap candidates (subsets of zero, one or two items)."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins = bins
        self.lengths = lengths
        self.capacity = capacity
        self.fills = np.array([sum(lengths[item] for item in items) for items in bins])
        self.offers: dict[int, dict[int, tuple[int, ...]]] = {}
        self.owners = self.loads = self.sizes = np.zeros(0, np.int64)
        self._index(list(range(len(bins))))

    def _offers_of(self, items: list[int]) -> dict[int, tuple[int, ...]]:
        by_length = defaultdict(list)
        for item in items:
            by_length[self.lengths[item]].append(item)
        pairs = (
            (first[0], second[-1])
            for first, second in combinations_with_replacement(by_length.values(), 2)
        )
        candidates = {
            self.lengths[first] + self.lengths[second]: (first, second)
            for first, second in pairs
            if first != second
        }
        return (
            candidates
            | {length: (group[0],) for length, group in by_length.items()}
            | {0: ()}
        )

    def _index(self, changed_bins: list[int]) -> None:
        for bin_id in changed_bins:
            self.offers.pop(bin_id, None)
            if self.bins[bin_id]:
                self.offers[bin_id] = self._offers_of(self.bins[bin_id])
        new_entries = [
            (owner, load, len(items))
            for owner in changed_bins
            for load, items in self.offers.get(owner, {}).items()
        ]
        is_unchanged = ~np.isin(self.owners, changed_bins, kind="sort")
        unchanged_entries = np.stack([self.owners, self.loads, self.sizes])[
            :, is_unchanged
        ]
        self.owners, self.loads, self.sizes = np.hstack(
            [unchanged_entries, np.array(new_entries, np.int64).reshape(-1, 3).T]
        )
        self.limits = self.loads + self.capacity - self.fills[self.owners]

    def drain(self, donor: int) -> bool:
        """Apply the best improving move or swap from ``donor``, or else an equal-load swap. Return whether one was applied."""
        best_gain, best_move = 0, None
        for outgoing_load, items in self.offers.get(donor, {}).items():
            feasible = np.flatnonzero(
                (self.loads <= outgoing_load) & (outgoing_load <= self.limits)
            )
            feasible = feasible[self.owners[feasible] != donor]
            if len(feasible):
                net_load = outgoing_load - self.loads[feasible]
                fill_diff = self.fills[self.owners[feasible]] - self.fills[donor]
                is_split = (
                    (net_load == 0)
                    & (fill_diff > 0)
                    & (self.sizes[feasible] > len(items))
                )
                gains = 2 * net_load * (fill_diff + net_load) + is_split
                if gains.max() > best_gain:
                    best_gain = gains.max()
                    best_move = (outgoing_load, feasible[gains.argmax()])
        if best_move is None:
            return False
        outgoing_load = best_move[0]
        receiver = int(self.owners[best_move[1]])
        incoming_load = int(self.loads[best_move[1]])
        for source, target, load in (
            (donor, receiver, outgoing_load),
            (receiver, donor, incoming_load),
        ):
            for item in self.offers[source][load]:
                self.bins[source].remove(item)
                self.bins[target].append(item)
            self.fills[source] -= load
            self.fills[target] += load
        self._index([donor, receiver])
        return True


def _bin_count_lower_bound(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> int:
    """Return a lower bound on the number of bins needed to pack these items."""
    sizes = [lengths[item] for items in bins for item in items]
    return max(-(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes))


def _run_local_search(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Drain bins, emptiest first, until the lower bound is reached or ``_MAX_IDLE_PASSES`` passes in a row free no bin."""
    lower_bound = _bin_count_lower_bound(bins, lengths, capacity)
    if len(bins) <= lower_bound:
        return bins
    search = _BinPackingSearch([list(items) for items in bins], lengths, capacity)
    num_bins, idle_passes = len(bins), 0
    while num_bins > lower_bound and idle_passes < _MAX_IDLE_PASSES:
        idle_passes += 1
        for donor in sorted(search.offers, key=search.fills.__getitem__):
            while (
                num_bins > lower_bound
                and search.fills[donor] < capacity
                and search.drain(donor)
            ):
                if not search.bins[donor]:
                    num_bins, idle_passes = num_bins - 1, 0
    return [items for items in search.bins if items]


def improve_packing(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Repack the items with local search, which usually reduces the bin count and never increases it.

    Each search step scans all of its bins, so bins are sorted by load and assigned round-robin to neighbourhoods that
    are searched separately. A final search consolidates the emptiest remaining bins.
    """

    def sort_by_load(unsorted_bins: list[list[int]]) -> list[list[int]]:
        return sorted(
            unsorted_bins, key=lambda items: sum(lengths[item] for item in items)
        )

    if len(bins) <= _bin_count_lower_bound(bins, lengths, capacity):
        return bins
    bins, num_groups = sort_by_load(bins), -(-len(bins) // _NEIGHBOURHOOD_SIZE)
    bins = sort_by_load(
        [
            items
            for offset in range(num_groups)
            for items in _run_local_search(bins[offset::num_groups], lengths, capacity)
        ]
    )
    return (
        _run_local_search(bins[:_NEIGHBOURHOOD_SIZE], lengths, capacity)
        + bins[_NEIGHBOURHOOD_SIZE:]
    )
