"""Bin packing within a task: best fit decreasing, improved by a swap-based local search."""

from collections import defaultdict
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the fullest bin they fit in."""
    bins = np.empty(len(lengths), dtype=np.int64)
    n_bins = 0
    bins_by_space, space_mask = (
        defaultdict(list),
        0,
    )  # Bit r is set if a bin has exactly r free.
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << free_space - length
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Move and swap items between underfull bins and return the new bin IDs, numbered from 0.

    Each step moves one item, or swaps one or two for one, and must increase the sum of squared bin
    loads. This concentrates items in the fuller bins and empties the others. The search stops when
    no improving step remains or the bin count reaches its lower bound.
    """
    search = _SwapSearch(lengths, bins, capacity)
    min_bins = -(-int(lengths.sum()) // capacity)
    while np.count_nonzero(search.fills) > min_bins and search.sweep():
        pass
    return np.unique(search.bins, return_inverse=True)[1]


class _SwapSearch:
    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.lengths = lengths
        self.bins = bins.copy()
        self.capacity = capacity
        self.fills = np.bincount(bins, lengths).astype(np.int64)

    def sweep(self) -> bool:
        """Apply each underfull bin's best step, emptiest first. Return True if any improved."""
        movable_items = np.flatnonzero(self.fills[self.bins] < self.capacity)
        underfull = np.unique(self.bins[movable_items])
        improved = False
        for target_bin in underfull[
            np.argsort(self.fills[underfull], kind="stable")
        ].tolist():
            if 0 < self.fills[target_bin] < self.capacity and self._step(
                target_bin, movable_items
            ):
                improved = True
                movable_items = movable_items[
                    self.fills[self.bins[movable_items]] < self.capacity
                ]
        return improved

    def _step(self, target_bin: int, movable_items: np.ndarray) -> bool:
        """Try to move one item into ``target_bin`` in exchange for up to two of its items."""
        lengths = self.lengths[movable_items]
        bins = self.bins[movable_items]
        in_target = bins == target_bin
        loads = self.fills[bins]
        target_load = self.fills[target_bin]
        subsets = self._offers(movable_items[in_target])
        totals = np.array(sorted(subsets))

        # The gain is convex in the net transfer, so only check the smallest and largest that fit.
        min_idx = np.searchsorted(totals, lengths - (self.capacity - target_load))
        max_idx = (
            np.searchsorted(totals, lengths + (self.capacity - loads), side="right") - 1
        )
        feasible = np.flatnonzero((min_idx <= max_idx) & ~in_target)
        if len(feasible) == 0:
            return False
        deltas = (
            lengths[feasible] - totals[np.stack([min_idx[feasible], max_idx[feasible]])]
        )
        gains = deltas * (target_load - loads[feasible] + deltas)
        endpoint, best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[endpoint, best_idx] <= 0:
            return False

        item = movable_items[feasible[best_idx]]
        delta = deltas[endpoint, best_idx]
        source_bin = self.bins[item]
        self.bins[subsets[self.lengths[item] - delta]], self.bins[item] = (
            source_bin,
            target_bin,
        )
        self.fills[target_bin] += delta
        self.fills[source_bin] -= delta
        return True

    def _offers(self, items: np.ndarray) -> dict[int, list[int]]:
        """Map each total length achievable with up to two items to one subset with that total."""
        by_length = defaultdict(list)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            by_length[length].append(item)
        subsets = {
            a + b: [by_length[a][0], by_length[b][0]]
            for a, b in combinations(by_length, 2)
        }
        subsets |= {
            2 * length: group[:2]
            for length, group in by_length.items()
            if len(group) > 1
        }
        return (
            subsets
            | {length: group[:1] for length, group in by_length.items()}
            | {0: []}
        )
