"""Bin packing for one bounded group of lengths: best-fit decreasing followed by local search.

Each exchange shifts load from an emptier bin to a fuller one. This increases the sum of squared
loads, concentrating the free space in a few bins until they become empty.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Bin = list[int]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset in that bin. Lengths must be from 0 to ``capacity``."""
    bins = exchange_until_converged(
        best_fit_decreasing(lengths.tolist(), capacity), capacity
    )
    packed_lengths = np.concatenate(bins)
    item_counts = [len(items) for items in bins]
    starts = np.cumsum(packed_lengths) - packed_lengths
    offsets = starts - np.repeat(
        starts[np.cumsum(item_counts) - item_counts], item_counts
    )
    # Items of equal length are interchangeable, so assign their positions in input order.
    positions = np.empty(len(lengths), np.int64)
    positions[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return np.repeat(np.arange(len(bins)), item_counts)[positions], offsets[positions]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can fit it."""
    bins: list[Bin] = []
    by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        if (best_fit := bisect_left(by_free_space, (length, 0))) < len(by_free_space):
            free_space, bin_id = by_free_space.pop(best_fit)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        insort(by_free_space, (free_space - length, bin_id))
    return bins


def exchange_until_converged(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until no improvement remains, then drop empty bins."""
    bins = [list(items) for items in bins]
    while _run_exchange_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the bins after it. Return whether any item moved."""
    underfull_bins.sort(key=sum, reverse=True)
    exchange_index = _ExchangeIndex(underfull_bins)
    moved = False
    for bin_id, items in enumerate(underfull_bins):
        exchange_index.withdraw(bin_id)
        while exchange := exchange_index.best_for(items, capacity):
            outgoing, donor_id, incoming = exchange
            exchange_index.withdraw(donor_id)
            _move_items(outgoing, items, underfull_bins[donor_id])
            _move_items(incoming, underfull_bins[donor_id], items)
            exchange_index.publish(donor_id)
            moved = True
    return moved


def _move_items(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two items to a subset with that sum."""
    counts = Counter(items)
    equal_pairs = ((length, length) for length, count in counts.items() if count > 1)
    return {
        sum(subset): subset
        for subset in (*combinations(counts, 2), *equal_pairs, *zip(counts))
    }


class _ExchangeIndex:
    """An index of donor bins, keyed by the sums of their one- and two-item subsets."""

    def __init__(self, bins: list[Bin]) -> None:
        self._bins = bins
        self._givers: dict[int, set[int]] = defaultdict(set)
        self._fills = [0] * len(bins)
        self._totals = 0
        for bin_id in range(len(bins)):
            self.publish(bin_id)

    def publish(self, number: int) -> None:
        self._fills[number] = sum(self._bins[number])
        for total in _subsets_by_total(self._bins[number]):
            self._givers[total].add(number)
            self._totals |= 1 << total

    def withdraw(self, number: int) -> None:
        for total in _subsets_by_total(self._bins[number]):
            self._givers[total].discard(number)
            if not self._givers[total]:
                self._totals &= ~(1 << total)

    def best_for(self, items: Bin, capacity: int) -> tuple[tuple, int, tuple] | None:
        """Return the highest-gain ``(outgoing, donor_id, incoming)``, excluding fuller donors."""
        load = sum(items)
        best_exchange = None
        best_gain = 0
        free_space_mask = (1 << capacity - load + 1) - 1
        for total, outgoing in {**_subsets_by_total(items), 0: ()}.items():
            gain_mask = self._totals >> total & free_space_mask
            while (gain := gain_mask.bit_length() - 1) > best_gain:
                donor_id = min(self._givers[total + gain], key=self._fills.__getitem__)
                if self._fills[donor_id] <= load:
                    best_exchange = (
                        outgoing,
                        donor_id,
                        _subsets_by_total(self._bins[donor_id])[total + gain],
                    )
                    best_gain = gain
                gain_mask ^= 1 << gain
        return best_exchange
