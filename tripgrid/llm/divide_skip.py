"""T-occurrence search within a bounded-size tile of documents.

For each query document, find the documents that appear in enough of its posting lists. The short
lists are merged with a heap, skipping documents that cannot reach the threshold, and the remaining
candidates are probed in the long lists by binary search. This is DivideSkip from Li, Lu and Lu,
"Efficient merging and filtering algorithms for approximate string searches" (2008), extended to
weighted lists.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from tripgrid.scaling.ragged import (
    group_sums,
    offsets_from_counts,
    group_ids_from_offsets,
    run_offsets,
)

# Cost of a binary search probe relative to a heap step, as measured in the paper.
_MU = 0.0085
_SIGNATURE_BITS = 2048

WeightedList = tuple[Sequence[int], int]


def divide_skip(
    lists: list[WeightedList], is_candidate: np.ndarray, min_overlaps: np.ndarray
) -> Iterator[int]:
    """Yield each candidate document whose total list weight reaches its ``min_overlaps`` entry.

    Each posting list must be sorted. The caller may clear ``is_candidate`` entries between results.
    """
    min_weight = int(min_overlaps[is_candidate].min())
    lists = sorted(lists, key=lambda entry: len(entry[0]))
    max_long_weight = min(
        min_weight - 1, min_weight / (_MU * math.log2(len(lists[-1][0])) + 1)
    )
    long_lists, long_weight = [], 0
    while lists and long_weight + lists[-1][1] <= max_long_weight:
        long_lists.append(lists.pop())
        long_weight += long_lists[-1][1]
    for document, short_weight in _merge_skip(
        lists, is_candidate, min_weight - long_weight
    ):
        slack = short_weight + long_weight - int(min_overlaps[document])
        for postings, weight in reversed(long_lists):
            if slack < 0:
                break
            position = bisect_left(postings, document)
            if position == len(postings) or postings[position] != document:
                slack -= weight
        if slack >= 0:
            yield document


def _merge_skip(
    lists: list[WeightedList], is_candidate: np.ndarray, min_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(document, total_weight)`` for candidates reaching ``min_weight``, in id order."""
    heap = [
        (postings[0], list_idx, weight)
        for list_idx, (postings, weight) in enumerate(lists)
    ]
    heapify(heap)
    while heap:
        document, popped, total_weight = heap[0][0], [], 0
        while heap and heap[0][0] == document:
            popped.append(heappop(heap))
            total_weight += popped[-1][2]
        if total_weight >= min_weight:
            if is_candidate[document]:
                yield document, total_weight
            target = document + 1
        else:
            # The popped lists alone cannot reach min_weight, so skip ahead to the new heap top.
            while heap and total_weight + heap[0][2] < min_weight:
                popped.append(heappop(heap))
                total_weight += popped[-1][2]
            target = heap[0][0] if heap else len(is_candidate)
        if not is_candidate[target:].any():
            return
        target += int(is_candidate[target:].argmax())
        for _, list_idx, weight in popped:
            postings = lists[list_idx][0]
            if (position := bisect_left(postings, target)) < len(postings):
                heappush(heap, (postings[position], list_idx, weight))


def link_tile(threshold: Fraction, tile: pa.Table) -> dict[str, np.ndarray]:
    """Return a spanning forest of the query rows' matches, as edges between ``component`` ids.

    Query rows are flagged by ``asks``. Each row also has ``n_shingles``, its shared posting
    ``lists`` with their ``weights``, and ``reach``, an upper bound on its overlap with any match
    this tile is responsible for finding. Rows that are already connected are not compared, so
    near-duplicates cost about one comparison each.
    """
    sizes, max_overlaps, initial_components = (
        tile[name].to_numpy() for name in ("n_shingles", "reach", "component")
    )
    index = _TileIndex(tile)
    components = initial_components.copy()
    edges = []
    queries = np.flatnonzero(tile["asks"].to_numpy())
    not_queried = np.ones(len(sizes), bool)
    for query in queries[
        np.argsort(sizes[queries] / max_overlaps[queries], kind="stable")
    ]:
        not_queried[query] = False
        min_overlaps = required_overlap(threshold, sizes[query] + sizes)
        is_candidate = not_queried & (components != components[query])
        is_candidate &= np.minimum(max_overlaps[query], max_overlaps) >= min_overlaps
        is_candidate[is_candidate] = (
            index.most_overlap(query, is_candidate) >= min_overlaps[is_candidate]
        )
        for neighbor in (
            divide_skip(index.lists_of(query), is_candidate, min_overlaps)
            if is_candidate.any()
            else ()
        ):
            edges.append((initial_components[query], initial_components[neighbor]))
            to_merge = components == components[neighbor]
            components[to_merge], is_candidate[to_merge] = components[query], False
    return dict(zip(("source", "target"), np.array(edges, np.int64).reshape(-1, 2).T))


def required_overlap(threshold: Fraction, size_sums: np.ndarray) -> np.ndarray:
    """Return the minimum overlap to reach the Jaccard threshold, given each pair's summed sizes."""
    overlap_ratio = threshold / (1 + threshold)
    return -(-size_sums * overlap_ratio.numerator // overlap_ratio.denominator)


class _TileIndex:
    """An inverted index over the rows of a tile."""

    def __init__(self, tile: pa.Table) -> None:
        lists = tile["lists"].combine_chunks()
        list_ids = lists.flatten().to_numpy()
        self._weights = tile["weights"].combine_chunks().flatten().to_numpy()
        self._offsets = offsets_from_counts(lists.value_lengths().to_numpy())
        rows = group_ids_from_offsets(self._offsets)
        order = np.argsort(list_ids, kind="stable")
        self._members = memoryview(rows[order])
        list_offsets = run_offsets(list_ids[order])
        self._starts, self._ends = np.empty((2, len(list_ids)), np.int64)
        self._starts[order] = np.repeat(list_offsets[:-1], np.diff(list_offsets))
        self._ends[order] = np.repeat(list_offsets[1:], np.diff(list_offsets))
        self._shared = self._ends - self._starts > 1
        self._totals = group_sums(self._weights * self._shared, self._offsets)
        self._signatures = np.zeros((len(lists), _SIGNATURE_BITS // 64), np.uint64)
        words, bits = np.divmod(
            list_ids[self._shared].view(np.uint64) % _SIGNATURE_BITS, 64
        )
        np.bitwise_xor.at(self._signatures, (rows[self._shared], words), 1 << bits)

    def lists_of(self, row: int) -> list[WeightedList]:
        """Return the weighted posting lists that ``row`` shares with at least one other row."""
        row_start, row_end = self._offsets[row : row + 2]
        positions = row_start + np.flatnonzero(self._shared[row_start:row_end])
        columns = (
            values[positions].tolist()
            for values in (self._starts, self._ends, self._weights)
        )
        return [
            (self._members[start:end], weight) for start, end, weight in zip(*columns)
        ]

    def most_overlap(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between ``row`` and each candidate.

        Each bit that differs between two signatures implies a posting list that one row lacks.
        """
        differing_bits = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[row]
        )
        return (
            self._totals[row]
            + self._totals[candidates]
            - differing_bits.sum(1, np.int64)
        ) // 2
