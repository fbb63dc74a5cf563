"""Threshold retrieval from an inverted index using block-max WAND, vectorized across queries.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011). Each query has
one cursor per term's posting list. Each step finds the query's pivot: the first entry whose score
upper bound, the sum of its terms' maximum impacts, reaches the threshold. The pivot is scored only
if its block-max upper bound also reaches the threshold; otherwise the cursors skip those blocks.
"""

import numpy as np

from tripgrid.scaling.ragged import (
    group_sums,
    offsets_from_counts,
    group_ids_from_offsets,
    concat_ranges,
    run_offsets,
)

POSTINGS_PER_BLOCK = 32

_ENTRY_BITS = 32
_EXHAUSTED = (1 << _ENTRY_BITS) - 1


class BlockMaxIndex:
    """An inverted index over postings of (term hash, entry id, integer impact)."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        postings_per_block: int = POSTINGS_PER_BLOCK,
    ) -> None:
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        # Terminate each posting list with a sentinel so cursors cannot run past the end.
        sentinels = np.arange(len(self.terms)) << _ENTRY_BITS | _EXHAUSTED
        keys = np.concatenate([term_ids << _ENTRY_BITS | entries, sentinels])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros_like(sentinels))[order]
        list_offsets = run_offsets(self._keys >> _ENTRY_BITS)
        block_starts = np.flatnonzero(
            concat_ranges(0, np.diff(list_offsets)) % postings_per_block == 0
        )
        self._first = list_offsets[:-1]
        self._list_max = np.maximum.reduceat(self._impacts, self._first)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows that score at least ``threshold`` (must be positive).

        Query ``queries[i]`` contains the term ``self.terms[terms[i]]``. Duplicate pairs count once.
        """
        query, term = np.divmod(
            np.unique(queries << _ENTRY_BITS | terms), 1 << _ENTRY_BITS
        )
        entry = self._keys[self._first[term]] & _EXHAUSTED
        results = [np.zeros((0, 3), np.int64)]
        while len(query):
            order = np.argsort(query << _ENTRY_BITS | entry)
            query = query[order]
            term = term[order]
            entry = entry[order]
            pivot = self._pivots(query, term, entry, threshold)
            active = np.maximum(pivot, entry) < _EXHAUSTED
            query = query[active]
            term = term[active]
            entry = entry[active]
            pivot = pivot[active]
            results.append(self._step(query, term, entry, pivot, threshold))
        return np.concatenate(results)

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, entry: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the pivot of each cursor's query."""
        offsets = run_offsets(query)
        prefix_sums = offsets_from_counts(self._list_max[term])
        group_ids = group_ids_from_offsets(offsets)
        meets_threshold = prefix_sums[1:] - prefix_sums[offsets[group_ids]] >= threshold
        return np.minimum.reduceat(
            np.where(meets_threshold, entry, _EXHAUSTED), offsets[:-1]
        )[group_ids]

    def _step(
        self,
        query: np.ndarray,
        term: np.ndarray,
        entry: np.ndarray,
        pivot: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Score or skip each pivot, and advance the cursors in ``entry`` past it in place."""
        offsets = run_offsets(query)
        starts = offsets[:-1]
        group_ids = group_ids_from_offsets(offsets)
        may_match = entry <= pivot
        pivot_keys = term << _ENTRY_BITS | pivot
        block = np.searchsorted(self._block_last, pivot_keys)
        is_candidate = (
            group_sums(self._block_max[block] * may_match, offsets) >= threshold
        )[group_ids]
        to_score = np.flatnonzero(is_candidate & may_match)
        posting = np.searchsorted(self._keys, pivot_keys[to_score])
        impacts = np.zeros_like(entry)
        impacts[to_score] = self._impacts[posting] * (
            self._keys[posting] == pivot_keys[to_score]
        )
        scores = group_sums(impacts, offsets)

        next_boundary = np.where(
            may_match, (self._block_last[block] & _EXHAUSTED) + 1, entry
        )
        skip_to = np.minimum(
            np.minimum.reduceat(next_boundary, starts)[group_ids], _EXHAUSTED
        )
        target = term << _ENTRY_BITS | np.where(is_candidate, pivot + 1, skip_to)
        entry[may_match] = (
            self._keys[np.searchsorted(self._keys, target[may_match])] & _EXHAUSTED
        )
        return np.column_stack([query[starts], pivot[starts], scores])[
            scores >= threshold
        ]
