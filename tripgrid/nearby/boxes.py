"""In-task neighbour search between two bounded point sets, using bounding-box pruning.

Points are the columns of an array whose first six rows are the ``SPACE_AXES``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripgrid.nearby.spots import ProximityThreshold

_PAIRS_PER_LEAF = 1 << 14


class PointSet(NamedTuple):
    """Point coordinates and their timestamps."""

    places: np.ndarray
    micros: np.ndarray


def ends_are_near(deltas: np.ndarray, threshold: ProximityThreshold) -> np.ndarray:
    """Check whether coordinate deltas (along axis 0) are within the threshold at both endpoints."""
    return (_squared_lengths(deltas) <= threshold.chord_km**2).all(axis=0)


def near_blocks(
    left: PointSet, right: PointSet, threshold: ProximityThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield (left indices, right indices, mask) blocks that cover each neighbouring pair once.

    The mask is ``None`` if every pair in the block is within the threshold.
    """
    axis_limits = np.array([*[threshold.chord_km] * 6, threshold.micros + 1])
    blocks = [(np.arange(len(left.micros)), np.arange(len(right.micros)))]
    while blocks:
        left_idx, right_idx = blocks.pop()
        a, b = _select_points(left, left_idx), _select_points(right, right_idx)
        (min_deltas, max_deltas), (min_time_delta, max_time_delta) = map(
            _axis_distance_bounds, a, b
        )
        if min_time_delta > threshold.micros or not ends_are_near(
            min_deltas, threshold
        ):
            continue
        if max_time_delta <= threshold.micros and ends_are_near(max_deltas, threshold):
            yield left_idx, right_idx, None
        elif len(left_idx) * len(right_idx) <= _PAIRS_PER_LEAF:
            mask = ends_are_near(a.places[:, :, None] - b.places[:, None], threshold)
            yield left_idx, right_idx, mask & (
                np.abs(a.micros[:, None] - b.micros) <= threshold.micros
            )
        elif len(left_idx) >= len(right_idx):
            blocks += [
                (left_idx[half], right_idx)
                for half in _split_at_median(np.vstack(a) / axis_limits[:, None])
            ]
        else:
            blocks += [
                (left_idx, right_idx[half])
                for half in _split_at_median(np.vstack(b) / axis_limits[:, None])
            ]


def nearest_neighbours(
    queries: np.ndarray, candidates: np.ndarray, max_distance: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query point's nearest candidate, by the summed distance of both endpoints.

    Returns the candidate indices (-1 if none is within ``max_distance``) and the distances.
    ``max_distance`` is a scalar or one limit per query point.
    """
    best_idx = np.full(queries.shape[1], -1)
    best_dist = np.full(queries.shape[1], max_distance)

    def distance_to_box(query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        # Unlike indexing, ``take`` keeps each axis contiguous, which speeds up the arithmetic.
        box = candidates.take(candidate_idx, 1)
        points = queries.take(query_idx, 1)
        return _summed_distances(
            points
            - np.clip(points, box.min(1, keepdims=True), box.max(1, keepdims=True))
        )

    def search(query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        if (
            len(candidate_idx) == 1
            or len(query_idx) * len(candidate_idx) <= _PAIRS_PER_LEAF
        ):
            distances = _summed_distances(
                queries.take(query_idx, 1)[:, :, None]
                - candidates.take(candidate_idx, 1)[:, None]
            )
            improved = distances.min(axis=1) <= best_dist[query_idx]
            best_idx[query_idx[improved]] = candidate_idx[
                distances[improved].argmin(axis=1)
            ]
            best_dist[query_idx[improved]] = distances[improved].min(axis=1)
            return
        left, right = (
            candidate_idx[half]
            for half in _split_at_median(candidates.take(candidate_idx, 1))
        )
        left_dist = distance_to_box(query_idx, left)
        right_dist = distance_to_box(query_idx, right)
        # Search each query's closer half first, which usually prunes the other half.
        search(
            query_idx[(left_dist <= right_dist) & (left_dist <= best_dist[query_idx])],
            left,
        )
        search(query_idx[right_dist <= best_dist[query_idx]], right)
        search(
            query_idx[(left_dist > right_dist) & (left_dist <= best_dist[query_idx])],
            left,
        )

    if candidates.size:
        search(np.arange(len(best_idx)), np.arange(candidates.shape[1]))
    return best_idx, best_dist


def _select_points(points: PointSet, indices: np.ndarray) -> PointSet:
    return PointSet(points.places[:, indices], points.micros[indices])


def _squared_lengths(deltas: np.ndarray) -> np.ndarray:
    return np.square(deltas).reshape(2, 3, *deltas.shape[1:]).sum(axis=1)


def _summed_distances(deltas: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_lengths(deltas)).sum(axis=0)


def _axis_distance_bounds(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-axis lower and upper bounds on the distance between points of two sets."""
    above = one.min(axis=-1) - other.max(axis=-1)
    below = other.min(axis=-1) - one.max(axis=-1)
    return np.maximum(np.maximum(above, below), 0), -np.minimum(above, below)


def _split_at_median(points: np.ndarray) -> list[np.ndarray]:
    widest_axis_values = points[np.ptp(points, axis=1).argmax()]
    middle = points.shape[1] // 2
    return np.split(np.argpartition(widest_axis_values, middle), [middle])
