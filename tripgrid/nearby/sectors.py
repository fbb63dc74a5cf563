"""K-d tree partitioning of routes into sectors with similar row counts, regardless of density.

The ``COORDINATES`` are split recursively at the medians of a sample. The sample only affects
balance: every route lies in exactly one sector, and bounding boxes are computed from all routes.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import EARTH_RADIUS_KM
from tripgrid.schema import COORDINATES

LONS, LATS = slice(0, None, 2), slice(1, None, 2)

# These limit the sample to about a million routes, and the number of sectors to 32,768.
_MAX_HALVINGS, _SAMPLES_PER_SECTOR = 15, 32
# Tolerance for floating-point differences between two formulas for the same distance.
_ROUNDING_KM = 1e-10


def coordinates_in_radians(
    routes: pa.Table | pa.RecordBatch, prefix: str = ""
) -> np.ndarray:
    """Return ``COORDINATES`` in radians, a column per route. ``LONS`` and ``LATS`` select rows."""
    return np.radians([routes[prefix + name].to_numpy() for name in COORDINATES])


class Sectors(NamedTuple):
    """A k-d tree: per level, the axis and angle at which node ``n`` splits into 2n and 2n + 1."""

    halvings: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, routes: DataFrame, size: float) -> "Sectors":
        """Build sectors averaging at most ``size`` routes, subject to the maximum tree depth."""
        count = routes.count()
        if count <= size:
            return cls([])
        depth = min(math.ceil(math.log2(count / size)), _MAX_HALVINGS)
        sample = routes.sample(min(1.0, _SAMPLES_PER_SECTOR * 2**depth / count), seed=0)
        nodes, levels = [coordinates_in_radians(sample.toArrow())], []
        for _ in range(depth):
            axes, splits = zip(*map(_median_cut, nodes))
            levels.append((np.array(axes), np.array(splits)))
            upper_masks = (
                node[axis] > split for node, axis, split in zip(nodes, axes, splits)
            )
            nodes = [
                node[:, mask]
                for node, is_upper in zip(nodes, upper_masks)
                for mask in (~is_upper, is_upper)
            ]
        return cls(levels)

    def homes(self, angles: np.ndarray) -> np.ndarray:
        """Return the sector that contains each route."""
        route_indices = np.arange(angles.shape[1])
        node_ids = np.zeros(angles.shape[1], np.int64)
        for axes, splits in self.halvings:
            node_ids = 2 * node_ids + (
                angles[axes[node_ids], route_indices] > splits[node_ids]
            )
        return node_ids


def sector_extents(routes: DataFrame) -> DataFrame:
    """Return the ``size``, bounding box and one representative route of each ``sector``."""
    aggregations = (
        agg_func(name).alias(prefix + name)
        for prefix, agg_func in (
            ("low_", F.min),
            ("high_", F.max),
            ("member_", F.first),
        )
        for name in COORDINATES
    )
    return routes.groupBy("sector").agg(F.count("*").alias("size"), *aggregations)


class SectorBoxes(NamedTuple):
    """The low corner, high corner and one member of each node, from depth 1 down to the leaves."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, sectors: Sectors, extents: DataFrame) -> "SectorBoxes":
        """Merge the ``sector_extents`` bottom-up. Empty nodes have NaN bounds and never match."""
        extents_table, levels = extents.toArrow(), []

        def index_by_sector(prefix: str) -> np.ndarray:
            angles = np.full((len(COORDINATES), 2 ** len(sectors.halvings)), np.nan)
            angles[:, extents_table["sector"].to_numpy()] = coordinates_in_radians(
                extents_table, prefix
            )
            return angles

        low, high, member = map(index_by_sector, ("low_", "high_", "member_"))
        for _ in sectors.halvings:
            levels.append((low, high, member))
            low = np.fmin(low[:, ::2], low[:, 1::2])
            high = np.fmax(high[:, ::2], high[:, 1::2])
            member = np.where(np.isnan(member[:, ::2]), member[:, 1::2], member[:, ::2])
        return cls(levels[::-1])

    def candidates(
        self, angles: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each route's index with the sectors that may hold its best match within its gap."""
        upper_bounds, query_indices, node_ids = (
            gaps.copy(),
            np.arange(len(gaps)),
            np.zeros(len(gaps), np.int64),
        )
        for level in self.levels:
            query_indices, node_ids = (
                np.repeat(query_indices, 2),
                (2 * node_ids[:, None] + (0, 1)).ravel(),
            )
            queries, (low, high, member) = angles.take(query_indices, 1), (
                x.take(node_ids, 1) for x in level
            )
            # Any member bounds the best gap, which prunes all but the near edge of a dense cluster.
            np.fmin.at(
                upper_bounds,
                query_indices,
                _distance_lower_bounds(queries, member, member),
            )
            in_range = (
                _distance_lower_bounds(queries, low, high)
                <= upper_bounds[query_indices] + _ROUNDING_KM
            )
            query_indices, node_ids = query_indices[in_range], node_ids[in_range]
        return query_indices, node_ids


def _distance_lower_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the chord gap to any route in a box; exact for a one-route box."""
    deltas = np.maximum(low - queries, queries - high).clip(min=0)
    wraparound_deltas = 2 * np.pi - np.maximum(
        high[LONS] - queries[LONS], queries[LONS] - low[LONS]
    )
    deltas[LONS] = np.minimum(deltas[LONS], wraparound_deltas)
    lon_scale = np.cos(queries[LATS]) * np.cos(np.maximum(-low[LATS], high[LATS]))
    haversines = np.square(np.sin(deltas / 2))
    return (
        2
        * EARTH_RADIUS_KM
        * np.sqrt(haversines[LATS] + lon_scale * haversines[LONS]).sum(axis=0)
    )


def _median_cut(angles: np.ndarray) -> tuple[int, float]:
    """Return the widest axis and a split with routes on both sides (infinite if all are equal)."""
    if (angles == angles[:, :1]).all():
        return 0, np.inf
    widths = np.ptp(angles, axis=1)
    widths[LONS] *= np.cos(np.abs(angles[LATS]).min(axis=1))
    values = np.sort(angles[widths.argmax()])
    upper = max(values[len(values) // 2], values[values > values[0]][0])
    return widths.argmax(), (values[values < upper][-1] + upper) / 2
