"""Neighbour counts and connectivity for trips in dense tiles, without materialising all pairs.

Dense tiles are split into bundles of nearby points. The bounding boxes of two bundles often show
that all or none of their pairs are within the threshold. Otherwise a task compares the bundles and
returns at most one partial count or one edge per point. Results are exact.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.graph.components import union_roots
from tripgrid.nearby.boxes import PointSet, near_blocks
from tripgrid.nearby.spots import AXES, SPACE_AXES, ProximityThreshold
from tripgrid.scaling.joins import sharded_join
from tripgrid.scaling.ordering import with_position
from tripgrid.scaling.workspace import checkpoint

MAX_BUNDLE_SIZE = 4096

# A tile of n points has bundles of this factor times sqrt(n), giving fewer than n bundle pairs.
_BUNDLE_FACTOR = 8


class DenseTileBundles:
    """Bundles of the points in a ``Search.crowd``. Each has one ``label`` and a negative id."""

    def __init__(self, dense_points: DataFrame, threshold: ProximityThreshold):
        self._nearness = threshold
        self._bundles = checkpoint(_bundles(dense_points, threshold))

    def partial_counts(self, pair_filter: Column | bool = True) -> DataFrame:
        """Return partial ``trips_nearby`` counts by point ``id`` and ``label``, yet to be summed.

        ``pair_filter`` restricts the pairs by their ``label`` and ``other_label``.
        """
        full_matches, candidate_pairs = self._meetings(pair_filter)
        totals = full_matches.groupBy("bundle", "other_label").agg(
            F.sum("other_weight").alias("trips")
        )
        full_match_counts = self._to_members(totals).select(
            "id", "other_label", "trips"
        )
        label_type = self._bundles.schema["label"].dataType.simpleString()
        point_counts = self._compare(
            candidate_pairs,
            _count_neighbours,
            f"id long, label {label_type}, trips_nearby long",
        )
        return point_counts.union(full_match_counts)

    def links(self) -> DataFrame:
        """Return edges over points and bundles, with the neighbour graph's exact connectivity."""
        full_matches, candidate_pairs = self._meetings()
        bundle_edges = checkpoint(full_matches.select("bundle", "other_bundle"))
        linked_bundles = bundle_edges.select(
            F.explode(F.array(*bundle_edges.columns)).alias("bundle")
        ).distinct()
        point_edges = self._compare(
            candidate_pairs, _connect_neighbours, "source long, target long"
        )
        return point_edges.union(bundle_edges).union(self._to_members(linked_bundles))

    def _meetings(
        self, pair_filter: Column | bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return the bundle pairs where all points are neighbours, and those where some may be."""
        left = self._bundles.withColumn("salt", F.col("bundle"))
        columns = self._bundles.drop("tile", "tile_size").columns
        right = left.filter("is_home").withColumnsRenamed(
            {x: f"other_{x}" for x in columns}
        )
        above = {
            axis: F.col(f"low_{axis}") - F.col(f"other_high_{axis}") for axis in AXES
        }
        below = {
            axis: F.col(f"other_low_{axis}") - F.col(f"high_{axis}") for axis in AXES
        }
        within_threshold = self._nearness.allows
        may_match = within_threshold(
            {axis: F.greatest(above[axis], below[axis], F.lit(0)) for axis in AXES}
        )
        all_match = within_threshold(
            {axis: F.least(above[axis], below[axis]) for axis in AXES}
        )
        pairs = sharded_join(left, right, key="tile", size="tile_size", salt="salt")
        return pairs.filter(all_match & pair_filter), pairs.filter(
            may_match & ~all_match & pair_filter
        )

    def _to_members(self, df: DataFrame) -> DataFrame:
        members = self._bundles.select("bundle", F.col("members.id").alias("ids"))
        return df.join(members, "bundle").withColumn("id", F.explode("ids")).drop("ids")

    def _compare(
        self, bundle_pairs: DataFrame, compare: Callable[..., dict], schema: str
    ) -> DataFrame:
        compare_pair = partial(compare, self._nearness)

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for queries, candidates, label in zip(*batch.columns):
                    yield pa.record_batch(
                        compare_pair(queries.values, candidates.values, label)
                    )

        pair_members = bundle_pairs.select("members", "other_members", "other_label")
        return pair_members.mapInArrow(compare_batches, schema)


def _bundles(dense_points: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Sort each tile's points by space-time bucket and time, then split into bounded bundles."""
    bucket = F.struct(
        F.col("micros") - F.pmod("micros", threshold.micros + 1),
        *(F.floor(F.col(axis) / (threshold.chord_km / 2)) for axis in SPACE_AXES),
    )
    group_keys = ["tile", "is_home", "label"]
    ordered = with_position(
        dense_points, "position", [*group_keys, bucket, "micros", "id"]
    )
    bundle_size = F.least(
        F.ceil(_BUNDLE_FACTOR * F.sqrt("tile_size")), F.lit(MAX_BUNDLE_SIZE)
    )
    bundle_index = F.floor(F.col("position") / bundle_size).alias("piece")
    grouped = ordered.groupBy(*group_keys, "tile_size", bundle_index).agg(
        (-1 - F.min("position")).alias("bundle"),
        F.collect_list(F.struct("id", "weight", *AXES)).alias("members"),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )
    return grouped.drop("piece")


def _to_point_set(members: pa.StructArray) -> PointSet:
    coords = np.stack([members.field(axis).to_numpy() for axis in SPACE_AXES])
    return PointSet(coords, members.field("micros").to_numpy())


def _count_neighbours(
    threshold: ProximityThreshold,
    visitors: pa.StructArray,
    candidates: pa.StructArray,
    label: pa.Scalar,
) -> dict:
    weights = candidates.field("weight").to_numpy()
    totals = np.zeros(len(visitors), np.int64)
    for left_idx, right_idx, mask in near_blocks(
        _to_point_set(visitors), _to_point_set(candidates), threshold
    ):
        totals[left_idx] += (
            weights[right_idx].sum() if mask is None else mask @ weights[right_idx]
        )
    ids = visitors.field("id").filter(totals > 0)
    return {
        "id": ids,
        "label": pa.repeat(label, len(ids)),
        "trips_nearby": totals[totals > 0],
    }


def _connect_neighbours(
    threshold: ProximityThreshold,
    visitors: pa.StructArray,
    candidates: pa.StructArray,
    _: pa.Scalar,
) -> dict:
    ids = np.concatenate([visitors.field("id"), candidates.field("id")])
    roots = np.arange(len(ids))
    for left_idx, right_idx, mask in near_blocks(
        _to_point_set(visitors), _to_point_set(candidates), threshold
    ):
        right_idx = right_idx + len(visitors)
        if mask is None:
            block_idx = np.concatenate([left_idx, right_idx])
            roots = union_roots(roots, block_idx[1:], block_idx[:-1])
        else:
            rows, columns = np.nonzero(
                mask & (roots[left_idx, None] != roots[right_idx])
            )
            roots = union_roots(roots, left_idx[rows], right_idx[columns])
    is_non_root = ids != ids[roots]
    return {"source": ids[is_non_root], "target": ids[roots[is_non_root]]}
