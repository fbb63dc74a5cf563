"""Scalable matching of nearby trips with identical timestamps.

When time gaps are equal, greedy matching reduces to a queue: riders are processed in id order, and
each is paired with the earliest unmatched rider nearby. A run of interchangeable riders first
matches earlier unmatched riders and then pairs up internally, so only its length is needed.

Long queues are split into chunks that are matched in parallel, each starting from a guess of the
unmatched riders carried over into it. A chunk is recomputed until its carry-over equals what the
previous chunk leaves unmatched. The first chunk is always correct and each pass fixes at least one
more, though the iteration usually converges sooner.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.graph.matching import find_guaranteed_matches
from tripgrid.nearby.boxes import ends_are_near
from tripgrid.nearby.grid import SearchGrid
from tripgrid.nearby.search import get_dense_tile_threshold
from tripgrid.nearby.similarity import clustered_trips
from tripgrid.nearby.spots import (
    SPACE_AXES,
    SPACE_TIME_COLUMNS,
    ProximityThreshold,
    distinct_trips,
    place,
)
from tripgrid.scaling.groups import map_groups
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.ordering import with_position
from tripgrid.scaling.partitioning import (
    get_shuffle_partitions,
    repartition_for_compute,
)
from tripgrid.scaling.ragged import (
    offsets_from_counts,
    group_ids_from_offsets,
    concat_ranges,
)
from tripgrid.scaling.workspace import checkpoint, written_copy

# Bounds on riders per chunk; the minimum is a multiple of the dense tile threshold.
MIN_CHUNK_CROWDS, MAX_CHUNK_RIDERS = 8, 1 << 18

# Seven regions of mutually nearby points cover the search radius of each endpoint, so at most 49
# unmatched riders can be near a run. From this offset on, a run's riders only pair with each other.
_SELF_PAIRING_FROM = 52
_RIDERS_PER_STEP = 256


def pair_simultaneous(riders: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return the ``smaller`` and ``greater`` id of each pair greedily matched at ``cost`` 0."""
    same_time_threshold = replace(threshold, seconds=0)
    members = Lookup.of(_assign_queues(riders, same_time_threshold)).join_to(
        riders, SPACE_TIME_COLUMNS
    )
    queued_riders = with_position(members, "position", ["queue", "id"])
    pair_ranges = _match_runs(
        checkpoint(_consecutive_runs(queued_riders, same_time_threshold)),
        same_time_threshold,
    )
    id_lookup = queued_riders.select("position", "id")
    return (
        repartition_for_compute(pair_ranges, "first")
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), 2 * F.col("pairs") - 2, F.lit(2)))
        )
        .select(
            *((F.col(name) + F.col("step")).alias(name) for name in ("first", "second"))
        )
        .join(id_lookup.toDF("first", "smaller"), "first")
        .join(id_lookup.toDF("second", "greater"), "second")
        .select(F.lit(0).cast("long").alias("cost"), "smaller", "greater")
    )


def _assign_queues(
    riders: DataFrame, same_time_threshold: ProximityThreshold
) -> DataFrame:
    """Map the ``SPACE_TIME_COLUMNS`` of each rider with a candidate to a ``queue`` and ``kind``.

    Candidate pairs never span queues. Riders of the same kind have the same candidates: either they
    share a route, or all riders in their queue are near each other.
    """
    clustered = checkpoint(clustered_trips(distinct_trips(riders), same_time_threshold))
    extents = {axis: F.max(value) - F.min(value) for axis, value in place().items()}
    component_flags = clustered.groupBy("component").agg(
        same_time_threshold.allows(extents).alias("all_near")
    )
    flagged = Lookup.of(component_flags).join_to(clustered, ["component"])
    return flagged.select(
        *SPACE_TIME_COLUMNS,
        F.col("component").alias("queue"),
        F.when(~F.col("all_near"), F.col("id")).alias("kind"),
    )


def _consecutive_runs(
    queued_riders: DataFrame, same_time_threshold: ProximityThreshold
) -> DataFrame:
    """Run-length encode riders by kind within each ``chunk``, adding each run's tiles in range."""
    rows_per_partition = queued_riders.count() // get_shuffle_partitions(queued_riders)
    chunk_size = min(
        max(
            rows_per_partition,
            MIN_CHUNK_CROWDS * get_dense_tile_threshold(queued_riders.sparkSession),
        ),
        MAX_CHUNK_RIDERS,
    )
    chunk_window = Window.partitionBy("chunk")
    ordered_window = chunk_window.orderBy("position")
    run_key = F.struct("queue", "kind")
    run_end = F.coalesce(
        F.lead("position").over(ordered_window) - 1, F.col("chunk_last")
    )
    runs = (
        queued_riders.withColumn("chunk", F.floor(F.col("position") / chunk_size))
        .withColumn("chunk_last", F.max("position").over(chunk_window))
        .withColumn(
            "starts_run", ~run_key.eqNullSafe(F.lag(run_key).over(ordered_window))
        )
        .filter("starts_run")
        .withColumns(
            {"last": run_end, "length": run_end - F.col("position") + 1, **place()}
        )
    )
    return (
        SearchGrid(same_time_threshold.km, scale=8, reach_micros=0)
        .visits(runs)
        .groupBy("chunk", "queue", "last", "length", *SPACE_AXES)
        .agg(
            F.max_by("tile", "is_home").alias("home"),
            F.collect_set("tile").alias("tiles"),
        )
    )


def _match_runs(runs: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return pair ranges: the first pair's positions and the number of ``pairs`` at stride two."""
    queue_window = Window.partitionBy("queue").orderBy("chunk")
    boundaries = Lookup.of(
        runs.groupBy("queue", "chunk")
        .agg(F.sum("length").alias("riders"), F.max("last").alias("last"))
        .withColumn("riders", F.sum("riders").over(queue_window))
        .withColumn("next_chunk", F.lead("chunk").over(queue_window))
        .filter(F.isnotnull("next_chunk"))
    )

    def match_chunks(chunks: DataFrame, carry_over: DataFrame) -> DataFrame:
        carried_runs = (
            runs.drop("chunk").join(carry_over, "last").withColumn("length", F.lit(1))
        )
        schema = "chunk long, queue long, first long, second long, pairs long"
        kernel = partial(_match_chunk, threshold)
        return map_groups(chunks.unionByName(carried_runs), ["chunk"], kernel, schema)

    # An odd rider count always leaves one unmatched. A guess with the wrong parity would propagate.
    odd_boundaries = boundaries.rows.filter(F.col("riders") % 2 == 1)
    carry_over = odd_boundaries.select(F.col("next_chunk").alias("chunk"), "last")
    results = written_copy(match_chunks(runs, boundaries.hinted(carry_over)))
    while boundaries.row_count:
        unmatched = results.filter(F.col("pairs") == 0).join(
            boundaries.join_side, ["queue", "chunk"]
        )
        previous_carry_over, carry_over = carry_over, unmatched.select(
            "next_chunk", "first"
        ).toDF("chunk", "last")
        differences = (
            previous_carry_over.union(carry_over)
            .groupBy("chunk", "last")
            .count()
            .filter("count = 1")
        )
        stale_chunks = Lookup.of(differences.select("chunk").distinct())
        if not stale_chunks.row_count:
            break
        recomputed = match_chunks(
            runs.join(stale_chunks.join_side, "chunk"),
            carry_over.join(stale_chunks.join_side, "chunk"),
        )
        results = written_copy(
            results.join(stale_chunks.join_side, "chunk", "anti").union(recomputed)
        )
    return results.filter(F.col("pairs") > 0)


def _match_chunk(
    threshold: ProximityThreshold, runs: pa.Table
) -> dict[str, np.ndarray]:
    """Return a chunk's pair ranges, with unmatched riders encoded as ranges of zero pairs."""
    runs = runs.sort_by("last")
    run_ends = runs["last"].to_numpy()
    lengths = runs["length"].to_numpy()
    # Skip an even number of riders in each long run; the pair at that offset represents them.
    skipped_pairs = np.maximum(lengths - _SELF_PAIRING_FROM - 2, 0) // 2
    reduced_lengths = lengths - 2 * skipped_pairs
    run_ids = group_ids_from_offsets(offsets_from_counts(reduced_lengths))
    rank = concat_ranges(0, reduced_lengths)
    positions = (
        (run_ends - lengths + 1)[run_ids]
        + rank
        + 2 * skipped_pairs[run_ids] * (rank > _SELF_PAIRING_FROM)
    )
    extra_pairs = skipped_pairs[run_ids] * (rank == _SELF_PAIRING_FROM)
    partners = _find_partners(runs, run_ids, threshold)
    first = np.flatnonzero(partners >= np.arange(len(run_ids)))
    second = partners[first]
    return {
        **{name: runs[name].to_numpy()[run_ids[first]] for name in ("chunk", "queue")},
        "first": positions[first],
        "second": positions[second] - 2 * extra_pairs[first],
        "pairs": (first != second) + extra_pairs[first] + extra_pairs[second],
    }


def _find_partners(
    runs: pa.Table, run: np.ndarray, threshold: ProximityThreshold
) -> np.ndarray:
    """Match riders in batches and return each one's partner index, or its own if unmatched."""
    coordinates = np.stack([runs[axis].to_numpy()[run] for axis in SPACE_AXES])
    home_tiles = runs["home"].to_numpy()[run]
    tiles = runs["tiles"].combine_chunks().take(run)
    partners = np.arange(len(run))
    unmatched = np.arange(0)
    for start in range(0, len(run), _RIDERS_PER_STEP):
        batch_tiles = tiles[start : start + _RIDERS_PER_STEP]
        active = np.append(unmatched, np.arange(start, start + len(batch_tiles)))
        tile_order = np.argsort(home_tiles[active])
        low, high = (
            np.searchsorted(home_tiles[active[tile_order]], batch_tiles.flatten(), side)
            for side in ("left", "right")
        )
        later = np.repeat(
            len(unmatched)
            + group_ids_from_offsets(offsets_from_counts(batch_tiles.value_lengths())),
            high - low,
        )
        earlier = tile_order[concat_ranges(low, high - low)]
        later, earlier = later[earlier < later], earlier[earlier < later]
        is_near = ends_are_near(
            coordinates[:, active[later]] - coordinates[:, active[earlier]], threshold
        )
        later, earlier = later[is_near], earlier[is_near]
        symmetric_edges = np.append(
            later * len(active) + earlier, earlier * len(active) + later
        )
        sources, targets = np.divmod(np.sort(symmetric_edges), len(active))
        matched_edges = find_guaranteed_matches(sources, targets, len(active))
        left = active[sources[matched_edges]]
        right = active[targets[matched_edges]]
        partners[left], partners[right] = right, left
        unmatched = active[partners[active] == active]
    return partners
