"""Grid-based search for pairs of nearby trips, with a bounded number of comparisons per trip."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.geo import point
from tripgrid.nearby.grid import SearchGrid
from tripgrid.nearby.spots import (
    OTHER_POINT_COLUMNS,
    PAIR_COLUMNS,
    SPACE_AXES,
    POINT_COLUMNS,
    SPACE_TIME_COLUMNS,
    ProximityThreshold,
    cartesian_columns,
    placeable,
)
from tripgrid.operators.features import with_coordinates
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.partitioning import get_shuffle_partitions
from tripgrid.scaling.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_measure,
)
from tripgrid.schema import ENDPOINTS

DENSE_TILE_THRESHOLD_KEY = "spark.tripgrid.crowdSize"
DEFAULT_DENSE_TILE_THRESHOLD = 256

# Search the coarse grid first, then retry the trips of dense tiles on the fine grid.
_SCALES = (24, 3)


class SearchResult(NamedTuple):
    """Nearby pairs from sparse tiles, and the points of tiles that remain dense.

    ``pairs`` has the ``PAIR_COLUMNS`` of every nearby pair, including self-pairs, whose second
    point lies in a sparse tile. ``crowd`` is ``None`` if there are no other pairs. Otherwise it has
    every point in range of a dense ``tile``, with ``tile_size`` and ``is_home``; each remaining
    pair combines one of a tile's rows with one of its home rows.
    """

    pairs: DataFrame
    crowd: DataFrame | None


def get_dense_tile_threshold(spark: SparkSession) -> int:
    """Return the maximum number of trips in a tile that is searched by pairwise comparison."""
    return int(
        spark.conf.get(DENSE_TILE_THRESHOLD_KEY, str(DEFAULT_DENSE_TILE_THRESHOLD))
    )


def cross_label_candidates(
    trips: DataFrame, threshold: ProximityThreshold, label: str
) -> DataFrame:
    """Return ``SPACE_TIME_COLUMNS`` and ``label`` for trips that may be near one of another label.

    Nearby trips are in range of each other's tiles, so a tile with only one label in range has no
    candidates. Pruning needs a shuffle, so it is skipped if most trips would be retained anyway.
    """
    valid_trips, trip_count = checkpoint_and_count(
        placeable(trips).select(*SPACE_TIME_COLUMNS, label)
    )
    grid = SearchGrid(threshold.km, _SCALES[0], threshold.micros)
    tile_size = F.col("tile_size")
    dense_threshold = get_dense_tile_threshold(trips.sparkSession)
    is_mixed = F.min(label) != F.max(label)
    tiles, metrics = checkpoint_and_measure(
        grid.visits(valid_trips)
        .groupBy("tile")
        .agg(is_mixed.alias("mixed"), F.count_if("is_home").alias("tile_size"))
        .filter((F.col("mixed") & (tile_size > 0)) | (tile_size > dense_threshold)),
        staying=F.sum(F.when(F.col("mixed"), tile_size)),
    )
    if (metrics["staying"] or 0) > trip_count / 2:
        return valid_trips
    # Tiles larger than half an average partition bypass the shuffle. There are fewer than two such
    # tiles per partition, so they can be broadcast; the number of mixed tiles grows with the input.
    hot_tiles = tiles.filter(
        tile_size
        > max(trip_count / (2 * get_shuffle_partitions(valid_trips)), dense_threshold)
    )
    tiled_trips = grid.homes(valid_trips)
    hot_candidates = tiled_trips.join(
        F.broadcast(hot_tiles.filter("mixed")), "tile", "semi"
    )
    other_trips = tiled_trips.join(F.broadcast(hot_tiles), "tile", "anti")
    other_candidates = other_trips.join(
        tiles.filter("mixed").hint("merge"), "tile", "semi"
    )
    return other_candidates.union(hot_candidates).drop("tile")


def search(points: DataFrame, threshold: ProximityThreshold) -> SearchResult:
    """Find nearby pairs of ``to_search_points`` rows in tiles within the dense tile threshold."""
    pair_dfs, dense_points = [], None
    for scale in _SCALES:
        is_coarse = dense_points is None
        queries = (
            points.withColumn("unsettled", F.lit(True))
            if is_coarse
            else _deduplicate_points(dense_points)
        )
        grid = SearchGrid(threshold.km, scale, threshold.micros)
        dense_tiles = Lookup.of(
            grid.homes(queries.filter("unsettled"))
            .groupBy("tile")
            .agg(F.count("*").alias("tile_size"))
            .filter(F.col("tile_size") > get_dense_tile_threshold(points.sparkSession))
        )
        if is_coarse and dense_tiles.row_count:
            dense_tiles = _with_skewed_tiles(dense_tiles, points, grid)
        visits = grid.visits(queries).withColumn(
            "is_home", F.col("is_home") & F.col("unsettled")
        )
        sparse_points = (
            visits.join(dense_tiles.join_side, "tile", "anti")
            if dense_tiles.row_count
            else visits
        )
        pair_dfs.append(
            pairs_in_tiles(
                _by_tile(sparse_points) if is_coarse else sparse_points, threshold
            )
        )
        if dense_tiles.row_count == 0:
            return SearchResult(reduce(DataFrame.union, pair_dfs), None)
        dense_points = visits.join(dense_tiles.join_side, "tile")
    dense_points = dense_points.select("tile", "tile_size", "is_home", *POINT_COLUMNS)
    return SearchResult(reduce(DataFrame.union, pair_dfs), dense_points)


def pairs_in_tiles(visits: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Join each tile's rows to its home points, which must be few, and keep the nearby pairs."""
    home_points = (
        visits.filter("is_home")
        .select("tile", *POINT_COLUMNS)
        .toDF("tile", *OTHER_POINT_COLUMNS)
    )
    return (
        visits.join(home_points, "tile").filter(threshold.holds()).select(*PAIR_COLUMNS)
    )


def _by_tile(visits: DataFrame) -> DataFrame:
    """Repartition by tile, shuffling four coordinates and recomputing the six axes afterwards."""
    projected = with_coordinates(visits).drop(*SPACE_TIME_COLUMNS, *SPACE_AXES)
    endpoints = {
        f"{end}_coord": point(F.col(f"{end}_lon"), F.col(f"{end}_lat"))
        for end in ENDPOINTS
    }
    return (
        projected.repartition("tile")
        .withColumns(endpoints)
        .withColumns(cartesian_columns())
    )


def _with_skewed_tiles(
    dense_tiles: Lookup, points: DataFrame, grid: SearchGrid
) -> Lookup:
    """Add each ``tile`` in range of a very dense tile's points, to avoid skew in ``_by_tile``."""
    oversized_tiles = dense_tiles.rows.filter(
        F.col("tile_size") > get_dense_tile_threshold(points.sparkSession) ** 2
    )
    if oversized_tiles.isEmpty():
        return dense_tiles
    members = (
        grid.homes(points)
        .join(dense_tiles.hinted(oversized_tiles), "tile", "semi")
        .drop("tile")
    )
    skewed_tiles = grid.visits(members).select("tile")
    return Lookup.of(skewed_tiles.union(dense_tiles.rows.select("tile")).distinct())


def _deduplicate_points(dense_points: DataFrame) -> DataFrame:
    """Return one row per point, flagged ``unsettled`` if its home tile has not been searched."""
    return checkpoint(
        dense_points.groupBy(*SPACE_TIME_COLUMNS, *POINT_COLUMNS).agg(
            F.bool_or("is_home").alias("unsettled")
        )
    )
