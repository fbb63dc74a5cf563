"""Trip origin density on 0.01-degree tiles. The grid does not wrap at longitude 180."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import tile_index
from tripgrid.functions.predicates import all_not_null
from tripgrid.graph.components import with_component
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.joins import broadcast_if_small
from tripgrid.scaling.workspace import checkpoint

# Offsets from a tile to itself and its eight neighbours, and to the four that sort after it.
_BLOCK_OFFSETS = [(north, east) for north in (-1, 0, 1) for east in (-1, 0, 1)]
_FORWARD_OFFSETS = [offset for offset in _BLOCK_OFFSETS if offset > (0, 0)]
_IDS_PER_ROW = 100_000


def origin_tiles(trips: DataFrame) -> DataFrame:
    """Return the ``trip_count`` of every tile in which a trip starts."""
    origin = F.col("origin_coord")
    tile_keys = tile_index(origin["lat"]).alias("tile_y"), tile_index(
        origin["lon"]
    ).alias("tile_x")
    return (
        filter_with_coordinates(trips, "origin")
        .groupBy(*tile_keys)
        .agg(F.count("*").alias("trip_count"))
    )


def heat_map(trips: DataFrame) -> DataFrame:
    """Return ``origin_tiles`` with 3x3 neighbourhood totals and a flag for strict local maxima."""
    is_centre = (F.col("north") == 0) & (F.col("east") == 0)
    centre_count = F.max(F.when(is_centre, F.col("trip_count")))
    max_neighbour_count = F.max(F.when(is_centre, 0).otherwise(F.col("trip_count")))
    return (
        _shift_tiles(origin_tiles(trips), _BLOCK_OFFSETS)
        .groupBy("tile_y", "tile_x")
        .agg(
            centre_count.alias("trip_count"),
            F.sum("trip_count").alias("neighbourhood_trips"),
            (centre_count > max_neighbour_count).alias("is_peak"),
        )
        .filter(all_not_null("trip_count"))
    )


def dense_areas(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the tiles with at least ``min_trips`` origins, labelled with their contiguous area.

    Each area is a connected component, identified by its smallest tile (``area_y``, ``area_x``).
    """
    dense_tiles = checkpoint(
        origin_tiles(trips)
        .filter(F.col("trip_count") >= min_trips)
        .withColumn("node", _tile_id())
    )
    adjacency_edges = (
        _shift_tiles(dense_tiles, _FORWARD_OFFSETS)
        .select(F.col("node").alias("source"), _tile_id().alias("target"))
        .join(dense_tiles.select(F.col("node").alias("target")), "target", "semi")
    )
    tiles = checkpoint(with_component(dense_tiles, adjacency_edges).drop("linked"))
    areas = tiles.groupBy("component").agg(
        F.min_by("tile_y", "node").alias("area_y"),
        F.min_by("tile_x", "node").alias("area_x"),
        F.count("*").alias("area_tiles"),
        F.sum("trip_count").alias("area_trips"),
    )
    return tiles.join(broadcast_if_small(areas), "component").drop("component", "node")


def _tile_id() -> Column:
    return F.col("tile_y").cast("long") * _IDS_PER_ROW + F.col("tile_x")


def _shift_tiles(tiles: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Explode each tile into one row per offset, shifted by that offset."""
    offset_structs = [
        F.struct(F.lit(y).alias("north"), F.lit(x).alias("east")) for y, x in offsets
    ]
    return tiles.select("*", F.inline(F.array(*offset_structs))).withColumns(
        {
            "tile_y": F.col("tile_y") + F.col("north"),
            "tile_x": F.col("tile_x") + F.col("east"),
        }
    )
