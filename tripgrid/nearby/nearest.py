"""Exact nearest-neighbour search for the most similar stored route to each new trip.

The gap between two routes is the distance between their origins plus that between their
destinations. The stored routes are partitioned into sectors of bounded size, which cover less area
where routes are dense. Each trip is searched in its home sector first, and then only in sectors
whose bounding box is within the best gap so far. The stored routes are therefore shuffled twice
regardless of density, and only trips near a sector boundary are replicated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import EARTH_RADIUS_KM, distance_km, point
from tripgrid.nearby.boxes import nearest_neighbours
from tripgrid.nearby.search import get_dense_tile_threshold
from tripgrid.nearby.sectors import (
    LATS,
    LONS,
    SectorBoxes,
    Sectors,
    coordinates_in_radians,
    sector_extents,
)
from tripgrid.operators.features import with_coordinates
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.groups import map_groups
from tripgrid.scaling.joins import broadcast_limit
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import COORDINATES, ENDPOINTS

MAX_GAP_KM = 1.0

# Maximum trips or stored routes per shard, as a multiple of the dense tile threshold.
_CROWDS_PER_SHARD = 128
_OFFER_BYTES = 40
_ROUTE = ["origin_coord", "destination_coord"]
_MATCH = [f"match_{name}" for name in COORDINATES]
# Columns of a query: a trip and the maximum ``gap`` allowed to its matching route.
_SEEKER = ["_trip", *COORDINATES, "gap"]

Batches = Iterator[pa.RecordBatch]


def with_nearest_route(
    trips: DataFrame, stored_routes: DataFrame, max_gap_km: float = MAX_GAP_KM
) -> DataFrame:
    """Return trips with both endpoints, adding the nearest route as ``match`` and its ``gap_km``.

    Both are null only if no route is within ``max_gap_km``. Ties are broken arbitrarily.
    ``stored_routes`` is scanned several times, so checkpoint it if it is expensive to compute.
    """
    trips = checkpoint(
        filter_with_coordinates(trips).withColumn(
            "_trip", F.monotonically_increasing_id()
        )
    )
    queries = (
        with_coordinates(trips)
        .withColumn("gap", F.lit(float(max_gap_km)))
        .select(*_SEEKER)
    )
    matches = _find_nearest_matches(
        queries, with_coordinates(stored_routes).select(*COORDINATES).dropna()
    )
    gap = sum(
        distance_km(F.col(endpoint), F.col("match")[endpoint]) for endpoint in _ROUTE
    )
    within_max_gap = gap <= max_gap_km
    return (
        trips.join(matches.hint("merge"), "_trip", "left")
        .withColumns(
            {
                "match": F.when(within_max_gap, F.col("match")),
                "gap_km": F.when(within_max_gap, gap),
            }
        )
        .drop("_trip")
    )


def _find_nearest_matches(queries: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the nearest ``match`` for each ``_trip`` that has one within its maximum gap."""
    shard_size = _CROWDS_PER_SHARD * get_dense_tile_threshold(routes.sparkSession)
    # Target half a shard per sector to allow for sampling error.
    sectors = Sectors.of(routes, shard_size / 2)
    candidates = routes.mapInArrow(
        partial(_candidate_routes, sectors), _schema(*COORDINATES, "sector")
    )
    extents = checkpoint(sector_extents(candidates))
    boxes = SectorBoxes.of(sectors, extents)
    query_schema = _schema(*_SEEKER, "sector")

    home_queries = queries.mapInArrow(
        partial(_assign_home_sector, sectors), query_schema
    )
    matches = checkpoint(
        _search_shards(
            home_queries, candidates, _sector_load(home_queries, extents), shard_size
        )
    )
    replicated_queries = matches.select(*_SEEKER).mapInArrow(
        partial(_replicate_to_other_sectors, sectors, boxes), query_schema
    )
    matches = matches.union(
        _search_other_sectors(replicated_queries, candidates, extents, shard_size)
    )

    # Aggregate numeric columns to avoid the sort a struct would need. All four pick the same row.
    nearest = {name: F.min_by(f"match_{name}", "gap") for name in COORDINATES}
    endpoints = [
        point(nearest[f"{end}_lon"], nearest[f"{end}_lat"]).alias(f"{end}_coord")
        for end in ENDPOINTS
    ]
    return (
        matches.dropna(subset=_MATCH)
        .groupBy("_trip")
        .agg(F.struct(*endpoints).alias("match"))
    )


def _schema(*names: str) -> str:
    return ", ".join(
        f"{name} {'bigint' if name in ('_trip', 'sector') else 'double'}"
        for name in names
    )


def _deduplicate_routes(routes: pa.Table) -> pa.Table:
    return routes.group_by(list(COORDINATES), use_threads=False).aggregate([])


def _candidate_routes(sectors: Sectors, routes: Batches) -> Batches:
    """Deduplicate the routes within each batch and add their ``sector``."""
    for batch in routes:
        yield from _assign_home_sector(
            sectors, _deduplicate_routes(pa.table(batch)).to_batches()
        )


def _assign_home_sector(sectors: Sectors, routes: Batches) -> Batches:
    for batch in routes:
        yield batch.append_column(
            "sector", pa.array(sectors.homes(coordinates_in_radians(batch)))
        )


def _replicate_to_other_sectors(
    sectors: Sectors, boxes: SectorBoxes, queries: Batches
) -> Batches:
    """Replicate each query to every non-home ``sector`` that may contain a closer match."""
    for batch in queries:
        angles = coordinates_in_radians(batch)
        row_indices, sector_ids = boxes.candidates(angles, batch["gap"].to_numpy())
        is_other_sector = sector_ids != sectors.homes(angles)[row_indices]
        yield batch.take(row_indices[is_other_sector]).append_column(
            "sector", pa.array(sector_ids[is_other_sector])
        )


def _sector_load(visits: DataFrame, extents: DataFrame) -> DataFrame:
    """Return the query count (``visitors``) and route count (``size``) of each queried sector."""
    counts = visits.groupBy("sector").agg(F.count("*").alias("visitors"))
    return checkpoint(
        counts.join(F.broadcast(extents.select("sector", "size")), "sector", "left")
    )


def _search_other_sectors(
    visits: DataFrame, candidates: DataFrame, extents: DataFrame, shard_size: int
) -> DataFrame:
    """Search like ``_search_shards``, but broadcast the hottest sectors up to the broadcast limit.

    Otherwise a dense cluster of trips just outside the stored routes would be shuffled to every
    sector along their nearest edge.
    """
    sector_load = _sector_load(visits, extents)
    hot_sectors = sector_load.filter(
        (F.col("visitors") > shard_size) & (F.col("size") <= shard_size)
    )
    max_broadcast_sectors = max(broadcast_limit(visits.sparkSession), 0) // (
        shard_size * _OFFER_BYTES
    )
    broadcast_sectors = [
        row.sector
        for row in hot_sectors.orderBy(F.desc("visitors"), "sector").take(
            max_broadcast_sectors
        )
    ]
    is_broadcast = F.col("sector").isin(broadcast_sectors)
    matches = _search_shards(
        visits, candidates, sector_load.filter(~is_broadcast), shard_size
    )
    if not broadcast_sectors:
        return matches
    search = partial(_search_broadcast, candidates.filter(is_broadcast).toArrow())
    return matches.union(visits.filter(is_broadcast).mapInArrow(search, matches.schema))


def _search_broadcast(candidates: pa.Table, visits: Batches) -> Batches:
    for batch in visits:
        for sector in batch["sector"].unique():
            sector_tables = (
                table.filter(pc.equal(table["sector"], sector))
                for table in (pa.table(batch), candidates)
            )
            yield pa.RecordBatch.from_pydict(_nearest_candidates(*sector_tables))


def _search_shards(
    visits: DataFrame, candidates: DataFrame, demand: DataFrame, shard_size: int
) -> DataFrame:
    """Compare every query shard with every candidate shard within each sector of ``demand``.

    Returns each shard pair's queries with their match and gap, or with nulls and the previous gap.
    """
    is_query = F.col("_trip").isNotNull()

    def assign_shards(count_col: str, is_hashed_side: Column, *keys: str) -> Column:
        hashed_shard = F.array(F.pmod(F.xxhash64(*keys), count_col))
        return F.explode(
            F.when(is_hashed_side, hashed_shard).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    shard_counts = demand.select(
        "sector",
        F.ceil(F.col("visitors") / shard_size).alias("visitor_shards"),
        F.ceil(F.coalesce("size", F.lit(1)) / shard_size).alias("offer_shards"),
    )
    keys = ["sector", "visitor_shard", "offer_shard"]
    sharded_rows = (
        visits.unionByName(candidates, allowMissingColumns=True)
        .join(F.broadcast(shard_counts), "sector")
        .withColumn("visitor_shard", assign_shards("visitor_shards", is_query, "_trip"))
        .withColumn(
            "offer_shard", assign_shards("offer_shards", ~is_query, *COORDINATES)
        )
        .select(*keys, *_SEEKER)
    )
    return map_groups(
        sharded_rows, keys, _search_shard_pair, _schema(*_SEEKER, *_MATCH)
    )


def _cartesian_coordinates(routes: pa.Table) -> np.ndarray:
    """Compute the ``SPACE_AXES`` inside the task to avoid shuffling them."""
    angles = coordinates_in_radians(routes)
    lon, lat = angles[LONS], angles[LATS]
    axes = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    return EARTH_RADIUS_KM * np.concatenate(np.stack(axes, axis=1))


def _search_shard_pair(routes: pa.Table) -> dict:
    is_query = routes["_trip"].is_valid()
    return _nearest_candidates(
        routes.filter(is_query), routes.filter(pc.invert(is_query))
    )


def _nearest_candidates(queries: pa.Table, candidates: pa.Table) -> dict:
    candidates = _deduplicate_routes(candidates)
    # Up to a kilometre, chord distance is within micrometres of great-circle distance.
    nearest_indices, gaps = nearest_neighbours(
        _cartesian_coordinates(queries),
        _cartesian_coordinates(candidates),
        queries["gap"].to_numpy(),
    )
    matches = candidates.take(pa.array(nearest_indices, mask=nearest_indices < 0))
    return {
        **{name: queries[name].combine_chunks() for name in ("_trip", *COORDINATES)},
        "gap": gaps,
        **{f"match_{name}": matches[name].combine_chunks() for name in COORDINATES},
    }
