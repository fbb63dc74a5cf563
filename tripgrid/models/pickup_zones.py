"""Pick-up zones for each region, from k-means clustering of trip origins.

Initial centres are fitted per region on a weighted summary of bounded size. Spark then iteratively
updates each centre to the mean of all its assigned origins, until every region has converged.
"""

from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km, point
from tripgrid.operators.extents import REGION_RADIUS_KM, with_region_centre
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.partitioning import repartition_for_compute
from tripgrid.scaling.workspace import checkpoint

RESTARTS = 4
# A region converges once the relative decrease in its sum of squared distances falls below this.
CONVERGENCE_TOLERANCE = 1e-3

# A summary square's width is 1/12 of its distance from the region's centre, down to 1 cm from it.
# This suits both small and large regions, and needs at most 165,000 squares within 100 km.
_SQUARES_PER_E_FOLD = 12
_MIN_RESOLUTION_KM = 1e-5
_CENTRE_SCHEMA = "region string, lat double, lon double"


def pickup_zones(trips: DataFrame, zones: int = 8) -> DataFrame:
    """Return up to ``zones`` centres per region, numbered south to north, with ``trip_count``.

    Origins beyond ``REGION_RADIUS_KM`` from the region's centre are excluded. A region with fewer
    than ``zones`` distinct origins gets one zone per origin. No zone is empty.
    """
    origins = checkpoint(
        with_region_centre(trips)
        .filter(F.col("distance_km") <= REGION_RADIUS_KM)
        .groupBy(
            "region",
            "origin_coord.lon",
            "origin_coord.lat",
            _grid_square().alias("square"),
        )
        .agg(F.count("*").alias("weight"))
    )
    initial_centres = (
        repartition_for_compute(_summarise_origins(origins, zones), "region")
        .groupBy("region")
        .applyInArrow(lambda summary: _fit_region(summary, zones), _CENTRE_SCHEMA)
        .groupBy("region")
        .agg(F.sort_array(F.collect_list(F.struct("lat", "lon"))).alias("centres"))
    )
    active = Lookup.of(_assign_to_centres(origins, Lookup.of(initial_centres), zones))
    converged = []
    while active.row_count or not converged:
        updated = checkpoint(_assign_to_centres(origins, active, zones))
        # Reject any update that would leave a zone empty.
        no_empty_zones = F.array_size("fit.zones") == F.array_size("before.zones")
        should_continue = no_empty_zones & (
            F.col("fit.cost") < (1 - CONVERGENCE_TOLERANCE) * F.col("before.cost")
        )
        final_zones = F.when(no_empty_zones, F.col("fit.zones")).otherwise(
            F.col("before.zones")
        )
        converged.append(
            updated.filter(~should_continue).select("region", F.inline(final_zones))
        )
        active = Lookup.of(updated.filter(should_continue).drop("before"))
    return reduce(DataFrame.union, converged)


def _assign_to_centres(
    origins: DataFrame, regions: Lookup, max_zones: int
) -> DataFrame:
    """Assign each origin in ``regions`` to the nearest of its region's ``centres``.

    Returns the new ``fit``, its zone means as the next ``centres``, and any previous fit as
    ``before``.
    """
    origin = point(F.col("lon"), F.col("lat"))
    x, y, z = (F.sum(F.col("weight") * axis) for axis in cartesian_km(origin))
    mean_lat = F.degrees(F.atan2(z, F.hypot(x, y)))
    mean_lon = F.degrees(F.atan2(y, x))
    distances = (
        distance_km(origin, F.get("centres", zone)) for zone in range(max_zones)
    )
    centre = F.element_at("centres", F.col("zone"))
    zones = F.collect_list(F.struct("zone", "centre_lon", "centre_lat", "trip_count"))
    fits = (
        replace(regions, rows=regions.rows.select("region", "centres"))
        .join_to(origins, ["region"])
        .withColumn("distances", F.array(*distances))
        .withColumn(
            "zone", F.array_position("distances", F.array_min("distances")).cast("int")
        )
        .withColumns({"centre_lon": centre["lon"], "centre_lat": centre["lat"]})
        .groupBy("region", "zone", "centre_lon", "centre_lat")
        .agg(
            F.sum("weight").alias("trip_count"),
            F.sum(F.col("weight") * F.array_min("distances") ** 2).alias("cost"),
            F.struct(mean_lat.alias("lat"), mean_lon.alias("lon")).alias("mean"),
        )
        .groupBy("region")
        .agg(
            F.struct(zones.alias("zones"), F.sum("cost").alias("cost")).alias("fit"),
            F.sort_array(F.collect_list("mean")).alias("centres"),
        )
    )
    return fits.join(
        regions.rows.drop("centres").withColumnRenamed("fit", "before"), "region"
    )


def _grid_square() -> Column:
    """Return the id of an origin's summary square on the tangent plane at the region's centre."""
    origin = F.col("origin_coord")
    centre = F.col("centre")
    lat = F.radians(origin["lat"])
    centre_lat = F.radians(centre["lat"])
    delta_lon = F.radians(origin["lon"] - centre["lon"])
    east = F.cos(lat) * F.sin(delta_lon)
    north = F.cos(centre_lat) * F.sin(lat) - F.sin(centre_lat) * F.cos(lat) * F.cos(
        delta_lon
    )
    scaled_axes = (
        F.asinh(axis * (EARTH_RADIUS_KM / _MIN_RESOLUTION_KM)) for axis in (east, north)
    )
    return F.xxhash64(*(F.floor(axis * _SQUARES_PER_E_FOLD) for axis in scaled_axes))


def _summarise_origins(origins: DataFrame, zones: int) -> DataFrame:
    """Return the most frequent origin in each square, with the square's total weight.

    Each region's top origins are added with zero weight, in case it has fewer squares than zones.
    """
    squares = (
        origins.groupBy("region", "square")
        .agg(
            F.max(F.struct("weight", "lon", "lat")).alias("top"),
            F.sum("weight").alias("weight"),
        )
        .select("region", "top.lon", "top.lat", "weight")
    )
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc("weight"), "lon", "lat")
    )
    top_origins = origins.withColumn("rank", rank).filter(F.col("rank") <= zones)
    return squares.unionByName(
        top_origins.select("region", "lon", "lat", F.lit(0).alias("weight"))
    )


def _fit_region(summary: pa.Table, zones: int) -> pa.Table:
    coords, inverse = np.unique(
        np.column_stack([summary["lat"], summary["lon"]]), axis=0, return_inverse=True
    )
    if len(coords) > zones:
        weights = np.maximum(np.bincount(inverse.ravel(), summary["weight"]), 1)
        lat, lon = np.radians(coords).T
        points = np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        ).T
        fits = (_k_means(points, weights, zones, seed) for seed in range(RESTARTS))
        x, y, z = min(fits, key=lambda fit: fit[0])[1].T
        coords = np.degrees(
            np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        )
    region = pa.repeat(summary["region"][0], len(coords))
    return pa.table({"region": region, "lat": coords[:, 0], "lon": coords[:, 1]})


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on the unit sphere from k-means++ seeds; return cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum((points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(3))

    rng = np.random.default_rng(seed)
    sampling_weights = weights
    centres = points[:0]
    while len(centres) < k and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    sq_distances = squared_distances(centres)
    while True:
        cost, assignments = weights @ sq_distances.min(axis=1), sq_distances.argmin(
            axis=1
        )
        sums = np.column_stack(
            [np.bincount(assignments, weights * axis) for axis in points.T]
        )
        new_centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        sq_distances = squared_distances(new_centres)
        no_empty_clusters = len(np.unique(sq_distances.argmin(axis=1))) == len(centres)
        if not (no_empty_clusters and weights @ sq_distances.min(axis=1) < cost):
            return cost, centres
        centres = new_centres
