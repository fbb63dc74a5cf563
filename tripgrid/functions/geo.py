"""Points and great-circle distances. A point is a struct of ``lon`` and ``lat`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def point(lon: Column, lat: Column) -> Column:
    """Build a point struct from longitude and latitude."""
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def is_complete(location: Column) -> Column:
    """Check that both coordinates of a point are non-null."""
    return location["lon"].isNotNull() & location["lat"].isNotNull()


def is_finite(location: Column) -> Column:
    """Check that neither coordinate is infinite or NaN. Spark orders NaN above infinity."""
    return (F.abs(location["lon"]) < math.inf) & (F.abs(location["lat"]) < math.inf)


def distance_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # For antipodal points, floating-point error can push the value just outside the domain of asin.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def trip_distance_km() -> Column:
    """Return the distance from a trip's origin to its destination."""
    return distance_km(F.col("origin_coord"), F.col("destination_coord"))


def cartesian_km(location: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y and z, so distances need no trigonometry."""
    lon = F.radians(location["lon"])
    lat = F.radians(location["lat"])
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
