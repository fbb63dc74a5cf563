"""Region centres, bounding boxes and distance statistics, derived from trip coordinates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.geo import distance_km, point, trip_distance_km
from tripgrid.functions.grid import cell
from tripgrid.functions.predicates import all_of, all_not_null
from tripgrid.operators.features import with_time_of_day
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.ordering import aggregate_with_median
from tripgrid.scaling.workspace import checkpoint

# An origin farther than this from its region's centre is treated as outside the region.
REGION_RADIUS_KM = 100.0

_AXES = ["lat", "lon"]


def region_centres(trips: DataFrame) -> DataFrame:
    """Compute each region's ``centre`` from the median longitude and latitude of its origins."""
    axis_values = _origins(trips).unpivot("region", _AXES, "axis", "degrees")
    medians = aggregate_with_median(axis_values, ["region", "axis"], "degrees")
    centre = point(
        F.max(_value_for_axis("lon", "median")), F.max(_value_for_axis("lat", "median"))
    )
    return medians.groupBy("region").agg(centre.alias("centre"))


def with_region_centre(trips: DataFrame) -> DataFrame:
    """Keep trips with a region and origin, adding the region ``centre`` and its ``distance_km``."""
    trips_with_centre = Lookup.of(region_centres(trips)).join_to(
        filter_with_coordinates(trips, "origin"), ["region"]
    )
    return trips_with_centre.withColumn(
        "distance_km", distance_km(F.col("origin_coord"), F.col("centre"))
    )


def region_boxes(trips: DataFrame, trim_denominator: int = 50) -> DataFrame:
    """Compute the bounding box of each region's origin cells.

    Up to ``1 / trim_denominator`` of the trips are trimmed from each side as outliers.
    """
    cell_keys = [cell(F.col(axis)).alias(axis) for axis in _AXES]
    cell_counts = checkpoint(_origins(trips).groupBy("region", *cell_keys).count())
    # An axis has at most 3,601 distinct values, which bounds the size of each window partition.
    axis_window = Window.partitionBy("region", "axis")
    total = F.sum("count").over(axis_window)
    running_total = F.sum("count").over(axis_window.orderBy("at"))
    cutoff_rank = F.ceil(total / trim_denominator)
    boxes = (
        cell_counts.unpivot(["region", "count"], _AXES, "axis", "at")
        .groupBy("region", "axis", "at")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "kept",
            (running_total >= cutoff_rank)
            & (total - running_total + F.col("count") >= cutoff_rank),
        )
        .filter("kept")
        .groupBy("region")
        .agg(
            F.min(_value_for_axis("lat", "at")).alias("min_lat"),
            F.max(_value_for_axis("lat", "at")).alias("max_lat"),
            F.min(_value_for_axis("lon", "at")).alias("min_lon"),
            F.max(_value_for_axis("lon", "at")).alias("max_lon"),
        )
    )
    is_inside = all_of(
        F.col(axis).between(F.col(f"min_{axis}"), F.col(f"max_{axis}"))
        for axis in _AXES
    )
    return (
        cell_counts.join(boxes, "region")
        .groupBy(*boxes.columns)
        .agg(
            F.sum("count").alias("trip_count"),
            F.sum(F.when(is_inside, F.col("count")).otherwise(0)).alias("trips_inside"),
        )
    )


def distance_stats(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum trip distance per region and time of day."""
    keys = ["region", "time_of_day"]
    distances = with_time_of_day(filter_with_coordinates(trips)).select(
        *keys, trip_distance_km().alias("km")
    )
    stats = aggregate_with_median(
        distances,
        keys,
        "km",
        F.count("*").alias("trip_count"),
        F.avg("km").alias("mean_km"),
        F.max("km").alias("max_km"),
    )
    return stats.select(
        *keys, "trip_count", "mean_km", F.col("median").alias("median_km"), "max_km"
    )


def _origins(trips: DataFrame) -> DataFrame:
    return (
        filter_with_coordinates(trips, "origin")
        .filter(all_not_null("region"))
        .select("region", "origin_coord.*")
    )


def _value_for_axis(axis: str, value_column: str) -> Column:
    return F.when(F.col("axis") == axis, F.col(value_column))
