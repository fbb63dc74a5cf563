"""Region rankings by trip count and the latest trip per region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_coordinates
from tripgrid.scaling.ordering import with_row_number
from tripgrid.schema import COORDINATES


def top_regions(trips: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` regions by ``number_of_trips``. Null is ranked like any other region."""
    region_totals = trips.groupBy("region").agg(F.count("*").alias("number_of_trips"))
    return region_totals.orderBy(*_trip_count_order("number_of_trips")).limit(top_n)


def trips_of_top_regions(trips: DataFrame, top_n: int) -> DataFrame:
    """Return all trips in the ``top_regions``, with ``region_rank`` and ``number_of_trips``."""
    # The unpartitioned window and the broadcast each hold at most `top_n` rows.
    rank = F.row_number().over(Window.orderBy(*_trip_count_order("number_of_trips")))
    busiest_regions = top_regions(trips, top_n).select(
        "region", rank.alias("region_rank"), "number_of_trips"
    )
    return trips.join(F.broadcast(busiest_regions), "region")


def latest_trips(trips: DataFrame) -> DataFrame:
    """Return the latest trip per region, breaking ties by smallest datasource, then coordinates."""
    tie_breakers = (F.asc_nulls_last(name) for name in ("datasource", *COORDINATES))
    # Filtering directly on the rank lets each task shuffle only one row per region.
    recency_window = Window.partitionBy("region").orderBy(
        F.desc_nulls_last("datetime"), *tie_breakers
    )
    ranked = with_coordinates(trips).withColumn(
        "_rank", F.row_number().over(recency_window)
    )
    return ranked.filter(F.col("_rank") == 1).select(*trips.columns)


def region_activity(trips: DataFrame) -> DataFrame:
    """Return each region's ``trip_count`` and its latest trip's ``datasource`` and ``datetime``."""
    datasource_activity = trips.groupBy("region", "datasource").agg(
        F.count("*").alias("trip_count"), F.max("datetime").alias("datetime")
    )
    return combine_region_activity(datasource_activity)


def combine_region_activity(parts: DataFrame) -> DataFrame:
    """Merge partial ``region_activity`` aggregates over disjoint trips into one row per region."""
    latest_trip = F.min(
        F.struct(
            F.isnull("datetime"),
            -F.unix_micros("datetime"),
            F.isnull("datasource"),
            "datasource",
            "datetime",
        )
    )
    return parts.groupBy("region").agg(
        F.sum("trip_count").alias("trip_count"),
        latest_trip["datasource"].alias("datasource"),
        latest_trip["datetime"].alias("datetime"),
    )


def latest_in_top_regions(trips: DataFrame, top_n: int) -> DataFrame:
    """Return the latest trip's datasource for each of the ``top_n`` regions, most recent first.

    The null region can count towards ``top_n``, but is excluded from the result.
    """
    busiest_regions = (
        region_activity(trips).orderBy(*_trip_count_order("trip_count")).limit(top_n)
    )
    return (
        busiest_regions.filter(all_not_null("region"))
        .select("region", "datasource", "datetime")
        .orderBy(*latest_trip_order())
    )


def region_board(activity: DataFrame) -> DataFrame:
    """Return the non-null regions of ``region_activity`` with a ``region_rank`` by trip count."""
    ranked = with_row_number(
        activity.filter(all_not_null("region")), "rank", _trip_count_order("trip_count")
    )
    rank = F.col("rank").cast("int").alias("region_rank")
    return ranked.select("region", rank, "trip_count", "datasource", "datetime")


def latest_trip_order() -> list[Column]:
    """Return sort keys that order regions by their latest trip, most recent first."""
    return [F.desc_nulls_last("datetime"), F.asc("region")]


def _trip_count_order(count_column: str) -> list[Column]:
    return [F.desc(count_column), F.asc_nulls_last("region")]
