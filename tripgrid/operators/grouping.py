"""Groups of similar trips, which share region, time of day, origin cell and destination cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.names import join_names
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_cells, with_time_of_day
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import GROUP_KEYS


def with_group_keys(trips: DataFrame) -> DataFrame:
    """Add the derived group key columns: grid cells and time of day."""
    return with_time_of_day(with_cells(trips))


def with_complete_group_keys(trips: DataFrame) -> DataFrame:
    """Like ``with_group_keys``, but drop trips with a missing region or endpoint."""
    return with_group_keys(
        filter_with_coordinates(trips).filter(all_not_null("region"))
    )


def group_totals(trips: DataFrame) -> DataFrame:
    """Return each group's ``trip_count`` and its ``datasource_names`` as a mergeable array.

    Null regions and coordinates are valid group keys, so the counts sum to the total trip count.
    """
    return _totals(with_group_keys(trips), F.count("*"))


def _totals(keyed_trips: DataFrame, count_expr: Column) -> DataFrame:
    # The first aggregate has fixed-width state and so runs in a compact hash table before the
    # shuffle. Only its reduced output reaches the slower aggregate that builds the arrays.
    return (
        keyed_trips.groupBy(*GROUP_KEYS, "datasource")
        .agg(count_expr.alias("trip_count"))
        .groupBy(*GROUP_KEYS)
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.collect_list("datasource").alias("datasource_names"),
        )
    )


def with_joined_datasources(totals: DataFrame) -> DataFrame:
    """Replace the ``datasource_names`` array with the concatenated string ``datasources``."""
    concatenated = totals.withColumn(
        "datasource_names", join_names(F.col("datasource_names"))
    )
    return concatenated.withColumnRenamed("datasource_names", "datasources")


def similar_trip_groups(trips: DataFrame) -> DataFrame:
    """Return each group with its ``trip_count`` and the ``datasources`` that reported its trips."""
    return with_joined_datasources(group_totals(trips))


def complete_trip_groups(trips: DataFrame) -> DataFrame:
    """Return the groups with no null keys, counting only trips with a non-null datasource."""
    return with_joined_datasources(
        _totals(with_complete_group_keys(trips), F.count("datasource"))
    )


def repeated_groups(groups: DataFrame, min_trips: int = 2) -> DataFrame:
    """Return the groups with at least ``min_trips`` trips."""
    return groups.filter(F.col("trip_count") >= min_trips)


def size_descending_order() -> list[Column]:
    """Return sort keys that order groups by descending trip count.

    The group keys break ties and spread equal counts across sort partitions to avoid skew.
    """
    return [F.desc("trip_count"), *(F.asc_nulls_last(key) for key in GROUP_KEYS)]


def largest_groups(groups: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` groups by trip count."""
    return groups.orderBy(*size_descending_order()).limit(top_n)


def largest_groups_per_region(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each region's ``top_n`` complete groups, with ``group_rank`` and ``region_share``."""
    groups = checkpoint(
        with_complete_group_keys(trips)
        .groupBy(*GROUP_KEYS)
        .agg(F.count("*").alias("trip_count"))
    )
    region_totals = groups.groupBy("region").agg(
        F.sum("trip_count").alias("region_trips")
    )
    # Filtering directly on the rank lets each task shuffle only its local top rows per region.
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(*size_descending_order())
    )
    top_groups = groups.withColumn("group_rank", rank).filter(
        F.col("group_rank") <= top_n
    )
    return top_groups.join(region_totals, "region").select(
        "region",
        "group_rank",
        *GROUP_KEYS[1:],
        "trip_count",
        (F.col("trip_count") / F.col("region_trips")).alias("region_share"),
    )
