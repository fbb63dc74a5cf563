"""Regional coverage, overlap and outages of datasources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import utc_date
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_week
from tripgrid.operators.filters import from_datasource, filter_with_coordinates
from tripgrid.operators.grouping import group_totals
from tripgrid.scaling.joins import null_safe_join
from tripgrid.scaling.partitioning import repartition_for_compute
from tripgrid.scaling.workspace import checkpoint


def regions_for_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Return the distinct regions in which the datasource has reported a trip, including null."""
    return from_datasource(trips, datasource).select("region").distinct()


def region_coverage(trips: DataFrame) -> DataFrame:
    """Return trip count, region share, time range and active weeks per datasource and region."""
    coverage = checkpoint(
        with_week(trips)
        .groupBy("datasource", "region")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            F.count_distinct("week").alias("active_weeks"),
        )
    )
    region_totals = coverage.groupBy("region").agg(
        F.sum("trip_count").alias("region_trips")
    )
    return null_safe_join(coverage, region_totals, ["region"]).select(
        "datasource",
        "region",
        "trip_count",
        (F.col("trip_count") / F.col("region_trips")).alias("region_share"),
        "first_seen",
        "last_seen",
        "active_weeks",
    )


def group_overlap(trips: DataFrame) -> DataFrame:
    """Compute the Jaccard ``overlap`` of each datasource pair that shares a similar-trip group.

    Groups are pre-aggregated by their set of datasources, so pairs are generated once per
    distinct set, regardless of how many groups and trips share it.
    """
    groups = group_totals(
        filter_with_coordinates(trips).filter(all_not_null("region", "datasource"))
    )
    set_counts = groups.groupBy(F.sort_array("datasource_names").alias("names")).count()
    datasource_sets = checkpoint(repartition_for_compute(set_counts, "names"))
    members = datasource_sets.select(
        "*", F.posexplode("names").alias("index", "datasource_a")
    )
    group_counts = members.groupBy("datasource_a").agg(F.sum("count").alias("groups_a"))
    remaining_names = F.slice("names", F.col("index") + 2, F.array_size("names"))
    intersection_counts = (
        members.withColumn("datasource_b", F.explode(remaining_names))
        .groupBy("datasource_a", "datasource_b")
        .agg(F.sum("count").alias("shared_groups"))
    )
    union_count = F.col("groups_a") + F.col("groups_b") - F.col("shared_groups")
    return (
        intersection_counts.join(group_counts, "datasource_a")
        .join(group_counts.toDF("datasource_b", "groups_b"), "datasource_b")
        .select("datasource_a", "datasource_b", "groups_a", "groups_b", "shared_groups")
        .withColumn("overlap", F.col("shared_groups") / union_count)
    )


def outages(trips: DataFrame) -> DataFrame:
    """Find gaps of one or more days without trips after each datasource's first report.

    A gap is ``ongoing`` if it extends to the latest day on which any datasource reported.
    """
    active_days = checkpoint(
        trips.filter(all_not_null("datasource", "datetime"))
        .select("datasource", utc_date("datetime").alias("day"))
        .distinct()
    )
    latest_day = active_days.agg(F.max("day")).scalar()
    next_day = F.lead("day").over(Window.partitionBy("datasource").orderBy("day"))
    outage_end = F.coalesce(F.date_sub("next_day", 1), latest_day)
    return (
        active_days.withColumn("next_day", next_day)
        .withColumn("last_silent_day", outage_end)
        .select(
            "datasource",
            F.date_add("day", 1).alias("first_silent_day"),
            "last_silent_day",
            F.datediff("last_silent_day", "day").alias("silent_days"),
            F.isnull("next_day").alias("ongoing"),
        )
        .filter(F.col("silent_days") > 0)
    )
