"""Queries over trips grouped by region, time of day, origin cell and destination cell."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.group_merging import GroupTotals
from tripgrid.jobs.reports import DEFAULT_SETTINGS, rebuild_groups
from tripgrid.jobs.withdrawal import withdraw
from tripgrid.operators import grouping
from tripgrid.operators.cleaning import clean_records
from tripgrid.plans import shared_sql as sql
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.schema import GROUP_KEYS
from tripgrid.sources.datasets import raw_trips, trip_feed
from tripgrid.sources.grouped_table import GroupedTable
from tripgrid.sources.table import Batch
from tripgrid.sources.trip_table import TripTable


def store_history(spark: SparkSession, data_dir: str) -> tuple[TripTable, GroupedTable]:
    """Write the historical trips and their groups to new tables."""
    history = raw_trips(spark, data_dir)
    trip_table = TripTable(spark, new_work_folder(spark, "trips"))
    trip_table.replace(history)
    rebuild_groups(history, grouped_target := new_work_folder(spark, "groups"))
    return trip_table, GroupedTable(spark, grouped_target)


def grouped_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the grouped table and return its stored rows."""
    return rebuild_groups(raw_trips(spark, data_dir), new_work_folder(spark, "groups"))


TRIP_GROUPS_SELECT = f"""
SELECT {sql.GROUP_KEYS}, count(*) AS trip_count, {sql.DATASOURCES} AS datasources
FROM trips GROUP BY ALL"""

GROUPED_TABLE_REPLACE_SQL = f"WITH {sql.TRIPS} {TRIP_GROUPS_SELECT}"


def group_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the grouped table and return its rows sorted by descending trip count."""
    return grouped_table_replace(spark, data_dir).orderBy(
        *grouping.size_descending_order()
    )


GROUP_SIMILAR_TRIPS_SQL = (
    f"{GROUPED_TABLE_REPLACE_SQL} ORDER BY trip_count DESC, {sql.GROUP_KEYS}"
)


def grouped_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all groups, then scan for morning groups with the default region and datasource."""
    rebuild_groups(
        raw_trips(spark, data_dir), target := new_work_folder(spark, "groups")
    )
    return GroupedTable(spark, target).scan(
        DEFAULT_SETTINGS.region, "Morning", DEFAULT_SETTINGS.datasource
    )


GROUPED_TABLE_SCAN_SQL = f"""
SELECT * FROM ({GROUPED_TABLE_REPLACE_SQL})
WHERE region = 'Prague' AND time_of_day = 'Morning'
    AND 'cheap_mobile' IN split(datasources, ', ')"""


def top_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five groups by trip count."""
    groups = grouping.similar_trip_groups(raw_trips(spark, data_dir))
    return grouping.largest_groups(groups, DEFAULT_SETTINGS.top_groups)


TOP_TRIP_GROUPS_SQL = f"{GROUP_SIMILAR_TRIPS_SQL} LIMIT 5"


def group_complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups with no null keys, sorted by key, counting only trips with a datasource."""
    return grouping.complete_trip_groups(raw_trips(spark, data_dir)).orderBy(
        *GROUP_KEYS
    )


GROUP_COMPLETE_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT {sql.GROUP_KEYS}, count(datasource) AS trip_count, {sql.DATASOURCES} AS datasources
FROM trips WHERE region IS NOT NULL AND {sql.HAS_COORDINATES} GROUP BY ALL"""


def repeated_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups with no null keys and more than one trip."""
    return grouping.repeated_groups(
        grouping.complete_trip_groups(raw_trips(spark, data_dir))
    )


REPEATED_TRIP_GROUPS_SQL = (
    f"SELECT * FROM ({GROUP_COMPLETE_TRIPS_SQL}) WHERE trip_count >= 2"
)


def top_groups_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's five largest groups with no null keys, and their share of its trips."""
    return grouping.largest_groups_per_region(raw_trips(spark, data_dir))


TOP_GROUPS_PER_REGION_SQL = f"""
WITH {sql.TRIPS},
sized AS (
    SELECT {sql.GROUP_KEYS}, count(*) AS trip_count
    FROM trips WHERE region IS NOT NULL AND {sql.HAS_COORDINATES} GROUP BY ALL)
SELECT region,
    row_number() OVER (
        PARTITION BY region ORDER BY trip_count DESC, time_of_day, {sql.CELLS})::INT AS group_rank,
    time_of_day, {sql.CELLS}, trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY region) AS region_share
FROM sized QUALIFY group_rank <= 5"""


def merge_grouped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the historical groups, upsert the feed, and return each group with its merge outcome."""
    table = GroupTotals(spark, new_work_folder(spark, "groups"))
    table.rebuild(raw_trips(spark, data_dir))
    table.merge(clean_records(trip_feed(spark, data_dir)), Batch("trip_feed"))
    return table.groups()


MERGE_GROUPED_TRIPS_SQL = f"""
WITH {sql.TRIPS}, {sql.FEED}
SELECT {sql.GROUP_KEYS}, count(*) AS trip_count, {sql.DATASOURCES} AS datasources,
    CASE count(batch_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM (FROM trips UNION ALL BY NAME FROM feed) GROUP BY ALL"""


def withdraw_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical trips and groups, delete one datasource, and report removals per group."""
    return withdraw(*store_history(spark, data_dir), DEFAULT_SETTINGS.datasource)


WITHDRAW_DATASOURCE_SQL = f"""
WITH {sql.TRIPS},
judged AS (SELECT *, datasource IS DISTINCT FROM 'cheap_mobile' AS stays FROM trips)
SELECT {sql.GROUP_KEYS}, count(*) FILTER (NOT stays) AS removed_trips,
    count(*) FILTER (stays) AS stored_trips, nullif(count(*) FILTER (stays), 0) AS trip_count,
    {sql.DATASOURCES} FILTER (stays) AS datasources
FROM judged GROUP BY ALL"""
