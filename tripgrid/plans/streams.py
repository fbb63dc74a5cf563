"""Streaming job backfills, each replaying a full dataset with intermediate stops and restarts."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators.features import flatten
from tripgrid.plans import coverage, groups, loads, weeks
from tripgrid.plans import shared_sql as sql
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.sources.datasets import (
    raw_trips,
    report_requests,
    trip_feed,
    trip_file_lines,
)
from tripgrid.streaming import totals
from tripgrid.streaming.first_records import FirstRecords
from tripgrid.streaming.ingest import CsvIngest
from tripgrid.streaming.replay import replay_files, replay_rows
from tripgrid.streaming.sessions import LiveSessions


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest source files incrementally in non-strict mode and return the stored trips."""
    job = CsvIngest(spark, new_work_folder(spark, "trips"), strict=False)
    return flatten(replay_files(job, trip_file_lines(spark, data_dir)), "trip_date")


INCREMENTAL_INGEST_SQL = loads.INGEST_TRIPS_SQL


def stream_grouped_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into similar-trip groups, updated on each micro-batch."""
    job = totals.LiveGroups(spark, new_work_folder(spark, "groups"))
    return replay_rows(job, trip_feed(spark, data_dir), "received_at")


STREAM_GROUPED_TRIPS_SQL = (
    f"WITH {sql.FEED}, trips AS (FROM feed) {groups.TRIP_GROUPS_SELECT}"
)


def stream_weekly_avg_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly trips per region, updated on each micro-batch."""
    job = totals.LiveWeeklyAverages(spark, new_work_folder(spark, "region-weeks"))
    return replay_rows(job, raw_trips(spark, data_dir))


STREAM_WEEKLY_AVG_REGIONS_SQL = f"""
SELECT region, trip_count, weeks, weekly_avg_trips FROM ({weeks.WEEKLY_AVG_ALL_REGIONS_SQL})"""


def stream_latest_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by trip count, with the datasource of each region's latest trip."""
    job = totals.LiveRegionBoard(spark, new_work_folder(spark, "region-board"))
    return replay_rows(job, raw_trips(spark, data_dir))


STREAM_LATEST_DATASOURCE_SQL = f"""
SELECT region, row_number() OVER (ORDER BY trip_count DESC, region)::INT AS region_rank,
    trip_count, datasource, datetime
FROM ({coverage.LATEST_TRIP_PER_REGION_SQL})
JOIN (SELECT region, count(*) AS trip_count FROM raw_trips GROUP BY region) USING (region)"""


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first occurrence of each record."""
    job = FirstRecords(spark, new_work_folder(spark, "first-records"))
    return replay_rows(job, trip_feed(spark, data_dir), "received_at")


STREAM_DROP_RESENT_RECORDS_SQL = f"""
WITH {sql.FEED}
SELECT DISTINCT ON ({sql.RECORD_FIELDS}) * FROM records ORDER BY received_at, batch_id, row_no"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per region and hour, with a separate count for those over a day late."""
    job = totals.LiveHourlyCounts(spark, new_work_folder(spark, "region-hours"))
    return replay_rows(job, trip_feed(spark, data_dir), "received_at")


STREAM_HOURLY_COUNTS_SQL = f"""
WITH {sql.FEED},
dated AS (SELECT *, date_trunc('hour', datetime) AS hour_start FROM feed WHERE datetime IS NOT NULL)
SELECT region, hour_start,
    count(*) FILTER (received_at <= hour_start + INTERVAL 25 HOUR) AS on_time_trips,
    count(*) FILTER (received_at > hour_start + INTERVAL 25 HOUR) AS late_trips
FROM dated GROUP BY ALL"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize trips by region and datasource, with a maximum gap of 30 minutes."""
    job = LiveSessions(spark, new_work_folder(spark, "sessions"))
    return replay_rows(job, raw_trips(spark, data_dir))


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {sql.TRIPS},
paused AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY region, datasource ORDER BY datetime)
        + INTERVAL 30 MINUTE AS after_pause
    FROM trips WHERE region IS NOT NULL AND datasource IS NOT NULL AND datetime IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY region, datasource ORDER BY datetime) AS session
    FROM paused)
SELECT region, datasource, min(datetime) AS session_start, max(datetime) AS session_end,
    count(*) AS trip_count
FROM numbered GROUP BY region, datasource, session"""


def stream_box_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips starting in each saved bounding box, in 24-hour windows sliding by six hours."""
    requests = report_requests(spark, data_dir)
    job = totals.LiveBoxDemand(spark, new_work_folder(spark, "box-demand"), requests)
    return replay_rows(job, trip_feed(spark, data_dir), "received_at")


STREAM_BOX_DEMAND_SQL = f"""
WITH {sql.FEED}, {sql.BOXES}
SELECT request_id, time_bucket(INTERVAL 6 HOUR, datetime) - to_hours(earlier) AS window_start,
    count(*) AS trip_count
FROM feed JOIN boxes ON {sql.inside("origin")}, unnest([0, 6, 12, 18]) AS starts(earlier)
WHERE datetime IS NOT NULL GROUP BY ALL"""
