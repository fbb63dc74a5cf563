"""Writing, reading and maintaining the stored trip table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.jobs import merging
from tripgrid.jobs.compaction import compact
from tripgrid.jobs.reports import DEFAULT_SETTINGS
from tripgrid.operators.cleaning import clean_records
from tripgrid.operators.features import flatten
from tripgrid.plans import shared_sql as sql
from tripgrid.scaling.ordering import split_by_quantile
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.sources.datasets import raw_trips, trip_feed
from tripgrid.sources.trip_table import TripTable

SCANNED_DAYS = (date(2024, 10, 1), date(2024, 12, 31))
RELOADED_DAYS = (date(2025, 2, 24), date(2025, 3, 2))
LOADS_BEFORE_COMPACTION = 4

_STORED_COLUMNS = f"SELECT {sql.TRIP_COLUMNS}, trip_date"


def _store_history(spark: SparkSession, data_dir: str) -> TripTable:
    table = TripTable(spark, new_work_folder(spark, "trips"))
    table.replace(raw_trips(spark, data_dir))
    return table


def raw_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical trips to a table, read it back and count trips per day."""
    stored_trips = _store_history(spark, data_dir).scan()
    return stored_trips.groupBy("trip_date").agg(F.count("*").alias("trip_count"))


RAW_TABLE_REPLACE_SQL = f"""
WITH {sql.TRIPS} SELECT trip_date, count(*) AS trip_count FROM trips GROUP BY ALL"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical trips, then scan a calendar quarter of the default region and datasource."""
    table = _store_history(spark, data_dir)
    return flatten(
        table.scan(*SCANNED_DAYS, DEFAULT_SETTINGS.region, DEFAULT_SETTINGS.datasource),
        "trip_date",
    )


TABLE_SCAN_SQL = f"""
WITH {sql.TRIPS}
{_STORED_COLUMNS} FROM trips
WHERE trip_date BETWEEN '2024-10-01' AND '2024-12-31'
  AND region = 'Prague' AND datasource = 'cheap_mobile'"""


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical trips, append the cleaned feed without deduplicating and return all rows."""
    table = _store_history(spark, data_dir)
    table.append(clean_records(trip_feed(spark, data_dir)))
    return flatten(table.scan(), "trip_date")


APPEND_LOAD_SQL = f"""
WITH {sql.TRIPS}, {sql.FEED} {_STORED_COLUMNS} FROM trips UNION ALL {_STORED_COLUMNS} FROM feed"""


def replace_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical trips, overwrite one week from the feed and return all rows."""
    table = _store_history(spark, data_dir)
    merging.replace_days(
        table, clean_records(trip_feed(spark, data_dir)), *RELOADED_DAYS
    )
    return flatten(table.scan(), "trip_date")


REPLACE_DAY_RANGE_SQL = f"""
WITH {sql.TRIPS}, {sql.FEED}
{_STORED_COLUMNS} FROM trips WHERE (trip_date BETWEEN '2025-02-24' AND '2025-03-02') IS NOT TRUE
UNION ALL
{_STORED_COLUMNS} FROM feed WHERE trip_date BETWEEN '2025-02-24' AND '2025-03-02'"""


def insert_unseen_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical trips, merge the feed insert-only and return row counts per feed trip."""
    table = _store_history(spark, data_dir)
    return merging.insert_unseen(table, clean_records(trip_feed(spark, data_dir)))


INSERT_UNSEEN_TRIPS_SQL = f"""
WITH {sql.TRIPS}, {sql.FEED}
SELECT {sql.TRIP_COLUMNS}, count(batch_id) AS feed_copies, count(*) - feed_copies AS stored_before,
    greatest(feed_copies - stored_before, 0) AS inserted, stored_before + inserted AS stored_after
FROM (FROM trips UNION ALL BY NAME FROM feed) GROUP BY {sql.TRIP_COLUMNS} HAVING feed_copies > 0"""


def compact_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed in several batches by arrival time, then compact the table."""
    table = TripTable(spark, new_work_folder(spark, "trips"))
    arrival_time = F.unix_seconds("received_at")
    for batch in split_by_quantile(
        trip_feed(spark, data_dir), arrival_time, LOADS_BEFORE_COMPACTION
    ):
        table.append(clean_records(batch))
    return compact(table)
