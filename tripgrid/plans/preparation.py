"""Record cleaning, feature derivation and trip filtering queries."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.reports import DEFAULT_SETTINGS
from tripgrid.operators import cleaning, features, filters
from tripgrid.plans import shared_sql as sql
from tripgrid.schema import CELLS, ENDPOINTS
from tripgrid.sources.datasets import raw_trips, trip_feed

_TRIP_ID_COLUMNS = ("region", "datasource", "datetime")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed record's timestamp to UTC and flag it as ok, missing or invalid."""
    records = cleaning.with_time_status(trip_feed(spark, data_dir))
    return records.select("batch_id", "row_no", "datetime", "status")


PARSE_TIMESTAMPS_SQL = f"""
WITH {sql.FEED}
SELECT batch_id, row_no, datetime,
    CASE WHEN datetime IS NOT NULL THEN 'ok' WHEN time_text IS NULL THEN 'missing'
         ELSE 'invalid' END AS status
FROM feed"""


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed record's endpoints into coordinates and normalised WKT; null if invalid."""
    trips = cleaning.with_wkt_points(
        cleaning.clean_endpoints(trip_feed(spark, data_dir))
    )
    point_cols = [
        f"{endpoint}_{suffix}"
        for endpoint in ENDPOINTS
        for suffix in ("lon", "lat", "wkt")
    ]
    return features.with_coordinates(trips).select("batch_id", "row_no", *point_cols)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive grid cell, time-of-day, calendar and week features for each trip."""
    trips = features.with_features(raw_trips(spark, data_dir))
    calendar_cols = ("hour", "day_of_week", "month", "week", "week_label")
    return trips.select(*_TRIP_ID_COLUMNS, *CELLS, "time_of_day", *calendar_cols)


TRIP_FEATURES_SQL = f"""
WITH {sql.TRIPS}
SELECT region, datasource, datetime, {sql.CELLS}, time_of_day, hour, day_of_week, month, week,
    week || '/' || (week + 6) AS week_label
FROM trips"""


def snap_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each trip's endpoints to grid cells, keeping the original coordinates."""
    return features.flatten(features.with_cells(raw_trips(spark, data_dir)), *CELLS)


SNAP_TO_GRID_SQL = f"WITH {sql.TRIPS} SELECT {sql.TRIP_COLUMNS}, {sql.CELLS} FROM trips"


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip as Morning, Afternoon or Night."""
    return trip_features(spark, data_dir).select(*_TRIP_ID_COLUMNS, "time_of_day")


TIME_OF_DAY_SQL = (
    f"SELECT region, datasource, datetime, time_of_day FROM ({TRIP_FEATURES_SQL})"
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's hour, weekday name and month name."""
    return trip_features(spark, data_dir).select(
        *_TRIP_ID_COLUMNS, "hour", "day_of_week", "month"
    )


CALENDAR_FEATURES_SQL = f"""
SELECT region, datasource, datetime, hour, day_of_week, month FROM ({TRIP_FEATURES_SQL})"""


def week_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's week start date (Monday) and week label."""
    return trip_features(spark, data_dir).select(
        *_TRIP_ID_COLUMNS, "week", "week_label"
    )


WEEK_BUCKET_SQL = f"""
SELECT region, datasource, datetime, week, week_label FROM ({TRIP_FEATURES_SQL})"""

_ALL_TRIPS = f"WITH {sql.TRIPS} SELECT {sql.TRIP_COLUMNS} FROM trips"
_STARTS_INSIDE = sql.inside("origin", DEFAULT_SETTINGS.box)
_ENDS_INSIDE = sql.inside("destination", DEFAULT_SETTINGS.box)


def filter_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trips to the default region."""
    return features.flatten(
        filters.in_region(raw_trips(spark, data_dir), DEFAULT_SETTINGS.region)
    )


FILTER_REGION_SQL = f"{_ALL_TRIPS} WHERE region = 'Prague'"


def filter_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trips to the default datasource."""
    trips = filters.from_datasource(
        raw_trips(spark, data_dir), DEFAULT_SETTINGS.datasource
    )
    return features.flatten(trips)


FILTER_DATASOURCE_SQL = f"{_ALL_TRIPS} WHERE datasource = 'cheap_mobile'"


def bbox_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start in the default bounding box."""
    return features.flatten(
        filters.in_box(raw_trips(spark, data_dir), DEFAULT_SETTINGS.box, "origin")
    )


BBOX_ORIGIN_SQL = f"{_ALL_TRIPS} WHERE {_STARTS_INSIDE}"


def bbox_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that end in the default bounding box."""
    return features.flatten(
        filters.in_box(raw_trips(spark, data_dir), DEFAULT_SETTINGS.box, "destination")
    )


BBOX_DESTINATION_SQL = f"{_ALL_TRIPS} WHERE {_ENDS_INSIDE}"


def bbox_either(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip that starts or ends in the default bounding box."""
    return features.flatten(
        filters.in_box(raw_trips(spark, data_dir), DEFAULT_SETTINGS.box, "both")
    )


BBOX_EITHER_SQL = f"{_ALL_TRIPS} WHERE {_STARTS_INSIDE} OR {_ENDS_INSIDE}"


def bbox_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start or end in the default bounding box, flagging the endpoints inside."""
    trips = filters.touching_box(raw_trips(spark, data_dir), DEFAULT_SETTINGS.box)
    return features.flatten(trips, "origin_inside", "destination_inside")


BBOX_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT {sql.TRIP_COLUMNS}, {_STARTS_INSIDE} AS origin_inside, {_ENDS_INSIDE} AS destination_inside
FROM trips WHERE origin_inside OR destination_inside"""
