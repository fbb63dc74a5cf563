"""Data quality reports for incoming data and stored trips."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.standardising import standardise
from tripgrid.operators import quality
from tripgrid.operators.features import flatten, with_coordinates
from tripgrid.plans import shared_sql as sql
from tripgrid.scaling.workspace import new_work_folder
from tripgrid.sources.datasets import raw_trips, trip_feed


def feed_quality_by_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid fields, future timestamps and median delay per datasource."""
    return quality.feed_quality(trip_feed(spark, data_dir))


FEED_QUALITY_BY_DATASOURCE_SQL = f"""
WITH {sql.FEED}
SELECT datasource, count(*) AS records,
    count(*) - count(region) AS missing_regions,
    count(*) - count(origin_coord) AS missing_origins,
    count(*) - count(destination_coord) AS missing_destinations,
    count(*) - count(time_text) AS missing_times,
    count(origin_coord) - count(origin_lon) AS invalid_origins,
    count(destination_coord) - count(destination_lon) AS invalid_destinations,
    count(time_text) - count(datetime) AS invalid_times,
    count(*) FILTER (datetime > received_at) AS future_times,
    {sql.lower_median("epoch_us(received_at) - epoch_us(datetime)")} / 1e6 AS median_delay_seconds
FROM feed GROUP BY datasource"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trips with their occurrence counts."""
    return quality.find_duplicates(raw_trips(spark, data_dir))


DUPLICATE_TRIPS_SQL = f"""
WITH {sql.TRIPS}
SELECT {sql.TRIP_COLUMNS}, count(*) AS copies FROM trips GROUP BY ALL HAVING copies > 1"""


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a region to its canonical name."""
    return quality.spelling_variants(raw_trips(spark, data_dir))


REGION_SPELLING_VARIANTS_SQL = """
WITH spellings AS (
    SELECT region, count(*) AS trip_count FROM raw_trips WHERE region IS NOT NULL GROUP BY ALL)
SELECT *, first(region) OVER (same_name ORDER BY trip_count DESC, region) AS standard_region,
    (sum(trip_count) OVER same_name)::BIGINT AS name_trips
FROM spellings
WINDOW same_name AS (
    PARTITION BY [word FOR word IN split(lower(nfc_normalize(region)), ' ') IF word <> ''])"""


def misplaced_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips starting over 100 km from their region's centre and flag swapped coordinates."""
    outliers = with_coordinates(
        quality.find_location_outliers(raw_trips(spark, data_dir))
    )
    trip_columns = ("region", "origin_lon", "origin_lat", "datetime", "datasource")
    return outliers.select(*trip_columns, "distance_km", "axes_swapped")


MISPLACED_TRIPS_SQL = f"""
WITH {sql.TRIPS},
centres AS (
    SELECT region, {sql.lower_median("origin_lon")} AS lon, {sql.lower_median("origin_lat")} AS lat
    FROM trips WHERE {sql.HAS_ORIGIN} GROUP BY region)
SELECT region, origin_lon, origin_lat, datetime, datasource,
    {sql.km("origin_lon", "origin_lat", "lon", "lat")} AS distance_km,
    abs(origin_lon) <= 90 AND {sql.km("origin_lat", "origin_lon", "lon", "lat")} <= 100
        AS axes_swapped
FROM trips JOIN centres USING (region) WHERE {sql.HAS_ORIGIN} AND distance_km > 100"""


def standardize_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips with canonical names and corrected coordinates, and read the table back."""
    standardized = standardise(
        raw_trips(spark, data_dir), new_work_folder(spark, "trusted")
    )
    return flatten(standardized, "trip_date", "repairs")


def _standard_spellings_sql(column: str) -> str:
    variants = REGION_SPELLING_VARIANTS_SQL.replace("region", column)
    return f"LEFT JOIN (SELECT {column}, standard_{column} FROM ({variants})) USING ({column})"


def _nonzero_point_sql(endpoint: str) -> str:
    return f"if(abs({endpoint}_lon) + abs({endpoint}_lat) > 0, [{endpoint}_lon, {endpoint}_lat], NULL) AS real_{endpoint}"


def _fix_swapped_point_sql(endpoint: str) -> str:
    x = f"real_{endpoint}[1]"
    y = f"real_{endpoint}[2]"
    is_outlier = sql.km(x, y, "lon", "lat") + " > 100"
    swapped_in_range = sql.km(y, x, "lon", "lat") + " <= 100"
    return f"if({is_outlier} AND abs({x}) <= 90 AND {swapped_in_range}, [{y}, {x}], [{x}, {y}]) AS {endpoint}"


STANDARDIZE_TRIP_TABLE_SQL = f"""
WITH {sql.TRIPS},
spelt AS (
    SELECT *, {_nonzero_point_sql("origin")}, {_nonzero_point_sql("destination")}
    FROM trips {_standard_spellings_sql("region")} {_standard_spellings_sql("datasource")}),
centres AS (
    SELECT standard_region, {sql.lower_median("real_origin[1]")} AS lon,
        {sql.lower_median("real_origin[2]")} AS lat
    FROM spelt WHERE real_origin IS NOT NULL GROUP BY ALL),
upright AS (
    SELECT *, {_fix_swapped_point_sql("origin")}, {_fix_swapped_point_sql("destination")}
    FROM spelt LEFT JOIN centres USING (standard_region))
SELECT standard_region AS region, origin[1] AS origin_lon, origin[2] AS origin_lat,
    destination[1] AS destination_lon, destination[2] AS destination_lat, datetime,
    standard_datasource AS datasource, trip_date,
    nullif(concat_ws(',',
        if(t.region <> standard_region, 'region', NULL),
        if([t.origin_lon, t.origin_lat] IS DISTINCT FROM origin, 'origin', NULL),
        if([t.destination_lon, t.destination_lat] IS DISTINCT FROM destination,
            'destination', NULL),
        if(t.datasource <> standard_datasource, 'datasource', NULL)), '') AS repairs
FROM upright t"""
