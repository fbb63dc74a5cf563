"""Queries for top regions and datasource coverage by region and time."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.reports import DEFAULT_SETTINGS
from tripgrid.operators import datasources, regions
from tripgrid.operators.features import flatten
from tripgrid.plans import shared_sql as sql
from tripgrid.sources.datasets import raw_trips

_TOP_TWO_REGIONS = """
SELECT region, count(*) AS number_of_trips,
    row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST)::INT AS region_rank
FROM trips GROUP BY region QUALIFY region_rank <= 2"""

_LATEST_TRIPS = f"""
SELECT DISTINCT ON (region) {sql.TRIP_COLUMNS}
FROM trips ORDER BY datetime DESC NULLS LAST, datasource NULLS LAST, {sql.COORDINATES}"""


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two regions by trip count."""
    return regions.top_regions(raw_trips(spark, data_dir), DEFAULT_SETTINGS.top_regions)


TOP_REGIONS_SQL = (
    f"WITH {sql.TRIPS} SELECT region, number_of_trips FROM ({_TOP_TWO_REGIONS})"
)


def trips_in_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips in the top two regions, with each region's rank and trip count."""
    trips = regions.trips_of_top_regions(
        raw_trips(spark, data_dir), DEFAULT_SETTINGS.top_regions
    )
    return flatten(trips, "region_rank", "number_of_trips")


TRIPS_IN_TOP_REGIONS_SQL = f"""
WITH {sql.TRIPS}
SELECT {sql.TRIP_COLUMNS}, region_rank, number_of_trips
FROM trips JOIN ({_TOP_TWO_REGIONS}) USING (region)"""


def latest_trip_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trip for each region."""
    return flatten(regions.latest_trips(raw_trips(spark, data_dir)))


LATEST_TRIP_PER_REGION_SQL = f"WITH {sql.TRIPS} {_LATEST_TRIPS}"


def latest_datasource_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datasource of the latest trip in each of the top two regions."""
    return regions.latest_in_top_regions(
        raw_trips(spark, data_dir), DEFAULT_SETTINGS.top_regions
    )


LATEST_DATASOURCES_SELECT = f"""
SELECT region, datasource, datetime FROM ({_LATEST_TRIPS}) JOIN ({_TOP_TWO_REGIONS}) USING (region)"""

LATEST_DATASOURCE_TOP_REGIONS_SQL = f"WITH {sql.TRIPS} {LATEST_DATASOURCES_SELECT}"


def regions_of_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with trips from the default datasource."""
    return datasources.regions_for_datasource(
        raw_trips(spark, data_dir), DEFAULT_SETTINGS.datasource
    )


DATASOURCE_REGIONS_SELECT = """
SELECT region FROM trips GROUP BY region HAVING bool_or(datasource = 'cheap_mobile')"""

REGIONS_OF_DATASOURCE_SQL = f"WITH {sql.TRIPS} {DATASOURCE_REGIONS_SELECT}"


def datasource_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each datasource's share of trips and first and last timestamps per region."""
    return datasources.region_coverage(raw_trips(spark, data_dir))


DATASOURCE_REGION_COVERAGE_SQL = f"""
WITH {sql.TRIPS}
SELECT datasource, region, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
    min(datetime) AS first_seen, max(datetime) AS last_seen, count(DISTINCT week) AS active_weeks
FROM trips GROUP BY datasource, region"""


def datasource_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Jaccard similarity of datasources over their similar-trip groups."""
    return datasources.group_overlap(raw_trips(spark, data_dir))


DATASOURCE_GROUP_OVERLAP_SQL = f"""
WITH {sql.TRIPS},
served AS (
    SELECT *, count(*) OVER (PARTITION BY datasource) AS total FROM (
        SELECT DISTINCT {sql.GROUP_KEYS}, datasource
        FROM trips WHERE region IS NOT NULL AND {sql.HAS_COORDINATES}))
SELECT a.datasource AS datasource_a, b.datasource AS datasource_b,
    a.total AS groups_a, b.total AS groups_b, count(*) AS shared_groups,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM served a JOIN served b USING ({sql.GROUP_KEYS})
WHERE a.datasource < b.datasource GROUP BY a.datasource, b.datasource, a.total, b.total"""


def datasource_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which a datasource reported no trips."""
    return datasources.outages(raw_trips(spark, data_dir))


DATASOURCE_OUTAGES_SQL = f"""
WITH {sql.TRIPS},
active AS (
    SELECT DISTINCT datasource, trip_date AS day
    FROM trips WHERE datasource IS NOT NULL AND datetime IS NOT NULL),
calendar AS (
    SELECT datasource, unnest(generate_series(
        min(day), (SELECT max(day) FROM active), INTERVAL 1 DAY))::DATE AS day
    FROM active GROUP BY datasource),
silent AS (
    SELECT *, day - row_number() OVER (PARTITION BY datasource ORDER BY day)::INT AS run
    FROM (FROM calendar EXCEPT FROM active))
SELECT datasource, min(day) AS first_silent_day, max(day) AS last_silent_day,
    count(*)::INT AS silent_days, max(day) = (SELECT max(day) FROM active) AS ongoing
FROM silent GROUP BY datasource, run"""
