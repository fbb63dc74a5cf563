"""Weekly counts and averages by region and bounding box."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.reports import ANALYST_BOX, DEFAULT_SETTINGS, analyst_scenarios
from tripgrid.operators import saved_requests, weekly
from tripgrid.plans import shared_sql as sql
from tripgrid.sources.datasets import raw_trips, report_requests

# Average trips per week, rounded half up to one decimal place using exact integer arithmetic.
ROUNDED_WEEKLY_AVERAGE = (
    f"((20 * count(*) + {sql.WEEK_COUNT}) // nullif(2 * {sql.WEEK_COUNT}, 0)) / 10"
)


def weekly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per week, omitting weeks with no trips."""
    return weekly.weekly_counts(raw_trips(spark, data_dir))


WEEKLY_TRIP_COUNTS_SQL = f"""
WITH {sql.TRIPS} SELECT week, count(*) AS weekly_trips FROM trips GROUP BY ALL"""


def weekly_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per week and origin cell in the default bounding box."""
    return weekly.weekly_counts_per_cell(
        raw_trips(spark, data_dir), DEFAULT_SETTINGS.box
    )


WEEKLY_CELL_COUNTS_SQL = f"""
WITH {sql.TRIPS}
SELECT week, origin_latitude, origin_longitude, count(*) AS weekly_trips
FROM trips WHERE {sql.inside("origin", DEFAULT_SETTINGS.box)} GROUP BY ALL"""


def weekly_avg_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly trips for the default region."""
    return weekly.region_weekly_average(
        raw_trips(spark, data_dir), DEFAULT_SETTINGS.region
    )


def region_average_sql(region_literal: str) -> str:
    """Return SQL for a region's rounded weekly average over ``trips``."""
    return f"""
    SELECT {ROUNDED_WEEKLY_AVERAGE} AS weekly_avg_trips
    FROM trips WHERE region = {region_literal}"""


WEEKLY_AVG_REGION_SQL = f"WITH {sql.TRIPS}" + region_average_sql("'Prague'")


def weekly_avg_bbox_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trips per non-empty (week, origin cell) pair in the default bounding box."""
    return weekly.cell_weekly_average(raw_trips(spark, data_dir), DEFAULT_SETTINGS.box)


def cell_average_sql(bbox: tuple) -> str:
    """Return SQL over ``trips`` for the rounded average per non-empty (week, cell) in ``bbox``."""
    cell_week_count = "count(DISTINCT (week, origin_latitude, origin_longitude))"
    return f"""
    SELECT ((20 * count(*) + {cell_week_count}) // nullif(2 * {cell_week_count}, 0)) / 10 AS weekly_avg_trips
    FROM trips WHERE {sql.inside("origin", bbox)}"""


WEEKLY_AVG_BBOX_CELLS_SQL = f"WITH {sql.TRIPS} {cell_average_sql(DEFAULT_SETTINGS.box)}"


def weekly_avg_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly averages for the analyst bounding box and three regions in one scan."""
    return weekly.scenario_averages(raw_trips(spark, data_dir), analyst_scenarios())


_AVERAGE_OR_ZERO = f"SELECT count(*) / greatest({sql.WEEK_COUNT}, 1) FROM trips"

WEEKLY_AVG_SCENARIOS_SQL = f"""
WITH {sql.TRIPS}
SELECT 'box' AS scenario, NULL::VARCHAR AS region,
    ({_AVERAGE_OR_ZERO} WHERE {sql.inside("origin", ANALYST_BOX)}) AS weekly_avg_trips
UNION ALL
SELECT 'region', name, ({_AVERAGE_OR_ZERO} WHERE region = name)
FROM unnest(['Prague', 'Turin', 'Hamburg']) AS regions(name)"""


def weekly_avg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly trips for each saved report request."""
    trips = raw_trips(spark, data_dir)
    requests = report_requests(spark, data_dir)
    return saved_requests.answer_weekly_requests(trips, requests)


WEEKLY_AVG_TRIPS_SQL = f"""
WITH {sql.TRIPS}, {sql.BOXES},
requests AS (
    SELECT *, coalesce(location_filter, 'origin') AS tested,
        CASE WHEN tested NOT IN ('origin', 'destination', 'both') THEN 'bad_filter'
             WHEN coalesce(min_lat, max_lat, min_lon, max_lon) IS NULL THEN 'ok'
             WHEN request_id IN (SELECT request_id FROM boxes) THEN 'ok'
             ELSE 'bad_box' END AS status
    FROM report_requests)
SELECT request_id, status, if(status = 'ok', kept, NULL) AS trip_count,
    if(status = 'ok', kept_weeks, NULL) AS weeks,
    if(status = 'ok', kept / greatest(kept_weeks, 1), NULL) AS weekly_avg_trips
FROM requests, LATERAL (
    SELECT count(*) AS kept, {sql.WEEK_COUNT} AS kept_weeks FROM trips
    WHERE (coalesce(requests.region, '') = '' OR requests.region = trips.region)
      AND (min_lat IS NULL
           OR tested <> 'destination' AND {sql.inside("origin")}
           OR tested <> 'origin' AND {sql.inside("destination")}))"""


def weekly_avg_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's weekly average and busiest week."""
    return weekly.averages_per_region(
        weekly.weekly_counts(raw_trips(spark, data_dir), "region")
    )


WEEKLY_AVG_ALL_REGIONS_SQL = f"""
WITH {sql.TRIPS},
averages AS (
    SELECT region, count(*) AS trip_count, {sql.WEEK_COUNT} AS weeks,
        {ROUNDED_WEEKLY_AVERAGE} AS weekly_avg_trips
    FROM trips WHERE region IS NOT NULL GROUP BY ALL),
busiest AS (
    SELECT DISTINCT ON (region) region, week AS busiest_week, count(*) AS busiest_week_trips
    FROM trips WHERE week IS NOT NULL GROUP BY region, week ORDER BY count(*) DESC, week)
FROM averages LEFT JOIN busiest USING (region)"""


def weekly_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trips per region with week-over-week growth, 4-week moving average and rank."""
    return weekly.region_trends(raw_trips(spark, data_dir))


WEEKLY_REGION_TREND_SQL = f"""
WITH {sql.TRIPS},
counts AS (
    SELECT region, week, count(*) AS weekly_trips
    FROM trips WHERE region IS NOT NULL AND week IS NOT NULL GROUP BY ALL)
SELECT now.*, coalesce(previous.weekly_trips, 0) AS previous_week_trips,
    (now.weekly_trips - previous.weekly_trips) / previous.weekly_trips AS growth,
    (SELECT sum(weekly_trips) / 4 FROM counts
     WHERE region = now.region AND week BETWEEN now.week - 21 AND now.week) AS avg_four_weeks,
    rank() OVER (PARTITION BY now.week ORDER BY now.weekly_trips DESC)::INT AS region_rank
FROM counts now
LEFT JOIN counts previous ON previous.region = now.region AND previous.week = now.week - 7"""
