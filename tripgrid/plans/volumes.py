"""How many trips there are by region, datasource and calendar, and when demand peaks."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators import demand, frequency
from tripgrid.plans import shared_sql as sql
from tripgrid.sources.datasets import raw_trips


def _trips_per_sql(dimension: str) -> str:
    return f"""
    WITH {sql.TRIPS}
    SELECT {dimension}, count(*) AS trip_count FROM trips WHERE {dimension} IS NOT NULL GROUP BY ALL
    """


def trips_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per region, ordered by descending count."""
    return frequency.frequency_table(raw_trips(spark, data_dir), "region")


TRIPS_PER_REGION_SQL = _trips_per_sql("region")


def trips_per_datasource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per datasource, ordered by descending count."""
    return frequency.frequency_table(raw_trips(spark, data_dir), "datasource")


TRIPS_PER_DATASOURCE_SQL = _trips_per_sql("datasource")


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of the day, ordered by hour."""
    return frequency.frequency_table(raw_trips(spark, data_dir), "hour")


TRIPS_PER_HOUR_SQL = _trips_per_sql("hour")


def trips_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of the week, ordered by descending count."""
    return frequency.frequency_table(raw_trips(spark, data_dir), "day_of_week")


TRIPS_PER_WEEKDAY_SQL = _trips_per_sql("day_of_week")


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar month across all years, ordered by descending count."""
    return frequency.frequency_table(raw_trips(spark, data_dir), "month")


TRIPS_PER_MONTH_SQL = _trips_per_sql("month")


def frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five frequency tables in one scan, ranking rows within each dimension."""
    return frequency.ranked_frequencies(raw_trips(spark, data_dir))


TRIP_FREQUENCIES_SELECT = """
SELECT dimension, label, count(*) AS trip_count,
    row_number() OVER (PARTITION BY dimension ORDER BY
        if(dimension = 'hour', lpad(label, 2, '0'), ''), count(*) DESC, label)::INT AS row_rank
FROM (UNPIVOT (SELECT region, datasource, hour::VARCHAR AS hour, day_of_week, month FROM trips)
      ON COLUMNS(*) INTO NAME dimension VALUE label)
GROUP BY dimension, label"""

FREQUENCY_REPORT_SQL = f"WITH {sql.TRIPS} {TRIP_FREQUENCIES_SELECT}"


def trip_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and weekly averages by region, datasource and time of day, with every subtotal."""
    return demand.count_cube(raw_trips(spark, data_dir))


TRIP_COUNT_CUBE_SQL = f"""
WITH {sql.TRIPS}
SELECT region, datasource, time_of_day, grouping(region) = 1 AS all_regions,
    grouping(datasource) = 1 AS all_datasources, grouping(time_of_day) = 1 AS all_times,
    count(*) AS trip_count, {sql.WEEK_COUNT} AS weeks, trip_count / weeks AS weekly_avg_trips
FROM trips GROUP BY CUBE (region, datasource, time_of_day) HAVING count(*) > 0"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot trip counts per region and hour by weekday, filling missing combinations with zero."""
    return demand.weekday_hour_grid(raw_trips(spark, data_dir))


_WEEKDAY_COUNTS = ", ".join(
    f"count(*) FILTER (trips.hour = hours.hour AND lower(day_of_week) = '{day}') AS {day}"
    for day in (
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
    )
)

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {sql.TRIPS}
SELECT region, hours.hour::INT AS hour, {_WEEKDAY_COUNTS}
FROM trips, unnest(range(24)) AS hours(hour)
WHERE region IS NOT NULL AND datetime IS NOT NULL GROUP BY region, hours.hour"""


def peak_hour_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most trips in each region."""
    return demand.peak_spans(raw_trips(spark, data_dir))


PEAK_HOUR_PER_REGION_SQL = f"""
WITH {sql.TRIPS}
SELECT DISTINCT ON (region) region, datetime AS peak_start, count(*) OVER span AS trip_count,
    count(DISTINCT datasource) OVER span AS datasource_count
FROM trips WHERE region IS NOT NULL AND datetime IS NOT NULL
WINDOW span AS (PARTITION BY region ORDER BY epoch_us(datetime)
                RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
ORDER BY trip_count DESC, peak_start"""


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each region's daily trip count relative to its trailing 28-day average."""
    return demand.volume_spikes(raw_trips(spark, data_dir))


DAILY_VOLUME_SPIKES_SQL = f"""
WITH {sql.TRIPS},
days AS (
    SELECT region, trip_date, count(*) AS trip_count
    FROM trips WHERE region IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, (SELECT coalesce(sum(trip_count), 0) / 28 FROM days WHERE region = today.region
               AND trip_date BETWEEN today.trip_date - 28 AND today.trip_date - 1) AS baseline
    FROM days today
    WHERE trip_date - 28 >= (SELECT min(trip_date) FROM days WHERE region = today.region))
FROM judged WHERE trip_count >= 5 AND trip_count > 3 * baseline"""
