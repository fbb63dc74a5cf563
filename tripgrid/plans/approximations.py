"""Fast approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators import estimates
from tripgrid.plans import shared_sql as sql
from tripgrid.sources.datasets import raw_trips


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes in each region, per week and overall."""
    return estimates.distinct_routes(raw_trips(spark, data_dir))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile trip distance for each datasource."""
    return estimates.length_quantiles(raw_trips(spark, data_dir))


def approx_frequency_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five frequency tables from a 10% random sample of trips."""
    return estimates.frequency_preview(raw_trips(spark, data_dir))


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: similar-trip groups with at least 0.1% of all complete trips."""
    return estimates.heavy_groups(raw_trips(spark, data_dir))


APPROX_HEAVY_GROUPS_SQL = f"""
WITH {sql.TRIPS}
SELECT {sql.GROUP_KEYS}, count(*) AS estimated_trips
FROM trips WHERE region IS NOT NULL AND {sql.HAS_COORDINATES}
GROUP BY {sql.GROUP_KEYS} QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""
