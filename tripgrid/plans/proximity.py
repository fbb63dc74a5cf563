"""Trip proximity queries based on great-circle distance and time difference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.nearby import similarity
from tripgrid.nearby.nearest import with_nearest_route
from tripgrid.nearby.pooling import pool_pairs
from tripgrid.operators.cleaning import clean_records
from tripgrid.operators.features import flatten
from tripgrid.plans import shared_sql as sql
from tripgrid.schema import ENDPOINTS
from tripgrid.sources.datasets import raw_trips, trip_feed

_RECORD_KEYS = ("batch_id", "row_no")


def _near_pairs_sql(max_km: float, max_seconds: int) -> str:
    distance_condition = " AND ".join(
        sql.km(
            f"a.{endpoint}_lon",
            f"a.{endpoint}_lat",
            f"b.{endpoint}_lon",
            f"b.{endpoint}_lat",
        )
        + f" <= {max_km}"
        for endpoint in ENDPOINTS
    )
    return f"""
    {sql.TRIPS},
    placed AS MATERIALIZED (
        SELECT row_number() OVER () AS id, {sql.TRIP_COLUMNS}
        FROM trips WHERE datetime IS NOT NULL AND {sql.HAS_COORDINATES}),
    near AS MATERIALIZED (
        SELECT a.id, b.id AS other_id, a.datasource AS datasource_a, b.datasource AS datasource_b
        FROM placed a JOIN placed b
          ON b.datetime BETWEEN a.datetime - INTERVAL {max_seconds} SECOND
                            AND a.datetime + INTERVAL {max_seconds} SECOND
        WHERE a.id <> b.id AND {distance_condition})"""


def similar_trip_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trip's neighbours within 500 metres at both endpoints and 15 minutes."""
    return flatten(
        similarity.with_neighbour_count(raw_trips(spark, data_dir)), "neighbour_count"
    )


SIMILAR_TRIP_NEIGHBOURS_SQL = f"""
WITH {_near_pairs_sql(0.5, 900)}
SELECT {sql.TRIP_COLUMNS}, (SELECT count(*) FROM near WHERE near.id = placed.id) AS neighbour_count
FROM placed"""


def similar_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of trips within 500 metres at both endpoints and 15 minutes."""
    return similarity.clusters(raw_trips(spark, data_dir))


SIMILAR_TRIP_CLUSTERS_SQL = f"""
WITH RECURSIVE {_near_pairs_sql(0.5, 900)},
reached(id, start) AS (
    SELECT id, id FROM near
    UNION SELECT other_id, start FROM reached JOIN near USING (id) WHERE start < other_id)
SELECT min(region) AS region, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
    count(*) AS trip_count, {sql.DATASOURCES} AS datasources
FROM placed JOIN (SELECT id, min(start) AS cluster FROM reached GROUP BY id) USING (id)
GROUP BY cluster"""


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count near-duplicate trips (within 50 metres and one minute) per datasource pair."""
    return similarity.shared_trips(raw_trips(spark, data_dir))


CROSS_SOURCE_DUPLICATES_SQL = f"""
WITH {_near_pairs_sql(0.05, 60)}
SELECT datasource_a, datasource_b, count(*) AS matching_pairs,
    count(DISTINCT id) AS trips_a, count(DISTINCT other_id) AS trips_b
FROM near WHERE datasource_a < datasource_b GROUP BY ALL"""


def ride_pool_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair feed records that could have shared a vehicle, smallest time difference first."""
    return pool_pairs(clean_records(trip_feed(spark, data_dir)), _RECORD_KEYS)


def nearest_stored_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest historical route for each feed record with two valid endpoints."""
    records = clean_records(trip_feed(spark, data_dir))
    routes = records.select(*_RECORD_KEYS, "origin_coord", "destination_coord")
    match_cols = [
        F.col(f"match.{endpoint}_coord.{axis}").alias(f"match_{endpoint}_{axis}")
        for endpoint in ENDPOINTS
        for axis in ("lon", "lat")
    ]
    matched = with_nearest_route(routes, raw_trips(spark, data_dir))
    return matched.select(*_RECORD_KEYS, *match_cols, "gap_km")
