"""Geospatial queries over trip origins, destinations and the flow graph between cells."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.operators import cell_network, density, extents, flows, saved_requests
from tripgrid.plans import shared_sql as sql
from tripgrid.sources.datasets import raw_trips, report_requests


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell-to-cell trip counts, with each flow's share of its origin and its reverse count."""
    return flows.flow_matrix(raw_trips(spark, data_dir))


ORIGIN_DESTINATION_MATRIX_SQL = f"""
WITH {sql.TRIPS},
flows AS (SELECT {sql.CELLS}, count(*) AS trip_count FROM trips WHERE {sql.HAS_COORDINATES} GROUP BY ALL)
SELECT there.*, there.trip_count / sum(there.trip_count) OVER (
        PARTITION BY there.origin_latitude, there.origin_longitude) AS origin_share,
    coalesce(back.trip_count, 0) AS reverse_trips
FROM flows there LEFT JOIN flows back
  ON back.origin_latitude = there.destination_latitude
 AND back.origin_longitude = there.destination_longitude
 AND back.destination_latitude = there.origin_latitude
 AND back.destination_longitude = there.origin_longitude"""


def cell_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures, arrivals and net arrivals by cell and time of day."""
    return flows.net_flows(raw_trips(spark, data_dir))


CELL_NET_FLOW_SQL = f"""
WITH {sql.TRIPS},
ends(latitude, longitude, time_of_day, change) AS (
    SELECT origin_latitude, origin_longitude, time_of_day, -1 FROM trips
    UNION ALL SELECT destination_latitude, destination_longitude, time_of_day, 1 FROM trips)
SELECT latitude, longitude, time_of_day, count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals, sum(change)::BIGINT AS net_arrivals
FROM ends WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""


def box_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal, outbound and inbound trips for each saved bounding box."""
    return saved_requests.box_flows(
        raw_trips(spark, data_dir), report_requests(spark, data_dir)
    )


BOX_FLOW_BALANCE_SQL = f"""
WITH {sql.TRIPS}, {sql.BOXES},
tested AS (
    SELECT request_id, {sql.inside("origin")} AS starts, {sql.inside("destination")} AS ends
    FROM boxes LEFT JOIN trips
      ON {sql.HAS_COORDINATES} AND ({sql.inside("origin")} OR {sql.inside("destination")}))
SELECT request_id, count(*) FILTER (starts AND ends) AS internal_trips,
    count(*) FILTER (starts AND NOT ends) AS outbound_trips,
    count(*) FILTER (ends AND NOT starts) AS inbound_trips
FROM tested GROUP BY request_id"""


def commute_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes with a morning outbound trip and an afternoon return trip on the same day."""
    return flows.commutes(raw_trips(spark, data_dir))


_COMMUTE_KEYS = "region, home_latitude, home_longitude, work_latitude, work_longitude"

COMMUTE_ROUTES_SQL = f"""
WITH {sql.TRIPS},
moving AS (
    FROM trips WHERE region IS NOT NULL AND {sql.HAS_COORDINATES}
     AND (origin_latitude <> destination_latitude OR origin_longitude <> destination_longitude)),
outward({_COMMUTE_KEYS}, trip_date, there) AS (
    SELECT region, {sql.CELLS}, trip_date, count(*)
    FROM moving WHERE time_of_day = 'Morning' GROUP BY ALL),
homeward({_COMMUTE_KEYS}, trip_date, back) AS (
    SELECT region, destination_latitude, destination_longitude, origin_latitude, origin_longitude,
        trip_date, count(*)
    FROM moving WHERE time_of_day = 'Afternoon' GROUP BY ALL)
SELECT {_COMMUTE_KEYS}, count(there + back) AS commute_days,
    sum(least(coalesce(there, 0), coalesce(back, 0)))::BIGINT AS round_trips,
    sum(there)::BIGINT AS outward_trips, sum(back)::BIGINT AS return_trips
FROM outward FULL JOIN homeward USING ({_COMMUTE_KEYS}, trip_date)
GROUP BY ALL HAVING commute_days > 0"""


def origin_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fine-grained heat map of origins, with neighbourhood totals and local maxima."""
    return density.heat_map(raw_trips(spark, data_dir))


_TILES = f"""
    tiles AS (
        SELECT floor(100 * origin_lat)::INT AS tile_y, floor(100 * origin_lon)::INT AS tile_x,
            count(*) AS trip_count
        FROM trips WHERE {sql.HAS_ORIGIN} GROUP BY ALL)"""
_ADJACENT_TILE_CONDITION = """
    near.tile_y BETWEEN tile.tile_y - 1 AND tile.tile_y + 1
    AND near.tile_x BETWEEN tile.tile_x - 1 AND tile.tile_x + 1"""

ORIGIN_DENSITY_TILES_SQL = f"""
WITH {sql.TRIPS}, {_TILES}
SELECT tile.*, sum(near.trip_count)::BIGINT AS neighbourhood_trips,
    count(*) FILTER (near.trip_count >= tile.trip_count) = 1 AS is_peak
FROM tiles tile JOIN tiles near ON {_ADJACENT_TILE_CONDITION} GROUP BY ALL"""


def dense_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent tiles with at least three origins each into connected components."""
    return density.dense_areas(raw_trips(spark, data_dir))


DENSE_PICKUP_AREAS_SQL = f"""
WITH RECURSIVE {sql.TRIPS}, {_TILES},
dense AS MATERIALIZED (FROM tiles WHERE trip_count >= 3),
reached(tile_y, tile_x, start) AS (
    SELECT tile_y, tile_x, [tile_y, tile_x] FROM dense
    UNION
    SELECT near.tile_y, near.tile_x, start FROM reached tile JOIN dense near ON {_ADJACENT_TILE_CONDITION}
    WHERE start < [near.tile_y, near.tile_x]),
named AS (SELECT tile_y, tile_x, min(start) AS area FROM reached GROUP BY ALL)
SELECT tile_y, tile_x, trip_count, area[1] AS area_y, area[2] AS area_x,
    count(*) OVER (PARTITION BY area) AS area_tiles,
    (sum(trip_count) OVER (PARTITION BY area))::BIGINT AS area_trips
FROM dense JOIN named USING (tile_y, tile_x)"""


def region_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bounding box of each region's origins, excluding outliers."""
    return extents.region_boxes(raw_trips(spark, data_dir))


REGION_BOUNDING_BOXES_SQL = f"""
WITH {sql.TRIPS},
sorted AS (
    SELECT region, (count(*) + 49) // 50 AS k, list_sort(list(origin_latitude)) AS lats,
        list_sort(list(origin_longitude)) AS lons
    FROM trips WHERE {sql.HAS_ORIGIN} GROUP BY region),
boxes AS (
    SELECT region, lats[k] AS min_lat, lats[-k] AS max_lat, lons[k] AS min_lon, lons[-k] AS max_lon
    FROM sorted)
SELECT boxes.*, count(*) AS trip_count, count(*) FILTER ({sql.inside("origin")}) AS trips_inside
FROM boxes JOIN trips USING (region) WHERE {sql.HAS_ORIGIN} GROUP BY ALL"""


def trip_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip distance statistics by region and time of day."""
    return extents.distance_stats(raw_trips(spark, data_dir))


TRIP_DISTANCE_STATS_SQL = f"""
WITH {sql.TRIPS},
lengths AS (
    SELECT *, {sql.km("origin_lon", "origin_lat", "destination_lon", "destination_lat")} AS km
    FROM trips WHERE {sql.HAS_COORDINATES})
SELECT region, time_of_day, count(*) AS trip_count, avg(km) AS mean_km,
    {sql.lower_median("km")} AS median_km, max(km) AS max_km
FROM lengths GROUP BY region, time_of_day"""


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each cell in the trip flow graph."""
    return cell_network.cell_pagerank(raw_trips(spark, data_dir))


def cell_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells reachable from the busiest cell, with minimum hop count and shortest distance."""
    return cell_network.reachable_from_busiest_cell(raw_trips(spark, data_dir))


def travel_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into connected zones so that most trips start and end in the same zone."""
    return cell_network.cell_zones(raw_trips(spark, data_dir))
