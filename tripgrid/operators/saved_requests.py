"""Evaluate many saved report requests in a single pass over the trips.

Trips are pre-aggregated by cell. Each request is indexed by the grid zones its bounding box covers,
so cells are matched to candidate boxes with an equi-join instead of a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import SECONDS_PER_HOUR, period_start
from tripgrid.functions.predicates import all_of, all_not_null
from tripgrid.operators.features import with_cells, with_week
from tripgrid.operators.filters import LOCATION_FILTERS, filter_with_coordinates
from tripgrid.scaling.joins import broadcast_if_small
from tripgrid.schema import CELLS, ENDPOINTS, ORIGIN_CELL

BOUNDS = ("min_lat", "max_lat", "min_lon", "max_lon")
ZONE_DEGREES = 4
DEMAND_WINDOW_HOURS = 24
DEMAND_STEP_HOURS = 6

_ZONE = ("zone_y", "zone_x")
_ANY_REGION = ""
_ANY_LOCATION = "anywhere"


def box_index(requests: DataFrame) -> DataFrame:
    """Build a spatial index with one row per request and covered zone, skipping incomplete boxes."""
    south, north = _clamp_bounds("min_lat", "max_lat", 90)
    west, east = _clamp_bounds("min_lon", "max_lon", 180)
    return (
        requests.filter(_has_box() & (south <= north) & (west <= east))
        .withColumn("zone_y", F.explode(F.sequence(_zone(south), _zone(north))))
        .withColumn("zone_x", F.explode(F.sequence(_zone(west), _zone(east))))
    )


def answer_weekly_requests(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``status``, ``trip_count``, ``weeks`` and ``weekly_avg_trips`` for each request.

    A request with an unknown location filter (``bad_filter``) or an incomplete box (``bad_box``)
    gets null metrics instead of failing the batch. A request with no matching trips gets zeros.
    """
    validated = _with_status(requests)
    is_valid = F.col("status") == "ok"
    flows = with_week(with_cells(trips)).groupBy("region", "week", *CELLS).count()
    scopes = F.array_distinct(F.array("region", F.lit(_ANY_REGION)))
    # Avoid double counting trips with both endpoints inside the box of a `both` request.
    counted_at_origin = (F.col("location_filter") == "both") & _inside("origin")
    should_count = (
        F.when(F.col("end") == "origin", _inside("origin"))
        .when(
            F.col("end") == "destination", _inside("destination") & ~counted_at_origin
        )
        .otherwise(True)
    )
    totals = (
        flows.select(
            "*",
            F.inline(F.array(*map(_location_key, ENDPOINTS), _wildcard_location_key())),
        )
        .withColumn("scope", F.explode(scopes))
        .join(
            broadcast_if_small(_request_index(validated.filter(is_valid))),
            ["scope", "end", *_ZONE],
        )
        .filter(should_count)
        .groupBy("request_id", "week")
        .agg(F.sum("count").alias("weekly_trips"))
        .groupBy("request_id")
        .agg(
            F.sum("weekly_trips").alias("trip_count"),
            F.count("*").alias("weeks"),
            F.avg("weekly_trips").alias("weekly_avg_trips"),
        )
    )
    return validated.join(totals, "request_id", "left").select(
        "request_id",
        "status",
        *(
            F.when(is_valid, F.zeroifnull(name)).alias(name)
            for name in totals.columns[1:]
        ),
    )


def box_flows(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Count internal, outbound and inbound trips for each complete bounding box."""
    starts_inside = _inside("origin")
    ends_inside = _inside("destination")
    is_origin = F.col("end") == "origin"
    flow_conditions = {
        "internal_trips": is_origin & starts_inside & ends_inside,
        "outbound_trips": is_origin & starts_inside & ~ends_inside,
        "inbound_trips": ~is_origin & ~starts_inside & ends_inside,
    }
    totals = (
        with_cells(filter_with_coordinates(trips))
        .groupBy(*CELLS)
        .count()
        .select("*", F.inline(F.array(*map(_location_key, ENDPOINTS))))
        .join(
            broadcast_if_small(box_index(requests.select("request_id", *BOUNDS))),
            [*_ZONE],
        )
        .groupBy("request_id")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in flow_conditions.items()
            )
        )
    )
    boxes = requests.filter(_has_box()).select("request_id")
    return boxes.join(totals, "request_id", "left").fillna(0, list(flow_conditions))


def box_demand(trips: DataFrame, index: DataFrame) -> DataFrame:
    """Count the trips starting in each box of a ``box_index`` per sliding window."""
    step = period_start("datetime", DEMAND_STEP_HOURS * SECONDS_PER_HOUR).alias("step")
    window = F.window(
        "step", f"{DEMAND_WINDOW_HOURS} hours", f"{DEMAND_STEP_HOURS} hours"
    )
    return (
        with_cells(
            filter_with_coordinates(trips, "origin").filter(all_not_null("datetime"))
        )
        .groupBy(*ORIGIN_CELL, step)
        .count()
        .select("*", F.inline(F.array(_location_key("origin"))))
        .join(index, [*_ZONE])
        .filter(_inside("origin"))
        .groupBy("request_id", window)
        .agg(F.sum("count").alias("trip_count"))
        .select("request_id", F.col("window.start").alias("window_start"), "trip_count")
    )


def _with_status(requests: DataFrame) -> DataFrame:
    all_bounds_null = all_of(F.isnull(bound) for bound in BOUNDS)
    status = (
        F.when(~F.col("location_filter").isin(*LOCATION_FILTERS), "bad_filter")
        .when(_has_box() | all_bounds_null, "ok")
        .otherwise("bad_box")
    )
    return requests.fillna({"location_filter": "origin"}).withColumn("status", status)


def _request_index(requests: DataFrame) -> DataFrame:
    """Index valid requests by region, endpoint and zone; those without a box get one wildcard row."""
    scoped = requests.select(
        "request_id",
        F.coalesce("region", F.lit(_ANY_REGION)).alias("scope"),
        "location_filter",
        *BOUNDS,
    )
    endpoints = F.when(
        F.col("location_filter") == "both", F.lit(list(ENDPOINTS))
    ).otherwise(F.array("location_filter"))
    box_entries = box_index(scoped).withColumn("end", F.explode(endpoints))
    return box_entries.unionByName(
        scoped.filter(~_has_box()).select(
            "*", F.inline(F.array(_wildcard_location_key()))
        )
    )


def _has_box() -> Column:
    return all_not_null(*BOUNDS) & all_of(~F.isnan(bound) for bound in BOUNDS)


def _inside(end: str) -> Column:
    in_lat_range = F.col(f"{end}_latitude").between(F.col("min_lat"), F.col("max_lat"))
    in_lon_range = F.col(f"{end}_longitude").between(F.col("min_lon"), F.col("max_lon"))
    return (in_lat_range & in_lon_range).eqNullSafe(True)


def _clamp_bounds(min_col: str, max_col: str, limit: int) -> tuple[Column, Column]:
    return F.greatest(min_col, F.lit(-limit)), F.least(max_col, F.lit(limit))


def _zone(degrees: Column) -> Column:
    return F.floor(degrees / ZONE_DEGREES)


def _location_key(end: str) -> Column:
    return F.struct(
        F.lit(end).alias("end"),
        _zone(F.col(f"{end}_latitude")).alias("zone_y"),
        _zone(F.col(f"{end}_longitude")).alias("zone_x"),
    )


def _wildcard_location_key() -> Column:
    zones = (F.lit(0).cast("long").alias(name) for name in _ZONE)
    return F.struct(F.lit(_ANY_LOCATION).alias("end"), *zones)
