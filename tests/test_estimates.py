"""Tests comparing approximate aggregations with exact results."""

import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import Trip, make_trips_df, collect_trips
from tests.comparing import rows_of, run_sql
from tripgrid.functions.geo import point
from tripgrid.operators import estimates
from tripgrid.plans import approximations, volumes
from tripgrid.sources.datasets import raw_trips


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_routes(spark, data_dir):
    routes = defaultdict(list)
    for trip in brute_force.filter_complete_trips(
        collect_trips(raw_trips(spark, data_dir))
    ):
        if trip.region is not None and trip.time:
            route = tuple(
                math.floor(100 * x) for x in (*trip.origin, *trip.destination)
            )
            for week in (trip.time.date() - timedelta(trip.time.weekday()), None):
                routes[trip.region, week].append(route)

    rows = rows_of(approximations.approx_distinct_routes(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in routes.items()
    }
    pairs = [(row[3], len(set(routes[row[:2]]))) for row in rows]
    assert (
        fmean(
            abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
        )
        >= 0.99
    )
    assert all(
        abs(estimate - exact) <= max(4, 0.15 * exact) for estimate, exact in pairs
    )


def test_distinct_routes_at_high_cardinality(spark):
    step = F.col("step")
    origin = point(step % 500 / 100 + 0.005, F.floor(step / 500) % 400 / 100 + 0.005)
    trips = (
        make_trips_df(spark, [Trip()])
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(400_000))))
        .withColumn("origin_coord", origin)
    )
    actual = [row[3] for row in rows_of(estimates.distinct_routes(trips))]
    assert actual == pytest.approx([200_000, 200_000], rel=0.05)


def test_distance_quantiles(spark, data_dir):
    distances = defaultdict(list)
    for trip in brute_force.filter_complete_trips(
        collect_trips(raw_trips(spark, data_dir))
    ):
        distances[trip.datasource].append(brute_force.km(trip.origin, trip.destination))

    rows = rows_of(approximations.approx_distance_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        key: len(km) for key, km in distances.items()
    }
    for datasource, count, *quantiles in rows:
        sorted_distances = sorted(distances[datasource])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = sorted_distances[
                max(math.floor((probability - 0.005) * count), 1) - 1
            ]
            high = sorted_distances[
                min(math.ceil((probability + 0.005) * count), count) - 1
            ]
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_frequency_preview(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in rows_of(run_sql(data_dir, volumes.FREQUENCY_REPORT_SQL))
    }
    rows = rows_of(approximations.approx_frequency_preview(spark, data_dir))
    estimated = {row[:2]: row[2] for row in rows}
    assert (
        {key for key, count in exact.items() if count >= 250}
        <= set(estimated)
        <= set(exact)
    )
    for key, estimate in estimated.items():
        assert estimate % 10 == 0
        assert abs(estimate - exact[key]) <= 20 * math.sqrt(exact[key]) + 60


def test_frequency_preview_rejects_zero_fraction(spark):
    with pytest.raises(ValueError, match="fraction"):
        estimates.frequency_preview(make_trips_df(spark, []), fraction=0)
