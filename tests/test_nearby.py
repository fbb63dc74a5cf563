"""Tests for distance-based proximity search, checked against brute-force pairwise comparison."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tests import brute_force
from tests.builders import (
    MONDAY_NOON,
    Trip,
    make_df,
    default_time_plus,
    north_of,
    make_trips_df,
    collect_trips,
)
from tests.comparing import assert_same_rows, plan_of, rows_of
from tripgrid.functions.geo import KM_PER_DEGREE
from tripgrid.nearby import nearest, sectors, similarity, simultaneous
from tripgrid.nearby.boxes import PointSet, near_blocks
from tripgrid.nearby.crowds import DenseTileBundles
from tripgrid.nearby.nearest import with_nearest_route
from tripgrid.nearby.pooling import pool_pairs
from tripgrid.nearby.search import _by_tile, cross_label_candidates, search
from tripgrid.nearby.spots import (
    SAME_TRIP,
    SIMILAR,
    ProximityThreshold,
    to_search_points,
    distinct_trips,
    placeable,
)
from tripgrid.operators.cleaning import clean_records
from tripgrid.operators.features import flatten
from tripgrid.plans import proximity
from tripgrid.schema import TRIP_SCHEMA
from tripgrid.sources.datasets import raw_trips, trip_feed

# A typical city, the equator at longitude 0, the antimeridian, a high latitude and both poles.
TEST_LOCATIONS = [
    (14.4, 50.1),
    (0.0, 0.0),
    (180.0, -16.5),
    (20.0, 89.9),
    (0.0, 89.999),
    (70.0, -90.0),
]


def random_point_near(rng: Random, centre: tuple, metres: float) -> tuple:
    """Return a random point within roughly ``metres`` of the centre along each axis."""
    degrees = metres / 1000 / KM_PER_DEGREE
    lat = centre[1] + rng.uniform(-degrees, degrees)
    lat = math.copysign(180 - abs(lat), lat) if abs(lat) > 90 else lat
    lon = centre[0] + rng.uniform(-degrees, degrees) / max(
        math.cos(math.radians(lat)), 1e-9
    )
    return (lon + 180) % 360 - 180, lat


def generate_trip_cluster(
    rng, count, centre, metres, seconds, start=MONDAY_NOON
) -> list[Trip]:
    return [
        Trip(
            origin=random_point_near(rng, centre, metres),
            destination=random_point_near(rng, centre, metres),
            time=start + timedelta(seconds=rng.randint(0, seconds)),
            datasource=rng.choice("abc"),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def awkward_trips() -> list[Trip]:
    rng = Random(8)
    return [
        *(
            trip
            for location in TEST_LOCATIONS
            for trip in generate_trip_cluster(rng, 90, location, 900, 4000)
        ),
        *generate_trip_cluster(
            rng, 60, (30.0, 10.0), 700, 4000, start=datetime(1969, 12, 31, 23, 30)
        ),
        *generate_trip_cluster(rng, 150, TEST_LOCATIONS[0], 3, 5000),
        *generate_trip_cluster(rng, 80, TEST_LOCATIONS[1], 600, 0) * 2,
        *generate_trip_cluster(rng, 41, (40.0, 40.0), 20, 0),
        *[Trip(origin=TEST_LOCATIONS[1], destination=TEST_LOCATIONS[1])] * 75,
    ]


def test_neighbour_counts_match_brute_force(spark, any_scale, awkward_trips):
    counts = Counter(
        i
        for pair in brute_force.find_nearby_pairs(awkward_trips, 500, 900)
        for i in pair
    )
    expected = [
        (
            trip.region,
            *trip.origin,
            *trip.destination,
            trip.time,
            trip.datasource,
            counts[index],
        )
        for index, trip in enumerate(awkward_trips)
    ]
    result_df = similarity.with_neighbour_count(make_trips_df(spark, awkward_trips))
    assert_same_rows(flatten(result_df, "neighbour_count"), expected)


def test_neighbour_count_skips_isolated_trips_and_expands_only_duplicates(spark):
    isolated_trips = [Trip(time=default_time_plus(hours=hour)) for hour in range(1, 50)]
    trips_df = make_trips_df(
        spark, [*isolated_trips, *[Trip()] * 3, Trip(time=default_time_plus(minutes=1))]
    )
    with patch.object(
        similarity, "repeat_rows", wraps=similarity.repeat_rows
    ) as repeat_rows_spy:
        result_df = similarity.with_neighbour_count(trips_df)
    assert_same_rows(result_df.groupBy("neighbour_count").count(), [(0, 49), (3, 4)])
    assert repeat_rows_spy.call_args.args[0].count() == 1
    assert (
        similarity._count_neighbours_by_label(
            to_search_points(distinct_trips(trips_df)), SIMILAR
        ).count()
        == 2
    )


def test_neighbour_count_handles_nulls_duplicates_and_invalid_coordinates(
    spark, any_scale
):
    # Synthetic corrupt coordinates.
    invalid_points = [
        None,
        (None, 50.1),
        (math.nan, 50.1),
        (14.4, math.inf),
        (-math.inf, 50.1),
    ]
    invalid_trips = [
        Trip(**{endpoint: point})
        for endpoint in ("origin", "destination")
        for point in invalid_points
    ]
    unlabelled_trips = [Trip(None, datasource=None)] * 2 + [Trip("", datasource="")]
    later_trips = [
        Trip(None, time=default_time_plus(days=1)),
        *[Trip(time=default_time_plus(days=2))] * 2,
    ]
    trips_df = make_trips_df(
        spark, [*invalid_trips * 2, Trip(time=None), *unlabelled_trips, *later_trips]
    )
    result_df = similarity.with_neighbour_count(trips_df).select(
        "region", "datasource", "neighbour_count"
    )
    expected_duplicates = [(None, None, 2), ("Prague", "cab", 1)] * 2
    assert_same_rows(result_df, [*expected_duplicates, ("", "", 2), (None, "cab", 0)])


def test_clusters_with_custom_threshold(spark, any_scale, awkward_trips):
    pairs = brute_force.find_nearby_pairs(awkward_trips, 350, 400)
    expected = []
    for members in brute_force.connected_components(
        {i for pair in pairs for i in pair}, pairs
    ):
        times = [awkward_trips[index].time for index in members]
        datasources = ", ".join(
            sorted({awkward_trips[index].datasource for index in members})
        )
        expected.append(("Prague", min(times), max(times), len(members), datasources))
    result_df = similarity.clusters(
        make_trips_df(spark, awkward_trips), ProximityThreshold(350, 400)
    )
    assert_same_rows(result_df, expected)


def make_isolated_trips(count: int) -> list[Trip]:
    """Build same-route trips from three datasources, an hour or more from each other and ``Trip()``."""
    return [
        Trip(time=default_time_plus(hours=3 + hour), datasource="abc"[hour % 3])
        for hour in range(count)
    ]


@pytest.mark.parametrize("lone", [0, 2000])
def test_shared_trips_match_brute_force(spark, any_scale, awkward_trips, lone):
    matches = defaultdict(list)
    for pair in brute_force.find_nearby_pairs(awkward_trips, 50, 60):
        (source_a, index_a), (source_b, index_b) = sorted(
            (awkward_trips[i].datasource, i) for i in pair
        )
        if source_a != source_b:
            matches[source_a, source_b].append((index_a, index_b))
    expected = [
        (*datasources, len(pairs), *(len(set(side)) for side in zip(*pairs)))
        for datasources, pairs in matches.items()
    ]
    trips_df = make_trips_df(spark, awkward_trips + make_isolated_trips(lone))
    assert_same_rows(similarity.shared_trips(trips_df), expected)


def test_shared_trips_searches_only_cross_source_candidates_including_across_tile_boundaries(
    spark,
):
    rng = Random(18)
    start_times = (
        datetime(1969, 12, 20) + timedelta(minutes=61 * step) for step in range(600)
    )
    cluster_specs = zip(
        start_times,
        (random_point_near(rng, location, 300) for location in TEST_LOCATIONS * 100),
    )
    near_duplicates = [
        trip._replace(datasource=datasource)
        for start, centre in cluster_specs
        for trip, datasource in zip(
            generate_trip_cluster(rng, 2, centre, 10, 60, start), "ab"
        )
    ]
    match_count = len(brute_force.find_nearby_pairs(near_duplicates, 50, 60))
    with patch.object(similarity, "search", wraps=search) as search_spy:
        result_df = similarity.shared_trips(
            make_trips_df(spark, near_duplicates + make_isolated_trips(1000) * 2)
        )
    assert_same_rows(result_df, [("a", "b", match_count, match_count, match_count)])
    assert search_spy.call_args.args[0].count() <= len(near_duplicates)


def test_shared_trips_handles_nulls_duplicates_and_invalid_coordinates(
    spark, any_scale
):
    # Synthetic corrupt coordinates.
    invalid_points = [None, (None, 50.1), (math.nan, 50.1), (14.4, math.inf)]
    invalid_trips = [Trip(time=None), *(Trip(origin=point) for point in invalid_points)]
    datasources = ["a", "a", "a", "A", "", "", None]
    trips = [
        trip._replace(datasource=x)
        for trip in [Trip(None), *invalid_trips]
        for x in datasources
    ]
    result_df = similarity.shared_trips(
        make_trips_df(spark, trips + make_isolated_trips(50))
    )
    assert_same_rows(
        result_df, [("", "A", 2, 2, 1), ("", "a", 6, 2, 3), ("A", "a", 3, 1, 3)]
    )


def test_hot_tile_candidates_are_spread_across_partitions(spark, at_scale):
    cross_source_trips = [Trip(datasource=datasource) for datasource in "ab" * 500]
    trips_df = make_trips_df(
        spark,
        [
            *cross_source_trips,
            *[Trip(time=default_time_plus(hours=1))] * 1000,
            *make_isolated_trips(3000),
        ],
    )
    candidates_df = cross_label_candidates(
        trips_df.repartition(8), SAME_TRIP, "datasource"
    )
    partition_sizes = [
        count
        for _, count in rows_of(candidates_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == len(cross_source_trips)
    assert max(partition_sizes) < len(cross_source_trips) / 2


def test_near_blocks_covers_each_nearby_pair_exactly_once():
    rng = np.random.default_rng(3)
    spread = np.repeat([0.002, 0.6], 450)
    points = PointSet(
        rng.normal(size=(6, 900)) * spread, rng.integers(2_000_000_000, size=900)
    )
    coverage = np.zeros((900, 900), int)
    for left_indices, right_indices, near_mask in near_blocks(points, points, SIMILAR):
        coverage[np.ix_(left_indices, right_indices)] += (
            1 if near_mask is None else near_mask
        )
    deltas = (points.places[:, :, None] - points.places[:, None]).reshape(
        2, 3, 900, 900
    )
    time_mask = np.abs(points.micros[:, None] - points.micros) <= SIMILAR.micros
    assert (
        coverage == (np.linalg.norm(deltas, axis=1).max(axis=0) <= 0.5) & time_mask
    ).all()


def test_proximity_thresholds_are_inclusive(spark):
    origin = Trip().origin
    trips = [
        Trip("centre"),
        Trip("in", time=default_time_plus(minutes=15), origin=north_of(origin, 499.99)),
        Trip("late", time=default_time_plus(minutes=-15, microseconds=-1)),
        Trip("far", origin=north_of(origin, -500.01)),
    ]
    result_df = similarity.with_neighbour_count(make_trips_df(spark, trips))
    counts = dict(rows_of(result_df.select("region", "neighbour_count")))
    assert counts == {"centre": 1, "in": 1, "late": 0, "far": 0}


def test_search_does_not_shuffle_redundant_coordinate_columns(spark, at_scale):
    pairs_df, _ = search(
        to_search_points(distinct_trips(make_trips_df(spark, make_isolated_trips(3)))),
        SIMILAR,
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan_of(pairs_df))
    assert len(exchanges) == 2
    assert not re.search(r"\b(other_)?[od][xyz]#|_coord#", "".join(exchanges))


def test_sparse_tile_adjacent_to_dense_tile_is_not_grouped_into_one_task(
    spark, at_scale
):
    equator = (14.4, 0.0)
    dense_cluster = generate_trip_cluster(
        Random(19), 300, north_of(equator, -100), 5, 60
    )
    adjacent_trip = Trip(
        origin=north_of(equator, 100), destination=north_of(equator, 100)
    )
    trips_df = make_trips_df(spark, [*dense_cluster, adjacent_trip, Trip()])
    with patch("tripgrid.nearby.search._by_tile", wraps=_by_tile) as by_tile_spy:
        result_df = similarity.with_neighbour_count(trips_df)
    assert_same_rows(result_df.groupBy("neighbour_count").count(), [(300, 301), (0, 1)])
    assert {
        size
        for _, size in rows_of(by_tile_spy.call_args.args[0].groupBy("tile").count())
    } == {1}


def count_candidate_rows(trips_df) -> np.ndarray:
    """Return the intermediate row counts for neighbour counting and for clustering dense trips."""
    pairs_df, dense_df = search(to_search_points(distinct_trips(trips_df)), SIMILAR)
    bundles = DenseTileBundles(dense_df, SIMILAR)
    return pairs_df.count() + np.array(
        [bundles.partial_counts().count(), bundles.links().count()]
    )


def test_candidate_rows_grow_subquadratically_for_wide_dense_cluster(spark):
    clusters = (
        generate_trip_cluster(Random(9), size, TEST_LOCATIONS[0], 500, 1800)
        for size in (10_000, 20_000)
    )
    small_counts, large_counts = (
        count_candidate_rows(make_trips_df(spark, cluster)) for cluster in clusters
    )
    assert (large_counts < 3 * small_counts).all()
    assert (large_counts < 100 * 20_000).all()


def test_dense_cluster_is_counted_without_enumerating_pairs(spark):
    size = 20_000
    trips_df = make_trips_df(
        spark, generate_trip_cluster(Random(9), size, TEST_LOCATIONS[0], 5, 600)
    )
    assert (count_candidate_rows(trips_df) < 20 * size).all()
    counts_df = (
        similarity.with_neighbour_count(trips_df).groupBy("neighbour_count").count()
    )
    assert rows_of(counts_df) == [(size - 1, size)]


@pytest.mark.parametrize("limits", [(0, 60), (50, -1), (math.nan, 60)])
def test_invalid_thresholds_are_rejected(limits):
    with pytest.raises(ValueError, match="metres"):
        ProximityThreshold(*limits)


def make_indexed_trips_df(spark, trips: list[Trip]):
    indexed_schema = StructType([StructField("number", LongType()), *TRIP_SCHEMA])
    return make_df(
        spark, [(index, *trip) for index, trip in enumerate(trips)], indexed_schema
    )


def brute_force_pooled_pairs(trips: list[Trip]) -> list[tuple]:
    candidates = (
        (abs(trips[a].time - trips[b].time).total_seconds(), a, b)
        for a, b in brute_force.find_nearby_pairs(trips, 500, 900)
    )
    return [
        (a, b, gap_seconds)
        for gap_seconds, a, b in brute_force.greedy_matching(candidates)
    ]


def test_pool_pairs_match_brute_force(spark, any_scale, awkward_trips):
    trips = Random(10).sample(awkward_trips, len(awkward_trips))
    assert_same_rows(
        pool_pairs(make_indexed_trips_df(spark, trips), ["number"]),
        brute_force_pooled_pairs(trips),
    )


def test_partially_connected_simultaneous_trips_are_matched_across_partitions(
    spark, at_scale
):
    trips = generate_trip_cluster(Random(14), 1500, TEST_LOCATIONS[0], 500, 0)
    with patch.object(
        simultaneous, "written_copy", wraps=simultaneous.written_copy
    ) as written_copy_spy:
        pairs_df = pool_pairs(make_indexed_trips_df(spark, trips), ["number"])
    assert_same_rows(pairs_df, brute_force_pooled_pairs(trips))
    first_pass_counts_df = (
        written_copy_spy.call_args_list[0]
        .args[0]
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [count for _, count in rows_of(first_pass_counts_df)]
    assert len(partition_sizes) >= 4
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_pair_simultaneous_matches_duplicate_runs_of_any_length(spark):
    origin, trips = Trip().origin, []
    for hour, (num_waiting, num_duplicates) in enumerate(
        product([0, 1], range(52, 60))
    ):
        trip = Trip(time=default_time_plus(hours=hour))
        distant_trip = trip._replace(origin=north_of(origin, 800))
        trips += (
            [trip._replace(origin=north_of(origin, 400))] * num_waiting
            + [trip] * num_duplicates
            + [distant_trip]
        )
    riders_df = make_indexed_trips_df(spark, trips).withColumnRenamed("number", "id")
    result_df = simultaneous.pair_simultaneous(riders_df, SIMILAR)
    assert_same_rows(
        result_df.select("smaller", "greater", "cost"), brute_force_pooled_pairs(trips)
    )


def test_many_duplicates_match_waiting_riders_before_pairing_with_each_other(spark):
    origin, size = Trip().origin, 150_001
    waiting_trips = [Trip(origin=north_of(origin, metres)) for metres in (400, -400)]
    duplicates_df = make_indexed_trips_df(spark, [Trip()]).withColumn(
        "number", F.explode(F.sequence(F.lit(3), F.lit(size + 2)))
    )
    riders_df = make_indexed_trips_df(
        spark, [*waiting_trips, Trip(time=default_time_plus(seconds=7))]
    ).union(duplicates_df)
    consecutive_pairs = [(first, first + 1, 0.0) for first in range(5, size + 2, 2)]
    expected = [(0, 3, 0.0), (1, 4, 0.0), (2, size + 2, 7.0), *consecutive_pairs]
    assert sorted(rows_of(pool_pairs(riders_df, ["number"]))) == expected


@pytest.mark.parametrize("dataset", ["medium_dir", "odd_dir"])
def test_ride_pool_pairs_match_brute_force_on_feed(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    records_df = flatten(
        placeable(clean_records(trip_feed(spark, data_dir))), "batch_id", "row_no"
    )
    rows = rows_of(records_df.orderBy("batch_id", "row_no"))
    trips = [Trip(row[0], row[1:3], row[3:5], *row[5:7]) for row in rows]
    expected = [
        (*rows[a][7:], *rows[b][7:], gap_seconds)
        for a, b, gap_seconds in brute_force_pooled_pairs(trips)
    ]
    assert_same_rows(proximity.ride_pool_pairs(spark, data_dir), expected)


def check_matches(matches: list[tuple], stored_trips: list[Trip]) -> None:
    """Assert that each route within range matches its nearest stored route at the correct distance."""
    stored_routes = {
        (*trip.origin, *trip.destination)
        for trip in brute_force.filter_complete_trips(stored_trips)
    }
    stored_coords = np.array(list(stored_routes)).reshape(-1, 2, 2)
    for row in matches:
        route = np.reshape(row[:4], (2, 2))
        match = row[4:8]
        distance_km = row[8]
        min_distance_km = brute_force.km(stored_coords, route).sum(axis=1).min()
        if distance_km is None:
            assert min_distance_km > 1
            assert set(match) == {None}
        else:
            assert match in stored_routes
            assert distance_km == pytest.approx(
                brute_force.km(np.reshape(match, (2, 2)), route).sum()
            )
            assert distance_km == pytest.approx(min_distance_km, abs=1e-8)
            assert distance_km <= 1


def collect_matches(
    spark, new_trips: list[Trip], stored_trips: list[Trip]
) -> list[tuple]:
    matched_df = with_nearest_route(
        make_trips_df(spark, new_trips), make_trips_df(spark, stored_trips)
    )
    endpoints = ("origin_coord.*", "destination_coord.*")
    return rows_of(
        matched_df.select(
            *endpoints, *(f"match.{endpoint}" for endpoint in endpoints), "gap_km"
        )
    )


def test_distant_dense_cluster_is_searched_exactly_without_affecting_other_matches(
    spark,
):
    rng, origin = Random(15), Trip().origin
    stored_trips = [
        Trip(origin=north_of(origin, -metres)) for metres in range(999, 1030)
    ]
    (baseline_match,) = collect_matches(spark, [Trip()], stored_trips)
    assert baseline_match[-1] == pytest.approx(0.999)
    stored_trips += generate_trip_cluster(rng, 5000, (-70.0, -30.0), 400, 0)
    with patch.object(nearest, "_CROWDS_PER_SHARD", 1):
        matches = collect_matches(
            spark,
            [Trip(), *generate_trip_cluster(rng, 1500, (-70.0, -30.0), 900, 0)],
            stored_trips,
        )
    assert baseline_match in matches
    check_matches(matches, stored_trips)


def test_nearest_route_shuffle_grows_linearly_for_adjacent_dense_clusters(spark):
    def count_shuffled_rows(cluster_size: int) -> int:
        rng = Random(16)
        stored_trips = generate_trip_cluster(
            rng, cluster_size, TEST_LOCATIONS[0], 50, 0
        )
        new_trips = generate_trip_cluster(
            rng, cluster_size, north_of(TEST_LOCATIONS[0], 350), 50, 0
        )
        with (
            patch.object(nearest, "_CROWDS_PER_SHARD", 1),
            patch.object(
                nearest, "map_groups", wraps=nearest.map_groups
            ) as map_groups_spy,
        ):
            matches = collect_matches(spark, new_trips, stored_trips)
        assert len(matches) == cluster_size
        check_matches(matches, stored_trips)
        return sum(call.args[0].count() for call in map_groups_spy.call_args_list)

    assert count_shuffled_rows(4000) < 6 * count_shuffled_rows(1000)


def test_nearest_route_is_exact_for_oversized_sectors_and_duplicate_routes(spark):
    rng = Random(17)
    stored_trips = [
        *generate_trip_cluster(rng, 2000, TEST_LOCATIONS[0], 800, 0),
        *generate_trip_cluster(rng, 1, TEST_LOCATIONS[0], 800, 0) * 3000,
    ]
    new_trips = [
        *generate_trip_cluster(rng, 600, TEST_LOCATIONS[0], 1500, 0),
        *generate_trip_cluster(rng, 1, TEST_LOCATIONS[0], 800, 0) * 600,
    ]
    with (
        patch.object(nearest, "_CROWDS_PER_SHARD", 1),
        patch.object(sectors, "_MAX_HALVINGS", 2),
    ):
        matches = collect_matches(spark, [*new_trips, stored_trips[-1]], stored_trips)
    assert len(matches) == len(new_trips) + 1
    check_matches(matches, stored_trips)


def test_nearest_route_with_single_route_or_empty_history(spark, at_scale):
    new_trips = [
        Trip(origin=north_of(Trip().origin, metres)) for metres in (0, 900, 1100)
    ]
    matches = collect_matches(spark, new_trips, [Trip()] * 2000)
    assert len(matches) == 3
    check_matches(matches, [Trip()])
    assert [row[4:] for row in collect_matches(spark, new_trips, [])] == [
        (None,) * 5
    ] * 3


def test_nearest_routes_in_sparse_and_dense_areas(spark, any_scale, awkward_trips):
    rng = Random(11)
    stored_trips = [
        *awkward_trips,
        *generate_trip_cluster(rng, 3000, TEST_LOCATIONS[0], 25, 0),
    ]
    clusters = (
        generate_trip_cluster(rng, 30, location, metres, 0)
        for location in TEST_LOCATIONS
        for metres in (30, 1500)
    )
    new_trips = [trip for cluster in clusters for trip in cluster]
    matches = collect_matches(spark, new_trips * 2, stored_trips)
    assert len(matches) == 2 * len(new_trips)
    check_matches(matches, stored_trips)


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_nearest_stored_trip_matches_brute_force_on_feed(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    records = rows_of(
        flatten(clean_records(trip_feed(spark, data_dir)), "batch_id", "row_no")
    )
    routes_by_key = {row[7:]: row[1:5] for row in records if None not in row[1:5]}
    matches = rows_of(proximity.nearest_stored_trip(spark, data_dir))
    assert sorted(row[:2] for row in matches) == sorted(routes_by_key)
    stored_trips = collect_trips(raw_trips(spark, data_dir))
    check_matches([routes_by_key[row[:2]] + row[2:] for row in matches], stored_trips)
