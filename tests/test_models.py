"""Test model accuracy on held-out trips."""

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    LARGE_SCALE_CONF,
    Trip,
    make_df,
    default_time_plus,
    north_of,
    make_trips_df,
    collect_trips,
)
from tests.comparing import assert_same_rows, plan_of, rows_of
from tripgrid.models.anomalies import NormalTrips
from tripgrid.models.datasource import DatasourceModel
from tripgrid.models.destination import DestinationModel
from tripgrid.models.forecast import backtest, forecast_weeks
from tripgrid.models.gravity import fit_gravity
from tripgrid.models.pickup_zones import pickup_zones
from tripgrid.models.region import RegionModel
from tripgrid.plans import learning
from tripgrid.scaling.settings import overriding
from tripgrid.scaling.workspace import checkpoint
from tripgrid.sources.datasets import raw_trips


@pytest.fixture(params=["medium_dir", "odd_dir"], scope="module")
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(spark, data_dir) -> list[Trip]:
    return collect_trips(raw_trips(spark, data_dir))


def is_before_cutoff(trip: Trip) -> bool:
    return trip.time is not None and trip.time < datetime(2025, 1, 1)


def test_region_model_matches_or_beats_per_cell_majority_baseline(
    spark, data_dir, trips
):
    trips_with_origin = [trip for trip in trips if brute_force.is_complete(trip.origin)]
    train_trips = [
        trip
        for trip in trips_with_origin
        if is_before_cutoff(trip) and trip.region is not None
    ]
    regions_by_cell = defaultdict(list)
    for trip in train_trips:
        regions_by_cell[brute_force.cell(trip.origin)].append(trip.region)
    majority_by_cell = {
        cell: brute_force.most_common_value(names)
        for cell, names in regions_by_cell.items()
    }

    rows = rows_of(learning.predict_missing_region(spark, data_dir))
    assert len(rows) == len(trips_with_origin) - len(train_trips)
    assert {row[-1] for row in rows} <= {trip.region for trip in train_trips}
    labelled = [row for row in rows if row[4] is not None]
    baseline = sum(
        majority_by_cell.get(brute_force.cell(row[:2])) == row[4] for row in labelled
    )
    assert sum(row[4] == row[5] for row in labelled) >= baseline


def test_region_model_falls_back_to_surrounding_area_for_unseen_cells(spark):
    train_trips = [Trip("Big", (100.0, -30.0))] * 3 + [Trip("Small", (14.4, 50.1))]
    test_trips = [Trip(None, (14.6, 50.2)), Trip(None, (-180.0, 90.0))]
    predictions_df = RegionModel.fit(make_trips_df(spark, train_trips)).predict(
        make_trips_df(spark, test_trips)
    )
    predictions = dict(
        rows_of(predictions_df.select("origin_coord.lon", "predicted_region"))
    )
    assert predictions == {14.6: "Small", -180.0: "Big"}


def test_datasource_model_beats_majority_class_baseline(spark, data_dir, trips):
    train_labels = [
        trip.datasource
        for trip in trips
        if is_before_cutoff(trip) and trip.datasource is not None
    ]
    rows = [row[-2:] for row in rows_of(learning.predict_datasource(spark, data_dir))]
    assert len(rows) == len(trips) - len(train_labels)
    assert {predicted for _, predicted in rows} <= set(train_labels)
    labelled = [row for row in rows if row[0] is not None]
    if len(labelled) >= 1000:
        majority_class = brute_force.most_common_value(train_labels)
        baseline = fmean(actual == majority_class for actual, _ in labelled)
        assert (
            fmean(actual == predicted for actual, predicted in labelled)
            >= baseline + 0.3
        )


def test_datasource_prediction_ignores_input_label(spark, odd_dir):
    trips_df = raw_trips(spark, odd_dir)
    model = DatasourceModel.fit(trips_df)
    relabelled_df = model.predict(trips_df.withColumn("datasource", F.lit("bus"))).drop(
        "datasource"
    )
    assert_same_rows(relabelled_df, rows_of(model.predict(trips_df).drop("datasource")))


def test_destination_model_beats_origin_cell_baseline(spark, data_dir, trips):
    timestamped_trips = [
        trip for trip in brute_force.filter_complete_trips(trips) if trip.time
    ]
    train_destinations = {
        brute_force.cell(trip.destination)
        for trip in timestamped_trips
        if is_before_cutoff(trip)
    }
    predictions = rows_of(learning.predict_destination_cell(spark, data_dir))
    rows = [(row[3:5], row[5:7], row[7:9]) for row in predictions]
    assert len(rows) == sum(not is_before_cutoff(trip) for trip in timestamped_trips)
    assert all(
        predicted == origin or predicted in train_destinations
        for origin, _, predicted in rows
    )
    if len(rows) >= 1000:
        baseline = fmean(origin == actual for origin, actual, _ in rows)
        assert (
            fmean(actual == predicted for _, actual, predicted in rows)
            >= baseline + 0.08
        )


def test_destination_prediction_depends_on_time_of_day(spark):
    train_trips = [Trip(destination=(15.0, 50.0))] * 50
    train_trips += [
        Trip(destination=(16.0, 50.0), time=default_time_plus(hours=10))
    ] * 40
    test_trips = [
        Trip("noon"),
        Trip("night", time=default_time_plus(hours=12)),
        Trip("new", origin=(1.04, 2.0)),
    ]
    predictions_df = DestinationModel.fit(make_trips_df(spark, train_trips)).predict(
        make_trips_df(spark, test_trips)
    )
    predictions = dict(rows_of(predictions_df.select("region", "predicted_longitude")))
    assert predictions == {"noon": 15.0, "night": 16.0, "new": 1.0}


@pytest.mark.parametrize("dataset", ["small_dir", "medium_dir"])
def test_forecast_beats_naive_last_week_baseline(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    cutoff = learning.FORECAST_CUT_OFF
    counts = Counter(
        (trip.region, trip.time.date() - timedelta(trip.time.weekday()))
        for trip in collect_trips(raw_trips(spark, data_dir))
        if trip.region is not None and trip.time
    )
    regions = {region for region, week in counts if week < cutoff}
    weeks = [cutoff + timedelta(weeks=offset) for offset in range(4)]

    rows = rows_of(learning.weekly_demand_forecast(spark, data_dir))
    expected = [
        (region, week, counts[region, week]) for region in regions for week in weeks
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    forecast_error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    last_week = cutoff - timedelta(weeks=1)
    naive_error = sum(
        abs(actual - counts[region, last_week]) for region, _, actual, _ in rows
    )
    assert forecast_error <= 0.9 * naive_error


def test_forecast_ignores_outlier_week_and_future_data(spark):
    cutoff = date(2024, 5, 6)
    steady_trips = [
        Trip(time=default_time_plus(weeks=-week))
        for week in range(1, 30)
        for _ in range(100)
    ]
    past_trips = [
        *steady_trips,
        *[Trip(time=default_time_plus(days=-2))] * 900,
        Trip("Gone", time=datetime(1970, 1, 1)),
    ]
    past_trips += [Trip(None), Trip(time=None)]
    future_trips = [Trip(time=datetime(2024, 5, 6)), Trip("New")] * 50

    def collect_forecasts(trips):
        return sorted(
            rows_of(backtest(make_trips_df(spark, trips), cutoff).drop("actual_trips"))
        )

    forecasts = collect_forecasts(past_trips)
    assert_same_rows(collect_forecasts(past_trips + future_trips), forecasts)
    assert [row[2] for row in forecasts] == pytest.approx([0] * 4 + [100] * 4, rel=0.1)


def test_forecast_extrapolates_clear_trend_but_not_noise(spark):
    cutoff = date(2024, 5, 6)
    series = {"City": range(20_000, 23_000, 300), "Town": [2, 3, 4], "New": [7]}
    counts = [
        (region, cutoff - timedelta(weeks=lag), trip_count)
        for region, values in series.items()
        for lag, trip_count in enumerate(reversed(values), start=1)
    ]
    history_df = make_df(spark, counts, "region string, week date, weekly_trips long")
    forecasts = dict(rows_of(forecast_weeks(history_df, cutoff, weeks=1).drop("week")))
    assert forecasts == pytest.approx({"City": 23_000, "Town": 3, "New": 7}, rel=0.04)


@pytest.mark.parametrize("age", [11, 30])
def test_older_weeks_affect_forecast(spark, age):
    cutoff = date(2024, 5, 6)
    counts = [
        (region, cutoff - timedelta(weeks=lag), 1_000_000 + delta * (lag == age))
        for region, delta in {"same": 0, "changed": 100_000}.items()
        for lag in range(1, 53)
    ]
    history_df = make_df(spark, counts, "region string, week date, weekly_trips long")
    forecasts = dict(rows_of(forecast_weeks(history_df, cutoff, weeks=1).drop("week")))
    assert forecasts["same"] == 1_000_000 != forecasts["changed"]


def test_backtest_rejects_non_monday_cutoff(spark):
    with pytest.raises(ValueError, match="Monday"):
        backtest(make_trips_df(spark, [Trip()]), date(2024, 5, 7))


def test_gravity_model_matches_numpy_least_squares(spark, data_dir, trips):
    expected = []
    for time_of_day in ("Morning", "Afternoon", "Night"):
        flows = brute_force.count_cell_flows(
            trip for trip in trips if brute_force.time_of_day(trip) == time_of_day
        )
        distances = {(a, b): brute_force.km(a[::-1], b[::-1]) for a, b in flows}
        flows = Counter(
            {pair: count for pair, count in flows.items() if distances[pair] >= 1}
        )
        outflow, inflow = (Counter(endpoints) for endpoints in zip(*flows.elements()))
        design_matrix = np.log(
            [[math.e, outflow[a], inflow[b], distances[a, b]] for a, b in flows]
        )
        coefficients = np.linalg.lstsq(design_matrix, np.log(list(flows.values())))[0]
        expected.append((time_of_day, len(flows), *coefficients.tolist()))
    assert_same_rows(learning.gravity_flow_model(spark, data_dir), expected)


def test_gravity_coefficients_are_null_when_rank_deficient(spark):
    single_origin_trips = [
        Trip(destination=(15.0 + n, 50.0)) for n in range(6) for _ in range(n + 1)
    ]
    disjoint_pair_trips = [
        Trip(origin=(n, 0.0), destination=(n, 1.0 + n * n), time=None)
        for n in range(6)
        for _ in range(n + 1)
    ]
    trips = [
        *single_origin_trips,
        *disjoint_pair_trips,
        Trip(time=default_time_plus(hours=-5)),
    ]
    pair_counts = {"Afternoon": 6, "Night": 6, "Morning": 1}
    expected = [(*item, None, None, None, None) for item in pair_counts.items()]
    assert_same_rows(fit_gravity(make_trips_df(spark, trips)), expected)


def check_zones(zone_rows: list[tuple], trips: list[Trip]) -> None:
    origins = defaultdict(list)
    zones = defaultdict(list)
    for trip in trips:
        if trip.region is not None and brute_force.is_complete(trip.origin):
            origins[trip.region].append(trip.origin)
    for region, *zone in sorted(zone_rows):
        zones[region].append(zone)
    assert set(zones) <= set(origins)
    for region, points in origins.items():
        median_point = [brute_force.lower_median(axis) for axis in zip(*points)]
        inliers = np.array(points)[brute_force.km(points, median_point) <= 100]
        distinct_count = len(np.unique(inliers, axis=0))
        assert [zone[0] for zone in zones[region]] == list(
            range(1, min(distinct_count, 8) + 1)
        )
        if distinct_count:
            centres = [(lon, lat) for _, lon, lat, _ in zones[region]]
            assert centres == sorted(centres, key=lambda centre: centre[::-1])
            distances = brute_force.km(inliers[:, None], centres)
            assert np.bincount(distances.argmin(axis=1)).tolist() == [
                z[3] for z in zones[region]
            ]
        if distinct_count >= 50:
            lon, lat = np.radians(inliers).T
            unit_vectors = np.stack(
                [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
            )
            single_centre_cost = 6371.0088**2 * unit_vectors.var(axis=1).sum()
            assert (distances.min(axis=1) ** 2).mean() <= 0.35 * single_centre_cost


def test_pickup_zone_centres(spark, data_dir, trips):
    check_zones(rows_of(learning.pickup_zone_centres(spark, data_dir)), trips)


def test_pickup_zones_handle_tiny_dense_and_antimeridian_regions(spark, any_scale):
    rng, base_origin = Random(12), Trip().origin
    trips = [
        *(Trip("Yard", north_of(base_origin, rng.uniform(0, 3))) for _ in range(60)),
        *(
            Trip("Stand", north_of(base_origin, 50_000 + step / 100))
            for step in range(9)
        ),
        *[Trip("Stand", base_origin)] * 500,
        *(
            Trip("Date line", (sign * rng.uniform(179.9, 180), rng.random() / 5))
            for sign in rng.choices([-1, 1], k=201)
        ),
    ]
    check_zones(rows_of(pickup_zones(make_trips_df(spark, trips))), trips)


def test_pickup_zone_centre_is_mean_of_all_assigned_origins(spark):
    base_origin = Trip().origin
    offsets_m = [*[20_000] * 3, *range(20_001, 20_100)]
    origins = [
        *[base_origin] * 200,
        *(north_of(base_origin, metres) for metres in offsets_m),
    ]
    zones_df = pickup_zones(
        make_trips_df(spark, [Trip(origin=origin) for origin in origins]), zones=2
    )
    expected = [
        (1, *base_origin, 200),
        (2, *north_of(base_origin, fmean(offsets_m)), len(offsets_m)),
    ]
    assert_same_rows(zones_df.drop("region"), expected)


def test_scoring_above_broadcast_threshold_shuffles_trips_once_with_same_results(
    spark, odd_dir
):
    expected = rows_of(learning.unusual_trip_scores(spark, odd_dir))
    with overriding(spark, LARGE_SCALE_CONF):
        scores_df = learning.unusual_trip_scores(spark, odd_dir)
        assert (
            len(re.findall(r"\) Exchange\nInput .*datetime", plan_of(scores_df))) == 1
        )
        assert_same_rows(scores_df, expected)


def test_every_trip_gets_finite_non_negative_anomaly_score(spark, data_dir, trips):
    scores = rows_of(
        learning.unusual_trip_scores(spark, data_dir).select("unusual_score")
    )
    assert len(scores) == len(trips)
    assert all(0 <= score < math.inf for (score,) in scores)


def test_injected_anomalies_score_high_with_expected_reason(spark, medium_dir):
    history_df = raw_trips(spark, medium_dir)
    model = NormalTrips.fit(history_df)
    normal_df = model.score(history_df).filter(
        "place_score + length_score + time_score < 1"
    )
    normal_df = checkpoint(normal_df.select(*history_df.columns))

    def shift_longitude(coord_col: str):
        return F.col(coord_col).withField("lon", -F.col(coord_col)["lon"] / 2 + 77)

    anomalies_by_reason = {
        "length": normal_df.withColumn(
            "destination_coord", shift_longitude("destination_coord")
        ),
        "place": normal_df.withColumns(
            {name: shift_longitude(name) for name in history_df.columns[1:3]}
        ),
    }
    (threshold,) = model.score(history_df).approxQuantile(
        "unusual_score", [0.95], 0.001
    )
    for expected_reason, anomalies_df in anomalies_by_reason.items():
        rows = rows_of(model.score(anomalies_df).select("unusual_score", "main_reason"))
        assert (
            fmean(
                score > threshold and reason == expected_reason
                for score, reason in rows
            )
            > 0.9
        )


def test_anomaly_score_depends_on_datasource(spark):
    day_trip = Trip(datasource="day")
    night_trip = Trip(datasource="night", time=default_time_plus(hours=14))
    model = NormalTrips.fit(make_trips_df(spark, [day_trip, night_trip] * 300))
    scores_df = model.score(
        make_trips_df(spark, [night_trip, night_trip._replace(datasource="day")])
    )
    rows = rows_of(scores_df.select("datasource", "time_score", "main_reason"))
    results_by_datasource = {row[0]: row[1:] for row in rows}
    assert results_by_datasource["night"] == (0, None)
    assert results_by_datasource["day"][0] > 4
    assert results_by_datasource["day"][1] == "time"
