"""Tests for catalog queries on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tests.builders import Trip, to_raw_record, default_time_plus, write_datasets
from tests.comparing import assert_same_rows
from tripgrid.plans.catalog import all_queries

# WORK is 0.1 degrees north of HOME; STEP_KM is that distance in kilometres.
HOME = (14.4, 50.1)
WORK = (14.4, 50.2)
TURIN = (7.65, 45.04)
STEP_KM = 11.119508023353291
HOME_CELL = (50.1, 14.4)
WORK_CELL = (50.2, 14.4)
TURIN_CELL = (45.0, 7.7)
MORNING = default_time_plus(hours=-4)
NOON = default_time_plus()
NEXT_WEEK = default_time_plus(weeks=1)
MONTH_ON = default_time_plus(weeks=4)

TRIPS = [
    Trip("Prague", HOME, WORK, MORNING, "bus"),
    Trip("Prague", HOME, WORK, MORNING, "bus"),
    Trip("Prague", HOME, WORK, default_time_plus(weeks=1, hours=-4), "cab"),
    Trip("Prague", WORK, HOME, NOON, "cab"),
    Trip("Prague", HOME, HOME, None, "bus"),
    Trip("Turin", TURIN, TURIN, NEXT_WEEK, None),
    Trip("Turin", TURIN, None, NEXT_WEEK, "cab"),
    Trip(None, None, WORK, None, "cab"),
]
NO_BOX = (None,) * 4
AROUND_WORK = (50.2, 50.3, 14.4, 14.4)
REQUESTS = [
    (1, "Prague", *NO_BOX, None),
    (2, "", *AROUND_WORK, "destination"),
    (3, "Prague", *AROUND_WORK, "both"),
    (4, None, 51.0, 50.0, 14.0, 15.0, "origin"),
    (5, None, 50.0, None, 14.0, 15.0, "origin"),
    (6, None, 50.0, None, 14.0, 15.0, "Both"),
]

EXPECTED = {
    "weekly_avg_trips": [
        (1, "ok", 5, 3, 5 / 3),
        (2, "ok", 4, 3, 4 / 3),
        (3, "ok", 4, 2, 2.0),
        (4, "ok", 0, 0, 0.0),
        (5, "bad_box", None, None, None),
        (6, "bad_filter", None, None, None),
    ],
    "weekly_avg_scenarios": [
        ("box", None, 2.0),
        ("region", "Prague", 5 / 3),
        ("region", "Turin", 2.0),
        ("region", "Hamburg", 0.0),
    ],
    "latest_trip_per_region": [
        ("Prague", *HOME, *WORK, default_time_plus(weeks=1, hours=-4), "cab"),
        ("Turin", *TURIN, None, None, NEXT_WEEK, "cab"),
        (None, None, None, *WORK, None, "cab"),
    ],
    "weekly_region_trend": [
        ("Prague", date(2024, 5, 6), 3, 0, None, 0.75, 1),
        ("Prague", date(2024, 5, 13), 1, 3, -2 / 3, 1.0, 2),
        ("Turin", date(2024, 5, 13), 2, 0, None, 0.5, 1),
    ],
    "top_groups_per_region": [
        ("Prague", 1, "Morning", *HOME_CELL, *WORK_CELL, 3, 0.6),
        ("Prague", 2, "Afternoon", *WORK_CELL, *HOME_CELL, 1, 0.2),
        ("Prague", 3, "Night", *HOME_CELL, *HOME_CELL, 1, 0.2),
        ("Turin", 1, "Afternoon", *TURIN_CELL, *TURIN_CELL, 1, 1.0),
    ],
    "datasource_region_coverage": [
        ("bus", "Prague", 3, 0.6, MORNING, MORNING, 1),
        ("cab", "Prague", 2, 0.4, NOON, default_time_plus(weeks=1, hours=-4), 2),
        (None, "Turin", 1, 0.5, NEXT_WEEK, NEXT_WEEK, 1),
        ("cab", "Turin", 1, 0.5, NEXT_WEEK, NEXT_WEEK, 1),
        ("cab", None, 1, 1.0, None, None, 0),
    ],
    "datasource_group_overlap": [("bus", "cab", 2, 2, 1, 1 / 3)],
    "datasource_outages": [
        ("bus", date(2024, 5, 7), date(2024, 5, 13), 7, True),
        ("cab", date(2024, 5, 7), date(2024, 5, 12), 6, False),
    ],
    "duplicate_trips": [("Prague", *HOME, *WORK, MORNING, "bus", 2)],
    "weekday_hour_profile": [
        (region, hour, monday_counts.get(hour, 0), 0, 0, 0, 0, 0, 0)
        for region, monday_counts in {"Prague": {8: 3, 12: 1}, "Turin": {12: 2}}.items()
        for hour in range(24)
    ],
    "origin_destination_matrix": [
        (*HOME_CELL, *WORK_CELL, 3, 0.75, 1),
        (*HOME_CELL, *HOME_CELL, 1, 0.25, 1),
        (*WORK_CELL, *HOME_CELL, 1, 1.0, 3),
        (*TURIN_CELL, *TURIN_CELL, 1, 1.0, 1),
    ],
    "cell_net_flow": [
        (*HOME_CELL, "Morning", 3, 0, -3),
        (*HOME_CELL, "Afternoon", 0, 1, 1),
        (*HOME_CELL, "Night", 1, 1, 0),
        (*WORK_CELL, "Morning", 0, 3, 3),
        (*WORK_CELL, "Afternoon", 1, 0, -1),
        (*WORK_CELL, "Night", 0, 1, 1),
        (*TURIN_CELL, "Afternoon", 2, 1, -1),
    ],
    "box_flow_balance": [(2, 0, 1, 3), (3, 0, 1, 3), (4, 0, 0, 0)],
    "commute_routes": [("Prague", *HOME_CELL, *WORK_CELL, 1, 1, 3, 1)],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    return write_datasets(data_dir, raw_trips=TRIPS, report_requests=REQUESTS)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given datasets and asserts the expected rows."""

    def assert_query_result(
        name: str, expected: list[tuple], trips=(), **datasets
    ) -> None:
        data_dir = write_datasets(tmp_path, raw_trips=trips, **datasets)
        assert_same_rows(all_queries()[name](spark, data_dir), expected)

    return assert_query_result


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_for_shared_dataset(spark, example_dir, name):
    assert_same_rows(all_queries()[name](spark, example_dir), EXPECTED[name])


def test_null_region_is_ranked_but_its_trips_are_excluded(check):
    trips = [
        Trip(region, HOME, WORK) for region in (None, None, None, "b", "b", "B", "B")
    ]
    check("trips_in_top_regions", [("B", *HOME, *WORK, NOON, "cab", 2, 2)] * 2, trips)


def test_four_week_average_excludes_weeks_outside_window(check):
    expected = [
        ("Prague", date(2024, 5, 6), 2, 0, None, 0.5, 1),
        ("Prague", date(2024, 6, 3), 1, 0, None, 0.25, 1),
    ]
    check("weekly_region_trend", expected, [Trip(), Trip(), Trip(time=MONTH_ON)])


def test_cube_distinguishes_null_region_from_all_regions_total(check):
    by_region = [
        ("Prague", False, 2, 2, 1.0),
        (None, False, 1, 1, 1.0),
        (None, True, 3, 2, 1.5),
    ]
    expected = [
        (
            region,
            datasource,
            time_of_day,
            all_regions,
            datasource is None,
            time_of_day is None,
            *metrics,
        )
        for region, all_regions, *metrics in by_region
        for datasource in ("cab", None)
        for time_of_day in ("Afternoon", None)
    ]
    check("trip_count_cube", expected, [Trip(), Trip(time=NEXT_WEEK), Trip(None)])


def test_feed_quality_distinguishes_missing_from_invalid_values(check):
    # The malformed values are synthetic test data.
    raw_records = [
        *(
            to_raw_record(Trip(time=default_time_plus(seconds=offset)))
            for offset in (-60, -10, -2.5, 30)
        ),
        (None, None, "nowhere", "yesterday", "cab"),
        ("Prague", "POINT (200 0)", None, None, None),
    ]
    expected = [
        ("cab", 5, 1, 1, 0, 0, 0, 1, 1, 1, 2.5),
        (None, 1, 0, 0, 1, 1, 1, 0, 0, 0, None),
    ]
    feed = [(1, index, NOON, *record) for index, record in enumerate(raw_records)]
    check("feed_quality_by_datasource", expected, trip_feed=feed)


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_keep_accents(
    check,
):
    composed = "São Paulo"
    decomposed = "Sa\N{COMBINING TILDE}o Paulo"
    names = [composed, composed, decomposed, " SÃO  PAULO", "Sao Paulo", "sao paulo"]
    expected = [
        (composed, 2, composed, 4),
        (decomposed, 1, composed, 4),
        (" SÃO  PAULO", 1, composed, 4),
        ("Sao Paulo", 1, "Sao Paulo", 2),
        ("sao paulo", 1, "Sao Paulo", 2),
    ]
    check("region_spelling_variants", expected, list(map(Trip, names)))


def test_misplaced_trip_distance_is_measured_from_median_origin(check):
    origins = [*[(0.0, 10.0)] * 4, (0.0, 10.8), (0.0, 11.0), (10.0, 0.0)]
    expected = [
        ("Prague", 0.0, 11.0, NOON, "cab", 10 * STEP_KM, False),
        ("Prague", 10.0, 0.0, NOON, "cab", 141.06044260566338 * STEP_KM, True),
    ]
    check("misplaced_trips", expected, [Trip(origin=origin) for origin in origins])


def make_trips_on_tiles(counts_by_tile: dict[tuple[int, int], int]) -> list[Trip]:
    return [
        Trip(origin=((x + 0.5) / 100, (y + 0.5) / 100))
        for (y, x), count in counts_by_tile.items()
        for _ in range(count)
    ]


def test_peak_tile_count_exceeds_all_eight_neighbours(check):
    trips = make_trips_on_tiles({(-1, -1): 3, (0, 0): 1, (0, 1): 2, (1, 2): 2})
    expected = [
        (-1, -1, 3, 4, True),
        (0, 0, 1, 6, False),
        (0, 1, 2, 5, False),
        (1, 2, 2, 4, False),
    ]
    check("origin_density_tiles", expected, trips)


def test_dense_tiles_connect_diagonally_but_not_through_sparse_tiles(check):
    trips = make_trips_on_tiles({(0, 1): 3, (1, 0): 4, (2, 0): 2, (3, 0): 3})
    expected = [(0, 1, 3, 0, 1, 2, 7), (1, 0, 4, 0, 1, 2, 7), (3, 0, 3, 3, 0, 1, 3)]
    check("dense_pickup_areas", expected, trips)


def test_bounding_box_of_51_trips_excludes_one_outlier_per_side(check):
    origins = [*[HOME] * 47, WORK, WORK, (0.0, 0.0), (20.0, 60.0)]
    expected = [("Prague", 50.1, 50.2, 14.4, 14.4, 51, 49)]
    check(
        "region_bounding_boxes", expected, [Trip(origin=origin) for origin in origins]
    )


def test_median_distance_uses_lower_middle_value_for_even_count(check):
    trips = [
        Trip(origin=(0.0, 0.0), destination=(0.0, steps / 10)) for steps in (0, 1, 2, 9)
    ]
    expected = [("Prague", "Afternoon", 4, 3 * STEP_KM, STEP_KM, 9 * STEP_KM)]
    check("trip_distance_stats", expected, trips)
