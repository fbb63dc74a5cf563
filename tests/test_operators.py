"""Tests for report business rules, using examples small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tests.builders import Trip, default_time_plus, make_trips_df
from tests.comparing import rows_of
from tripgrid import BoundingBox
from tripgrid.operators import demand, filters, frequency, grouping, regions, weekly
from tripgrid.plans.groups import group_similar_trips

BOX = BoundingBox(44, 46, 7, 8)
INSIDE, ALSO_INSIDE = (7.5, 45.0), (7.7, 45.0)


def collect_scalar(df):
    ((value,),) = rows_of(df)
    return value


def test_location_filter_both_matches_either_endpoint_without_double_counting(spark):
    endpoints = [(INSIDE, None), (None, INSIDE), (INSIDE, INSIDE), ((9.0, 45.0), None)]
    trips_df = make_trips_df(spark, [Trip("Turin", *pair) for pair in endpoints])
    counts = {
        name: filters.in_box(trips_df, BOX, name).count()
        for name in filters.LOCATION_FILTERS
    }
    assert counts == {"origin": 2, "destination": 2, "both": 3}
    assert collect_scalar(weekly.weekly_average(trips_df, BOX, "Turin", "both")) == 3


def test_unknown_location_filter_is_rejected_even_without_bounding_box(spark):
    with pytest.raises(ValueError, match="location_filter"):
        weekly.weekly_average(make_trips_df(spark, []), location_filter="either")


def test_per_cell_average_differs_from_bounding_box_average(spark):
    trips_df = make_trips_df(
        spark, [*[Trip(origin=INSIDE)] * 3, Trip(origin=ALSO_INSIDE)]
    )
    assert collect_scalar(weekly.cell_weekly_average(trips_df, BOX)) == 2
    assert collect_scalar(weekly.weekly_average(trips_df, BOX)) == 4


def test_weekly_average_excludes_empty_weeks_and_rounds_half_up(spark):
    times = [
        default_time_plus(),
        default_time_plus(),
        default_time_plus(weeks=2),
        default_time_plus(weeks=9),
        None,
    ]
    trips_df = make_trips_df(spark, [Trip(time=time) for time in times])
    assert collect_scalar(weekly.weekly_average(trips_df, region="")) == 1.25
    assert collect_scalar(weekly.region_weekly_average(trips_df, "Prague")) == 1.3


def test_no_match_returns_null_in_standard_reports_and_zero_in_ad_hoc_query(spark):
    trips_df = make_trips_df(spark, [Trip()])
    assert collect_scalar(weekly.region_weekly_average(trips_df, "prague")) is None
    assert collect_scalar(weekly.cell_weekly_average(trips_df, BOX)) is None
    assert collect_scalar(weekly.weekly_average(trips_df, BOX, "Prague")) == 0


def test_complete_groups_drop_null_keys_and_count_only_non_null_datasources(spark):
    prague_trips = [Trip(datasource=datasource) for datasource in ("b", "a", "b", None)]
    trips_df = make_trips_df(
        spark, [*prague_trips, Trip(None), Trip("Turin", datasource=None)]
    )

    def collect_by_region(groups_df):
        return {row[0]: row[-2:] for row in rows_of(groups_df)}

    all_groups = {"Prague": (4, "a, b"), None: (1, "cab"), "Turin": (1, None)}
    assert collect_by_region(grouping.similar_trip_groups(trips_df)) == all_groups
    complete_groups = {"Prague": (3, "a, b"), "Turin": (0, None)}
    assert collect_by_region(grouping.complete_trip_groups(trips_df)) == complete_groups


def test_groups_are_sorted_by_size_descending(spark, odd_dir):
    counts = [row[-2] for row in rows_of(group_similar_trips(spark, odd_dir))]
    assert counts == sorted(counts, reverse=True)


def test_top_regions_rank_null_region_and_break_ties_by_name(spark):
    tied_trips = [
        Trip(region, datasource=datasource)
        for region in "CB"
        for datasource in (None, "y", "x")
    ]
    trips_df = make_trips_df(spark, [*[Trip(None)] * 4, *tied_trips])
    assert rows_of(regions.top_regions(trips_df, 2)) == [(None, 4), ("B", 3)]
    assert rows_of(regions.latest_in_top_regions(trips_df, 2)) == [
        ("B", "x", default_time_plus())
    ]


def test_frequency_table_sorts_hours_chronologically_and_aggregates_months_across_years(
    spark,
):
    times = [
        datetime(2018, 5, 1, 10),
        datetime(2019, 5, 1, 10),
        datetime(2019, 6, 1, 9),
        None,
    ]
    trips_df = make_trips_df(spark, [Trip(time=time) for time in times])
    assert rows_of(frequency.frequency_table(trips_df, "hour")) == [(9, 1), (10, 2)]
    assert rows_of(frequency.frequency_table(trips_df, "month")) == [
        ("May", 2),
        ("June", 1),
    ]
    with pytest.raises(ValueError, match="dimension"):
        frequency.frequency_table(trips_df, "year")


def test_spike_requires_full_history_and_more_than_three_times_baseline(spark):
    def make_region_trips(region, day_offset, history_count, today_count):
        return [
            Trip(region, time=default_time_plus(days=day_offset))
        ] * history_count + [Trip(region)] * today_count

    trips = (
        make_region_trips("spike", -28, 56, 7)
        + make_region_trips("level", -28, 56, 6)
        + make_region_trips("new", -27, 1, 99)
    )
    actual = rows_of(demand.volume_spikes(make_trips_df(spark, trips)))
    assert actual == [("spike", date(2024, 5, 6), 7, 2.0)]


def test_peak_span_is_end_exclusive_and_breaks_ties_by_earliest_start(spark):
    offsets = [0, 50, 3600, 3649.999999, 3650, 9000]
    trips_df = make_trips_df(
        spark, [Trip(time=default_time_plus(seconds=offset)) for offset in offsets]
    )
    assert rows_of(demand.peak_spans(trips_df)) == [
        ("Prague", default_time_plus(seconds=50), 3, 1)
    ]
