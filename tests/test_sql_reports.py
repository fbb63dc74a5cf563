"""Tests for reports defined in SQL files."""

from datetime import date

import pytest

from tests.builders import Trip, make_trips_df
from tests.comparing import assert_same_rows, rows_of
from tripgrid.jobs.reports import DEFAULT_SETTINGS
from tripgrid.jobs.sql_reports import list_bundled_reports, run_sql_report
from tripgrid.operators.grouping import similar_trip_groups
from tripgrid.plans import coverage, groups, weeks
from tripgrid.sources.datasets import raw_trips

EQUIVALENT_QUERIES = {
    "box_cell_average": weeks.weekly_avg_bbox_cells,
    "datasource_regions": coverage.regions_of_datasource,
    "latest_in_busiest_regions": coverage.latest_datasource_top_regions,
    "region_average": weeks.weekly_avg_region,
    "similar_trips": groups.group_similar_trips,
}


@pytest.mark.parametrize("report", EQUIVALENT_QUERIES)
def test_bundled_report_matches_equivalent_query(spark, odd_dir, report):
    parameters = {"region": "Prague", "datasource": "cheap_mobile", "top_regions": 2}
    actual_df = run_sql_report(
        raw_trips(spark, odd_dir), report, parameters | DEFAULT_SETTINGS.box._asdict()
    )
    expected_df = EQUIVALENT_QUERIES[report](spark, odd_dir)
    assert_same_rows(actual_df.select(*expected_df.columns), rows_of(expected_df))


def test_bundled_reports_match_expected_names():
    assert set(list_bundled_reports()) == {
        *EQUIVALENT_QUERIES,
        "similar_trips_by_datasource",
    }


def test_report_supports_both_tables_and_literal_braces_without_leaking_views(
    spark, tmp_path
):
    session = spark.newSession()
    sql_path = tmp_path / "report.sql"
    sql_path.write_text(
        "-- {unclosed\nSELECT region, datasource, trip_count, '{}' "
        "FROM raw_trips JOIN grouped_trips USING (region) WHERE region RLIKE '^.{6}$'"
    )
    session.range(5).createTempView("raw_trips")
    trips_df = make_trips_df(session, [Trip(), Trip("Turin")])
    actual_df = run_sql_report(trips_df, sql_path, groups=similar_trip_groups(trips_df))
    assert rows_of(actual_df) == [("Prague", "cab", 1, "{}")]
    assert [table.name for table in session.catalog.listTables()] == ["raw_trips"]
    assert session.table("raw_trips").count() == 5


def test_parameters_are_bound_as_string_or_double(spark, tmp_path):
    # Synthetic SQL injection payload.
    injection_payload = "x' OR 1 = 1 -- {trips} :n"
    sql_path = tmp_path / "report.sql"
    sql_path.write_text(
        "SELECT typeof(:n), typeof(:name), week FROM trips WHERE region = :name"
    )
    trips_df = make_trips_df(spark, [Trip(), Trip(injection_payload)])
    actual_df = run_sql_report(
        trips_df, sql_path, {"n": 3, "name": injection_payload, "unused": 1}
    )
    assert rows_of(actual_df) == [("double", "string", date(2024, 5, 6))]
    bundled_df = run_sql_report(trips_df, "datasource_regions", {"datasource": "cab"})
    assert rows_of(bundled_df) == [("Prague", 1), (injection_payload, 1)]
