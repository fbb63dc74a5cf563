"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from tests.comparing import plan_of
from tripgrid.plans.catalog import all_queries
from tripgrid.plans.preparation import clean_points


@pytest.fixture
def plan(spark, small_dir, name) -> str:
    return plan_of(all_queries()[name](spark, small_dir))


def extract_plan_details(plan: str, heading: str) -> list[str]:
    return re.findall(rf"^{heading}: (.*)$", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("weekly_avg_region", "EqualTo(region,Prague)"),
        ("regions_of_datasource", "EqualTo(datasource,cheap_mobile)"),
        ("weekly_avg_bbox_cells", "GreaterThanOrEqual(origin_coord.lat,39.95)"),
        ("bbox_trips", "LessThan(destination_coord.lon,11.05)"),
        ("weekly_avg_scenarios", "EqualTo(region,Hamburg)"),
        ("parameterized_report", "GreaterThanOrEqual(origin_coord.lat,43.9)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, pushed):
    assert pushed in "".join(extract_plan_details(plan, "PushedFilters"))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_regions", ["region"]),
        ("clean_points", ["batch_id", "row_no", "origin_coord", "destination_coord"]),
        ("weekly_avg_region", ["region", "datetime"]),
        ("latest_datasource_top_regions", ["region", "datetime", "datasource"]),
        ("trip_count_cube", ["region", "datetime", "datasource"]),
        ("approx_frequency_preview", ["region", "datetime", "datasource"]),
        ("origin_density_tiles", ["origin_coord", "lon", "lat"]),
        ("weekly_avg_scenarios", ["region", "origin_coord", "lon", "lat", "datetime"]),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan, columns):
    assert [
        re.findall(r"(\w+):", schema)
        for schema in extract_plan_details(plan, "ReadSchema")
    ] == [columns]


@pytest.mark.parametrize("name", ["latest_trip_per_region", "top_groups_per_region"])
def test_top_n_per_region_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), \d+, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_avg_trips",
        "box_flow_balance",
        "similar_trip_neighbours",
        "datasource_group_overlap",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan):
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|InPandas", plan)


def test_filter_does_not_repeat_regex_parsing(spark, small_dir):
    plan = plan_of(clean_points(spark, small_dir).where("origin_lon > 0"))
    (condition,) = extract_plan_details(plan, "Condition ")
    assert "regexp" not in condition
