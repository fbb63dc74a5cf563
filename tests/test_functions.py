"""Tests for column expressions, using edge cases and pure Python reference implementations."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import HEADER, make_df
from tests.comparing import rows_of
from tripgrid.functions import clock, csv_fields, geo, grid, parsing

POINT = "struct<lon: double, lat: double>"
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in rows_of(df.select(function(F.col("value"))))]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def with_adjacent_floats(values):
    """Return each value along with the nearest representable double on either side."""
    return [
        math.nextafter(x, towards)
        for x in values
        for towards in (-math.inf, x, math.inf)
    ]


def test_parse_point_accepts_valid_input(spark):
    texts = [
        "POINT (14.5 -5)",
        "POINT(14.5 -5.)",
        "14.5 -5",
        "POINT (14.5   -5.0",
        "14.5 -5)",
        "\t POINT \t( +1.45e1\t-.5E+1 ) \n",
    ]
    assert_cases(
        spark, parsing.parse_point, dict.fromkeys(texts, {"lon": 14.5, "lat": -5.0})
    )
    assert_cases(
        spark, parsing.parse_point, {"POINT (-180 90)": {"lon": -180.0, "lat": 90.0}}
    )


def test_parse_point_returns_null_for_invalid_input(spark):
    # These malformed values are synthetic test data.
    texts = [
        *[
            None,
            "",
            "NA",
            "POINT EMPTY",
            "POINT 1 2",
            "(1 2)",
            "point (1 2)",
            "POINT (1 2))",
        ],
        *[
            "POINT (1 2 3)",
            "POINT (1,2)",
            "POINT (1)",
            "POINT (1d 2d)",
            "POINT (1e 2)",
            "0x1 2",
        ],
        *[
            "POINT (nan 1)",
            "POINT (inf 1)",
            "POINT (1e999 1)",
            "POINT (180.01 0)",
            "POINT (0 -91)",
        ],
        *[
            "1\N{NO-BREAK SPACE}2",
            "\N{ARABIC-INDIC DIGIT ONE} 2",
            "1 2\N{LINE SEPARATOR}",
        ],
        *[" " * 200_000 + "x", "1" * 200_000],
    ]
    assert_cases(spark, parsing.parse_point, dict.fromkeys(texts))


@few_examples
@given(st.lists(st.tuples(st.floats(-180, 180), st.floats(-90, 90)), min_size=40))
def test_point_formatting_round_trips_exactly(spark, points):
    actual = evaluate(
        spark, lambda x: parsing.parse_point(parsing.format_point(x)), points, POINT
    )
    assert [(point["lon"], point["lat"]) for point in actual] == points


def test_parse_time_accepts_valid_input(spark):
    cases = {
        "2018-05-06 23:30:00": datetime(2018, 5, 6, 23, 30),
        "  2024-02-29T00:00:00.5Z ": datetime(2024, 2, 29, 0, 0, 0, 500_000),
        "2018-05-06T23:30:00-02:00": datetime(2018, 5, 7, 1, 30),
        "2018-05-06 18:00:00.000001+18:00": datetime(2018, 5, 6, 0, 0, 0, 1),
        "1582-10-10 12:00:00-00:00": datetime(1582, 10, 10, 12),
        "2024-09-29 03:00:00": datetime(2024, 9, 29, 3),
    }
    assert_cases(spark, parsing.parse_time, cases)


def test_parse_time_returns_null_for_invalid_input(spark):
    # These malformed values are synthetic test data.
    days = [
        "2023-02-29",
        "2024-13-01",
        "0000-00-00",
        "0000-01-01",
        "2024-1-01",
        "\t2024-01-01",
    ]
    times = [
        "24:00:00",
        "10:60:00",
        "10:00:60",
        "10:00",
        "10:00:00.",
        "10:00:00.1234567",
    ]
    suffixes = ["+18:01", "+01:60", "+0100", " Z", "z", " UTC", "\n"]
    texts = [
        *[None, "", "2024-01-01", "1741553508", "now"],
        *(f"{day} 10:00:00" for day in days),
        *(f"2024-01-01 {time}" for time in times),
        *(f"2024-01-01 10:00:00{suffix}" for suffix in suffixes),
    ]
    assert_cases(spark, parsing.parse_time, dict.fromkeys(texts))


def test_cell_rounding_matches_reference_at_ties_and_adjacent_floats(spark):
    values = with_adjacent_floats([i / 20 for i in range(-3600, 3601)])
    assert evaluate(spark, grid.cell, values, "double") == list(
        map(brute_force.rounded, values)
    )


def test_cell_normalises_negative_zero_and_preserves_null(spark):
    assert (
        repr(evaluate(spark, grid.cell, [-0.04, -0.0, None], "double"))
        == "[0.0, 0.0, None]"
    )


def test_cell_ids_sort_by_latitude_and_round_trip(spark):
    cells = [(-180, -90), (180, -90), (-180, -89.9), (-0.1, 0), (0, 0), (180, 90)]
    ids = evaluate(spark, grid.cell_id, cells, POINT)
    assert ids == sorted(set(ids))
    assert [
        tuple(x.values()) for x in evaluate(spark, grid.cell_centre, ids, "long")
    ] == cells


def test_bounding_box_checks_cell_with_inclusive_bounds(spark):
    cases = {
        (8, 50.04): True,
        (8, 50.05): False,
        (6.95, 39.95): True,
        (6.94, 45): False,
    }
    assert_cases(
        spark, grid.BoundingBox(40, 50, 7, 11).holds, cases | {None: None}, POINT
    )


@pytest.mark.parametrize(
    ("low", "high"),
    [
        (-0.3, 0.3),
        (0, 0),
        (-0.29, -0.1),
        (0.11, 0.19),
        (0.1, math.inf),
        (0.2, 0.1),
        (math.nan, 1),
    ],
)
def test_bounding_box_containment_matches_rounded_coordinates(spark, low, high):
    values = with_adjacent_floats([i / 20 for i in range(-10, 11)])
    points = [(0, value) for value in values]
    actual = evaluate(spark, grid.BoundingBox(low, high, 0, 0).holds, points, POINT)
    assert actual == [low <= brute_force.rounded(value) <= high for value in values]


def test_time_of_day_boundaries(spark):
    cases = {
        datetime(2024, 1, 1, 4, 59, 59, 999_999): "Night",
        datetime(2024, 1, 1, 5): "Morning",
        datetime(1960, 1, 1, 11, 59, 59, 999_999): "Morning",
        datetime(2024, 1, 1, 12): "Afternoon",
        datetime(2024, 1, 1, 18, 59, 59): "Afternoon",
        datetime(2024, 1, 1, 19): "Night",
        None: "Night",
    }
    assert_cases(spark, clock.time_of_day, cases, "timestamp")


def test_weeks_start_on_monday_across_year_boundaries(spark):
    cases = {
        datetime(2018, 5, 6, 23, 59, 59): date(2018, 4, 30),
        datetime(2018, 5, 7): date(2018, 5, 7),
        datetime(2019, 1, 1): date(2018, 12, 31),
        datetime(1969, 12, 28, 23, 59, 59, 999_999): date(1969, 12, 22),
        None: None,
    }
    assert_cases(spark, clock.utc_week, cases, "timestamp")


def test_distance_handles_antimeridian_and_antipode(spark):
    start = geo.point(F.lit(179.5), F.lit(0.0))
    ends = [(179.5, 0), (-179.5, 0), (-0.5, 0), (1, None)]
    actual = evaluate(spark, lambda end: geo.distance_km(start, end), ends, POINT)
    assert actual == pytest.approx(
        [0, geo.KM_PER_DEGREE, 180 * geo.KM_PER_DEGREE, None]
    )


def fields_of(line):
    return F.transform(csv_fields.split_fields(line), csv_fields.field_value)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\#\t\N{BICYCLE}', max_size=6), min_size=1), min_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_csv_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert evaluate(spark, fields_of, buffer.getvalue().splitlines()) == expected


def test_malformed_quotes_return_null_and_long_lines_are_not_truncated(spark):
    # These malformed lines are synthetic test data.
    assert_cases(
        spark,
        fields_of,
        dict.fromkeys(['a"b,c', '"a"b,c', '"a,c', ' "a",c', '"a" ,c', 'a,"""']),
    )
    assert_cases(
        spark,
        fields_of,
        {'"' + '""x' * 50_000 + '"' + "," * 9: ['"x' * 50_000] + [None] * 9},
    )


def test_header_must_contain_each_required_column_exactly_once(spark):
    invalid_headers = [
        "",
        HEADER + ",region",
        HEADER.title(),
        HEADER.replace(",", ", "),
        HEADER + ',"',
    ]
    assert_cases(spark, csv_fields.header_layout, dict.fromkeys(invalid_headers))
    header = 'x,datasource,"datetime",destination_coord,,origin_coord,region,x'
    (layout,) = evaluate(spark, csv_fields.header_layout, [header])
    assert list(layout.values()) == [8, 7, 6, 4, 3, 2]
