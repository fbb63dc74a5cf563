"""Datasets sampled from a few edge-case values to cover combinations of nulls, ties and duplicates.

All names, points and malformed strings here are synthetic.
"""

import math
from datetime import datetime, timedelta
from random import Random

from tests.builders import HEADER, Trip, to_raw_record

REGIONS = [
    *["Prague"] * 6,
    *[None] * 3,
    "Turin",
    "prague",
    " Prague  ",
    "L'Ezmarre",
    "NA",
    "",
    "S\N{LATIN SMALL LETTER A WITH TILDE}o",
    "Sa\N{COMBINING TILDE}o",
    "\N{FULLWIDTH TILDE}",
    "\N{BICYCLE}",
]
DATASOURCES = [
    *["cheap_mobile"] * 3,
    None,
    "",
    "bus, tram",
    "bus",
    'the "owl"',
    "Zed",
    "\N{FULLWIDTH TILDE}",
    "\N{BICYCLE}",
]
POINTS = [
    *[(14.42, 50.08)] * 5,
    *[(7.55, 45.05)] * 4,
    None,
    (None, 45.0),
    (7.6, None),
    (14.4203, 50.0801),
    (14.425, 50.083),
    (14.43, 50.09),
    (50.08, 14.42),
    (7.549999999999999, 45.05),
    (6.95, 50.04),
    (11.05, 39.95),
    (0.0, 0.0),
    (-0.04, -0.25),
    (179.9999, -16.5),
    (-180.0, -16.5),
    (10.0, 90.0),
    (-170.0, 89.999),
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 11, 5, 4, 59, 59),
    *[datetime(2024, 11, 5, 11, 30)] * 3,
    datetime(2024, 12, 29, 23, 30),
    datetime(2024, 12, 31, 23, 45),
    datetime(2025, 2, 23, 23, 59, 59),
    datetime(2025, 2, 26, 18, 30),
    datetime(2025, 3, 2, 23, 59),
]
DELAYS_IN_SECONDS = [
    0,
    0,
    0,
    1,
    60,
    60.000001,
    900,
    900.000001,
    1800,
    3599.999999,
    3600,
    5400.5,
]

POINT_TEXTS = [
    "POINT(7.55 45.05)",
    " POINT ( +7.55e0\t45.05 ",
    "5. -.5)",
    "point (1 2)",
    "POINT (1,2)",
    "POINT (181 0)",
    "POINT (nan 1)",
    "(1 2)",
    "",
    "LINESTRING (" + "1 2, " * 3000 + "1 2)",
]
TIME_TEXTS = [
    "2025-02-24T00:30:00+01:00",
    " 2025-03-02 23:59:59.999999Z ",
    "2025-03-02 06:00:00-18:00",
    "2025-02-30 10:00:00",
    "2025-02-25 24:00:00",
    "2025-02-25",
    "",
]
HEADERS = [
    *[HEADER] * 3,
    "datasource,datetime,remark,destination_coord,origin_coord,region",
    '"region","origin_coord","destination_coord","datetime","datasource","a,b",',
    HEADER.replace("datetime", "DateTime"),
    HEADER + ",region",
    HEADER + ',re"mark',
    "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER,
    "",
]
BAD_LINES = [
    "",
    " ",
    "a,b",
    "a,b,c,d,e,f,g,h",
    'a"b,,,,',
    '"a"b,,,,',
    '"a,,,,',
    ",,,,",
    HEADER,
]
BOXES = [
    (None, None, None, None),
    (40.0, 50.0, 7.0, 11.0),
    (45.1, 45.1, 7.6, 7.6),
    (50.0, 51.0, 14.0, 15.0),
    (-math.inf, math.inf, -500.0, 500.0),
    (-0.3, 0.0, -0.0, 0.0),
    (50.0, 40.0, 7.0, 11.0),
    (95.0, 99.0, 0.0, 20.0),
    (40.0, None, 7.0, 11.0),
    (40.0, math.nan, 7.0, 11.0),
]


def generate_edge_case_trips(rng: Random, count: int) -> list[Trip]:
    """Generate random trips, including one heavily duplicated trip."""
    trips = []
    for _ in range(count):
        time = rng.choice(TIMESTAMPS) + timedelta(seconds=rng.choice(DELAYS_IN_SECONDS))
        points = rng.choices(POINTS, k=2)
        nullable_time = time if rng.random() > 0.08 else None
        trips.append(
            Trip(rng.choice(REGIONS), *points, nullable_time, rng.choice(DATASOURCES))
        )
    duplicates = [Trip(time=datetime(2025, 2, 27, 8), datasource="cheap_mobile")] * (
        count // 9
    )
    return [
        *trips,
        *duplicates,
        Trip(None, None, None, None, None),
        Trip("Undated", time=None),
    ]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input datasets, keyed by dataset name."""
    rng = Random(seed)
    raw_trips = generate_edge_case_trips(rng, 700)
    files, lines = _generate_files_and_lines(rng)
    requests = [
        (region, *box, location_filter)
        for box in BOXES
        for region in (None, "", "Prague", "Nowhere")
        for location_filter in (None, "origin", "destination", "both", "either")
    ]
    return {
        "raw_trips": raw_trips,
        "trip_feed": _generate_feed(
            rng, [*raw_trips[::9], *raw_trips[:40], *generate_edge_case_trips(rng, 200)]
        ),
        "trip_files": files,
        "trip_file_lines": lines,
        "report_requests": [
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    }


def _generate_record(rng: Random, trip: Trip) -> tuple:
    region, origin, destination, time, datasource = to_raw_record(trip)

    def maybe_replace(value: str | None, replacements: list[str]) -> str | None:
        return rng.choice(replacements) if rng.random() < 0.12 else value

    points = maybe_replace(origin, POINT_TEXTS), maybe_replace(destination, POINT_TEXTS)
    return region, *points, maybe_replace(time, TIME_TEXTS), datasource


def _generate_feed(rng: Random, trips: list[Trip]) -> list[tuple]:
    arrival_times = [
        datetime(2025, 2, 25) + timedelta(rng.randrange(9) / 2) for _ in range(30)
    ]
    batches = rng.choices(range(len(arrival_times)), k=len(trips))
    return [
        (batch - 3, -row_no, arrival_times[batch], *_generate_record(rng, trip))
        for row_no, (batch, trip) in enumerate(zip(batches, trips))
    ]


def _generate_files_and_lines(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate file and line rows, including empty files, orphaned lines and line number gaps."""
    lines = [(50, 1, HEADER)]
    for file_id, header in enumerate(HEADERS * 2, start=-2):
        texts = [
            _generate_csv_line(rng, header, trip)
            for trip in generate_edge_case_trips(rng, 12)
        ] + BAD_LINES
        rng.shuffle(texts)
        lines += [
            (file_id, 3 * index - 5, text)
            for index, text in enumerate([header, *texts])
        ]
    rng.shuffle(lines)
    files = [
        (
            file_id,
            f"trips_{rng.randrange(11)}.csv",
            datetime(2025, 1, rng.randint(1, 3)),
        )
        for file_id in [*range(-1, 20), 50]
    ]
    return files, lines


def _generate_csv_line(rng: Random, header: str, trip: Trip) -> str:
    values = dict(zip(HEADER.split(","), _generate_record(rng, trip)))
    column_names = header.replace('"a,b"', "remark").replace('"', "").split(",")

    def format_field(text: str) -> str:
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(values.get(name) or "") for name in column_names)
