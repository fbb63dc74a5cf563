"""DuckDB SQL fragments shared by the reference queries.

Each rule is implemented as directly as possible, sharing no code with the Spark expressions, so
comparing the two is an independent check. Uppercase names are column lists, expressions or CTEs.
"""

COORDINATES = "origin_lon, origin_lat, destination_lon, destination_lat"
TRIP_COLUMNS = f"region, {COORDINATES}, datetime, datasource"
CELLS = "origin_latitude, origin_longitude, destination_latitude, destination_longitude"
GROUP_KEYS = f"region, time_of_day, {CELLS}"
RECORD_FIELDS = "region, origin_coord, destination_coord, datetime, datasource"

HAS_ORIGIN = "origin_lon + origin_lat IS NOT NULL"
HAS_COORDINATES = (
    "origin_lon + origin_lat + destination_lon + destination_lat IS NOT NULL"
)
DATASOURCES = "string_agg(DISTINCT datasource, ', ' ORDER BY datasource)"
WEEK_COUNT = "count(DISTINCT coalesce(week, DATE 'infinity'))"


def cell(degrees: str) -> str:
    """Return SQL that rounds a coordinate to one decimal place using its string representation."""
    return f"round({degrees}::VARCHAR::DECIMAL(30, 24), 1)::DOUBLE"


def km(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Return SQL for the haversine distance between two points, in kilometres."""
    return f"""(2 * 6371.0088 * asin(sqrt(least(1,
        pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def inside(
    endpoint: str, bbox: tuple = ("min_lat", "max_lat", "min_lon", "max_lon")
) -> str:
    """Return a SQL predicate testing whether an endpoint's grid cell is in a bounding box.

    ``bbox`` holds four bounds and defaults to the bounding box columns of a report request.
    """
    return f"""coalesce({endpoint}_latitude BETWEEN {bbox[0]}::DOUBLE AND {bbox[1]}::DOUBLE
        AND {endpoint}_longitude BETWEEN {bbox[2]}::DOUBLE AND {bbox[3]}::DOUBLE, false)"""


def lower_median(expr: str) -> str:
    """Return a SQL aggregate for the lower median, the ceil(n/2)-th smallest of n values."""
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) + 1) // 2]"


def _with_features(source_query: str) -> str:
    return f"""
    SELECT *,
        {cell("origin_lat")} AS origin_latitude, {cell("origin_lon")} AS origin_longitude,
        {cell("destination_lat")} AS destination_latitude,
        {cell("destination_lon")} AS destination_longitude,
        CASE WHEN hour(datetime) IN (5, 6, 7, 8, 9, 10, 11) THEN 'Morning'
             WHEN hour(datetime) IN (12, 13, 14, 15, 16, 17, 18) THEN 'Afternoon'
             ELSE 'Night' END AS time_of_day,
        hour(datetime)::INT AS hour, dayname(datetime) AS day_of_week,
        monthname(datetime) AS month, datetime::DATE AS trip_date,
        date_trunc('week', datetime)::DATE AS week
    FROM ({source_query})"""


_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT_PATTERN = rf"^[\s\v]*(?:POINT[\s\v]*\()?[\s\v]*({_NUMBER_PATTERN})[\s\v]+({_NUMBER_PATTERN})[\s\v]*\)?[\s\v]*$"
_TIMESTAMP_PATTERN = (
    r"^ *(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([-+])(\d\d):([0-5]\d))? *$"
)


def _parse_point(endpoint: str) -> str:
    lon, lat = (
        f"TRY_CAST(regexp_extract({endpoint}_coord, '{_POINT_PATTERN}', {n}) AS DOUBLE)"
        for n in (1, 2)
    )
    is_valid = f"abs({lon}) <= 180 AND abs({lat}) <= 90"
    return f"if({is_valid}, {lon}, NULL) AS {endpoint}_lon, if({is_valid}, {lat}, NULL) AS {endpoint}_lat"


def _clean_records(source_table: str) -> str:
    return _with_features(f"""
        SELECT * EXCLUDE (datetime, parts, offset_minutes), datetime AS time_text,
            {_parse_point("origin")}, {_parse_point("destination")},
            CASE WHEN abs(offset_minutes) <= 18 * 60 AND NOT starts_with(parts['clock'], '0000')
                THEN TRY_CAST(parts['clock'] AS TIMESTAMP) - to_minutes(offset_minutes)
                END AS datetime
        FROM (
            SELECT *, regexp_extract(datetime, '{_TIMESTAMP_PATTERN}', ['clock', 'sign', 'hh', 'mm']) AS parts,
                if(parts['sign'] = '-', -1, 1) * coalesce(
                    60 * TRY_CAST(parts['hh'] AS INT) + TRY_CAST(parts['mm'] AS INT), 0
                ) AS offset_minutes
            FROM {source_table})""")


_STORED_TRIPS = """
    SELECT region, origin_coord.lon AS origin_lon, origin_coord.lat AS origin_lat,
        destination_coord.lon AS destination_lon, destination_coord.lat AS destination_lat,
        make_timestamp(epoch_us(datetime)) AS datetime, datasource
    FROM raw_trips"""

TRIPS = f"trips AS ({_with_features(_STORED_TRIPS)})"

FEED = f"""
    records AS (
        SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM trip_feed),
    feed AS ({_clean_records("records")})"""

BOXES = """
    boxes AS (
        SELECT request_id, min_lat, max_lat, min_lon, max_lon FROM report_requests
        WHERE NOT (isnan(min_lat) OR isnan(max_lat) OR isnan(min_lon) OR isnan(max_lon)))"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_FIELD_NAMES = RECORD_FIELDS.split(", ")
_PARSED_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in _FIELD_NAMES
)

CSV_ROWS = f"""
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
        FROM trip_file_lines),
    headed_lines AS (
        SELECT *, first(fields) OVER in_file AS names FROM split_lines
        WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
        QUALIFY row_number() OVER in_file > 1),
    csv_rows AS (
        SELECT file_id, line_no, line_text, {_PARSED_FIELDS},
            CASE WHEN line_text = '' THEN 'blank'
                 WHEN list_sort([name FOR name IN names IF name IN {_FIELD_NAMES}])
                    IS DISTINCT FROM {sorted(_FIELD_NAMES)} THEN 'bad_header'
                 WHEN len(fields) = len(names) THEN 'accepted'
                 ELSE 'malformed' END AS status
        FROM headed_lines),
    cleaned_rows AS ({_clean_records("csv_rows")}),
    loaded AS (SELECT * FROM cleaned_rows WHERE status = 'accepted')"""
