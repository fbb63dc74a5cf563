"""Column expressions for parsing point and timestamp strings in raw records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.geo import point

# Possessive quantifiers never backtrack, so a long invalid value is rejected in linear time.
_NUMBER_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_POINT_PATTERN = rf"\A\s*+(?:POINT\s*+\()?+\s*+({_NUMBER_PATTERN})\s++({_NUMBER_PATTERN})\s*+\)?+\s*+\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+"
_OFFSET_PATTERN = r"(?:Z|[-+](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_NAIVE_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}\z"
_OFFSET_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_OFFSET_PATTERN}\z"


def parse_point(text: Column) -> Column:
    """Parse ``POINT (lon lat)``, ``POINT(lon lat)`` or a bare ``lon lat`` into a point.

    Return null for any other format or for out-of-range coordinates.
    """
    lon = F.regexp_extract(text, _POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(text, _POINT_PATTERN, 2).try_cast("double")
    return F.when(lon.between(-180, 180) & lat.between(-90, 90), point(lon, lat))


def format_point(location: Column) -> Column:
    """Format a point as WKT ``POINT(lon lat)``. Round-trips losslessly through ``parse_point``."""
    lon = location["lon"].cast("string")
    lat = location["lat"].cast("string")
    return F.concat(F.lit("POINT("), lon, F.lit(" "), lat, F.lit(")"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a timestamp. Return null for an invalid date or time.

    Also accepts a ``T`` separator, up to six fractional-second digits and a UTC offset. Values
    without an offset are treated as UTC, regardless of the session time zone.
    """
    trimmed = F.trim(text)
    return (
        F.when(trimmed.rlike(_NAIVE_TIMESTAMP_PATTERN), F.concat(trimmed, F.lit("Z")))
        .when(trimmed.rlike(_OFFSET_TIMESTAMP_PATTERN), trimmed)
        .try_cast("timestamp")
    )
