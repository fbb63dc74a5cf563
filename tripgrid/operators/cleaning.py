"""Parse raw text records into typed trips."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.parsing import parse_point, parse_time, format_point
from tripgrid.scaling.projection import with_columns_no_pushdown
from tripgrid.schema import ENDPOINTS

# Maps each parsed field to the flag column that marks it as present but unparseable.
INVALID_FLAG_COLUMNS = {
    "origin_coord": "invalid_origin",
    "destination_coord": "invalid_destination",
    "datetime": "invalid_time",
}
_PARSERS = {
    "origin_coord": parse_point,
    "destination_coord": parse_point,
    "datetime": parse_time,
}


def clean_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse both points and the timestamp of every record. Other columns pass through.

    Invalid values become null and their records are kept. With ``strict``, an invalid timestamp
    fails the job instead, because the trip would otherwise be silently stored without a date.
    """
    parsed = _with_parsed_fields(records, INVALID_FLAG_COLUMNS)
    values = {name: F.col(f"_{name}") for name in INVALID_FLAG_COLUMNS}
    if strict:
        parse_error = F.raise_error(
            F.format_string("Invalid trip time '%s'", "datetime")
        )
        values["datetime"] = F.coalesce(
            values["datetime"], F.when(F.col("datetime").isNotNull(), parse_error)
        )
    return parsed.withColumns(values).select(*records.columns)


def clean_and_flag(records: DataFrame) -> DataFrame:
    """Parse leniently and add ``INVALID_FLAG_COLUMNS`` to tell invalid values from missing ones."""
    flags = {
        flag: F.col(name).isNotNull() & F.isnull(f"_{name}")
        for name, flag in INVALID_FLAG_COLUMNS.items()
    }
    values = {name: F.col(f"_{name}") for name in INVALID_FLAG_COLUMNS}
    parsed = _with_parsed_fields(records, INVALID_FLAG_COLUMNS)
    return parsed.withColumns(flags | values).select(*records.columns, *flags)


def clean_endpoints(records: DataFrame) -> DataFrame:
    """Parse only the origin and destination, so the timestamp column can be pruned."""
    values = {
        f"{endpoint}_coord": F.col(f"_{endpoint}_coord") for endpoint in ENDPOINTS
    }
    return (
        _with_parsed_fields(records, values)
        .withColumns(values)
        .select(*records.columns)
    )


def _with_parsed_fields(records: DataFrame, field_names: Iterable[str]) -> DataFrame:
    return with_columns_no_pushdown(
        records, {f"_{name}": _PARSERS[name](F.col(name)) for name in field_names}
    )


def with_time_status(records: DataFrame) -> DataFrame:
    """Parse ``datetime`` and add its ``status``: ``ok``, ``missing`` or ``invalid``."""
    status = (
        F.when(F.isnull("datetime"), "missing")
        .when(F.isnull("_time"), "invalid")
        .otherwise("ok")
    )
    return (
        records.withColumn("_time", parse_time(F.col("datetime")))
        .withColumns({"status": status, "datetime": F.col("_time")})
        .drop("_time")
    )


def with_wkt_points(trips: DataFrame) -> DataFrame:
    """Add ``origin_wkt`` and ``destination_wkt``, the points as normalised well-known text."""
    return trips.withColumns(
        {
            f"{endpoint}_wkt": format_point(F.col(f"{endpoint}_coord"))
            for endpoint in ENDPOINTS
        }
    )
