"""Builders for small test inputs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import rows_of
from tripgrid import schema
from tripgrid.functions.geo import KM_PER_DEGREE
from tripgrid.nearby.search import DENSE_TILE_THRESHOLD_KEY
from tripgrid.scaling.joins import BROADCAST_LIMIT_SETTING
from tripgrid.sources.table import Table

HEADER = "region,origin_coord,destination_coord,datetime,datasource"
MONDAY_NOON = datetime(2024, 5, 6, 12)

# Simulate large inputs: no partition coalescing, no broadcast joins and a low dense-tile threshold.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
    DENSE_TILE_THRESHOLD_KEY: "6",
}

DATASET_SCHEMAS = {
    "raw_trips": schema.TRIP_SCHEMA,
    "trip_feed": schema.FEED_SCHEMA,
    "trip_files": schema.FILE_SCHEMA,
    "trip_file_lines": schema.FILE_LINE_SCHEMA,
    "report_requests": schema.REQUEST_SCHEMA,
}


class Trip(NamedTuple):
    """A trip record with ``(lon, lat)`` points and a naive UTC timestamp."""

    region: str | None = "Prague"
    origin: tuple | None = (14.4, 50.1)
    destination: tuple | None = (14.5, 50.0)
    time: datetime | None = MONDAY_NOON
    datasource: str | None = "cab"


def default_time_plus(**duration: float) -> datetime:
    """Return the default trip timestamp plus the given duration."""
    return MONDAY_NOON + timedelta(**duration)


def north_of(point: tuple, metres: float) -> tuple:
    """Return the point shifted north by ``metres``."""
    return point[0], point[1] + metres / 1000 / KM_PER_DEGREE


def to_raw_record(trip: Trip) -> tuple:
    """Serialize a trip to the five string fields of a raw record."""
    wkt_points = (point and f"POINT ({point[0]} {point[1]})" for point in trip[1:3])
    return trip.region, *wkt_points, trip.time and str(trip.time), trip.datasource


def to_csv_line(trip: Trip) -> str:
    """Serialize a trip to a CSV line in ``HEADER`` column order."""
    return ",".join(field or "" for field in to_raw_record(trip))


def write_csv(path: Path, *records: str | Trip, header: str = HEADER) -> str:
    """Write a CSV file and return its parent directory."""
    lines = [
        record if isinstance(record, str) else to_csv_line(record) for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")
    return str(path.parent)


def make_arrow_table(rows: Sequence[tuple], spark_schema: StructType) -> pa.Table:
    """Build an Arrow table. Arrow treats naive timestamps as UTC in any system time zone."""
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Sequence[tuple], spark_schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from rows and a ``StructType`` or DDL schema."""
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(make_arrow_table(rows, spark_schema), spark_schema)


def make_trips_df(spark: SparkSession, trips: Sequence[Trip]) -> DataFrame:
    """Build a DataFrame of trips."""
    return make_df(spark, trips, schema.TRIP_SCHEMA)


def collect_trips(df: DataFrame) -> list[Trip]:
    """Collect a DataFrame as ``Trip`` records in a deterministic order."""
    trips = (
        Trip(
            region,
            *(point and (point["lon"], point["lat"]) for point in points),
            time,
            source,
        )
        for region, *points, time, source in rows_of(df.select(*schema.TRIP_FIELDS))
    )
    return sort_trips(trips)


def sort_trips(trips) -> list[Trip]:
    """Sort trips in the order used by ``collect_trips``."""
    return sorted(trips, key=repr)


def write_datasets(output_dir: Path, **datasets: Sequence[tuple]) -> str:
    """Write every input dataset to Parquet, empty by default, and return the directory."""
    for name, spark_schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), spark_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_publish(fail_on_attempt: int = 1) -> Iterator[None]:
    """Raise ``Stopped`` just before the given publish attempt, counted across tables."""
    original_publish = Table.publish
    attempts = count(1)

    def publish_or_fail(*args, **kwargs):
        if next(attempts) == fail_on_attempt:
            raise Stopped("stopped before publishing")
        original_publish(*args, **kwargs)

    with patch.object(Table, "publish", publish_or_fail):
        yield
