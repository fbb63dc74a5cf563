"""Explicit schemas for the inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

POINT = StructType().add("lon", DoubleType()).add("lat", DoubleType())

TRIP_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("origin_coord", POINT)
    .add("destination_coord", POINT)
    .add("datetime", TimestampType())
    .add("datasource", StringType())
)

# A record is a raw trip as delivered: the same five fields, as unparsed strings.
RECORD_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("origin_coord", StringType())
    .add("destination_coord", StringType())
    .add("datetime", StringType())
    .add("datasource", StringType())
)

ARRIVAL_SCHEMA = (
    StructType()
    .add("batch_id", LongType())
    .add("row_no", LongType())
    .add("received_at", TimestampType())
)

FEED_SCHEMA = StructType([*ARRIVAL_SCHEMA, *RECORD_SCHEMA])

FILE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("file_name", StringType())
    .add("received_at", TimestampType())
)

FILE_LINE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("region", StringType())
    .add("min_lat", DoubleType())
    .add("max_lat", DoubleType())
    .add("min_lon", DoubleType())
    .add("max_lon", DoubleType())
    .add("location_filter", StringType())
)

GROUP_KEY_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("time_of_day", StringType())
    .add("origin_latitude", DoubleType())
    .add("origin_longitude", DoubleType())
    .add("destination_latitude", DoubleType())
    .add("destination_longitude", DoubleType())
)

GROUPED_SCHEMA = (
    StructType([*GROUP_KEY_SCHEMA])
    .add("trip_count", LongType())
    .add("datasources", StringType())
)

ENDPOINTS = ("origin", "destination")
TRIP_FIELDS = tuple(TRIP_SCHEMA.names)
GROUP_KEYS = tuple(GROUP_KEY_SCHEMA.names)

# The *_lon and *_lat columns are unrounded; *_latitude and *_longitude identify grid cells.
COORDINATES = ("origin_lon", "origin_lat", "destination_lon", "destination_lat")
ORIGIN_CELL = ("origin_latitude", "origin_longitude")
DESTINATION_CELL = ("destination_latitude", "destination_longitude")
CELLS = (*ORIGIN_CELL, *DESTINATION_CELL)

# The seven columns that form a trip's deduplication key.
TRIP_VALUES = ("region", *COORDINATES, "datetime", "datasource")
