"""Readers for the input datasets, each a file or directory at ``<data_dir>/<dataset>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripgrid import schema


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned trip history. Trips have no ID, and identical rows are separate trips."""
    return _read(spark, data_dir, "raw_trips", schema.TRIP_SCHEMA)


def trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly delivered records, which are split into fields but not cleaned."""
    return _read(spark, data_dir, "trip_feed", schema.FEED_SCHEMA)


def trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV file metadata, one row per delivery. File names repeat when files are re-sent."""
    return _read(spark, data_dir, "trip_files", schema.FILE_SCHEMA)


def trip_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return _read(spark, data_dir, "trip_file_lines", schema.FILE_LINE_SCHEMA)


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved parameters for the weekly average report."""
    return _read(spark, data_dir, "report_requests", schema.REQUEST_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, name: str, dataset_schema: StructType
) -> DataFrame:
    return spark.read.schema(dataset_schema).parquet(f"{data_dir}/{name}.parquet")
