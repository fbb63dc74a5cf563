"""Streaming ingestion of CSV files into the trip table."""

import time
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, LongType, StructType

from tripgrid.jobs.ingest import stage_files
from tripgrid.sources.csv_files import CsvFiles, scan_lines
from tripgrid.sources.table import Batch, Table
from tripgrid.sources.trip_table import TripTable
from tripgrid.streaming.job import StreamJob

BATCH_LOG_SCHEMA = (
    StructType()
    .add("batch", LongType())
    .add("files", LongType())
    .add("bad_headers", LongType())
    .add("rows_read", LongType())
    .add("rows_blank", LongType())
    .add("rows_rejected", LongType())
    .add("rows_loaded", LongType())
    .add("seconds", DoubleType())
)


class CsvIngest(StreamJob):
    """Appends each new CSV file's trips exactly once and logs batch metrics to ``batch_log``.

    With ``strict``, an invalid timestamp fails its batch and blocks the stream from advancing.
    """

    def __init__(self, spark: SparkSession, target: str, strict: bool = True):
        super().__init__(spark, target)
        self.strict = strict
        self.trips = TripTable(spark, self.target)
        self.batch_log = Table(spark, f"{self.target}/batch_log", BATCH_LOG_SCHEMA)

    def read(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        return scan_lines(reader, landing_path)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.trips.has_batch(batch):
            return
        self.trips.fold_loads()
        start_time = time.monotonic()
        load, report = stage_files(
            CsvFiles(batch_df), self.trips, self.strict, start_time
        )
        metrics = {"batch": batch.number, **asdict(report)}
        log_entry_df = self.spark.range(1, numPartitions=1).select(
            *(F.lit(value).alias(name) for name, value in metrics.items())
        )
        # Commit the trips last, because that commit marks the batch as complete.
        self.batch_log.append_and_fold(log_entry_df, batch)
        self.trips.publish(load, replacing=(), batch=batch)

    def result(self) -> DataFrame:
        return self.trips.read()
