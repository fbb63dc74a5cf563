"""Streaming deduplication of retransmitted feed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tripgrid.functions.clock import utc_date
from tripgrid.functions.parsing import parse_time
from tripgrid.scaling.joins import null_safe_join
from tripgrid.scaling.workspace import checkpoint_and_measure
from tripgrid.schema import FEED_SCHEMA, TRIP_FIELDS
from tripgrid.sources.table import Batch, Table, partition_name
from tripgrid.streaming.job import StreamJob

DEDUPLICATED_RECORD_SCHEMA = StructType([*FEED_SCHEMA]).add("trip_date", DateType())


class FirstRecords(StreamJob):
    """Deduplicates feed records on the five raw trip fields, keeping the first to arrive.

    Duplicates are dropped however late they arrive. They share the same event time, so each batch
    is compared only with the existing records in its own date partitions.
    """

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = Table(
            spark, self.target, DEDUPLICATED_RECORD_SCHEMA, partition_by="trip_date"
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.has_batch(batch):
            return
        deduplicated_df, metrics = checkpoint_and_measure(
            batch_df.groupBy(*TRIP_FIELDS)
            .agg(F.min(F.struct("received_at", "batch_id", "row_no")).alias("arrival"))
            .select("arrival.*", *TRIP_FIELDS)
            .withColumn("trip_date", utc_date(parse_time(F.col("datetime")))),
            days=F.collect_set(partition_name(F.col("trip_date"))),
        )
        self.table.fold_loads()
        existing_df = self.table.read(metrics["days"]).select(*TRIP_FIELDS)
        self.table.append(
            null_safe_join(deduplicated_df, existing_df, TRIP_FIELDS, "anti"), batch
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("trip_date")
