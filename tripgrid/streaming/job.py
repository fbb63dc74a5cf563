"""Base class for streaming jobs: a file source, checkpointing, and exactly-once micro-batches.

Trips are counted however late they arrive, so no watermark can bound Spark's state store.
Jobs keep their state in their output tables instead, and each batch writes only its changes.
A table commits the new rows and the batch number atomically, so a batch that Spark retries
after a restart is detected and skipped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tripgrid.scaling.settings import limit_listing_parallelism
from tripgrid.sources.table import Batch

MAX_BATCH_BYTES = 64 << 30

# By default Spark ignores files a week older than the newest one, and moved files keep their mtime.
_UNLIMITED_FILE_AGE = f"{1 << 62}ms"


class StreamJob(ABC):
    """Incrementally updates the table at ``target``. The checkpoint is stored in the same folder."""

    input_schema: StructType

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = str(target).rstrip("/")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all batches processed so far."""

    def read(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        """Read the Parquet files under ``landing_path`` as a streaming DataFrame."""
        return reader.schema(self.input_schema).parquet(
            str(landing_path), recursiveFileLookup=True
        )

    def start(
        self,
        landing_path: str,
        every: str | None = None,
        max_batch_bytes: int | None = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start a streaming query over new files under ``landing_path``.

        ``every`` sets the trigger interval; without it, the query uses the available-now trigger.
        Each batch contains whole files up to ``max_batch_bytes``, and at least one file.
        """
        reader = self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.read(reader, landing_path).writeStream.foreachBatch(
            lambda batch_df, batch_number: self.apply(
                batch_df, Batch("stream", batch_number)
            )
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.target}/checkpoint"
        )

    def catch_up(
        self, landing_path: str, max_batch_bytes: int | None = MAX_BATCH_BYTES
    ) -> None:
        """Process files added since the last run, then stop. Raises if a batch fails."""
        with limit_listing_parallelism(self.spark):
            self.start(landing_path, max_batch_bytes=max_batch_bytes).awaitTermination()
