"""Incremental sessionization of trips that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from tripgrid.functions.clock import SECONDS_PER_DAY
from tripgrid.operators.sessions import SESSION_KEYS, activity_spans, merge_spans
from tripgrid.scaling.workspace import checkpoint_and_measure
from tripgrid.schema import TRIP_SCHEMA
from tripgrid.sources.table import Batch, Table, partition_names
from tripgrid.streaming.job import StreamJob

# Sessions are partitioned by end time into periods of this length.
PERIOD_SECONDS = 14 * SECONDS_PER_DAY

SESSION_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("datasource", StringType())
    .add("session_start", TimestampType())
    .add("session_end", TimestampType())
    .add("trip_count", LongType())
    .add("period", LongType())
)


class LiveSessions(StreamJob):
    """Sessionizes trips per region and datasource, with at most ``gap_seconds`` between trips.

    A late trip may bridge two existing sessions, in which case the merged session replaces both.
    """

    input_schema = TRIP_SCHEMA

    def __init__(self, spark: SparkSession, target: str, gap_seconds: int = 30 * 60):
        if not 0 < gap_seconds <= SECONDS_PER_DAY:
            raise ValueError(
                f"gap_seconds must be positive and at most a day, not {gap_seconds}"
            )
        super().__init__(spark, target)
        self.gap_seconds = gap_seconds
        self.table = Table(
            spark, self.target, SESSION_SCHEMA, "period", cluster_by=SESSION_KEYS
        )

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        if self.table.has_batch(batch):
            return
        spans_df, metrics = checkpoint_and_measure(
            activity_spans(batch_df, self.gap_seconds),
            earliest=F.collect_set(_period("session_start", -self.gap_seconds)),
            latest=F.collect_set(_period("session_end", self.gap_seconds)),
        )
        periods = self._periods_to_rewrite({*metrics["earliest"], *metrics["latest"]})
        existing_df = self.table.read(periods).drop("period")
        sessions_df = merge_spans(existing_df.unionByName(spans_df), self.gap_seconds)
        output_df = sessions_df.withColumn("period", _period("session_end"))
        self.table.replace_partitions(output_df, periods, batch)

    def result(self) -> DataFrame:
        return self.table.read().drop("period")

    def _periods_to_rewrite(self, affected_periods: set[int]) -> set[str]:
        """Return the affected periods, plus later periods with sessions that overlap them."""
        partitions = {str(period) for period in affected_periods}
        later_partitions = [
            name
            for name in set(self.table.partitions) - partitions
            if any(period < int(name) for period in affected_periods)
        ]
        if not later_partitions:
            return partitions
        start = _period("session_start")
        end = F.col("period")
        overlaps = F.exists(
            F.lit(sorted(affected_periods)), lambda period: period.between(start, end)
        )
        overlapping_df = self.table.read(later_partitions).filter(
            (start < end) & overlaps
        )
        return partitions.union(partition_names(overlapping_df, end))


def _period(timestamp_col: str, offset_seconds: int = 0) -> Column:
    return F.floor((F.unix_seconds(timestamp_col) + offset_seconds) / PERIOD_SECONDS)
