"""Streaming jobs that maintain aggregates incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType

from tripgrid.functions.clock import MICROS_PER_SECOND, SECONDS_PER_HOUR, period_start
from tripgrid.functions.parsing import parse_time
from tripgrid.functions.predicates import all_not_null
from tripgrid.jobs.group_merging import GroupTotals
from tripgrid.operators import regions, saved_requests, weekly
from tripgrid.operators.cleaning import clean_records
from tripgrid.scaling.joins import broadcast_if_small
from tripgrid.schema import FEED_SCHEMA, TRIP_SCHEMA
from tripgrid.sources.table import Batch, Table
from tripgrid.sources.totals_table import TotalsTable, make_sum_combiner
from tripgrid.streaming.job import StreamJob

REGION_WEEK_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("week", DateType())
    .add("weekly_trips", LongType())
)
REGION_ACTIVITY_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("trip_count", LongType())
    .add("datasource", StringType())
    .add("datetime", TimestampType())
)
REGION_HOUR_SCHEMA = (
    StructType()
    .add("region", StringType())
    .add("hour_start", TimestampType())
    .add("on_time_trips", LongType())
    .add("late_trips", LongType())
)
BOX_WINDOW_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("window_start", TimestampType())
    .add("trip_count", LongType())
)
QUARANTINE_SCHEMA = StructType([*FEED_SCHEMA]).add("reason", StringType())


class LiveGroups(StreamJob):
    """Maintains the table of similar-trip groups from incoming feed records."""

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = GroupTotals(spark, self.target)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.merge(clean_records(batch_df), batch)

    def result(self) -> DataFrame:
        return self.table.groups().drop("outcome")


class LiveWeeklyAverages(StreamJob):
    """Maintains average weekly trips per region. A late trip updates its event-time week."""

    input_schema = TRIP_SCHEMA

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        combine = make_sum_combiner(["region", "week"])
        self.table = TotalsTable(spark, self.target, REGION_WEEK_SCHEMA, combine)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        counts_df = weekly.weekly_counts(
            batch_df.filter(all_not_null("region")), "region"
        )
        self.table.append_and_fold(counts_df, batch)

    def result(self) -> DataFrame:
        averages_df = weekly.averages_per_region(self.table.totals())
        return averages_df.select("region", "trip_count", "weeks", "weekly_avg_trips")


class LiveRegionBoard(StreamJob):
    """Ranks regions by trip count and tracks the datasource of each region's latest trip."""

    input_schema = TRIP_SCHEMA

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        combine = regions.combine_region_activity
        self.table = TotalsTable(spark, self.target, REGION_ACTIVITY_SCHEMA, combine)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append_and_fold(
            regions.region_activity(batch_df.filter(all_not_null("region"))), batch
        )

    def result(self) -> DataFrame:
        return regions.region_board(self.table.totals())


class LiveHourlyCounts(StreamJob):
    """Counts trips per region in hourly tumbling windows, from incoming feed records.

    A window closes ``grace_hours`` after it ends. Records received later are counted separately and
    quarantined in ``set_aside``, which also holds records without a valid timestamp. Lateness is
    based on each record's ``received_at``, so it is independent of batch boundaries and processing time.
    """

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, target: str, grace_hours: float = 24):
        super().__init__(spark, target)
        self.grace_hours = grace_hours
        combine = make_sum_combiner(["region", "hour_start"])
        self.table = TotalsTable(spark, self.target, REGION_HOUR_SCHEMA, combine)
        self.set_aside = Table(spark, f"{self.target}/set_aside", QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        cutoff_micros = round(
            (1 + self.grace_hours) * SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("hour_start") > cutoff_micros
        )
        hour_start = period_start(parse_time(F.col("datetime")), SECONDS_PER_HOUR)
        windowed_df = batch_df.withColumn("hour_start", hour_start)
        counts_df = windowed_df.groupBy("region", "hour_start").agg(
            F.count_if(~is_late).alias("on_time_trips"),
            F.count_if(is_late).alias("late_trips"),
        )
        self.table.append_and_fold(counts_df.filter(all_not_null("hour_start")), batch)
        reason = F.when(F.isnull("hour_start"), "undated").when(is_late, "late")
        quarantined_df = windowed_df.withColumn("reason", reason).filter(
            all_not_null("reason")
        )
        self.set_aside.append_and_fold(quarantined_df, batch)

    def result(self) -> DataFrame:
        return self.table.totals()


class LiveBoxDemand(StreamJob):
    """Maintains rolling 24-hour demand in each saved request's bounding box, from feed records."""

    input_schema = FEED_SCHEMA

    def __init__(self, spark: SparkSession, target: str, requests_df: DataFrame):
        super().__init__(spark, target)
        boxes_df = requests_df.select("request_id", *saved_requests.BOUNDS)
        self.index = broadcast_if_small(saved_requests.box_index(boxes_df))
        combine = make_sum_combiner(["request_id", "window_start"])
        self.table = TotalsTable(spark, self.target, BOX_WINDOW_SCHEMA, combine)

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        demand_df = saved_requests.box_demand(clean_records(batch_df), self.index)
        self.table.append_and_fold(demand_df, batch)

    def result(self) -> DataFrame:
        return self.table.totals()
