"""Sessionization of trips by region and datasource."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND, period_index
from tripgrid.functions.predicates import all_not_null

SESSION_KEYS = ("region", "datasource")


def activity_spans(trips: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate trips into partial sessions, one per key and time bucket of ``gap_seconds``.

    A bucket is too short to contain a session boundary. The number of buckets per key is bounded
    by the time range rather than the trip count, which limits skew from hot keys.
    """
    return (
        trips.filter(all_not_null(*SESSION_KEYS, "datetime"))
        .groupBy(*SESSION_KEYS, period_index("datetime", gap_seconds).alias("slot"))
        .agg(
            F.min("datetime").alias("session_start"),
            F.max("datetime").alias("session_end"),
            F.count("*").alias("trip_count"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge spans or sessions that overlap or are at most ``gap_seconds`` apart into sessions."""
    window = Window.partitionBy(*SESSION_KEYS).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    return (
        spans.withColumn("breaks", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("breaks").over(window))
        .groupBy(*SESSION_KEYS, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("trip_count").alias("trip_count"),
        )
        .drop("session")
    )
