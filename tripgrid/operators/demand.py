"""Trip demand over time.

Window functions here run over daily or per-minute counts, so partition size is bounded by the time
range rather than by the number of trips in a region.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions import clock
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_time_of_day
from tripgrid.operators.weekly import weekly_counts
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.ordering import with_running_total

# Maps each cube dimension to the flag column that marks its subtotal rows.
CUBE_DIMENSIONS = {
    "region": "all_regions",
    "datasource": "all_datasources",
    "time_of_day": "all_times",
}

_MICROS_PER_MINUTE = 60 * clock.MICROS_PER_SECOND


def count_cube(trips: DataFrame) -> DataFrame:
    """Compute trip count, week count and weekly average for every subset of ``CUBE_DIMENSIONS``."""
    subtotal_flags = [
        (F.grouping(name) == 1).alias(flag) for name, flag in CUBE_DIMENSIONS.items()
    ]
    return (
        weekly_counts(with_time_of_day(trips), *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            *subtotal_flags,
            F.sum("weekly_trips").alias("trip_count"),
            # Wrap the week in a struct so that count_distinct includes null.
            F.count_distinct(F.struct("week")).alias("weeks"),
        )
        .withColumn("weekly_avg_trips", F.col("trip_count") / F.col("weeks"))
    )


def weekday_hour_grid(trips: DataFrame) -> DataFrame:
    """Pivot trip counts into 24 hourly rows per region, with one column per weekday."""
    weekdays = [name.lower() for name in clock.WEEKDAYS]
    counts = (
        trips.filter(all_not_null("region", "datetime"))
        .groupBy(
            "region",
            (clock.utc_weekday("datetime") * 24 + clock.utc_hour("datetime")).alias(
                "week_hour"
            ),
        )
        .count()
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_hour", "count"))).alias(
                "trips"
            )
        )
    )
    return counts.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).select(
        "region",
        "hour",
        *(
            F.zeroifnull(F.try_element_at("trips", F.col("hour") + 24 * index)).alias(
                day
            )
            for index, day in enumerate(weekdays)
        ),
    )


def volume_spikes(
    trips: DataFrame, baseline_days: int = 28, factor: float = 3, min_trips: int = 5
) -> DataFrame:
    """Find days on which a region's trip count exceeds ``factor`` times its trailing daily mean.

    A region needs ``baseline_days`` of history first. Days without trips count as zero.
    """
    daily_counts = (
        trips.filter(all_not_null("region", "datetime"))
        .groupBy("region", clock.utc_date("datetime").alias("trip_date"))
        .agg(F.count("*").alias("trip_count"))
    )
    day_window = Window.partitionBy("region").orderBy(F.unix_date("trip_date"))
    baseline_total = F.zeroifnull(
        F.sum("trip_count").over(day_window.rangeBetween(-baseline_days, -1))
    )
    history_days = F.datediff("trip_date", F.min("trip_date").over(day_window))
    return (
        daily_counts.withColumns(
            {"baseline": baseline_total / baseline_days, "_history": history_days}
        )
        .filter(F.col("_history") >= baseline_days)
        .filter(F.col("trip_count") >= min_trips)
        .filter(F.col("trip_count") > factor * F.col("baseline"))
        .drop("_history")
    )


def peak_spans(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """Find each region's busiest span of ``minutes`` that starts at a trip, the earliest if tied.

    Per-minute counts prune most candidate starts. Only trips in the first and last minute of the
    remaining spans are then ordered by exact timestamp, which avoids sorting the full table.
    """
    timestamped_trips = trips.filter(all_not_null("region", "datetime")).select(
        "region",
        "datasource",
        F.unix_micros("datetime").alias("micros"),
        clock.period_index("datetime", 60).alias("minute"),
    )
    # As a span slides through its first minute, trips in that minute leave it and trips in the
    # minute after its last one enter it, each at the same offset within the minute.
    deltas = (
        Lookup.of(_boundary_minutes(timestamped_trips, minutes))
        .join_to(timestamped_trips, ["region", "minute"])
        .withColumn("offset", F.pmod("micros", _MICROS_PER_MINUTE))
        .groupBy("region", "first_minute", "at_least", "offset")
        .agg(F.sum("change").alias("change"), (F.min("change") < 0).alias("is_start"))
    )
    running_totals = with_running_total(
        deltas, "gained", "change", ["offset"], ["region", "first_minute"]
    )
    span_trip_count = F.col("at_least") + F.col("gained") - F.col("change")
    span_start = F.col("first_minute") * _MICROS_PER_MINUTE + F.col("offset")
    peaks = (
        running_totals.filter("is_start")
        .groupBy("region")
        .agg(
            F.min_by(span_start, F.struct(-span_trip_count, span_start)).alias("start")
        )
    )
    return (
        Lookup.of(peaks)
        .join_to(timestamped_trips, ["region"])
        .filter(
            (F.col("micros") - F.col("start")).between(
                0, minutes * _MICROS_PER_MINUTE - 1
            )
        )
        .groupBy("region", F.timestamp_micros("start").alias("peak_start"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("datasource").alias("datasource_count"),
        )
    )


def _boundary_minutes(timestamped_trips: DataFrame, minutes: int) -> DataFrame:
    """Return the two boundary minutes of every span that could be its region's busiest."""
    region_window = Window.partitionBy("region")
    minute_window = region_window.orderBy("first_minute")
    lower_bound = F.sum("count").over(minute_window.rangeBetween(0, minutes - 1))
    upper_bound = F.sum("count").over(minute_window.rangeBetween(0, minutes))
    first_minute = F.col("first_minute")
    boundary_deltas = F.create_map(
        first_minute, F.lit(-1), first_minute + minutes, F.lit(1)
    )
    return (
        timestamped_trips.groupBy("region", F.col("minute").alias("first_minute"))
        .count()
        .withColumns({"at_least": lower_bound, "at_most": upper_bound})
        .withColumn("to_beat", F.max("at_least").over(region_window))
        .filter(F.col("at_most") >= F.col("to_beat"))
        .select(
            "region",
            first_minute,
            "at_least",
            F.explode(boundary_deltas).alias("minute", "change"),
        )
    )
