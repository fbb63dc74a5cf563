"""Weekly trip counts and averages.

Averages include only weeks with trips, and a partial week counts as a full week.
Trips with a null timestamp are grouped into one additional week.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import BoundingBox
from tripgrid.functions.predicates import any_of, all_not_null
from tripgrid.operators.features import with_cells, with_week
from tripgrid.operators.filters import in_box, in_region, matches_filters
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import ORIGIN_CELL


class Scenario(NamedTuple):
    """A named set of trip filters, matching the arguments of ``weekly_average``."""

    name: str
    box: BoundingBox | None = None
    region: str | None = None
    location_filter: str = "origin"


def weekly_counts(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips by ``week`` and ``keys`` as ``weekly_trips``."""
    return (
        with_week(trips).groupBy("week", *keys).agg(F.count("*").alias("weekly_trips"))
    )


def weekly_counts_per_cell(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Return ``weekly_trips`` for each week and origin cell inside the bounding box."""
    return weekly_counts(with_cells(in_box(trips, box)), *ORIGIN_CELL)


def region_weekly_average(trips: DataFrame, region: str) -> DataFrame:
    """Return one row with the region's weekly average to one decimal, or null if it has no trips."""
    return _rounded_mean(weekly_counts(in_region(trips, region)))


def cell_weekly_average(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Return one row with the weekly average per non-empty origin cell in the box, to one decimal.

    This measures density. For the weekly average of the whole box, use ``weekly_average``.
    """
    return _rounded_mean(weekly_counts_per_cell(trips, box))


def _rounded_mean(counts: DataFrame) -> DataFrame:
    return counts.agg(F.round(F.avg("weekly_trips"), 1).alias("weekly_avg_trips"))


def weekly_average(
    trips: DataFrame,
    box: BoundingBox | None = None,
    region: str | None = None,
    location_filter: str = "origin",
) -> DataFrame:
    """Return one row with the unrounded weekly average of matching trips, or 0.0 if none match."""
    counts = weekly_counts(trips.filter(matches_filters(box, region, location_filter)))
    return counts.agg(F.zeroifnull(F.avg("weekly_trips")).alias("weekly_avg_trips"))


def scenario_averages(trips: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Compute ``weekly_average`` for all scenarios in a single scan, one row per scenario."""
    conditions = [
        matches_filters(scenario.box, scenario.region, scenario.location_filter)
        for scenario in scenarios
    ]
    counts = (
        with_week(trips.filter(any_of(conditions)))
        .groupBy("week")
        .agg(
            F.array(*(F.sum(F.when(condition, 1)) for condition in conditions)).alias(
                "trips"
            )
        )
    )
    results = [
        F.struct(
            F.lit(scenario.name).alias("scenario"),
            F.lit(scenario.region).cast("string").alias("region"),
            F.zeroifnull(F.avg(F.col("trips")[index])).alias("weekly_avg_trips"),
        )
        for index, scenario in enumerate(scenarios)
    ]
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))


def averages_per_region(region_weekly_counts: DataFrame) -> DataFrame:
    """Compute each region's weekly average and busiest week from ``weekly_counts`` by region."""
    busiest = F.min(
        F.when(
            all_not_null("week"),
            F.struct(-F.col("weekly_trips"), "week", "weekly_trips"),
        )
    )
    return (
        region_weekly_counts.filter(all_not_null("region"))
        .groupBy("region")
        .agg(
            F.sum("weekly_trips").alias("trip_count"),
            F.count("*").alias("weeks"),
            F.round(F.avg("weekly_trips"), 1).alias("weekly_avg_trips"),
            busiest["week"].alias("busiest_week"),
            busiest["weekly_trips"].alias("busiest_week_trips"),
        )
    )


def region_trends(trips: DataFrame) -> DataFrame:
    """Return each region's weekly count, week-over-week growth, four-week moving average and rank."""
    counts = checkpoint(
        weekly_counts(trips.filter(all_not_null("region", "datetime")), "region")
    )
    region_window = Window.partitionBy("region").orderBy(F.unix_date("week"))
    previous_count = F.zeroifnull(
        F.sum("weekly_trips").over(region_window.rangeBetween(-7, -7))
    )
    trends = counts.select(
        "region",
        "week",
        "weekly_trips",
        previous_count.alias("previous_week_trips"),
        F.try_divide(F.col("weekly_trips") - previous_count, previous_count).alias(
            "growth"
        ),
        (F.sum("weekly_trips").over(region_window.rangeBetween(-21, 0)) / 4).alias(
            "avg_four_weeks"
        ),
    )
    # Rank distinct counts: a week with n trips can have n regions but at most sqrt(2n) such counts.
    rank_window = Window.partitionBy("week").orderBy(F.desc("weekly_trips"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        counts.groupBy("week", "weekly_trips")
        .count()
        .select("week", "weekly_trips", rank.cast("int").alias("region_rank"))
    )
    return trends.join(ranks, ["week", "weekly_trips"]).select(
        *trends.columns, "region_rank"
    )
