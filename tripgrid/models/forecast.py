"""Weekly trip forecasts per region."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.weekly import weekly_counts
from tripgrid.scaling.workspace import checkpoint

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.85
# Outlier threshold, in Poisson standard deviations beyond the allowed drift.
MAX_DEVIATIONS = 2.0
# Demand rarely changes by more than this fraction per week. Used to shrink noisy trend estimates.
TYPICAL_WEEKLY_CHANGE = 0.015


def forecast_weeks(region_weeks: DataFrame, cut_off: date, weeks: int = 4) -> DataFrame:
    """Return ``forecast_trips`` for ``weeks`` weeks from ``cut_off``, which must be a Monday.

    ``region_weeks`` holds ``weekly_counts`` by region; only weeks before the cut-off are used. Fits
    a recency-weighted linear trend after replacing outliers, such as festivals and outages, with
    the weighted median. The forecast is the Poisson median of the fitted rate, which minimises
    absolute error.
    """
    if cut_off.weekday() != 0:
        raise ValueError(f"The cut-off must be a Monday, not {cut_off:%A} {cut_off}")
    trends = _fit_linear_trends(_clipped_history(region_weeks, cut_off))
    rate = F.col("level") + F.col("trend") * (F.col("mean_age") + F.col("ahead"))
    poisson_median = F.greatest(F.floor(rate + 1 / 3), F.lit(0.0))
    return trends.withColumn("ahead", F.explode(F.lit(list(range(weeks))))).select(
        "region",
        F.date_add(F.lit(cut_off), 7 * F.col("ahead")).alias("week"),
        poisson_median.alias("forecast_trips"),
    )


def backtest(trips: DataFrame, cut_off: date, weeks: int = 4) -> DataFrame:
    """Run ``forecast_weeks`` as of ``cut_off`` and join each forecast to its ``actual_trips``."""
    counts = checkpoint(
        weekly_counts(trips.filter(all_not_null("region", "datetime")), "region")
    )
    joined = forecast_weeks(counts, cut_off, weeks).join(
        counts, ["region", "week"], "left"
    )
    actual = F.zeroifnull("weekly_trips").alias("actual_trips")
    return joined.select("region", "week", actual, "forecast_trips")


def _clipped_history(region_weeks: DataFrame, cut_off: date) -> DataFrame:
    """Return ``trips``, ``age`` and ``weight`` for each week from a region's first to the cut-off.

    Missing weeks are zero-filled, then outliers are replaced with the weighted median.
    """
    history = region_weeks.filter(F.col("week") < cut_off).withColumn(
        "age", (F.datediff(F.lit(cut_off), "week") / 7).cast("int")
    )
    region_window = Window.partitionBy("region")
    decay_weight = F.pow(WEEKLY_DECAY, "age")
    cumulative_weight = F.sum("weight").over(region_window.orderBy("weekly_trips"))
    median = F.min(F.when(F.col("weight_up_to") >= 0.5, F.col("weekly_trips"))).over(
        region_window
    )
    drift = TYPICAL_WEEKLY_CHANGE * (F.col("age") + 1 / (1 - WEEKLY_DECAY)) * median
    is_inlier = F.abs(
        F.col("weekly_trips") - median
    ) <= drift + MAX_DEVIATIONS * F.sqrt(median + 1)
    return (
        history.groupBy("region")
        .agg(F.explode(F.sequence(F.lit(1), F.max("age"))).alias("age"))
        .join(history, ["region", "age"], "left")
        .fillna(0, ["weekly_trips"])
        .withColumn("weight", decay_weight / F.sum(decay_weight).over(region_window))
        .withColumn("weight_up_to", cumulative_weight)
        .withColumn("trips", F.when(is_inlier, F.col("weekly_trips")).otherwise(median))
    )


def _fit_linear_trends(history: DataFrame) -> DataFrame:
    """Fit each region's ``level`` at ``mean_age`` and weekly ``trend``, shrinking noisy slopes."""
    region_window = Window.partitionBy("region")
    weight = F.col("weight")
    recency = F.col("mean_age") - F.col("age")
    level = F.sum(weight * F.col("trips"))
    age_variance = F.sum(weight * recency**2)
    slope = F.try_divide(F.sum(weight * recency * F.col("trips")), age_variance)
    slope_variance = F.try_divide(
        level * F.sum((weight * recency) ** 2), age_variance**2
    )
    prior_variance = (TYPICAL_WEEKLY_CHANGE * level) ** 2
    trend = F.zeroifnull(
        slope * F.try_divide(prior_variance, prior_variance + slope_variance)
    )
    return (
        history.withColumn("mean_age", F.sum(weight * F.col("age")).over(region_window))
        .groupBy("region", "mean_age")
        .agg(level.alias("level"), trend.alias("trend"))
    )
