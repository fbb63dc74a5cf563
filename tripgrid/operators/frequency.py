"""How trips split by region, datasource, hour, weekday and month.

A trip whose value is null is left out of that dimension only. Months pool all years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import SECONDS_PER_HOUR, period_start
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_calendar
from tripgrid.scaling.ordering import with_row_number

DIMENSIONS = ("region", "datasource", "hour", "day_of_week", "month")


def frequency_table(trips: DataFrame, dimension: str) -> DataFrame:
    """Count trips by ``dimension``. Hours sort chronologically, the rest by descending count."""
    if dimension not in DIMENSIONS:
        raise ValueError(
            f"dimension must be one of {', '.join(DIMENSIONS)}, not {dimension!r}"
        )
    counts = (
        with_calendar(trips).groupBy(dimension).agg(F.count("*").alias("trip_count"))
    )
    sort_keys = (
        [dimension] if dimension == "hour" else [F.desc("trip_count"), dimension]
    )
    return counts.filter(all_not_null(dimension)).orderBy(*sort_keys)


def frequencies(trips: DataFrame) -> DataFrame:
    """Compute all five tables in one scan as (``dimension``, ``label``, ``trip_count``) rows."""
    keys = ("region", "datasource", "datetime")
    # Pre-aggregate by hour so that the calendar columns are derived only once per hour.
    counts = (
        trips.withColumn("datetime", period_start("datetime", SECONDS_PER_HOUR))
        .groupingSets([[key] for key in keys], *keys)
        .agg(F.count("*").alias("trips"))
    )
    return (
        with_calendar(counts)
        .withColumn("hour", F.col("hour").cast("string"))
        .unpivot("trips", list(DIMENSIONS), "dimension", "label")
        .filter(all_not_null("label"))
        .groupBy("dimension", "label")
        .agg(F.sum("trips").alias("trip_count"))
    )


def ranked_frequencies(trips: DataFrame) -> DataFrame:
    """Return ``frequencies`` with a ``row_rank`` per dimension, in ``frequency_table`` order."""
    ranked = with_row_number(
        frequencies(trips), "row_rank", _table_order(), within=["dimension"]
    )
    return ranked.withColumn("row_rank", F.col("row_rank").cast("int"))


def _table_order() -> list[Column]:
    hour = F.when(F.col("dimension") == "hour", F.col("label").try_cast("int"))
    return [hour, F.desc("trip_count"), F.asc("label")]
