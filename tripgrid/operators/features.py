"""Feature columns derived from a trip's coordinates and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import clock
from tripgrid.functions.grid import cell
from tripgrid.schema import ENDPOINTS, TRIP_VALUES


def with_coordinates(trips: DataFrame) -> DataFrame:
    """Add the four unrounded coordinates. Both coordinates of a null point are null."""
    return trips.withColumns(
        {
            f"{endpoint}_{axis}": F.col(f"{endpoint}_coord.{axis}")
            for endpoint in ENDPOINTS
            for axis in ("lon", "lat")
        }
    )


def flatten(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the seven scalar columns of each trip, followed by ``extra_columns``."""
    return with_coordinates(trips).select(*TRIP_VALUES, *extra_columns)


def with_cells(trips: DataFrame) -> DataFrame:
    """Add the latitude and longitude of the origin and destination grid cells."""
    return trips.withColumns(
        {
            f"{endpoint}_{name}": cell(F.col(f"{endpoint}_coord.{axis}"))
            for endpoint in ENDPOINTS
            for name, axis in (("latitude", "lat"), ("longitude", "lon"))
        }
    )


def with_time_of_day(trips: DataFrame) -> DataFrame:
    """Add ``time_of_day``."""
    return trips.withColumn("time_of_day", clock.time_of_day("datetime"))


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add ``hour``, the weekday name ``day_of_week`` and the month name ``month``."""
    return trips.withColumns(
        {
            "hour": clock.utc_hour("datetime"),
            "day_of_week": clock.weekday_name("datetime"),
            "month": clock.month_name("datetime"),
        }
    )


def with_week(trips: DataFrame) -> DataFrame:
    """Add ``week``, the Monday of the trip's week, or null if the trip has no timestamp."""
    return trips.withColumn("week", clock.utc_week("datetime"))


def with_features(trips: DataFrame) -> DataFrame:
    """Add the grid cells, time of day, calendar columns, week and ``week_label``."""
    enriched = with_week(with_calendar(with_time_of_day(with_cells(trips))))
    return enriched.withColumn("week_label", clock.week_label(F.col("week")))
