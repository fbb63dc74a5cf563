"""Data quality checks for raw records and stored trips."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND
from tripgrid.functions.geo import distance_km, point
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.cleaning import INVALID_FLAG_COLUMNS, clean_and_flag
from tripgrid.operators.extents import REGION_RADIUS_KM, with_region_centre
from tripgrid.operators.features import flatten
from tripgrid.scaling.ordering import aggregate_with_median
from tripgrid.scaling.workspace import checkpoint
from tripgrid.schema import TRIP_VALUES

# Maps each parsed field to its column name suffix in the quality report.
_FIELD_LABELS = {
    "origin_coord": "origins",
    "destination_coord": "destinations",
    "datetime": "times",
}


def feed_quality(feed: DataFrame) -> DataFrame:
    """Compute data quality metrics per datasource.

    Reports the median delay and counts of records, missing and invalid fields, and future
    timestamps.
    """
    delay = (
        F.unix_micros("received_at") - F.unix_micros("datetime")
    ) / MICROS_PER_SECOND
    checks = {
        "missing_regions": F.isnull("region"),
        **{
            f"missing_{label}": F.isnull(field) & ~F.col(INVALID_FLAG_COLUMNS[field])
            for field, label in _FIELD_LABELS.items()
        },
        **{
            f"invalid_{label}": F.col(INVALID_FLAG_COLUMNS[field])
            for field, label in _FIELD_LABELS.items()
        },
        "future_times": delay < 0,
    }
    # The median takes two passes; checkpoint the narrow check results to avoid parsing twice.
    check_results = checkpoint(
        clean_and_flag(feed).select(
            "datasource",
            delay.alias("delay"),
            *(check.alias(name) for name, check in checks.items()),
        )
    )
    counts = [
        F.count("*").alias("records"),
        *(F.count_if(name).alias(name) for name in checks),
    ]
    metrics = aggregate_with_median(check_results, ["datasource"], "delay", *counts)
    return metrics.withColumnRenamed("median", "median_delay_seconds")


def find_duplicates(trips: DataFrame) -> DataFrame:
    """Return the trips that occur more than once, with their number of ``copies``."""
    counts = flatten(trips).groupBy(*TRIP_VALUES).agg(F.count("*").alias("copies"))
    return counts.where(F.col("copies") > 1)


def find_location_outliers(
    trips: DataFrame, radius_km: float = REGION_RADIUS_KM
) -> DataFrame:
    """Return trips starting beyond ``radius_km`` from their region's centre, with ``distance_km``.

    ``axes_swapped`` flags origins that fall within the radius if latitude and longitude are swapped.
    """
    is_swapped = has_swapped_axes(F.col("origin_coord"), F.col("centre"), radius_km)
    return (
        with_region_centre(trips)
        .where(F.col("distance_km") > radius_km)
        .select(*trips.columns, "distance_km", is_swapped.alias("axes_swapped"))
    )


def swap_axes(location: Column) -> Column:
    """Return the point with latitude and longitude swapped."""
    return point(location["lat"], location["lon"])


def has_swapped_axes(location: Column, centre: Column, radius_km: float) -> Column:
    """Check whether a point is within ``radius_km`` of the centre only after swapping its axes."""
    is_inside_when_swapped = distance_km(swap_axes(location), centre) <= radius_km
    is_outlier = distance_km(location, centre) > radius_km
    return is_outlier & location["lon"].between(-90, 90) & is_inside_when_swapped


def spelling_variants(trips: DataFrame, column: str = "region") -> DataFrame:
    """Map each distinct spelling in ``column`` to its most frequent variant, ``standard_<column>``.

    Variants of the same name differ only in case, Unicode form or extra spaces.
    """
    spellings = checkpoint(
        trips.where(all_not_null(column))
        .groupBy(column)
        .agg(F.count("*").alias("trip_count"))
        .withColumn("name", _normalise_name(F.col(column)))
    )
    canonical_names = spellings.groupBy("name").agg(
        F.min_by(column, F.struct(-F.col("trip_count"), column)).alias(
            f"standard_{column}"
        ),
        F.sum("trip_count").alias("name_trips"),
    )
    return spellings.join(canonical_names, "name").drop("name")


def _normalise_name(spelling: Column) -> Column:
    # Spark has no Unicode normalisation. The UDF processes distinct spellings, not every trip.
    @F.pandas_udf("string")
    def normalise_text(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return F.regexp_replace(F.trim(normalise_text(spelling)), " +", " ")
