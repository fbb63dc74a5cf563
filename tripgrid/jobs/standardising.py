"""Build a standardised trip table from raw trips, recording the repairs applied to each row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tripgrid.functions.geo import is_complete
from tripgrid.functions.predicates import all_of
from tripgrid.operators.extents import REGION_RADIUS_KM, region_centres
from tripgrid.operators.quality import has_swapped_axes, spelling_variants, swap_axes
from tripgrid.scaling.joins import Lookup
from tripgrid.schema import ENDPOINTS, TRIP_FIELDS
from tripgrid.sources.trip_table import TripTable

# Maps each repair name to the columns it may modify.
_REPAIR_COLUMNS = {
    "region": ["region"],
    **{
        endpoint: [f"{endpoint}_coord.lon", f"{endpoint}_coord.lat"]
        for endpoint in ENDPOINTS
    },
    "datasource": ["datasource"],
}


def standardise(trips: DataFrame, target_path: str) -> DataFrame:
    """Create or replace the target table with the output of ``repair_trips`` and read it back."""
    table = TripTable(
        trips.sparkSession, target_path, [StructField("repairs", StringType())]
    )
    table.replace(repair_trips(trips))
    return table.read()


def repair_trips(trips: DataFrame, radius_km: float = REGION_RADIUS_KM) -> DataFrame:
    """Standardise spellings, null out placeholder points and fix swapped axes, keeping every trip.

    A point at (0, 0) or with a missing coordinate becomes null. ``repairs`` lists what changed.
    """
    df = trips.select(*TRIP_FIELDS, F.struct(*TRIP_FIELDS).alias("raw"))
    for col_name in ("region", "datasource"):
        standard_col = f"standard_{col_name}"
        variants = spelling_variants(trips, col_name).filter(
            F.col(col_name) != F.col(standard_col)
        )
        df = Lookup.of(variants.select(col_name, standard_col)).join_to(
            df, [col_name], "left"
        )
        df = df.withColumn(col_name, F.coalesce(standard_col, col_name)).drop(
            standard_col
        )

    points = {f"{endpoint}_coord": F.col(f"{endpoint}_coord") for endpoint in ENDPOINTS}
    for col_name, point in points.items():
        is_valid = is_complete(point) & ((point["lon"] != 0) | (point["lat"] != 0))
        df = df.withColumn(col_name, F.when(is_valid, point))
    df = Lookup.of(region_centres(df)).join_to(df, ["region"], "left")
    for col_name, point in points.items():
        is_swapped = has_swapped_axes(point, F.col("centre"), radius_km)
        df = df.withColumn(
            col_name, F.when(is_swapped, swap_axes(point)).otherwise(point)
        )

    repair_labels = (
        F.when(~all_of(F.col(c).eqNullSafe(F.col(f"raw.{c}")) for c in columns), repair)
        for repair, columns in _REPAIR_COLUMNS.items()
    )
    repairs = F.nullif(F.concat_ws(",", *repair_labels), F.lit(""))
    return df.select(*TRIP_FIELDS, repairs.alias("repairs"))
