"""Low-cardinality trip features for count-based models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND
from tripgrid.functions.geo import trip_distance_km
from tripgrid.functions.predicates import all_of

MAX_DECIMALS = 9


def length_band() -> Column:
    """Bucket trip length on a log scale, two buckets per doubling. Bucket 0 is up to 40 metres."""
    return F.floor(2 * F.log2(1 + 10 * trip_distance_km()))


def coordinate_decimals() -> Column:
    """Return the number of decimal places in a reported point, capped at ``MAX_DECIMALS``."""
    location = F.coalesce("origin_coord", "destination_coord")
    decimals = F.when(location.isNull(), None)
    for digits in range(MAX_DECIMALS):
        scale = 10.0**digits
        is_exact = all_of(
            F.rint(location[x] * scale) / scale == location[x] for x in ("lon", "lat")
        )
        decimals = decimals.when(is_exact, digits)
    return decimals.otherwise(MAX_DECIMALS)


def clock_step() -> Column:
    """Return the timestamp precision: 60 for whole minutes, 1 for whole seconds, 0 for finer."""
    micros_past_minute = F.pmod(F.unix_micros("datetime"), 60 * MICROS_PER_SECOND)
    is_whole_second = micros_past_minute % MICROS_PER_SECOND == 0
    return F.when(micros_past_minute == 0, 60).otherwise(is_whole_second.cast("int"))
