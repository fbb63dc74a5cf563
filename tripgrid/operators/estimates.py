"""Approximate aggregates with a fixed shuffle size per group, for when exact ones cost too much."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import trip_distance_km
from tripgrid.functions.grid import tile_index
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.features import with_coordinates, with_week
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.operators.frequency import frequencies
from tripgrid.operators.grouping import with_complete_group_keys
from tripgrid.scaling.workspace import checkpoint_and_measure
from tripgrid.schema import COORDINATES, GROUP_KEYS

LENGTH_QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
HEAVY_GROUP_COUNTERS = 1 << 16


def distinct_routes(trips: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate distinct tile-to-tile routes per region and week. A null week marks the total.

    Weekly HyperLogLog sketches are merged for the region total. Their standard error is
    ``1.04 / sqrt(2 ** sketch_bits)``, which is 1.2% by default.
    """
    route_hash = F.xxhash64(*(tile_index(F.col(name)) for name in COORDINATES))
    weekly_sketches = (
        with_week(
            with_coordinates(
                filter_with_coordinates(trips).filter(
                    all_not_null("region", "datetime")
                )
            )
        )
        .groupBy("region", "week")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(route_hash, sketch_bits).alias("routes"),
        )
    )
    return weekly_sketches.groupingSets(
        [["region", "week"], ["region"]], "region", "week"
    ).agg(
        F.sum("trips").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
    )


def length_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate ``LENGTH_QUANTILES`` per datasource, with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        trip_distance_km(), list(LENGTH_QUANTILES.values()), accuracy
    )
    columns = [
        quantiles[index].alias(name) for index, name in enumerate(LENGTH_QUANTILES)
    ]
    return (
        filter_with_coordinates(trips)
        .groupBy("datasource")
        .agg(F.count("*").alias("trip_count"), *columns)
    )


def heavy_groups(trips: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find groups with at least ``1 / share_denominator`` of the trips with complete group keys.

    The first pass hashes the group keys into a fixed number of counters. A heavy hitter's counter
    must also reach the threshold, so the second pass counts only the groups in those counters. The
    long tail of small groups is never shuffled, and ``estimated_trips`` is exact.
    """
    keyed_trips = with_complete_group_keys(trips).withColumn(
        "counter", F.pmod(F.xxhash64(*GROUP_KEYS), HEAVY_GROUP_COUNTERS)
    )
    counters, metrics = checkpoint_and_measure(
        keyed_trips.groupBy("counter").count(), all_trips=F.zeroifnull(F.sum("count"))
    )
    is_heavy = F.col("count") * share_denominator >= metrics["all_trips"]
    # Safe to broadcast: at most `share_denominator` counters can reach the threshold.
    heavy_counters = F.broadcast(counters.filter(is_heavy))
    return (
        keyed_trips.join(heavy_counters, "counter", "semi")
        .groupBy(*GROUP_KEYS)
        .count()
        .filter(is_heavy)
        .select(*GROUP_KEYS, F.col("count").alias("estimated_trips"))
    )


def frequency_preview(
    trips: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the five frequency tables by sampling a random ``fraction`` of the trips."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    estimated_count = F.round(F.col("trip_count") / fraction).cast("long")
    sample_counts = frequencies(trips.sample(fraction=float(fraction), seed=seed))
    return sample_counts.select(
        "dimension", "label", estimated_count.alias("estimated_trips")
    )
