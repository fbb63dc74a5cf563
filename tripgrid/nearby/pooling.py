"""Greedy matching of trips that could have shared a vehicle."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND
from tripgrid.graph.matching import greedy_matching, drop_matched
from tripgrid.nearby.search import SearchResult, pairs_in_tiles, search
from tripgrid.nearby.simultaneous import pair_simultaneous
from tripgrid.nearby.spots import (
    END_AXES,
    SIMILAR,
    SPACE_TIME_COLUMNS,
    ProximityThreshold,
    to_search_points,
    placeable,
)
from tripgrid.scaling.ordering import with_position
from tripgrid.scaling.workspace import checkpoint

# Duplicates are matched as ordinary candidates only up to this mean number of copies per rider.
_MAX_MEAN_COPIES = 4
# If there are dense tiles, match first with the time threshold divided by this factor.
_GAP_RATIO = 32
# Trips that start within the same block of this width are matched in the same task where possible.
_DISTRICT_KM = 100


def pool_pairs(
    trips: DataFrame, keys: Sequence[str], threshold: ProximityThreshold = SIMILAR
) -> DataFrame:
    """Pair nearby trips by ascending time gap, using each trip at most once.

    ``keys`` identify a trip, and their sort order breaks ties. Each output row has the keys of the
    trip that sorts first, those of its partner as ``partner_<key>``, and ``gap_seconds``.
    """
    riders = with_position(
        checkpoint(placeable(trips).select(*keys, *SPACE_TIME_COLUMNS)), "id", keys
    )
    pairs = _match_riders(riders.withColumn("weight", F.lit(1)), threshold)
    partner_keys = [f"partner_{key}" for key in keys]
    key_lookup = riders.select("id", *keys)
    return (
        pairs.join(key_lookup.toDF("smaller", *keys), "smaller")
        .join(key_lookup.toDF("greater", *partner_keys), "greater")
        .select(
            *keys,
            *partner_keys,
            (F.col("cost") / MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def _match_riders(riders: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Match riders directly, or in stages if duplicates or dense tiles yield too many candidates.

    Greedy matching takes shorter gaps first, so they can be matched separately. The unmatched
    riders have no neighbours within the shorter gap, which bounds their candidates for the longer.
    """
    if not _has_many_duplicates(riders):
        search_result = search(to_search_points(riders), threshold)
        if search_result.crowd is None:
            return _match_candidates(search_result, threshold)
    simultaneous_pairs = checkpoint(pair_simultaneous(riders, threshold))
    unmatched = checkpoint(drop_matched(riders, simultaneous_pairs, "id"))
    return simultaneous_pairs.unionByName(_pair_by_gap(unmatched, threshold))


def _has_many_duplicates(riders: DataFrame) -> bool:
    group_sizes = riders.groupBy(*SPACE_TIME_COLUMNS).count()
    return bool(
        group_sizes.agg(
            F.sum(F.pow("count", 2)) > _MAX_MEAN_COPIES * F.sum("count")
        ).first()[0]
    )


def _pair_by_gap(riders: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    search_result = search(to_search_points(riders), threshold)
    if search_result.crowd is None or threshold.micros < _GAP_RATIO:
        return _match_candidates(search_result, threshold)
    short_gap_pairs = _pair_by_gap(
        riders, replace(threshold, seconds=threshold.seconds / _GAP_RATIO)
    )
    unmatched = checkpoint(drop_matched(riders, short_gap_pairs, "id"))
    return short_gap_pairs.unionByName(
        _match_candidates(search(to_search_points(unmatched), threshold), threshold)
    )


def _match_candidates(
    search_result: SearchResult, threshold: ProximityThreshold
) -> DataFrame:
    pairs = search_result.pairs
    if search_result.crowd is not None:
        pairs = pairs.union(pairs_in_tiles(search_result.crowd, threshold))
    district = F.xxhash64(
        *(F.floor(F.col(axis) / _DISTRICT_KM) for axis in END_AXES["origin"])
    )
    candidates = pairs.filter(F.col("id") != F.col("other_id")).select(
        F.col("id").alias("source"),
        F.col("other_id").alias("target"),
        F.abs(F.col("micros") - F.col("other_micros")).alias("cost"),
        district.alias("district"),
        "micros",
    )
    return greedy_matching(candidates, locality=["district", "micros"])
