"""Neighbour counts, clusters and cross-source duplicates, by exact proximity in space and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import is_finite
from tripgrid.functions.names import join_names
from tripgrid.functions.predicates import all_of, all_not_null
from tripgrid.graph.components import with_component
from tripgrid.nearby.crowds import DenseTileBundles
from tripgrid.nearby.search import cross_label_candidates, search
from tripgrid.nearby.spots import (
    SAME_TRIP,
    SIMILAR,
    ProximityThreshold,
    to_search_points,
    distinct_trips,
)
from tripgrid.scaling.copies import repeat_rows
from tripgrid.schema import ENDPOINTS, TRIP_FIELDS


def with_neighbour_count(
    trips: DataFrame, threshold: ProximityThreshold = SIMILAR
) -> DataFrame:
    """Return trips with a time and finite endpoints, plus ``neighbour_count`` (excluding self)."""
    has_finite_endpoints = all_of(is_finite(F.col(f"{end}_coord")) for end in ENDPOINTS)
    deduplicated = distinct_trips(
        trips.filter(has_finite_endpoints), "region", "datasource"
    )
    nearby_counts = _count_neighbours_by_label(
        to_search_points(deduplicated), threshold
    )
    neighbour_count = (F.zeroifnull("trips_nearby") + F.col("weight") - 1).alias(
        "neighbour_count"
    )
    counted = deduplicated.join(nearby_counts, "id", "left").select(
        *TRIP_FIELDS, neighbour_count, "weight"
    )
    # Repeating rows requires a shuffle, so skip it for trips without duplicates.
    unique = counted.filter(F.col("weight") == 1)
    duplicated = counted.filter(F.col("weight") > 1)
    return unique.drop("weight").union(repeat_rows(duplicated, "weight"))


def clusters(trips: DataFrame, threshold: ProximityThreshold = SIMILAR) -> DataFrame:
    """Return one row for each connected component of two or more nearby trips."""
    return (
        clustered_trips(distinct_trips(trips, "region", "datasource"), threshold)
        .groupBy("component")
        .agg(
            F.min("region").alias("region"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
            F.sum("weight").alias("trip_count"),
            join_names(F.collect_set("datasource")).alias("datasources"),
        )
        .filter(F.col("trip_count") > 1)
        .drop("component")
    )


def shared_trips(
    trips: DataFrame, threshold: ProximityThreshold = SAME_TRIP
) -> DataFrame:
    """Return the pairs of datasources that report the same physical trips.

    ``matching_pairs`` counts the nearby pairs of their trips. ``trips_a`` and ``trips_b`` count the
    trips from each datasource that appear in at least one pair.
    """
    candidates = cross_label_candidates(
        trips.filter(all_not_null("datasource")), threshold, "datasource"
    )
    deduplicated = distinct_trips(candidates, "datasource")
    points = to_search_points(deduplicated, label="datasource")
    nearby_counts = _count_neighbours_by_label(
        points, threshold, only=F.col("label") != F.col("other_label")
    )
    is_source_a = F.col("datasource") < F.col("label")
    return (
        deduplicated.join(nearby_counts, "id")
        .groupBy(
            F.least("datasource", "label").alias("datasource_a"),
            F.greatest("datasource", "label").alias("datasource_b"),
        )
        .agg(
            F.sum(F.when(is_source_a, F.col("weight") * F.col("trips_nearby"))).alias(
                "matching_pairs"
            ),
            F.sum(F.when(is_source_a, F.col("weight"))).alias("trips_a"),
            F.sum(F.when(~is_source_a, F.col("weight"))).alias("trips_b"),
        )
    )


def clustered_trips(
    deduplicated: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Label ``distinct_trips`` rows with their cluster as ``component``; drop known singletons."""
    pairs, dense_points = search(to_search_points(deduplicated), threshold)
    edges = pairs.filter(F.col("id") < F.col("other_id")).select("id", "other_id")
    edges = edges.toDF("source", "target")
    if dense_points is not None:
        edges = edges.union(DenseTileBundles(dense_points, threshold).links())
    labelled = with_component(deduplicated, edges, node="id")
    return labelled.filter(F.col("linked") | (F.col("weight") > 1))


def _count_neighbours_by_label(
    points: DataFrame, threshold: ProximityThreshold, only: Column | bool = True
) -> DataFrame:
    """Count the trips at other nearby points, per point ``id`` and neighbour ``label``.

    Points without neighbours may be omitted. ``only`` filters the pairs by their labels.
    """
    pairs, dense_points = search(points, threshold)
    filtered_pairs = pairs.filter((F.col("id") != F.col("other_id")) & only)
    counts = filtered_pairs.select("id", "other_label", "other_weight").toDF(
        "id", "label", "trips_nearby"
    )
    if dense_points is not None:
        # Dense tiles are counted by whole bundles, so subtract each point's own trips.
        self_pairs = dense_points.withColumn("other_label", F.col("label")).filter(
            F.col("is_home") & only
        )
        counts = counts.union(
            DenseTileBundles(dense_points, threshold).partial_counts(only)
        )
        counts = counts.union(self_pairs.select("id", "label", -F.col("weight")))
    return counts.groupBy("id", "label").agg(
        F.sum("trips_nearby").alias("trips_nearby")
    )
