"""Anomaly scoring for trips, relative to their region and datasource."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import utc_hour
from tripgrid.functions.geo import point
from tripgrid.functions.grid import cell_id
from tripgrid.functions.predicates import all_not_null
from tripgrid.models.traits import length_band
from tripgrid.scaling.joins import Lookup, null_safe_join
from tripgrid.scaling.workspace import checkpoint

# Number of possible values for each categorical feature.
FEATURE_CARDINALITIES = {
    "cell": 1801 * 3601,
    "area": 91 * 181,
    "length_band": 36,
    "hour": 24,
}
# Each group gets one score. A new suburb is a rare cell; a wrong continent is also a rare area.
FEATURE_GROUPS = {
    "place": ("cell", "area"),
    "length": ("length_band",),
    "time": ("hour",),
}
AREA_DEGREES = 2
# Pseudo-count, in trips, that smooths a small group's distribution towards its parent group's.
SMOOTHING_TRIPS = 20.0

_GROUPING_LEVELS = (["trait"], ["trait", "region"], ["trait", "region", "datasource"])
_KEYS = [*_GROUPING_LEVELS[-1], "value"]


@dataclass(frozen=True)
class NormalTrips:
    """Baseline value counts per region and datasource for each of ``FEATURE_CARDINALITIES``."""

    counts: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "NormalTrips":
        """Fit on all trips, treating a null region or datasource as a separate group."""
        return cls(checkpoint(_feature_values(trips).groupBy(*_KEYS).count()))

    def score(self, trips: DataFrame) -> DataFrame:
        """Add a score per feature group, their sum ``unusual_score``, and the ``main_reason``.

        A group's score is the mean relative surprisal of its features: the log2 probability ratio
        of the most frequent value to the trip's value, within its region and datasource. The score
        is null if a feature is missing.
        """
        surprisal = Lookup.of(self._rarity(_feature_values(trips).distinct()))
        featurised = trips.withColumns(_feature_columns())
        join_keys = ["region", "datasource", *FEATURE_CARDINALITIES]
        if surprisal.is_small:
            scored = _with_surprisal(featurised, surprisal)
        else:
            # Run the per-feature shuffles on distinct keys, so the trips are shuffled only once.
            scored_keys = _with_surprisal(
                checkpoint(featurised.select(*join_keys).distinct()), surprisal
            )
            scored = Lookup.of(scored_keys).join_to(featurised, join_keys)
        scores = [
            (
                sum(F.col(f"{feature}_bits") for feature in features) / len(features)
            ).alias(f"{group}_score")
            for group, features in FEATURE_GROUPS.items()
        ]
        total = sum(F.zeroifnull(f"{group}_score") for group in FEATURE_GROUPS)
        top_group = F.greatest(
            *(
                F.struct(F.col(f"{x}_score").alias("bits"), F.lit(x).alias("name"))
                for x in FEATURE_GROUPS
            )
        )
        reason = F.when(top_group["bits"] > 0, top_group["name"])
        summary_columns = {"unusual_score": total, "main_reason": reason}
        return scored.select(*trips.columns, *scores).withColumns(summary_columns)

    def _rarity(self, values: DataFrame) -> DataFrame:
        cardinalities = F.create_map(
            *(F.lit(item) for pair in FEATURE_CARDINALITIES.items() for item in pair)
        )
        probabilities = values.withColumns(
            dict.fromkeys(("own", "best"), 1 / cardinalities[F.col("trait")])
        )
        for group_keys in _GROUPING_LEVELS:
            probabilities = self._narrow_down(probabilities, group_keys)
        return probabilities.select(
            *_KEYS, F.log2(F.col("best") / F.col("own")).alias("bits")
        )

    def _narrow_down(self, priors: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        """Update the probabilities of each row's value and of the mode with the group's counts."""
        # Exclude each value's first occurrence so that a trip cannot lower its own score.
        value_counts = self.counts.groupBy(*group_keys, "value").agg(
            (F.sum("count") - 1).alias("own_seen")
        )
        totals = value_counts.groupBy(*group_keys).agg(
            F.sum("own_seen").alias("all_seen"), F.max("own_seen").alias("best_seen")
        )
        with_counts = null_safe_join(
            priors, value_counts, [*group_keys, "value"], "left"
        )
        denominator = F.zeroifnull("all_seen") + SMOOTHING_TRIPS
        smoothed = (
            (
                (F.zeroifnull(f"{name}_seen") + SMOOTHING_TRIPS * F.col(name))
                / denominator
            ).alias(name)
            for name in ("own", "best")
        )
        return null_safe_join(with_counts, totals, group_keys, "left").select(
            *_KEYS, *smoothed
        )


def _with_surprisal(df: DataFrame, surprisal: Lookup) -> DataFrame:
    for feature in FEATURE_CARDINALITIES:
        keyed = df.withColumns({"trait": F.lit(feature), "value": F.col(feature)})
        df = surprisal.join_to(keyed, _KEYS, "left").withColumnRenamed(
            "bits", f"{feature}_bits"
        )
    return df.drop("trait", "value")


def _feature_columns() -> dict[str, Column]:
    origin = F.col("origin_coord")
    area_corner = point(
        *(F.floor(origin[x] / AREA_DEGREES) * AREA_DEGREES for x in ("lon", "lat"))
    )
    values = (
        cell_id(origin),
        cell_id(area_corner),
        length_band(),
        utc_hour("datetime").cast("long"),
    )
    return dict(zip(FEATURE_CARDINALITIES, values))


def _feature_values(trips: DataFrame) -> DataFrame:
    featurised = trips.withColumns(_feature_columns())
    values = featurised.unpivot(
        ["region", "datasource"], list(FEATURE_CARDINALITIES), "trait", "value"
    )
    return values.filter(all_not_null("value"))
