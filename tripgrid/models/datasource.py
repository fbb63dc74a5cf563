"""Classifier that predicts which datasource reported a trip."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import utc_hour
from tripgrid.functions.predicates import all_not_null
from tripgrid.models.traits import clock_step, coordinate_decimals, length_band
from tripgrid.scaling.joins import Lookup, broadcast_if_small, null_safe_join
from tripgrid.scaling.partitioning import repartition_for_compute
from tripgrid.scaling.workspace import checkpoint

FEATURES = ("hour", "length_band", "decimals", "clock_step")
# Pseudo-count per datasource, spread over the global distribution, to avoid zero probabilities.
SMOOTHING_TRIPS = 5.0

_FEATURE_KEYS = ["region", *FEATURES]


@dataclass(frozen=True)
class DatasourceModel:
    """Naive Bayes over a trip's hour, length, coordinate precision and timestamp precision.

    ``priors`` holds each datasource's trip count per ``market``, which is a region, or null for
    the global count. ``evidence`` holds the ``lift`` of each feature value observed for a
    datasource: the log ratio of its likelihood to the likelihood it would have if unobserved.
    """

    priors: Lookup
    evidence: Lookup

    @classmethod
    def fit(cls, trips: DataFrame) -> "DatasourceModel":
        """Fit on trips with a non-null datasource."""
        labelled = _with_features(trips.filter(all_not_null("datasource")))
        counts = checkpoint(labelled.groupBy("datasource", *_FEATURE_KEYS).count())
        return cls(Lookup.of(_priors(counts)), Lookup.of(_feature_likelihoods(counts)))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_datasource`` without reading the trip's actual datasource.

        Each distinct combination of region and features is scored only once.
        """
        featurised = _with_features(trips)
        distinct_keys = repartition_for_compute(
            featurised.select(*_FEATURE_KEYS).distinct(), *_FEATURE_KEYS
        )
        predictions = broadcast_if_small(self._answer(distinct_keys))
        return null_safe_join(featurised, predictions, _FEATURE_KEYS, "left").drop(
            *FEATURES
        )

    def _answer(self, distinct_keys: DataFrame) -> DataFrame:
        markets = self.priors.hinted(self.priors.rows.select("market").distinct())
        with_market = distinct_keys.join(
            markets, F.col("region") == F.col("market"), "left"
        )
        candidates = null_safe_join(with_market, self.priors.join_side, ["market"])
        score = F.log("trips")
        log_denominator = F.log(F.col("all_trips") + SMOOTHING_TRIPS)
        for feature in FEATURES:
            lifts = self.evidence.rows.filter(F.col("trait") == feature).select(
                "datasource",
                F.col("value").alias(feature),
                F.col("lift").alias(f"{feature}_lift"),
            )
            candidates = candidates.join(
                self.evidence.hinted(lifts), ["datasource", feature], "left"
            )
            score += F.when(
                all_not_null(feature), F.zeroifnull(f"{feature}_lift") - log_denominator
            ).otherwise(0)
        prediction = F.min_by("datasource", F.struct(-F.col("score"), "datasource"))
        scored = candidates.withColumn("score", score)
        return scored.groupBy(*_FEATURE_KEYS).agg(
            prediction.alias("predicted_datasource")
        )


def _with_features(trips: DataFrame) -> DataFrame:
    values = (utc_hour("datetime"), length_band(), coordinate_decimals(), clock_step())
    return trips.withColumns(
        {name: value.cast("int") for name, value in zip(FEATURES, values)}
    )


def _priors(counts: DataFrame) -> DataFrame:
    markets = F.explode(F.array_distinct(F.array("region", F.lit(None)))).alias(
        "market"
    )
    datasource_totals = counts.groupBy("datasource").agg(
        F.sum("count").alias("all_trips")
    )
    return (
        counts.select("datasource", "count", markets)
        .groupBy("datasource", "market")
        .agg(F.sum("count").alias("trips"))
        .join(datasource_totals, "datasource")
    )


def _feature_likelihoods(counts: DataFrame) -> DataFrame:
    value_counts = checkpoint(
        counts.unpivot(["datasource", "count"], list(FEATURES), "trait", "value")
        .filter(all_not_null("value"))
        .groupBy("trait", "value", "datasource")
        .agg(F.sum("count").alias("seen"))
    )
    value_totals = value_counts.groupBy("trait", "value").agg(
        F.sum("seen").alias("value_total")
    )
    feature_totals = value_counts.groupBy("trait").agg(
        F.sum("seen").alias("trait_total")
    )
    pseudo_count = SMOOTHING_TRIPS * F.col("value_total") / F.col("trait_total")
    return (
        value_counts.join(value_totals, ["trait", "value"])
        .join(feature_totals, "trait")
        .select(
            "trait",
            "value",
            "datasource",
            F.log1p(F.col("seen") / pseudo_count).alias("lift"),
        )
    )
