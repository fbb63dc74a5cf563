"""Model that predicts a trip's destination cell."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import TIMES_OF_DAY
from tripgrid.functions.grid import cell_columns, cell_id
from tripgrid.operators.features import with_time_of_day
from tripgrid.operators.flows import cell_flows
from tripgrid.scaling.joins import Lookup
from tripgrid.scaling.workspace import checkpoint

# Pseudo-count, in trips, that smooths each time of day towards the cell's all-day distribution.
ALL_DAY_WEIGHT = 30.0


@dataclass(frozen=True)
class DestinationModel:
    """The most likely destination for each origin cell and time of day.

    The cell's all-day distribution dominates when a time of day has few trips.
    """

    choices: Lookup

    @classmethod
    def fit(cls, trips: DataFrame) -> "DestinationModel":
        """Fit on trips that have both endpoints."""
        flows = checkpoint(
            cell_flows(with_time_of_day(trips), "time_of_day")
            .groupBy("source", "target")
            .pivot("time_of_day", list(TIMES_OF_DAY))
            .sum("weight")
            .fillna(0)
        )
        all_day_trips = sum(F.col(name) for name in TIMES_OF_DAY)
        departures = flows.groupBy("source").agg(
            F.sum(all_day_trips).alias("departures")
        )
        score = F.col("trips") + ALL_DAY_WEIGHT * F.col("share")
        is_same_cell = F.col("source") == F.col("target")
        top_destinations = (
            flows.join(departures, "source")
            .withColumn("share", all_day_trips / F.col("departures"))
            .unpivot(
                ["source", "target", "share"],
                list(TIMES_OF_DAY),
                "time_of_day",
                "trips",
            )
            .groupBy("source", "time_of_day")
            .agg(
                F.max_by("target", F.struct(score, is_same_cell, "target")).alias(
                    "choice"
                )
            )
        )
        return cls(Lookup.of(top_destinations))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_latitude`` and ``predicted_longitude``.

        Falls back to the origin cell if that cell was not seen in training.
        """
        return (
            with_time_of_day(trips)
            .withColumn("source", cell_id(F.col("origin_coord")))
            .join(self.choices.join_side, ["source", "time_of_day"], "left")
            .withColumn("choice", F.coalesce("choice", "source"))
            .select(*trips.columns, *cell_columns("choice", "predicted_"))
        )
