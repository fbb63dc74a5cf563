"""Classifier that predicts a trip's region from its origin."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import cell_index
from tripgrid.functions.predicates import all_not_null
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.joins import broadcast_if_small
from tripgrid.scaling.workspace import checkpoint

# Block width, in cells, at each resolution of the majority vote. The widest covers the whole map.
BLOCK_WIDTHS = (1, 3, 9, 27, 81, 243, 6561)

_CELL = ["cell_y", "cell_x"]
_BLOCK = ["width", "block_y", "block_x"]


@dataclass(frozen=True)
class RegionModel:
    """The most frequent region per origin cell, falling back to wider blocks for unseen cells."""

    winners: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "RegionModel":
        """Fit on trips that have a region and an origin."""
        votes = (
            _with_origin_cell(trips.filter(all_not_null("region")))
            .groupBy(*_CELL, "region")
            .count()
            .select("region", "count", _explode_blocks())
            .groupBy(*_BLOCK, "region")
            .agg(F.sum("count").alias("votes"))
        )
        top_region = F.min_by("region", F.struct(-F.col("votes"), "region"))
        return cls(checkpoint(votes.groupBy(*_BLOCK).agg(top_region.alias("region"))))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_region`` from the smallest matching block; drop trips with no origin."""
        with_cell = _with_origin_cell(trips)
        predictions = (
            with_cell.select(*_CELL)
            .distinct()
            .select(*_CELL, _explode_blocks())
            .join(self.winners, _BLOCK)
            .groupBy(*_CELL)
            .agg(F.min_by("region", "width").alias("predicted_region"))
        )
        return with_cell.join(broadcast_if_small(predictions), _CELL, "left").drop(
            *_CELL
        )


def _with_origin_cell(trips: DataFrame) -> DataFrame:
    origin = F.col("origin_coord")
    cell = {"cell_y": cell_index(origin["lat"]), "cell_x": cell_index(origin["lon"])}
    return filter_with_coordinates(trips, "origin").withColumns(cell)


def _explode_blocks() -> Column:
    """Generate one row for each block that contains the cell."""
    blocks = [
        F.struct(
            F.lit(width).alias("width"),
            F.floor(F.col("cell_y") / width + 0.5).alias("block_y"),
            F.floor(F.col("cell_x") / width + 0.5).alias("block_x"),
        )
        for width in BLOCK_WIDTHS
    ]
    return F.inline(F.array(*blocks))
