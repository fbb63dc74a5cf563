"""A grid index that turns a distance join into an equi-join.

A tile combines an origin square, a destination square and a time bucket. Squares are about the
same size everywhere: latitude bands contain fewer of them towards the poles and wrap at the
antimeridian.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import KM_PER_DEGREE
from tripgrid.schema import ENDPOINTS

# A band too short for this many squares is not subdivided. In any longer band, the Earth's
# curvature widens the search radius in longitude by less than the allowance.
_MIN_SQUARES_PER_BAND = 16
_CURVATURE_ALLOWANCE = 1.01


@dataclass(frozen=True)
class SearchGrid:
    """A grid of tiles ``scale`` times as wide as the search radius.

    Time is ignored if ``reach_micros`` is ``None``. The scale must be at least 3, so that a trip's
    search radius overlaps at most one neighbouring tile per axis. Wider tiles replicate fewer trips
    to neighbouring tiles, while narrower ones compare fewer distant trips.
    """

    reach_km: float
    scale: int
    reach_micros: int | None = None

    def homes(self, trips: DataFrame) -> DataFrame:
        """Add the ``tile`` that contains each trip."""
        return self._with_tiles(trips, reaching=False).drop("is_home")

    def visits(self, trips: DataFrame) -> DataFrame:
        """Replicate each trip to every ``tile`` in range, flagging its own with ``is_home``."""
        return self._with_tiles(trips, reaching=True)

    def _with_tiles(self, trips: DataFrame, reaching: bool) -> DataFrame:
        """Bucket trips along each axis in turn, hashing each ``_index`` into the tile key."""

        def add_axis_index(
            df: DataFrame, position: Column, radius: Column | float, to_bucket=F.floor
        ) -> DataFrame:
            if not reaching:
                return df.withColumn("_index", to_bucket(position))
            indices = F.explode(
                F.sequence(to_bucket(position - radius), to_bucket(position + radius))
            )
            is_home = F.col("is_home") & (F.col("_index") == to_bucket(position))
            return df.withColumn("_index", indices).withColumn("is_home", is_home)

        side_degrees = self.scale * self.reach_km / KM_PER_DEGREE
        margin = _CURVATURE_ALLOWANCE / self.scale
        max_abs_lat = F.least(
            (F.abs(F.col("_index") + 0.5) + (0.5 + margin)) * side_degrees, F.lit(90.0)
        )
        max_squares = F.floor(F.cos(F.radians(max_abs_lat)) * (360 / side_degrees))
        band_squares = F.when(
            max_squares >= _MIN_SQUARES_PER_BAND, max_squares
        ).otherwise(1)
        num_squares = F.col("_squares")
        tile_hash = F.xxhash64("tile", "_index")

        df = trips.withColumns({"tile": F.lit(0), "is_home": F.lit(True)})
        for endpoint in ENDPOINTS:
            lat = F.col(f"{endpoint}_coord.lat")
            lon = F.col(f"{endpoint}_coord.lon")
            df = add_axis_index(df, lat / side_degrees, margin)
            df = df.withColumns({"tile": tile_hash, "_squares": band_squares})
            df = add_axis_index(
                df,
                lon / 360 * num_squares,
                F.when(num_squares > 1, margin).otherwise(0),
            )
            df = df.withColumn(
                "tile", F.xxhash64("tile", F.pmod("_index", num_squares))
            )
        if self.reach_micros is not None:
            df = add_axis_index(
                df, F.unix_micros("datetime"), self.reach_micros, self._slot
            )
            df = df.withColumn("tile", tile_hash)
        return df.select(*trips.columns, "tile", "is_home")

    def _slot(self, micros: Column) -> Column:
        return F.call_function(
            "div", micros, F.lit(max(self.scale * self.reach_micros, 1))
        )
