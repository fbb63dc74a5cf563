"""Trips as points in space and time, and the proximity thresholds used to compare them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.clock import MICROS_PER_SECOND
from tripgrid.functions.geo import cartesian_km, chord_km
from tripgrid.functions.predicates import all_of, all_not_null
from tripgrid.operators.filters import filter_with_coordinates
from tripgrid.scaling.workspace import checkpoint

# Coordinates of a search point: x, y and z of each endpoint in kilometres, and the timestamp.
END_AXES = {"origin": ("ox", "oy", "oz"), "destination": ("dx", "dy", "dz")}
SPACE_AXES = (*END_AXES["origin"], *END_AXES["destination"])
AXES = (*SPACE_AXES, "micros")

# Columns of a search point, and their aliases for the second point of a pair.
POINT_COLUMNS = ("id", "weight", "label", *AXES)
OTHER_POINT_COLUMNS = tuple(f"other_{name}" for name in POINT_COLUMNS)
# Columns retained for pairs that pass the proximity filter.
PAIR_COLUMNS = (
    *POINT_COLUMNS,
    "other_id",
    "other_weight",
    "other_label",
    "other_micros",
)

# Trip columns that a search point is derived from.
SPACE_TIME_COLUMNS = ("origin_coord", "destination_coord", "datetime")


@dataclass(frozen=True)
class ProximityThreshold:
    """Two trips are near if origins, destinations and times are each at most this far apart."""

    metres: float
    seconds: float

    def __post_init__(self):
        if not (self.metres > 0 and self.seconds >= 0):
            raise ValueError(
                f"metres must be positive and seconds not negative, unlike in {self}"
            )

    @property
    def km(self) -> float:
        """The maximum great-circle distance in kilometres."""
        return self.metres / 1000

    @property
    def chord_km(self) -> float:
        """The maximum chord (straight-line) distance in kilometres."""
        return chord_km(self.km)

    @property
    def micros(self) -> int:
        """The maximum time difference in microseconds."""
        return round(self.seconds * MICROS_PER_SECOND)

    def allows(self, deltas: dict[str, Column]) -> Column:
        """Return whether the given differences along the ``AXES`` are within the threshold."""
        within_distance = all_of(
            sum(deltas[axis] * deltas[axis] for axis in axes) <= self.chord_km**2
            for axes in END_AXES.values()
        )
        return (F.abs(deltas["micros"]) <= self.micros) & within_distance

    def holds(self) -> Column:
        """Return whether the two points of a pair are within the threshold."""
        return self.allows(
            {axis: F.col(axis) - F.col(f"other_{axis}") for axis in AXES}
        )


# Trips within SIMILAR could have been pooled; trips within SAME_TRIP are the same physical trip.
SIMILAR = ProximityThreshold(metres=500, seconds=15 * 60)
SAME_TRIP = ProximityThreshold(metres=50, seconds=60)


def placeable(trips: DataFrame) -> DataFrame:
    """Return the trips that have a timestamp and all four coordinates."""
    return filter_with_coordinates(trips).filter(all_not_null("datetime"))


def distinct_trips(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate the ``placeable`` trips, adding an ``id`` and the row count as ``weight``."""
    counted = (
        placeable(trips)
        .groupBy(*SPACE_TIME_COLUMNS, *extra_keys)
        .agg(F.count("*").alias("weight"))
    )
    return checkpoint(counted.withColumn("id", F.monotonically_increasing_id()))


def cartesian_columns() -> dict[str, Column]:
    """Return a column expression for each of a trip's ``SPACE_AXES``."""
    return {
        axis: value
        for end, axes in END_AXES.items()
        for axis, value in zip(axes, cartesian_km(F.col(f"{end}_coord")))
    }


def place() -> dict[str, Column]:
    """Return a column expression for each of a trip's ``AXES``."""
    return cartesian_columns() | {"micros": F.unix_micros("datetime")}


def to_search_points(trips: DataFrame, label: str | None = None) -> DataFrame:
    """Project trips with ``id`` and ``weight`` to ``SPACE_TIME_COLUMNS`` and ``POINT_COLUMNS``.

    ``label`` optionally names a column to group neighbours by.
    """
    label_column = {"label": F.col(label) if label else F.lit(0)}
    return trips.withColumns(label_column | place()).select(
        *SPACE_TIME_COLUMNS, *POINT_COLUMNS
    )
