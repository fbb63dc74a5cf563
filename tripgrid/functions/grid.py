"""Spatial grids: 0.1-degree cells (about 11 km), 0.01-degree tiles and cell bounding boxes."""

from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.geo import point

CELLS_PER_DEGREE = 10
TILES_PER_DEGREE = 100

_MAX_LAT_INDEX = 90 * CELLS_PER_DEGREE
_MAX_LON_INDEX = 180 * CELLS_PER_DEGREE
_CELLS_PER_ROW = 2 * _MAX_LON_INDEX + 1
_CELL_VALUES = [
    index / CELLS_PER_DEGREE for index in range(-_MAX_LON_INDEX, _MAX_LON_INDEX + 1)
]


def cell_index(degrees: Column) -> Column:
    """Convert a coordinate to integer tenths of a degree, rounding half away from zero.

    Equivalent to ``F.round(degrees, 1)`` times ten, but avoids the per-value decimal string
    conversion in ``F.round``. Ties are exact because dividing two integers yields the same double
    as parsing a value like 7.55.
    """
    abs_degrees = F.abs(degrees)
    floor_index = F.floor(abs_degrees * CELLS_PER_DEGREE)
    midpoint = (2 * floor_index + 1) / (2 * CELLS_PER_DEGREE)
    return F.signum(degrees).cast("long") * (
        floor_index + (abs_degrees >= midpoint).cast("long")
    )


def cell(degrees: Column) -> Column:
    """Round a coordinate to one decimal place: 7.55 to 7.6, -0.25 to -0.3, -0.04 to 0.0."""
    return cell_index(degrees) / CELLS_PER_DEGREE


def cell_id(location: Column) -> Column:
    """Encode a point's cell as an integer ID. IDs sort by latitude, then longitude."""
    row_index = cell_index(location["lat"]) + _MAX_LAT_INDEX
    return row_index * _CELLS_PER_ROW + cell_index(location["lon"]) + _MAX_LON_INDEX


def cell_centre(id_col: Column) -> Column:
    """Return the centre point of the cell with the given ID."""
    lat_index = F.floor(id_col / _CELLS_PER_ROW) - _MAX_LAT_INDEX
    lon_index = id_col % _CELLS_PER_ROW - _MAX_LON_INDEX
    return point(lon_index / CELLS_PER_DEGREE, lat_index / CELLS_PER_DEGREE)


def cell_columns(id_col: str, prefix: str = "") -> list[Column]:
    """Decode a cell ID column into ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    centre = cell_centre(F.col(id_col))
    return [
        centre["lat"].alias(f"{prefix}latitude"),
        centre["lon"].alias(f"{prefix}longitude"),
    ]


def tile_index(degrees: Column) -> Column:
    """Convert a coordinate to integer hundredths of a degree, rounding down."""
    return F.floor(degrees * TILES_PER_DEGREE).cast("int")


class BoundingBox(NamedTuple):
    """A range of grid cells with inclusive bounds. A box with inverted bounds is empty."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def holds(self, location: Column) -> Column:
        """Check whether the box contains the point's cell. Never true if a coordinate is null."""
        in_lat_range = _cell_between(location["lat"], self.min_lat, self.max_lat)
        return in_lat_range & _cell_between(location["lon"], self.min_lon, self.max_lon)


def _cell_between(degrees: Column, min_cell: float, max_cell: float) -> Column:
    """Express a cell range as a predicate on raw coordinates to allow Parquet data skipping."""
    if not min_cell <= max_cell:
        return F.lit(False)
    start_index = bisect_left(_CELL_VALUES, min_cell) - _MAX_LON_INDEX
    stop_index = bisect_right(_CELL_VALUES, max_cell) - _MAX_LON_INDEX
    lower, upper = (
        (2 * index - 1) / (2 * CELLS_PER_DEGREE) for index in (start_index, stop_index)
    )
    # A value halfway between two cells is rounded away from zero.
    meets_lower_bound = degrees >= lower if lower > 0 else degrees > lower
    return meets_lower_bound & (degrees < upper if upper > 0 else degrees <= upper)
