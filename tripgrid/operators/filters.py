"""Trip filters. Every filter here is pushed down to the Parquet scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.geo import is_complete
from tripgrid.functions.grid import BoundingBox
from tripgrid.functions.predicates import all_of, any_of
from tripgrid.schema import ENDPOINTS

# The endpoints each location filter checks. A trip matches if any of them is in the bounding box.
LOCATION_FILTERS = {
    "origin": ("origin",),
    "destination": ("destination",),
    "both": ENDPOINTS,
}


def in_region(trips: DataFrame, region: str) -> DataFrame:
    """Return the trips whose region matches ``region`` exactly."""
    return trips.filter(F.col("region") == region)


def from_datasource(trips: DataFrame, datasource: str) -> DataFrame:
    """Return the trips whose datasource matches ``datasource`` exactly."""
    return trips.filter(F.col("datasource") == datasource)


def filter_with_coordinates(trips: DataFrame, *endpoints: str) -> DataFrame:
    """Keep trips with both coordinates at ``endpoints`` (origin and destination by default)."""
    return trips.filter(
        all_of(
            is_complete(F.col(f"{endpoint}_coord"))
            for endpoint in endpoints or ENDPOINTS
        )
    )


def matches_filters(
    box: BoundingBox | None = None,
    region: str | None = None,
    location_filter: str = "origin",
) -> Column:
    """Build a predicate for the optional box and region filters. An empty region matches any.

    An unknown ``location_filter`` raises ``ValueError``, even if there is no box to apply it to.
    """
    if location_filter not in LOCATION_FILTERS:
        raise ValueError(
            f"location_filter must be one of {', '.join(LOCATION_FILTERS)}, not {location_filter!r}"
        )
    condition = F.col("region") == region if region else F.lit(True)
    if box is not None:
        endpoints = LOCATION_FILTERS[location_filter]
        condition &= any_of(
            box.holds(F.col(f"{endpoint}_coord")) for endpoint in endpoints
        )
    return condition


def in_box(
    trips: DataFrame, box: BoundingBox, location_filter: str = "origin"
) -> DataFrame:
    """Return trips whose origin cell, destination cell or either (for ``both``) is in the box."""
    return trips.filter(matches_filters(box, location_filter=location_filter))


def touching_box(trips: DataFrame, box: BoundingBox) -> DataFrame:
    """Return the trips with at least one endpoint in the box.

    The ``origin_inside`` and ``destination_inside`` flags indicate which endpoints match.
    """
    return in_box(trips, box, "both").withColumns(
        {
            f"{endpoint}_inside": box.holds(F.col(f"{endpoint}_coord")).eqNullSafe(True)
            for endpoint in ENDPOINTS
        }
    )
