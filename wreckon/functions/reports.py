"""Column expressions for a report's place label, severity flag and coordinate checks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon.schema import LAT, LNG, MIN_SEVERE_LEVEL

PLACE_COLUMNS = ("street", "city", "state")


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds in degrees."""

    south: float
    north: float
    west: float
    east: float

    def holds_report(self) -> Column:
        """Return whether the start coordinates are inside the box; never true for a null or NaN coordinate."""
        return F.col(LAT).between(self.south, self.north) & F.col(LNG).between(
            self.west, self.east
        )


WORLD_BOUNDS = BoundingBox(-90, 90, -180, 180)
MAINLAND_BOUNDS = BoundingBox(24, 50, -130, -65)


def place_label() -> Column:
    """Concatenate street, city and state with commas. A null becomes an empty string and keeps its separator."""
    return F.concat_ws(
        ", ", *[F.coalesce(F.col(column), F.lit("")) for column in PLACE_COLUMNS]
    )


def is_severe() -> Column:
    """Return whether the severity is 3 or more; false if it is null."""
    return F.coalesce(F.col("severity") >= MIN_SEVERE_LEVEL, F.lit(False))


def has_coordinates() -> Column:
    """Return whether both start coordinates are neither null nor NaN, without checking their range."""
    lat, lng = F.col(LAT), F.col(LNG)
    return lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def coordinate_status(bounds: BoundingBox = MAINLAND_BOUNDS) -> Column:
    """Classify the raw start coordinates as ``missing``, ``inside`` or ``outside`` the bounds."""
    return (
        F.when(~has_coordinates(), "missing")
        .when(bounds.holds_report(), "inside")
        .otherwise("outside")
    )
