"""Geospatial expressions on coordinates in degrees. ``endpoint`` is the column prefix, "pickup" or "dropoff"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def point(endpoint: str) -> tuple[Column, Column]:
    """Return the longitude and latitude columns of a trip endpoint."""
    return F.col(f"{endpoint}_longitude"), F.col(f"{endpoint}_latitude")


def has_valid_coordinates(endpoint: str) -> Column:
    """Check that both coordinates are in range and nonzero. Taxi meters report 0 for a missing position."""
    longitude, latitude = point(endpoint)
    return (
        longitude.between(-180, 180)
        & latitude.between(-90, 90)
        & (longitude != 0)
        & (latitude != 0)
    )


def straight_miles() -> Column:
    """Return the great-circle distance from pickup to dropoff, or null if either point is invalid."""
    lon1, lat1, lon2, lat2 = map(F.radians, (*point("pickup"), *point("dropoff")))
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(
        has_valid_coordinates("pickup") & has_valid_coordinates("dropoff"), miles
    )


def grid_cell(endpoint: str, cell_microdegrees: int, prefix: str) -> list[Column]:
    """Return the grid cell indices of a valid point as ``<prefix>_x`` and ``<prefix>_y``.

    Coordinates are rounded to microdegrees using decimal arithmetic, so floating-point error
    cannot push a point on a grid line into the wrong cell.
    """
    return [
        F.floor(
            (degrees.try_cast("decimal(9,6)") * 1_000_000).cast("int")
            / cell_microdegrees
        )
        .cast("int")
        .alias(f"{prefix}_{axis}")
        for axis, degrees in zip("xy", point(endpoint))
    ]
