"""Positions and distances on the mean Earth sphere, valid across the antimeridian."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6371008.8
# Column names for a position in degrees and as a unit vector.
SPOT, VECTOR = ["lon", "lat"], ["x", "y", "z"]
UNIT_VECTOR_SQL = {
    "x": "cos(radians(lat)) * cos(radians(lon))",
    "y": "cos(radians(lat)) * sin(radians(lon))",
    "z": "sin(radians(lat))",
}


def with_unit_vector(points_df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z``: the Earth-centred unit vector of (lon, lat)."""
    return points_df.selectExpr(
        "*", *(f"{sql} AS {axis}" for axis, sql in UNIT_VECTOR_SQL.items())
    )


def vector_to_lonlat(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert an Earth-centred vector to longitude and latitude in degrees."""
    return degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y)))


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Return the haversine distance in metres."""
    sin_lat = sin(radians(lat2 - lat1) / 2)
    sin_lon = sin(radians(lon2 - lon1) / 2)
    hav = (
        sin_lat * sin_lat + cos(radians(lat1)) * cos(radians(lat2)) * sin_lon * sin_lon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(when(hav > 1, 1.0).otherwise(hav)))


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
