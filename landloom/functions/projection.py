"""Conversions between longitude/latitude, Web Mercator and web map tile coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan,
    expr,
    least,
    lit,
    radians,
    signum,
    sinh,
    tan,
    when,
)

LONLAT = "EPSG:4326"
MERCATOR = "EPSG:3857"
# Global extent in degrees, as (xmin, ymin, xmax, ymax).
WORLD_BOUNDS = (-180.0, -90.0, 180.0, 90.0)

# Web Mercator sphere radius, and the latitude limit that makes the projected map square.
MERCATOR_RADIUS_M = 6378137.0
MERCATOR_MAX_LATITUDE = 85.0511287798


def to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Project degrees to Web Mercator metres. Latitude is clamped as the poles map to infinity."""
    clamped_lat = least(F.abs(lat), lit(MERCATOR_MAX_LATITUDE))
    y = MERCATOR_RADIUS_M * signum(lat) * asinh(tan(radians(clamped_lat)))
    return MERCATOR_RADIUS_M * radians(lon), when(F.abs(lat) < math.inf, y).otherwise(
        lat
    )


def from_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Web Mercator metres to degrees. Non-finite coordinates remain non-finite."""
    lat = F.degrees(atan(sinh(y / MERCATOR_RADIUS_M)))
    return F.degrees(x / MERCATOR_RADIUS_M), when(F.abs(y) < math.inf, lat).otherwise(y)


def tile_coordinates(zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` for a valid (lon, lat). Poles map to the outermost rows."""
    mercator_y = "sign(lat) * asinh(tan(radians(least(abs(lat), 89))))"
    fractions = {
        "tile_x": "(lon + 180) / 360",
        "tile_y": f"(1 - {mercator_y} / pi()) / 2",
    }
    return {
        name: expr(
            f"int(least(greatest(floor({fraction} * {2**zoom}), 0), {2**zoom - 1}))"
        )
        for name, fraction in fractions.items()
    }


def z_order(x: str = "lon", y: str = "lat") -> Column:
    """Return a Z-order (Morton) sort key that preserves spatial locality to about a decimetre.

    The bits of the two axes are interleaved by parsing each axis's binary digits as base 4.
    """

    def spread_bits(degrees):
        cell = f"floor((least(greatest({degrees}, -256), 255) + 256) * {2**22})"
        return f"bigint(conv(bin({cell}), 4, 10))"

    return expr(f"{spread_bits(x)} * 2 + {spread_bits(y)}")
