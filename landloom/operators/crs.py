"""A layer's coordinate reference system (CRS), stored as metadata on its geometry column."""

from pyspark.sql import DataFrame

from landloom.functions.geometry import decode_geometry, map_positions, with_geometry
from landloom.functions.points import point_geometry
from landloom.functions.projection import LONLAT, MERCATOR, from_mercator, to_mercator

_CONVERSIONS = {(LONLAT, MERCATOR): to_mercator, (MERCATOR, LONLAT): from_mercator}


def get_crs(layer: DataFrame) -> str | None:
    """Return the layer's CRS, such as 'EPSG:4326', or None if it is not set."""
    return layer.schema["geometry"].metadata.get("crs")


def set_crs(layer: DataFrame, crs: str | None) -> DataFrame:
    """Set the layer's CRS metadata without reprojecting it."""
    return layer.withMetadata("geometry", {"crs": crs} if crs else {})


def to_crs(layer: DataFrame, crs: str = LONLAT) -> DataFrame:
    """Reproject the layer to ``crs``. A layer without a CRS is assumed to be in lon/lat degrees."""
    source_crs = get_crs(layer) or LONLAT
    if source_crs != crs:
        if (source_crs, crs) not in _CONVERSIONS:
            raise ValueError(
                f"Cannot convert {source_crs} to {crs}; use {LONLAT} or {MERCATOR}."
            )
        layer = with_geometry(
            decode_geometry(layer), map_positions(_CONVERSIONS[source_crs, crs])
        )
    return set_crs(layer, crs)


def points_from_columns(
    df: DataFrame, x="lon", y="lat", crs: str = LONLAT
) -> DataFrame:
    """Build a point layer. A row without two finite coordinates gets a null geometry."""
    return set_crs(df.withColumn("geometry", point_geometry(x, y)), crs)
