"""Spatial sort order for storage, used in place of a spatial index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from landloom.functions.geometry import bounds, decode_geometry
from landloom.functions.points import with_lonlat
from landloom.functions.projection import z_order


def sort_spatially(layer: DataFrame, id_column: str, points: bool = True) -> DataFrame:
    """Sort a layer along a Z-order curve, so that nearby geometries share files and row groups.

    If ``points`` is false, geometries are sorted by their bounding box centre. The id breaks ties,
    so that many rows with the same or a null position can be spread over several files.
    """
    if points:
        packed_df = layer.select(id_column, "geometry", struct("*").alias("row"))
        lonlat_df = with_lonlat(packed_df)
    else:
        bbox_df = decode_geometry(layer).select(
            id_column, struct("*").alias("row"), bounds().alias("box")
        )
        lonlat_df = bbox_df.selectExpr(
            "*", "(box.xmin + box.xmax) / 2 AS lon", "(box.ymin + box.ymax) / 2 AS lat"
        )
    keyed_df = lonlat_df.select(z_order().alias("place"), id_column, "row")
    return (
        keyed_df.orderBy("place", id_column)
        .select("row.*")
        .to(keyed_df.schema["row"].dataType)
    )
