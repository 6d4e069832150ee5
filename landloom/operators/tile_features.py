"""Convert shapes and points into per-tile features for a web map.

A *tile feature* is a row with ``zoom``, ``tile_x``, ``tile_y`` and ``rings`` of integer tile
coordinates, measured from the tile's upper-left corner.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, shiftright, struct

from landloom.functions.projection import MERCATOR_MAX_LATITUDE, tile_coordinates
from landloom.kernels.faces import even_odd_polygons
from landloom.kernels.ragged import counts_to_offsets, pack_lists, pack_structs
from landloom.kernels.shapes import concat_shapes
from landloom.operators.batches import flat_map_geometries
from landloom.operators.grid import clip_segments_to_cells
from landloom.operators.shortcuts import douglas_peucker
from landloom.operators.tiles import TILE_KEY, explode_zoom_levels

EXTENT_BITS = 12
EXTENT = 1 << EXTENT_BITS

_SNAP_PASSES_PER_SCALE = 6


def _snap_round(piece, segments, n_pieces):
    """Snap outlines to integer coordinates, repairing the resulting crossings until none remain.

    A piece that keeps producing new crossings is snapped to progressively coarser grids. At worst
    this terminates at the tile's corners, whose diagonals cross at an integer coordinate.
    """
    shapes = even_odd_polygons(piece, np.round(segments), n_pieces)
    for attempt in count():
        off_grid = np.unique(shapes.position_shape[(shapes.xy % 1 != 0).any(axis=1)])
        if not len(off_grid):
            return shapes
        (piece, segments), grid_size = (
            shapes.take(off_grid).ring_edges(),
            1 << attempt // _SNAP_PASSES_PER_SCALE,
        )
        snapped = even_odd_polygons(
            piece, np.round(segments / grid_size) * grid_size, len(off_grid)
        )
        shapes = shapes.put(off_grid, snapped)


def _normalized_map_coords(shapes):
    """Return each vertex's Web Mercator coordinates as fractions of the map's width and height."""
    lon, lat = np.where(shapes.finite[shapes.position_shape, None], shapes.xy, 0).T
    lat = np.radians(np.clip(lat, -MERCATOR_MAX_LATITUDE, MERCATOR_MAX_LATITUDE))
    x = np.clip(lon, -180, 180) / 360
    y = -np.arcsinh(np.tan(lat)) / (2 * np.pi)
    return np.column_stack([x, y]) + 0.5


def _tile_polygons(shapes, normalized_xy, zoom):
    """Return (shape, zoom, tile_x, tile_y, polygons) for the polygons visible at one zoom level."""
    xy = normalized_xy * (EXTENT << zoom)
    rings = np.flatnonzero(shapes.ring_dim == 2)
    offsets = counts_to_offsets(shapes.position_counts)
    start, stop = douglas_peucker(
        xy, offsets[rings], offsets[rings + 1] - 1, 1.0, np.full(len(rings), 2)
    )
    outline = shapes.position_shape[start], np.round(np.hstack([xy[start], xy[stop]]))
    min_tile = np.zeros((len(shapes), 2), np.int64)
    shape, x, y, piece, segments = clip_segments_to_cells(
        *outline, EXTENT, min_tile, min_tile + 2**zoom - 1
    )
    local_segments = segments - np.tile(np.column_stack([x, y])[piece] * EXTENT, 2)
    polygons = _snap_round(piece, local_segments, len(shape))
    visible = np.flatnonzero(polygons.part_counts)
    return (
        shape[visible],
        np.full(len(visible), zoom),
        x[visible],
        y[visible],
        polygons.take(visible),
    )


def build_polygon_features(layer: DataFrame, max_zoom: int) -> DataFrame:
    """Simplify a layer's polygons and clip them to tiles at every zoom level.

    A shape is omitted from zoom levels at which it is smaller than one tile unit.
    """

    def clip_to_tiles(shapes):
        normalized_xy = _normalized_map_coords(shapes)
        by_zoom = (
            _tile_polygons(shapes, normalized_xy, zoom) for zoom in range(max_zoom + 1)
        )
        *key_arrays, polygons = zip(*by_zoom)
        polygons = concat_shapes(polygons)
        points = pack_structs(polygons.xy.astype(np.int32), "xy")
        ring_counts = np.bincount(polygons.ring_shape, minlength=len(polygons))
        rings = pack_lists(ring_counts, pack_lists(polygons.position_counts, points))
        return *map(np.concatenate, key_arrays), rings

    added_schema = (
        "zoom int, tile_x int, tile_y int, rings array<array<struct<x: int, y: int>>>"
    )
    return flat_map_geometries(layer, clip_to_tiles, added_schema)


def build_point_features(points: DataFrame, max_zoom: int) -> DataFrame:
    """Assign rows of (lon, lat, min_zoom) to their tile at every zoom level from ``min_zoom`` up."""
    by_zoom = explode_zoom_levels(
        points.withColumns(tile_coordinates(max_zoom + EXTENT_BITS)), max_zoom
    )
    local_xy = struct(*((col(f"tile_{axis}") % EXTENT).alias(axis) for axis in "xy"))
    tile_columns = {name: shiftright(name, EXTENT_BITS) for name in TILE_KEY[1:]}
    features = by_zoom.withColumns({**tile_columns, "rings": array(array(local_xy))})
    return features.filter("zoom >= min_zoom").drop("lon", "lat", "min_zoom")
