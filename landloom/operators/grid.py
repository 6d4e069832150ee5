"""Clip shape outlines to a square grid, splitting very large shapes into small pieces."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, size, sort_array, struct

from landloom.functions.geometry import BOUNDS, as_wkb, make_bbox_polygon
from landloom.functions.projection import WORLD_BOUNDS
from landloom.kernels.faces import MAX_COORDINATE, even_odd_polygons
from landloom.kernels.ragged import factorize, expand_ranges
from landloom.kernels.segments import orient_ascending, lengths
from landloom.kernels.wkb import to_wkb
from landloom.operators.batches import flat_map_batches
from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.outlines import (
    EDGES_TYPE,
    extract_edge_sets,
    pack_edges,
    unpack_edges,
)
from landloom.operators.sizing import task_count

EDGES_PER_TASK = 100_000


def _clip_to_strips(group, segments, axis, cell_size, min_strip, max_strip):
    """Clip closed outlines into strips along one axis, closing each piece along the grid lines.

    An outline crosses a grid line an even number of times, so by the even-odd rule every other
    interval between crossings is inside. A shared edge is split identically in both its shapes.
    Coordinates are swapped internally so that the clipping axis is x.
    """
    axis_order = [axis, 1 - axis, 2 + axis, 3 - axis]
    edges = orient_ascending(segments.clip(-MAX_COORDINATE, MAX_COORDINATE), axis)[
        :, axis_order
    ]
    first, last = np.clip(
        np.floor(edges[:, ::2].T / cell_size), min_strip, max_strip
    ).astype(np.int64)
    edge, strip = expand_ranges(first, last + 1)
    group = group[edge]
    pieces = edges.take(edge, axis=0)

    crossings = np.flatnonzero(strip > first[edge])
    x_cross, (x1, y1, x2, y2) = strip[crossings] * cell_size, pieces[crossings].T
    y_cross = y1 + (x_cross - x1) / (x2 - x1) * (y2 - y1)
    y_cross = np.where(
        x_cross == x2, y2, np.clip(y_cross, np.minimum(y1, y2), np.maximum(y1, y2))
    )
    pieces[crossings, :2] = pieces[crossings - 1, 2:] = np.column_stack(
        [x_cross, y_cross]
    )

    crossings = crossings[np.lexsort((y_cross, strip[crossings], group[crossings]))]
    closing_edges = pieces[crossings, :2].reshape(-1, 4)
    interval_starts = crossings[::2]
    group = np.concatenate([group, group[interval_starts], group[interval_starts]])
    strip = np.concatenate([strip, strip[interval_starts], strip[interval_starts] - 1])
    pieces = np.vstack([pieces, closing_edges, closing_edges])[:, axis_order]
    has_length = lengths(pieces) > 0
    return group[has_length], strip[has_length], pieces[has_length]


def clip_segments_to_cells(group, segments, cell_size, min_cell, max_cell):
    """Clip outlines to cells, returning (group, cell_x, cell_y) per piece and (piece, segment).

    ``min_cell`` and ``max_cell`` hold each group's first and last cell, which are unbounded on
    their outer sides.
    """
    x_limits = min_cell[group, 0], max_cell[group, 0]
    group, cell_x, segments = _clip_to_strips(group, segments, 0, cell_size, *x_limits)
    strip, strip_first = factorize(group, cell_x)
    strip, cell_y, segments = _clip_to_strips(
        strip, segments, 1, cell_size, min_cell[group, 1], max_cell[group, 1]
    )
    piece, piece_first = factorize(strip, cell_y)
    source = strip_first[strip[piece_first]]
    return group[source], cell_x[source], cell_y[piece_first], piece, segments


def clip_edges_to_grid(
    df: DataFrame, cell_size: float, min_cell: Column, max_cell: Column
) -> DataFrame:
    """Explode each row's closed ``edges`` into one row per cell: ``cell_x``, ``cell_y``, ``edges``.

    ``min_cell`` and ``max_cell`` are the [x, y] indices of the first and last cell. ``load`` counts
    the piece's short edges, which a finer grid would distribute over several cells.
    """

    def clip_batch(batch):
        limits = np.hsplit(batch["_limits"].flatten().to_numpy().reshape(-1, 4), 2)
        source, x, y, piece, segments = clip_segments_to_cells(
            *unpack_edges(batch["edges"]), cell_size, *limits
        )
        load = np.bincount(
            piece[lengths(segments) < cell_size / 4], minlength=len(source)
        )
        return source, x, y, load, pack_edges(piece, segments, len(source))

    passthrough_columns = df.drop("cell_x", "cell_y", "load", "edges").columns
    schema = f"cell_x long, cell_y long, load long, edges {EDGES_TYPE}"
    return flat_map_batches(
        df.withColumn("_limits", concat(min_cell, max_cell)),
        clip_batch,
        schema,
        passthrough_columns,
    )


def clip_edges_to_world_grid(df: DataFrame, cell_size_deg: float) -> DataFrame:
    """Apply ``clip_edges_to_grid`` globally, with unbounded border cells for out-of-range edges."""
    min_cell = lit([int(bound // cell_size_deg) - 1 for bound in WORLD_BOUNDS[:2]])
    max_cell = lit([-int(-bound // cell_size_deg) for bound in WORLD_BOUNDS[2:]])
    return clip_edges_to_grid(df, cell_size_deg, min_cell, max_cell)


def polygonize_edges(df: DataFrame, is_split: bool = False) -> DataFrame:
    """Replace ``edges`` with their even-odd fill: ``area_deg2``, ``outline_deg`` and valid WKB.

    Set ``is_split`` if the edges are already noded (they meet only at endpoints) and only need to
    be linked into rings.
    """

    def polygonize_batch(batch):
        shapes = even_odd_polygons(*unpack_edges(batch["edges"]), len(batch), is_split)
        shape, edges = shapes.ring_edges()
        perimeter = np.bincount(shape, lengths(edges), len(batch))
        return np.arange(len(batch)), shapes.areas(), perimeter, to_wkb(shapes)

    schema = "area_deg2 double, outline_deg double, geometry binary"
    return flat_map_batches(df, polygonize_batch, schema, df.drop("edges").columns)


def clip_to_sheets(layer: DataFrame, cell_size_deg: float = 1.0) -> DataFrame:
    """Clip each shape's fill to the map sheets it overlaps, with ``polygonize_edges`` output.

    A fully covered sheet is emitted directly as a rectangle. The other pieces are repartitioned
    before polygonization so that a very large shape is spread across tasks.
    """
    pieces = clip_edges_to_world_grid(
        extract_edge_sets(layer, fill_only=True).drop("digest"), cell_size_deg
    )
    west = col("cell_x") * cell_size_deg
    south = col("cell_y") * cell_size_deg
    in_bounds = (
        (west > -180 - cell_size_deg)
        & (west < 180)
        & (south > -90 - cell_size_deg)
        & (south < 90)
    )
    pieces = pieces.filter(in_bounds).drop("load")
    pieces, metrics = checkpoint_with_metrics(pieces, n_edges=F.sum(size("edges")))

    east = (col("cell_x") + 1) * cell_size_deg
    north = (col("cell_y") + 1) * cell_size_deg
    sides = (west, south, west, north), (west, south, east, south)
    sides += (west, north, east, north), (east, south, east, north)
    edge_type = pieces.schema["edges"].dataType.elementType
    sheet_edges = array(*(struct(*side).cast(edge_type) for side in sides))
    is_full_sheet = (size("edges") == 4) & (sort_array("edges") == sheet_edges)
    keys = pieces.drop("edges").columns
    full_sheets = pieces.filter(is_full_sheet).withColumns(
        dict(zip(BOUNDS, (west, south, east, north)))
    )
    full_sheets = full_sheets.withColumn("geometry", make_bbox_polygon())
    full_sheets = full_sheets.select(
        *keys, lit(cell_size_deg**2), lit(4 * cell_size_deg), as_wkb()
    )
    n_partitions = task_count(
        layer.sparkSession, metrics["n_edges"] or 0, EDGES_PER_TASK
    )
    return polygonize_edges(
        pieces.filter(~is_full_sheet).repartition(n_partitions, *keys)
    ).union(full_sheets)
