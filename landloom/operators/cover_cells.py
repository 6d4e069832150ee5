"""Split shapes into the grid cells that the point-in-polygon join looks up.

Each shape starts on the grid level that fits its size, and cells with many edges are subdivided.
A row holds only the edges near its cell, so a long coastline is never copied to all the points
that it might cover, and a cell deep inside a shape has no edges at all.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landloom.kernels.ragged import (
    group_max,
    odd_count_rows,
    counts_to_offsets,
    pack_lists,
    expand_ranges,
)
from landloom.kernels.segments import (
    orient_ascending,
    boxes,
    group_bounds,
    is_inside_even_odd,
)
from landloom.operators.batches import flat_map_geometries
from landloom.operators.outlines import EDGES_TYPE, pack_edges

# Cells of level n are 8**n / 2 wide. Powers of two keep the cell arithmetic exact.
DIVISIONS = 8
FINEST_LEVEL, COARSEST_GLOBE_LEVEL = -5, 1
MIN_CELL_WIDTH = DIVISIONS**FINEST_LEVEL / 2
EDGES_PER_CELL = 32

CELL_COLUMNS = {
    "_level": "int",
    "_cell": "long",
    **dict.fromkeys(("_xmin", "_ymin", "_xmax", "_ymax"), "double"),
    "_steps": "array<double>",
    "_edges": EDGES_TYPE,
}

_AXIS_BITS = 27
_AXIS_MASK = (1 << _AXIS_BITS) - 1


def _cell_width(level):
    return float(DIVISIONS) ** level / 2


def _cell_keys(level, grid):
    column, row = (grid & _AXIS_MASK).T
    return (level << 2 * _AXIS_BITS) + (column << _AXIS_BITS) + row


def cell_key_sql(level: int) -> str:
    """Build SQL for the ``_cell`` key of (lon, lat) on the given level."""
    column, row = (
        f"(floor({axis} / {_cell_width(level)!r}d) & {_AXIS_MASK})"
        for axis in ("lon", "lat")
    )
    return f"{level << 2 * _AXIS_BITS}L + shiftleft({column}, {_AXIS_BITS}) + {row}"


def coarse_cell_sql(level: str, x: str, y: str) -> str:
    """Build SQL that hashes a level with the cell containing (x, y), no finer than level 0."""
    width = f"pow({DIVISIONS}, greatest({level}, 0)) / 2"
    return f"xxhash64({level}, floor({x} / ({width})), floor({y} / ({width})))"


def _select_level(lower, upper):
    """Return the finest level on which each bounding box spans about three cells."""
    half_span = (upper / 2 - lower / 2).max(axis=1)
    half_span = np.maximum(half_span, np.abs(upper).max(axis=1) * 2.0**-40)
    level = np.ceil(
        np.log2(np.maximum(half_span / 0.8, 2 * _cell_width(FINEST_LEVEL))) / 3
    )
    fits_globe = half_span <= 180
    return np.where(fits_globe, np.minimum(level, COARSEST_GLOBE_LEVEL), level).astype(
        np.int64
    )


def _candidate_cells(edges, width, first_cell, cell_count):
    """Return (edge, cell offset in its window) for each cell that an upward edge might touch.

    Each edge has a grid window, defined by its ``first_cell`` and its ``cell_count`` on each axis.
    """

    def expand_cell_range(low, high, rows, axis):
        limits = first_cell[rows, axis], first_cell[rows, axis] + cell_count[rows, axis]
        bounds = np.floor(low / width[rows]), np.floor(high / width[rows]) + 1
        return expand_ranges(
            *(np.clip(bound, *limits).astype(np.int64) for bound in bounds)
        )

    edge, row = expand_cell_range(edges[:, 1], edges[:, 3], slice(None), 1)
    x1, y1, x2, y2 = edges.take(edge, axis=0).T
    dy = np.where(y2 > y1, y2 - y1, 1)
    x_entry = x1 + (np.maximum(row * width[edge], y1) - y1) / dy * (x2 - x1)
    x_exit = x2 - (y2 - np.minimum((row + 1) * width[edge], y2)) / dy * (x2 - x1)
    tolerance = 2.0**-48 * (np.abs(x1) + np.abs(x2))
    west = np.maximum(np.minimum(x_entry, x_exit) - tolerance, np.minimum(x1, x2))
    east = np.minimum(np.maximum(x_entry, x_exit) + tolerance, np.maximum(x1, x2))
    strip, column = expand_cell_range(west, east, edge, 0)
    edge = edge[strip]
    return (
        edge,
        (row[strip] - first_cell[edge, 1]) * cell_count[edge, 0]
        + column
        - first_cell[edge, 0],
    )


def _subdivide_cells(shape, ring, edges, lower, upper):
    """Return (shape, level, column and row) per cell, and (cell, edge) pairs for its nearby edges.

    Each pass tiles a set of windows with cells, and a cell that must be split becomes a window in
    the next pass. A cell is split if it has many short edges, or only rings much smaller than itself.
    """
    low, high = boxes(edges)
    edge_span = np.maximum(*(high - low).T)
    ring_level = _select_level(*group_bounds(ring, low, high, ring[-1] + 1))[ring]
    owner, level = np.arange(len(lower)), _select_level(lower, upper)
    first, last = (
        np.floor(corner / _cell_width(level)[:, None]).astype(np.int64)
        for corner in (lower, upper)
    )
    count, window, edge = last - first + 1, shape, np.arange(len(edges))
    cells, pairs, n_cells = [], [], 0
    while len(owner):
        sizes = count.prod(axis=1)
        parent, offset = expand_ranges(np.zeros_like(sizes), sizes)
        grid = first[parent] + np.column_stack(
            np.divmod(offset, count[parent, 0])[::-1]
        )
        width = _cell_width(level)[window]
        limits = (v.take(window, axis=0) for v in (first, count))
        candidate, offset = _candidate_cells(edges.take(edge, axis=0), width, *limits)
        cell = counts_to_offsets(sizes)[window[candidate]] + offset
        edge = edge[candidate]
        owner, level = owner[parent], level[parent]

        is_dense = (
            np.bincount(cell, edge_span[edge] < width[candidate], len(owner))
            > EDGES_PER_CELL
        )
        max_ring_level = group_max(cell, ring_level[edge].astype(float), len(owner))
        only_small_rings = np.isfinite(max_ring_level) & (max_ring_level < level - 1)
        should_split = (
            (is_dense | only_small_rings)
            & (level > FINEST_LEVEL)
            & (np.abs(grid).max(axis=1) < 2**48)
        )
        is_leaf = ~should_split
        in_split_cell = should_split[cell]
        cells.append((owner[is_leaf], level[is_leaf], grid[is_leaf]))
        pairs.append(
            (
                n_cells + (np.cumsum(is_leaf) - 1)[cell[~in_split_cell]],
                edge[~in_split_cell],
            )
        )
        n_cells += is_leaf.sum()

        window, edge = (np.cumsum(should_split) - 1)[cell[in_split_cell]], edge[
            in_split_cell
        ]
        owner, level, first = (
            owner[should_split],
            level[should_split] - 1,
            grid[should_split] * DIVISIONS,
        )
        count = np.full_like(first, DIVISIONS)
    return (*map(np.concatenate, zip(*cells)), *map(np.concatenate, zip(*pairs)))


def _build_cell_rows(shapes):
    ring, segments = shapes.outline()
    if not len(ring):
        return (ring,)
    edges = orient_ascending(segments, 1)
    source_row, shape = np.unique(shapes.ring_shape[ring], return_inverse=True)
    shape_min, shape_max = group_bounds(shape, *boxes(edges), len(source_row))
    ring = np.unique(ring, return_inverse=True)[1]
    owner, level, grid, cell, edge = _subdivide_cells(
        shape, ring, edges, shape_min, shape_max
    )
    lower = grid * _cell_width(level)[:, None]
    upper = (grid + 1) * _cell_width(level)[:, None]
    cell_ids = np.arange(len(owner))
    nearby_edges = edges.take(edge, axis=0)

    corners = np.tile(lower, 2)
    starts_odd = is_inside_even_odd(owner, corners, shape, edges) ^ is_inside_even_odd(
        cell_ids, corners, cell, nearby_edges
    )
    step_cell, (x, y) = np.repeat(cell, 2), nearby_edges.reshape(-1, 2).T
    is_east = (
        (x >= upper[:, 0][step_cell])
        & (y > lower[:, 1][step_cell])
        & (y < upper[:, 1][step_cell])
    )
    step_cell = np.append(step_cell[is_east], cell_ids[starts_odd])
    y = np.append(y[is_east], lower[starts_odd, 1])
    step_rows = odd_count_rows(step_cell, y)
    steps = pack_lists(
        np.bincount(step_cell[step_rows], minlength=len(owner)), pa.array(y[step_rows])
    )

    is_occupied = starts_odd | (np.bincount(cell, minlength=len(owner)) > 0)
    bbox = np.hstack(
        [np.maximum(lower, shape_min[owner]), np.minimum(upper, shape_max[owner])]
    )
    return (
        source_row[owner[is_occupied]],
        level[is_occupied],
        _cell_keys(level, grid)[is_occupied],
        *bbox[is_occupied].T,
        steps.filter(is_occupied),
        pack_edges((np.cumsum(is_occupied) - 1)[cell], nearby_edges, is_occupied.sum()),
    )


def build_cover_cells(layer: DataFrame) -> DataFrame:
    """Return one row for each cell that a usable shape touches, with the layer's other columns.

    ``_xmin`` to ``_ymax`` bound the shape inside the cell, and ``_edges`` are the nearby edges,
    oriented upward. The even-odd rule counts the edges east of a point. Distant edges change the
    parity only at the y coordinates where they connect to a nearby edge, and ``_steps`` stores
    those coordinates. An extra step at the bottom of the cell means the parity starts out odd.
    """
    added_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CELL_COLUMNS.items()
    )
    return flat_map_geometries(layer, _build_cell_rows, added_schema)
