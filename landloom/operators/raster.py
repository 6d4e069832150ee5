"""Rasterize shapes onto a run-length encoded world grid."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    greatest,
    lag,
    least,
    sort_array,
    struct,
    when,
)

from landloom.functions.projection import WORLD_BOUNDS
from landloom.kernels.ragged import expand_ranges
from landloom.kernels.segments import orient_ascending, orientation
from landloom.operators.batches import flat_map_geometries

COLUMNS_PER_CHUNK = 64


def _covered_runs(shapes, cells_per_degree):
    """Return (shape, grid row, start column, exclusive stop column) runs of covered cell centres.

    Uses an even-odd scanline fill: on each grid row, a shape covers the centres on its edges and
    those between alternate pairs of edge crossings.
    """
    west, south = WORLD_BOUNDS[:2]

    def cell_centre(index, origin):
        return origin + (index + 0.5) / cells_per_degree

    def cell_index(coord, origin):
        index = np.floor((np.clip(coord, origin, -origin) - origin) * cells_per_degree)
        return np.minimum(index, -2 * origin * cells_per_degree - 1).astype(np.int64)

    def centres_between(low, high, origin):
        first = cell_index(low, origin)
        last = cell_index(high, origin)
        return first + (cell_centre(first, origin) < low), last + (
            cell_centre(last, origin) <= high
        )

    ring_idx, segments = shapes.outline()
    edges = orient_ascending(segments, 1)
    edge_idx, row = expand_ranges(*centres_between(edges[:, 1], edges[:, 3], south))
    shape_idx = shapes.ring_shape[ring_idx[edge_idx]]
    edges = edges[edge_idx]
    y = cell_centre(row, south)
    x1, y1, x2, y2 = edges.T
    column = cell_index(x1 + (y - y1) / np.where(y2 > y1, y2 - y1, 1) * (x2 - x1), west)
    side = orientation(
        edges[:, :2], edges[:, 2:], np.column_stack([cell_centre(column, west), y])
    )
    start, stop = np.where(
        y1 == y2, centres_between(x1, x2, west), (column, column + (side == 0))
    )

    crossings = np.flatnonzero(y < y2)
    next_column = column + (side > 0)
    crossings = crossings[
        np.lexsort((next_column[crossings], row[crossings], shape_idx[crossings]))
    ]
    entries, exits = crossings[::2], crossings[1::2]
    source_idx = np.append(np.arange(len(row)), entries)
    start = np.append(start, next_column[entries])
    stop = np.append(stop, next_column[exits])
    non_empty = start < stop
    return (
        shape_idx[source_idx[non_empty]],
        row[source_idx[non_empty]],
        start[non_empty],
        stop[non_empty],
    )


def _resolve_overlaps(runs_df: DataFrame) -> DataFrame:
    """Split overlapping runs into disjoint runs, keeping the lowest id.

    Grid rows are processed in fixed-width chunks, which bounds the number of distinct runs per group.
    """
    chunk_size = COLUMNS_PER_CHUNK
    min_id_per_interval_sql = """inline(transform(cuts, (cut, i) -> named_struct(
        'start', cut,
        'stop', get(cuts, i + 1),
        'id', array_min(filter(runs, run -> run.start <= cut AND cut < run.stop).id))))"""
    return (
        runs_df.selectExpr(
            "*",
            f"explode(sequence(start - start % {chunk_size}, stop - 1, {chunk_size})) chunk",
        )
        .withColumn("start", greatest("start", "chunk"))
        .withColumn("stop", least("stop", col("chunk") + chunk_size))
        .groupBy("grid_row", "chunk", "start", "stop")
        .agg(F.min("id").alias("id"))
        .repartition("grid_row")
        .groupBy("grid_row", "chunk")
        .agg(collect_list(struct("start", "stop", "id")).alias("runs"))
        .withColumn("cuts", sort_array(array_union("runs.start", "runs.stop")))
        .selectExpr("grid_row", min_id_per_interval_sql)
        .dropna(subset="id")
    )


def rasterize(layer: DataFrame, id_column: str, cells_per_degree: int) -> DataFrame:
    """Rasterize a layer into maximal runs of cells whose centres have the same lowest covering id.

    Returns ``grid_row``, ``first_col``, ``last_col`` and the id. Individual cells are never
    materialized.
    """
    runs_df = flat_map_geometries(
        layer.select(col(id_column).alias("id"), "geometry"),
        lambda shapes: _covered_runs(shapes, cells_per_degree),
        "grid_row int, start int, stop int",
    )
    row_window = Window.partitionBy("grid_row").orderBy("start")
    is_adjacent = lag("stop").over(row_window).eqNullSafe(col("start"))
    continues_run = is_adjacent & (lag("id").over(row_window) == col("id"))
    return (
        _resolve_overlaps(runs_df)
        .withColumn("opens", when(~continues_run, col("start")))
        .withColumn("first_col", F.max("opens").over(row_window))
        .groupBy("grid_row", "first_col")
        .agg((F.max("stop") - 1).alias("last_col"), F.min("id").alias(id_column))
    )
