"""Polygon overlay as a table of faces.

All shapes are clipped to a common grid and partitioned by cell; a cell with too many edges is
subdivided until it fits in one task. Each cell is then split into *faces*: regions that no boundary
crosses, each with the list of shapes that cover it (its owners). Intersections, differences and
unions are ordinary joins and aggregations over that table.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
)

from landloom.kernels.faces import Mesh
from landloom.kernels.ragged import (
    list_lengths,
    odd_count_rows,
    parent_indices,
    pack_lists,
    run_starts,
)
from landloom.kernels.segments import SEGMENT_FIELDS, ray_crossings
from landloom.operators.batches import flat_map_batches
from landloom.operators.grid import (
    clip_edges_to_grid,
    clip_edges_to_world_grid,
    polygonize_edges,
)
from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.outlines import EDGES_TYPE, pack_edges, unpack_edges
from landloom.operators.sizing import task_count

WIDEST_CELL_DEG = 4.0
NARROWEST_CELL_DEG = 2.0**-16
EDGES_PER_CELL = 200_000

_CELL_KEY = ["scope", "width", "cell_x", "cell_y"]
_DIVISIONS = 8


def _partition_into_cells(shapes_df: DataFrame, edges_per_cell: int) -> DataFrame:
    """Clip shapes to grid cells, subdivide cells with too many edges, and repartition by cell."""
    pieces_df = clip_edges_to_world_grid(shapes_df, WIDEST_CELL_DEG)
    width = WIDEST_CELL_DEG
    finished_dfs = []
    n_partitions = 0
    while True:
        pieces_df = pieces_df.withColumn("width", lit(width))
        pieces_df, metrics = checkpoint_with_metrics(
            pieces_df, load=coalesce(F.sum("load"), lit(0))
        )
        n_partitions = max(
            n_partitions,
            task_count(shapes_df.sparkSession, metrics["load"], EDGES_PER_CELL // 2),
        )
        cell_loads_df = pieces_df.groupBy(*_CELL_KEY).agg(F.sum("load").alias("total"))
        oversized_df = cell_loads_df.filter(col("total") > edges_per_cell)
        all_fit = metrics["load"] <= edges_per_cell or oversized_df.isEmpty()
        if all_fit or width <= NARROWEST_CELL_DEG:
            return reduce(DataFrame.unionByName, finished_dfs, pieces_df).repartition(
                n_partitions, *_CELL_KEY
            )
        finished_dfs.append(pieces_df.join(oversized_df, _CELL_KEY, "left_anti"))
        width /= _DIVISIONS
        first_cell, last_cell = (
            array(
                col("cell_x") * _DIVISIONS + offset, col("cell_y") * _DIVISIONS + offset
            )
            for offset in (0, _DIVISIONS - 1)
        )
        pieces_df = clip_edges_to_grid(
            pieces_df.join(oversized_df, _CELL_KEY, "left_semi"),
            width,
            first_cell,
            last_cell,
        )


def _build_cell_faces(with_edges, batch):
    """Build the faces of each cell and assign their owners by the even-odd rule."""
    pieces = batch["pieces"].flatten()
    piece_idx, segments = unpack_edges(pieces.field("edges"))
    mesh = Mesh(parent_indices(list_lengths(batch["pieces"]))[piece_idx], segments)
    edge_keys = mesh.edge_keys()
    piece_idx = piece_idx[mesh.source]
    boundary_edges = odd_count_rows(edge_keys, piece_idx)
    cell_idx, probe_points, faces = mesh.faces(
        boundary_edges[run_starts(edge_keys[boundary_edges])]
    )

    tail = mesh.tail[boundary_edges]
    head = mesh.head[boundary_edges]
    face_idx, edge_idx = ray_crossings(
        cell_idx, probe_points, mesh.group[tail], mesh.segments(tail, head)
    )
    crossed_pieces = piece_idx[boundary_edges[edge_idx]]
    inside_idx = odd_count_rows(face_idx, crossed_pieces)
    owner_counts = np.bincount(face_idx[inside_idx], minlength=len(faces))
    owners = pack_lists(
        owner_counts, pieces.field("owner").take(crossed_pieces[inside_idx])
    )
    edges = [pack_edges(*faces.ring_edges(), len(faces))] if with_edges else []
    return cell_idx, owners, faces.areas(), *edges


def overlay_faces(
    shapes_df: DataFrame, with_edges: bool = False, edges_per_cell: int = EDGES_PER_CELL
) -> DataFrame:
    """Overlay rows of (``owner``, ``edges``) into faces with their cell, ``owners`` and ``area``.

    Shapes with different values in an optional ``scope`` column are overlaid separately.
    ``with_edges`` adds each face's ``edges``, directed so that the face is on their left.
    """
    scope = col("scope") if "scope" in shapes_df.columns else lit(0)
    pieces_df = _partition_into_cells(
        shapes_df.select(scope.alias("scope"), "owner", "edges"), edges_per_cell
    )
    cells_df = pieces_df.groupBy(*_CELL_KEY).agg(
        collect_list(struct("owner", "edges")).alias("pieces")
    )
    face_schema = f"owners array<{shapes_df.schema['owner'].dataType.simpleString()}>, area double"
    face_schema += f", edges {EDGES_TYPE}" if with_edges else ""
    faces_df = flat_map_batches(
        cells_df, partial(_build_cell_faces, with_edges), face_schema, _CELL_KEY
    )
    return faces_df.filter(size("owners") > 0)


def sum_area_by_owner(faces_df: DataFrame) -> DataFrame:
    """Return the total area of each ``owner`` as ``fill``."""
    exploded_df = faces_df.select(explode("owners").alias("owner"), "area")
    return exploded_df.groupBy("owner").agg(F.sum("area").alias("fill"))


def undirected_edges(faces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode faces into rows of the keys and x1, y1, x2, y2, with endpoints in canonical order."""
    is_ascending_sql = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    swap_pairs = zip(SEGMENT_FIELDS, ("x2", "y2", "x1", "y1"))
    endpoint_exprs = (
        f"if({is_ascending_sql}, {name}, {swapped}) AS {name}"
        for name, swapped in swap_pairs
    )
    return faces_df.select(*keys, inline("edges")).selectExpr(*keys, *endpoint_exprs)


def _stitch_edges(batch):
    """Split each row's edges where they meet, and drop the segments shared by two edges."""
    mesh = Mesh(*unpack_edges(batch["edges"]))
    unshared = odd_count_rows(mesh.edge_keys())
    return (
        mesh.group[mesh.tail[unshared]],
        *mesh.segments(mesh.tail[unshared], mesh.head[unshared]).T,
    )


def merge_faces(faces_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dissolve faces by key into ``area_deg2``, ``outline_deg`` and a valid WKB ``geometry``.

    Interior edges occur twice and cancel in an aggregation. Adjacent cells may have split their
    shared boundary differently, so the few edges that touch a cell boundary are stitched next. All
    others were split in their own cell, so the task that builds a shape only links its final outline.
    """
    grid_step = f"{NARROWEST_CELL_DEG!r}d"
    grid_distances_sql = ", ".join(
        f"abs({v} - rint({v} / {grid_step}) * {grid_step})" for v in SEGMENT_FIELDS
    )
    edge_counts = undirected_edges(faces_df, keys).groupBy(*keys, *SEGMENT_FIELDS)
    edge_counts = edge_counts.agg(
        count("*").alias("n"),
        expr(f"min(least({grid_distances_sql})) < 1e-9 AS is_seam"),
    )
    outline_df = edge_counts.filter("n % 2 = 1")
    edges_agg = collect_list(struct(*SEGMENT_FIELDS)).alias("edges")
    seams_df = outline_df.filter("is_seam").groupBy(*keys).agg(edges_agg)
    seams_df = flat_map_batches(
        seams_df,
        _stitch_edges,
        ", ".join(f"{v} double" for v in SEGMENT_FIELDS),
        [*keys],
    )
    stitched_df = (
        outline_df.filter("NOT is_seam").select(seams_df.columns).union(seams_df)
    )
    return polygonize_edges(stitched_df.groupBy(*keys).agg(edges_agg), is_split=True)
