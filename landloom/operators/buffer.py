"""Buffer shapes by a fixed planar distance.

Rings and lines are split into short chains, one per row, which are distributed across tasks. A
shape's buffer is the union of its interior and its chains' buffers, computed by the grid overlay.

Each chain is traversed forward and back to form a closed walk. Its edges are offset outwards and
joined by arcs at convex corners and through the vertex at concave ones. The chain's buffer is the
region where this offset curve has a positive winding number (Chen and McMains, 2005).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from landloom.functions import geometry as G
from landloom.kernels.faces import Mesh
from landloom.kernels.ragged import factorize, odd_count_rows, expand_ranges, run_starts
from landloom.kernels.segments import orient_ascending, lengths, ray_crossings
from landloom.operators.batches import flat_map_batches
from landloom.operators.outlines import (
    EDGES_TYPE,
    extract_edge_sets,
    pack_edges,
    unpack_edges,
)
from landloom.operators.overlay import merge_faces, overlay_faces
from landloom.operators.sizing import repartition_by_row_count

EDGES_PER_CHAIN = 256

_CHAINS_PER_BATCH = 128
_CHAINS_PER_TASK = 5000


def _build_closed_walks(layer: DataFrame, stretch_edges: int) -> DataFrame:
    """Return each chain's ``edges``, forward then back. A single point has one zero-length edge."""
    starts_sql = (
        f"explode(sequence(0, greatest(size(path) - 2, 0), {stretch_edges})) AS start"
    )
    edge_sql = "struct(a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2)"
    n_edges = "greatest(size(walk) - 1, 1)"
    endpoints_sql = f"slice(walk, 1, {n_edges}), slice(walk, -{n_edges}, {n_edges})"
    return (
        G.decode_geometry(layer)
        .filter(G.is_usable())
        .select("scope", posexplode(G.get_paths()).alias("ring", "path"))
        .withColumn("path", G.eval_once(expr(G.remove_repeated_points_sql("path"))))
        .selectExpr("*", starts_sql)
        .withColumn("path", F.slice("path", col("start") + 1, stretch_edges + 1))
        .withColumn("walk", expr("concat(path, slice(reverse(path), 2, size(path)))"))
        .withColumn("edges", expr(f"zip_with({endpoints_sql}, (a, b) -> {edge_sql})"))
        .selectExpr("scope", "shiftleft(bigint(ring), 32) + start AS owner", "edges")
    )


def _next_edge_indices(walk_ids):
    """Return the index of the next edge in the same closed walk, wrapping around at the end."""
    starts = np.flatnonzero(run_starts(walk_ids))
    next_idx = np.arange(1, len(walk_ids) + 1)
    next_idx[np.roll(starts, -1) - 1] = starts
    return next_idx


def _offset_curve(walk_ids, edges, distance, arc_step):
    """Return (walk ids, segments) of the offset curve, built from a few points per corner."""
    (dx, dy), next_idx = (edges[:, 2:] - edges[:, :2]).T, _next_edge_indices(walk_ids)
    next_dx, next_dy = dx[next_idx], dy[next_idx]
    turn_angle = np.arctan2(
        dx * next_dy - dy * next_dx + 0.0, dx * next_dx + dy * next_dy
    )
    turn_angle[next_idx == np.arange(len(walk_ids))] = 2 * np.pi
    # Use a single-point mitre join at concave corners whose edges are long enough.
    min_length = np.minimum(lengths(edges), lengths(edges)[next_idx])
    is_mitred = (
        (turn_angle < 0)
        & (turn_angle > -np.pi / 2)
        & (distance * np.sin(-turn_angle) <= min_length / 2)
    )
    n_segments = np.where(
        turn_angle < 0, np.where(is_mitred, 0, 2), np.ceil(turn_angle / arc_step)
    ).astype(np.int64)

    corner, step = expand_ranges(np.zeros_like(n_segments), n_segments + 1)
    fraction = np.where(
        is_mitred[corner], 0.5, step / np.maximum(n_segments[corner], 1)
    )
    angle = np.arctan2(-dx, dy)[corner] + turn_angle[corner] * fraction
    radius = distance / np.where(is_mitred, np.cos(turn_angle / 2), 1)[corner]
    radius[(turn_angle[corner] < 0) & (step == 1)] = 0
    curve = edges[corner, 2:] + radius[:, None] * np.column_stack(
        [np.cos(angle), np.sin(angle)]
    )
    return walk_ids[corner], np.hstack(
        [curve, curve[_next_edge_indices(walk_ids[corner])]]
    )


def _buffer_outlines(walk_ids, edges, distance, arc_step):
    """Return (walk ids, edges) bounding the positive-winding region of each offset curve."""
    mesh = Mesh(*_offset_curve(walk_ids, edges, distance, arc_step))
    edge_codes, first_idx = factorize(mesh.edge_keys())
    signed_counts = np.bincount(edge_codes, np.sign(mesh.head - mesh.tail))
    face_groups, probes, faces = mesh.faces(first_idx[signed_counts != 0])
    curve = mesh.segments(mesh.tail, mesh.head)
    face_idx, edge_idx = ray_crossings(
        face_groups, probes, mesh.group[mesh.tail], curve
    )
    is_covered = (
        np.bincount(
            face_idx, np.sign(curve[edge_idx, 3] - curve[edge_idx, 1]), len(faces)
        )
        > 0
    )
    face_idx, ring_edges = faces.ring_edges()
    walk_ids = face_groups[face_idx[is_covered[face_idx]]]
    ring_edges = orient_ascending(ring_edges[is_covered[face_idx]], 0)
    boundary_rows = odd_count_rows(walk_ids, *ring_edges.T)
    return walk_ids[boundary_rows], ring_edges[boundary_rows]


def buffer_shapes(
    layer: DataFrame,
    id_column: str,
    distance: float,
    arc_error: float = 0.004,
    stretch_edges: int = EDGES_PER_CHAIN,
) -> DataFrame:
    """Buffer each usable shape by ``distance``, returning its id, ``area_deg2`` and valid WKB.

    Spikes, lines and points are buffered too. Approximated arcs fall inside the exact buffer by
    at most ``arc_error`` times the distance.
    """
    if distance <= 0:
        raise ValueError("The distance must be positive.")
    arc_step = 2 * np.arccos(1 - arc_error)

    def buffer_batch(batch):
        walk_ids, edges = unpack_edges(batch["edges"])
        split_indices = np.flatnonzero(run_starts(walk_ids // _CHAINS_PER_BATCH))[1:]
        chunks = zip(np.split(walk_ids, split_indices), np.split(edges, split_indices))
        outlines = zip(
            *(_buffer_outlines(*chunk, distance, arc_step) for chunk in chunks)
        )
        return np.arange(len(batch)), pack_edges(
            *map(np.concatenate, outlines), len(batch)
        )

    shapes = layer.select(col(id_column).alias("scope"), "geometry")
    walks = repartition_by_row_count(
        _build_closed_walks(shapes, stretch_edges), ["scope", "owner"], _CHAINS_PER_TASK
    )
    chain_buffers = flat_map_batches(
        walks, buffer_batch, f"edges {EDGES_TYPE}", ["scope", "owner"]
    )
    interiors = extract_edge_sets(shapes, fill_only=True).selectExpr(
        "scope", "-1L AS owner", "edges"
    )
    buffers = merge_faces(
        overlay_faces(chain_buffers.union(interiors), with_edges=True), ["scope"]
    )
    geometry = col("geometry").alias(
        "geometry", metadata=layer.schema["geometry"].metadata
    )
    return buffers.select(col("scope").alias(id_column), "area_deg2", geometry)
