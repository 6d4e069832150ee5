"""Planar distances from points to shape boundaries."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, monotonically_increasing_id

from landloom.functions.geometry import geometry_hash
from landloom.functions.projection import z_order
from landloom.kernels.ragged import (
    field_matrix,
    list_lengths,
    parent_indices,
    positions_in_runs,
)
from landloom.kernels.segments import boxes, build_nearest_segment_lookup
from landloom.kernels.wkb import read_shapes
from landloom.operators.batches import (
    bundle_by_key,
    flat_map_batches,
    flat_map_geometries,
)
from landloom.operators.boxes import BoxTree
from landloom.operators.lineage import checkpoint
from landloom.operators.outlines import EDGES_TYPE, pack_edges
from landloom.operators.sizing import checkpoint_with_join_hint

EDGES_PER_CHAIN = 32

_POINTS_PER_BATCH = 1 << 13


def _split_edge_chains(shapes):
    """Split boundaries into short edge chains, returning (shape, chain number, bbox, edges)."""
    ring, segments = shapes.outline()
    is_chain_start = positions_in_runs(ring) % EDGES_PER_CHAIN == 0
    starts, (low, high) = np.flatnonzero(is_chain_start), boxes(segments)
    bbox = *np.minimum.reduceat(low, starts).T, *np.maximum.reduceat(high, starts).T
    edges = pack_edges(np.cumsum(is_chain_start) - 1, segments, len(starts))
    shape = shapes.ring_shape[ring[starts]]
    return shape, positions_in_runs(shape), *bbox, edges


def _distance_to_edge() -> Column:
    """Return the distance from (lon, lat) to the edge (x1, y1, x2, y2), which may be degenerate."""
    dx = "(x2 - x1)"
    dy = "(y2 - y1)"
    px = "(lon - x1)"
    py = "(lat - y1)"
    fraction = (
        f"({px} * {dx} + {py} * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1e-300d)"
    )
    fraction = f"least(greatest({fraction}, 0d), 1d)"
    return expr(
        f"sqrt(pow({px} - {fraction} * {dx}, 2) + pow({py} - {fraction} * {dy}, 2))"
    )


def find_nearest_shapes(
    points: DataFrame, layer: DataFrame, max_distance: float, tolerance: float = 1e-12
) -> DataFrame:
    """Find the nearest shape boundary within ``max_distance`` of each point.

    ``points`` has columns (id, lon, lat) and ``layer`` has (id, geometry). Returns the point's
    ``id``, the ``distance`` and the shape's id as ``match``. Shapes within ``tolerance`` of the
    minimum distance are tied, and the lowest id is chosen.

    Edge chains are deduplicated and sorted using only their bounding boxes. Edge data is shuffled
    only for chains that are a candidate for at least one point.
    """
    bbox = ["lon_min", "lat_min", "lon_max", "lat_max"]
    schema = ", ".join(
        ["number long", *(f"{bound} double" for bound in bbox), f"edges {EDGES_TYPE}"]
    )
    shapes = layer.select("id", geometry_hash(layer).alias("digest"), "geometry")
    chains = checkpoint(
        flat_map_geometries(shapes, _split_edge_chains, schema).withColumn(
            "stretch", monotonically_increasing_id()
        )
    )
    leaves = (
        chains.groupBy("digest", "number", *bbox)
        .agg(F.min("id").alias("match"), F.min("stretch").alias("stretch"))
        .select(*bbox, "match", "stretch", z_order("lon_min", "lat_min").alias("place"))
        .orderBy("place", "match")
        .withColumn("box_id", monotonically_increasing_id())
    )
    tree = BoxTree(leaves.drop("place"), ["lon", "lat"], {})
    queries = points.select(
        "id", "lon", "lat", lit(max_distance + 2 * tolerance).alias("reach")
    )
    candidates = tree.near(queries, lit(True), 2 * tolerance)
    candidates = checkpoint(candidates.select("id", "lon", "lat", "match", "stretch"))
    candidate_chains = checkpoint_with_join_hint(
        candidates.select("stretch").distinct()
    )
    edges = chains.select("stretch", "edges").join(
        candidate_chains, "stretch", "left_semi"
    )
    return (
        candidates.join(edges.hint("merge"), "stretch")
        .select("id", "lon", "lat", "match", inline("edges"))
        .groupBy("id", "match")
        .agg(F.min(_distance_to_edge()).alias("gap"))
        .withColumn("distance", F.min("gap").over(Window.partitionBy("id")))
        .filter(
            (col("distance") <= max_distance)
            & (col("gap") <= col("distance") + tolerance)
        )
        .groupBy("id", "distance")
        .agg(F.min("match").alias("match"))
    )


def _compute_bundle_distances(batch):
    shapes = read_shapes(batch["geometry"])
    points = batch["bundle"].flatten()
    ring, segments = shapes.outline()
    find_nearest = build_nearest_segment_lookup(shapes.ring_shape[ring], segments)
    row = parent_indices(list_lengths(batch["bundle"]))
    xy = field_matrix(points, ["lon", "lat"])
    chunks = (
        slice(start, start + _POINTS_PER_BATCH)
        for start in range(0, len(row), _POINTS_PER_BATCH)
    )
    return (
        row,
        points,
        np.concatenate([find_nearest(row[chunk], xy[chunk])[0] for chunk in chunks]),
    )


def with_boundary_distance(points: DataFrame, layer: DataFrame, key: str) -> DataFrame:
    """Add each point's ``distance`` to the boundary of the usable shape joined on ``key``.

    Points are grouped into size-limited bundles before the join to avoid copying the geometry for
    every point. The bundles are then rebalanced so that a shape with many points causes no skew.
    """
    bundles = (
        bundle_by_key(points, key)
        .join(layer.select(key, "geometry"), key)
        .hint("rebalance")
    )
    point_type = bundles.schema["bundle"].dataType.elementType.simpleString()
    distances = flat_map_batches(
        bundles,
        _compute_bundle_distances,
        f"point {point_type}, distance double",
        [key],
    )
    return distances.select(key, "point.*", "distance")
