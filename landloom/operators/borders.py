"""Topology-preserving simplification of a polygon layer: shared borders stay identical.

Rings are split into arcs at junctions, the vertices where three or more edges meet. Each arc is
simplified in a canonical direction and checked against all vertices of the layer, so every shape
that shares it keeps the same vertices and no new overlaps are introduced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from landloom.functions import geometry as G
from landloom.operators.lineage import checkpoint
from landloom.operators.selection import filter_valid_shapes
from landloom.operators.shortcuts import (
    concat_path_pieces,
    collect_ordered,
    simplify_paths,
)

_RING_KEY = ["shape", "part", "ring"]
_ARC_KEY = [*_RING_KEY, "arc", "turned"]


def _extract_open_rings(layer: DataFrame, id_column: str) -> DataFrame:
    """Return each valid polygon ring's ``points``, without consecutive or closing duplicates."""
    valid_shapes = filter_valid_shapes(layer.select(id_column, "geometry"))
    shape = struct(id_column, "geometry.kind", G.position_count().alias("positions_in"))
    differs_from_next = (
        "(p, i) -> p.x != get(path, i + 1).x OR p.y != get(path, i + 1).y"
    )
    return (
        valid_shapes.filter("geometry.kind IN ('Polygon', 'MultiPolygon')")
        .select(shape.alias("shape"), "geometry.parts.rings")
        .select("shape", posexplode("rings").alias("part", "rings"))
        .select("shape", "part", posexplode("rings").alias("ring", "path"))
        .selectExpr(*_RING_KEY, f"filter(path, {differs_from_next}) AS points")
    )


def _explode_vertices(rings: DataFrame) -> DataFrame:
    """Return each vertex with its ring index ``i`` and ``joined_to``, a hash of its neighbours."""
    prev_points = (
        "concat(slice(points, -1, 1), slice(points, 1, size(points) - 1)) AS before"
    )
    next_points = "concat(slice(points, 2, size(points)), slice(points, 1, 1)) AS after"
    neighbour_hash = "xxhash64(v.before) ^ xxhash64(v.after) AS joined_to"
    return (
        rings.selectExpr(*_RING_KEY, "points", prev_points, next_points)
        .selectExpr(
            *_RING_KEY, "posexplode(arrays_zip(points, before, after)) AS (i, v)"
        )
        .selectExpr(
            *_RING_KEY, "i", "v.points.x AS lon", "v.points.y AS lat", neighbour_hash
        )
    )


def _split_into_arcs(rings: DataFrame, junctions: DataFrame) -> DataFrame:
    """Split each ring at its junctions, or at its minimum vertex if it has none.

    Arcs are reversed where needed to start at the smaller endpoint, and flagged as ``turned``.
    """
    junction_vertices = _explode_vertices(rings).join(
        junctions, ["lon", "lat"], "left_semi"
    )
    cuts = junction_vertices.groupBy(*_RING_KEY).agg(
        sort_array(collect_list("i")).alias("cuts")
    )
    min_vertex_cut = "array(int(array_position(points, array_min(points))) - 1)"
    next_cut = "coalesce(get(cuts, k + 1), cuts[0] + size(points))"
    arcs_sql = (
        f"transform(cuts, (cut, k) -> slice(twice, cut + 1, {next_cut} - cut + 1))"
    )
    needs_reversal = "array(points[0], points[1]) > array(element_at(points, -1), element_at(points, -2))"
    return (
        rings.join(cuts, _RING_KEY, "left")
        .withColumn("cuts", coalesce("cuts", expr(min_vertex_cut)))
        .withColumn("twice", G.eval_once(concat("points", "points")))
        .selectExpr(*_RING_KEY, f"posexplode({arcs_sql}) AS (arc, points)")
        .withColumn("turned", expr(needs_reversal))
        .withColumn("points", expr("if(turned, reverse(points), points)"))
    )


def _with_forced_splits(arcs: DataFrame) -> DataFrame:
    """Add ``forced``, the number of times each arc must be split regardless of the tolerance.

    A closed arc needs two splits to keep a non-zero area. Distinct arcs with the same endpoints
    need one each so that they do not collapse onto the same segment.
    """
    arcs = checkpoint(
        arcs.selectExpr("*", "xxhash64(points[0], element_at(points, -1)) AS ends")
    )
    second_point_hash = xxhash64(col("points")[1])
    parallel_arcs = (
        arcs.groupBy("ends")
        .agg((F.min(second_point_hash) != F.max(second_point_hash)).alias("twin"))
        .filter("twin")
    )
    forced_splits = "CASE WHEN points[0] = element_at(points, -1) THEN 2 WHEN twin THEN 1 ELSE 0 END"
    flagged_arcs = arcs.join(parallel_arcs, "ends", "left")
    return flagged_arcs.selectExpr(*_ARC_KEY, "points", f"{forced_splits} AS forced")


def _reassemble_shapes(pieces: DataFrame) -> DataFrame:
    """Rebuild shapes from simplified arc pieces, restoring each arc's original direction."""
    oriented_points = expr("if(turned, reverse(kept), kept)")
    piece_order = expr("if(turned, -start, start)")
    return (
        pieces.repartition("shape")
        .groupBy(*_RING_KEY)
        .agg(concat_path_pieces(oriented_points, "arc", piece_order).alias("path"))
        .groupBy("shape", "part")
        .agg(collect_ordered(col("path"), "ring").alias("rings"))
        .groupBy("shape")
        .agg(collect_ordered(G.make_part(2, col("rings")), "part").alias("parts"))
        .select(
            "shape.*",
            G.make_geometry(col("shape.kind"), col("parts")).alias("geometry"),
        )
        .drop("kind")
    )


def simplify_borders(layer: DataFrame, id_column: str, tolerance: float) -> DataFrame:
    """Return the id, ``positions_in`` and decoded simplified ``geometry`` of each valid polygon."""
    rings = checkpoint(_extract_open_rings(layer, id_column))
    is_junction = (F.min("joined_to") != F.max("joined_to")).alias("junction")
    vertices = checkpoint(
        _explode_vertices(rings).groupBy("lon", "lat").agg(is_junction)
    )
    arcs = _with_forced_splits(_split_into_arcs(rings, vertices.filter("junction")))
    return _reassemble_shapes(
        simplify_paths(arcs, vertices.drop("junction"), tolerance)
    )
