"""Simplify each shape independently for small-scale web maps, preserving validity.

Rings are exploded into rows, simplified against the other vertices of their shape, and regrouped.
A trivially valid shape skips that vertex search, as long as its rings stay star-shaped.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from landloom.functions import geometry as G
from landloom.functions.projection import MERCATOR_MAX_LATITUDE, MERCATOR_RADIUS_M
from landloom.functions.rings import bbox_centre_sql
from landloom.functions.text import named
from landloom.operators.lineage import checkpoint
from landloom.operators.shortcuts import (
    concat_path_pieces,
    collect_ordered,
    simplify_paths,
)
from landloom.operators.validity import with_validity_check, validate_and_repair


def _project_to_mercator(xy: np.ndarray) -> np.ndarray:
    lon = xy[:, 0]
    lat = np.clip(xy[:, 1], -MERCATOR_MAX_LATITUDE, MERCATOR_MAX_LATITUDE)
    mercator_y = np.arcsinh(np.tan(np.radians(lat)))
    return MERCATOR_RADIUS_M * np.column_stack([np.radians(lon), mercator_y])


def _validate_and_clamp(layer: DataFrame, repair: bool) -> DataFrame:
    """Apply ``with_validity_check`` and clamp the latitudes of valid shapes if they remain valid."""
    max_lat = MERCATOR_MAX_LATITUDE
    out_of_bounds = exists(
        array(G.bounds()), lambda box: greatest(box.ymax, -box.ymin) > max_lat
    )
    clamped = G.map_positions(
        lambda x, y: (x, greatest(least(y, lit(max_lat)), lit(-max_lat)))
    )
    df = validate_and_repair(layer) if repair else G.decode_geometry(layer)
    df = df.withColumn("_clamped", G.eval_once(when(out_of_bounds, clamped)))
    df = with_validity_check(
        df, _on_map="_clamped", **({} if repair else {"_check": "geometry"})
    )

    def prefer_clamped(clamped_column, original_column):
        return expr(
            f"if(_check.fault IS NULL AND _on_map.fault IS NULL, {clamped_column}, {original_column})"
        )

    df = G.with_geometry(df, prefer_clamped("_clamped", "geometry"))
    # Each validity check assigns new shape IDs, so all IDs must come from the same check.
    check = prefer_clamped("_on_map", "_check").withField("shape", col("_on_map.shape"))
    return df.withColumn("_check", check).drop("_clamped", "_on_map")


def simplify_shapes(
    layer: DataFrame, tolerance_m: float = 5000, repair: bool = False
) -> DataFrame:
    """Drop vertices within ``tolerance_m`` metres of the simplified outline in Web Mercator.

    A valid shape stays valid and keeps its type, polygons and holes; any shortcut that could
    invalidate it is refined until it is safe. Latitudes are clamped to the Mercator range, unless
    that would invalidate the shape. Boundaries shared by adjacent shapes may diverge. Invalid
    shapes pass through unchanged, or with ``repair`` are made valid first, which needs one fewer
    validity check than calling ``make_valid``.
    """
    df = _validate_and_clamp(layer, repair)
    valid_df = df.filter(isnull("_check.fault"))
    ring_key = ["shape", "part", "ring"]
    centre = f"if(dim = 2 AND NOT intricate, {bbox_centre_sql('path')}, NULL) AS centre"
    # Store the points where a shape's rings touch on its first ring only.
    touch = "if(ring = 0 AND part = first_part, touch, NULL) AS touch"
    has_rings = "transform(geometry.parts, part -> size(part.rings) > 0)"
    paths = checkpoint(
        valid_df.selectExpr(
            "_check.*", "geometry", f"array_position({has_rings}, true) - 1 first_part"
        )
        .selectExpr("*", "posexplode(geometry.parts) AS (part, member)")
        .selectExpr("*", "member.dim", "posexplode(member.rings) AS (ring, path)")
        .selectExpr(
            *ring_key,
            "dim",
            centre,
            touch,
            f"{G.remove_repeated_points_sql('path')} AS points",
        )
    )
    vertices = "if(dim = 2, slice(points, 2, size(points)), array())"
    exploded_points = f"inline(concat({vertices}, coalesce(touch, array())))"
    constraint_points = paths.filter("centre IS NULL").selectExpr(
        "shape", exploded_points
    )
    min_depth = "if(points[0] = element_at(points, -1), int(dim), 0) AS forced"
    pieces = simplify_paths(
        paths.selectExpr(*ring_key, "points", "centre", min_depth),
        constraint_points.toDF("shape", "lon", "lat"),
        tolerance_m,
        on=["shape"],
        project=_project_to_mercator,
    )
    simplified = (
        pieces.repartition("shape")
        .groupBy(*ring_key)
        .agg(concat_path_pieces(col("kept"), "start").alias("path"))
        .groupBy("shape", "part")
        .agg(collect_ordered(col("path"), "ring").alias("rings"))
        .groupBy(col("shape").alias("_shape"))
        .agg(map_from_entries(collect_list(struct("part", "rings"))).alias("_rings"))
    )

    def with_simplified_rings(part, index):
        return part.withField("rings", coalesce(col("_rings")[index], part["rings"]))

    parts = transform("geometry.parts", with_simplified_rings)
    geometry = col("geometry").withField("parts", parts)
    joined = df.join(simplified, col("_check.shape") == col("_shape"), "left")
    return G.with_geometry(joined, geometry).select(*map(named, layer.columns))
