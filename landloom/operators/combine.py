"""Unions, intersections and differences of polygon layers, as queries over their overlay faces."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from landloom.kernels.shapes import POLYGON
from landloom.kernels.wkb import wkb_leaf
from landloom.operators.lineage import checkpoint
from landloom.operators.outlines import Outlines, extract_edge_sets
from landloom.operators.overlay import sum_area_by_owner, merge_faces, overlay_faces


def dissolve(layer: DataFrame, key: str, **overlay_options) -> DataFrame:
    """Union the interiors of the usable shapes per key, in the output format of ``merge_faces``.

    ``n_shapes`` counts those shapes. If they have no area, the result is an empty polygon.
    """
    scoped = layer.select(struct(key).alias("scope"), "geometry")
    shapes = checkpoint(extract_edge_sets(scoped, fill_only=True))
    deduplicated = shapes.dropDuplicates(["scope", "digest"]).withColumn(
        "owner", lit(True)
    )
    merged = merge_faces(
        overlay_faces(deduplicated, with_edges=True, **overlay_options), ["scope"]
    )
    geometry = coalesce("geometry", lit(wkb_leaf(POLYGON, []))).alias("geometry")
    return (
        shapes.groupBy("scope")
        .agg(count("*").alias("n_shapes"))
        .join(merged, "scope", "left")
        .fillna(0.0, ["area_deg2", "outline_deg"])
        .select("scope.*", "n_shapes", "area_deg2", "outline_deg", geometry)
    )


def find_overlaps(
    layer: DataFrame, id_column: str, min_area: float, **overlay_options
) -> DataFrame:
    """Find the pairs ``id_a`` < ``id_b`` whose interiors overlap by more than ``min_area``.

    Also returns the overlap ``area`` and each shape's total area, ``fill_a`` and ``fill_b``. Only
    shapes that share an overlay face are ever paired.
    """
    outlines = Outlines.of(
        layer.select(id_column, "geometry"), id_column, fill_only=True
    )
    owner = struct("shape_id", (col("copies") > 1).alias("repeated"))
    faces = overlay_faces(outlines.shapes.withColumn("owner", owner), **overlay_options)
    faces_by_owners = faces.groupBy(sort_array("owners").alias("owners"))
    area_by_owners = checkpoint(faces_by_owners.agg(F.sum("area").alias("area")))
    pairs = (
        area_by_owners.withColumn("a", explode("owners"))
        .withColumn("b", explode("owners"))
        .filter("a.shape_id < b.shape_id OR (a.shape_id = b.shape_id AND a.repeated)")
        .groupBy(col("a.shape_id").alias("shape_a"), col("b.shape_id").alias("shape_b"))
        .agg(F.sum("area").alias("area"))
        .filter(col("area") > min_area)
    )
    shape_areas = sum_area_by_owner(area_by_owners).select("owner.shape_id", "fill")
    members = outlines.members.join(shape_areas, "shape_id").select(
        "shape_id", id_column, "fill"
    )
    for side in "ab":
        side_members = members.toDF(f"shape_{side}", f"id_{side}", f"fill_{side}")
        pairs = pairs.join(side_members, f"shape_{side}")
    sorted_pair_sql = "sort_array(array(struct(id_a id, fill_a fill), struct(id_b id, fill_b fill))) AS ends"
    ordered_pairs = pairs.filter("shape_a != shape_b OR id_a < id_b").selectExpr(
        sorted_pair_sql, "area"
    )
    return ordered_pairs.selectExpr(
        "ends[0].id id_a",
        "ends[1].id id_b",
        "area",
        "ends[0].fill fill_a",
        "ends[1].fill fill_b",
    )


class LayerIntersection:
    """The intersection of two layers, each given with the name of its id column.

    Pairs that overlap by no more than ``min_area`` are excluded from every result.
    """

    def __init__(
        self,
        left: DataFrame,
        left_id: str,
        right: DataFrame,
        right_id: str,
        min_area: float,
        with_geometry: bool = False,
        **overlay_options,
    ):
        self._with_geometry = with_geometry
        self._sides = {
            "left": Outlines.of(left, left_id, fill_only=True),
            "right": Outlines.of(right, right_id, fill_only=True),
        }
        shapes = reduce(DataFrame.union, map(self._owned_shapes, self._sides))
        faces = overlay_faces(shapes, with_geometry, **overlay_options)
        faces = checkpoint(faces.withColumn("face", monotonically_increasing_id()))
        self._fills = sum_area_by_owner(faces)
        self._shared = faces
        for side in self._sides:
            owner = explode(array_compact(f"owners.{side}"))
            self._shared = self._shared.withColumn(side, owner)
        pair_areas = self._shared.groupBy(*self._sides).agg(F.sum("area").alias("area"))
        self._pairs = pair_areas.filter(col("area") > min_area)

    def pairs(self) -> DataFrame:
        """Return the intersecting pairs with both layers' attributes.

        Includes the overlap ``area``, each shape's total area (``left_fill`` and ``right_fill``)
        and, if requested, the intersection's WKB.
        """
        pairs, keys = self._pairs, list(self._sides)
        if self._with_geometry:
            pairs = pairs.join(
                merge_faces(self._shared, keys).select(*keys, "geometry"), keys
            )
        for side, outlines in self._sides.items():
            shape_areas = self._fills.select(
                f"owner.{side}", col("fill").alias(f"{side}_fill")
            )
            members = outlines.members.drop("copies").withColumnRenamed(
                "shape_id", side
            )
            pairs = pairs.join(shape_areas, side).join(members, side)
        return pairs.drop(*keys)

    def covered_right(self) -> DataFrame:
        """Return each usable right shape with ``covered``: its area under any paired left shape."""
        faces = self._shared.join(self._pairs, list(self._sides), "left_semi")
        distinct_faces = faces.select(
            col("right").alias("shape_id"), "face", "area"
        ).distinct()
        covered = distinct_faces.groupBy("shape_id").agg(F.sum("area").alias("covered"))
        members = self._sides["right"].members.join(covered, "shape_id", "left")
        return members.fillna(0.0, ["covered"]).drop("shape_id", "copies")

    def _owned_shapes(self, side: str) -> DataFrame:
        """Return one side's outlines with an ``owner`` struct in which only that side's id is set."""
        id_fields = (
            when(lit(name == side), col("shape_id")).alias(name) for name in self._sides
        )
        return self._sides[side].shapes.select(
            struct(*id_fields).alias("owner"), "edges"
        )


def compute_area_changes(
    before: DataFrame, after: DataFrame, key: str, **overlay_options
) -> DataFrame:
    """Compute the area ``gained`` and ``lost`` for each key that has area in either layer."""
    layers = {"gained": after, "lost": before}
    tagged_layers = (
        layer.select(col(key).alias("scope"), lit(name).alias("owner"), "geometry")
        for name, layer in layers.items()
    )
    faces = overlay_faces(
        extract_edge_sets(reduce(DataFrame.union, tagged_layers), fill_only=True),
        **overlay_options,
    )
    exclusive_area_aggs = (
        expr(f"sum(if(owners = array('{name}'), area, 0d)) AS {name}")
        for name in layers
    )
    return faces.groupBy(col("scope").alias(key)).agg(*exclusive_area_aggs)
