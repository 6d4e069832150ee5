"""Polygon coverage cleaning: find the gaps in a layer, close slivers and resolve overlaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    last,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from landloom.functions.geometry import BOUNDS
from landloom.kernels.faces import SNAP_TOLERANCE
from landloom.kernels.segments import SEGMENT_FIELDS
from landloom.operators.graph import connected_components
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.outlines import EDGES_TYPE, Outlines
from landloom.operators.overlay import (
    WIDEST_CELL_DEG,
    merge_faces,
    overlay_faces,
    undirected_edges,
)

_GRID_LINE_TOLERANCE = 8 * SNAP_TOLERANCE
_FRAME_MARGIN_DEG = 1.0


def _edge_extent_aggs() -> dict[str, Column]:
    """Return aggregate expressions for the bounding box of the ``edges`` array column."""
    return {
        f"{axis}{bound}": expr(
            f"{bound}(array_{bound}(concat(edges.{axis}1, edges.{axis}2)))"
        )
        for bound in ("min", "max")
        for axis in "xy"
    }


def _build_frame(
    spark: SparkSession, west: float, south: float, east: float, north: float
) -> DataFrame:
    """Build a single overlay input row holding a rectangle with a null owner."""
    ring = (west, south), (east, south), (east, north), (west, north)
    corners = [f"{x!r}d, {y!r}d" for x, y in ring]
    edges_sql = ", ".join(
        f"struct({a}, {b})" for a, b in zip(corners, corners[1:] + corners[:1])
    )
    return spark.sql(
        f"SELECT NULL AS owner, cast(array({edges_sql}) AS {EDGES_TYPE}) AS edges"
    )


def _cell_boundary_segments(faces: DataFrame) -> DataFrame:
    """Return the edges that lie on a grid ``line``, as intervals from ``start`` to ``stop``.

    ``far`` is true if the line is the cell's upper boundary on its ``axis``.
    """

    def build_when_clause(axis, other_axis, is_upper):
        line = f"((cell_{axis} + {int(is_upper)}) * width)"
        return f"""WHEN greatest(abs({axis}1 - {line}), abs({axis}2 - {line})) <= {_GRID_LINE_TOLERANCE!r}d
            THEN struct('{axis}' AS axis, {line} AS line, {is_upper} AS far,
                least({other_axis}1, {other_axis}2) AS start, greatest({other_axis}1, {other_axis}2) AS stop)"""

    when_clauses = " ".join(
        build_when_clause(*axes, is_upper)
        for axes in ("xy", "yx")
        for is_upper in (False, True)
    )
    edges = faces.select("*", inline("edges")).selectExpr(
        "face", f"CASE {when_clauses} END AS side"
    )
    return edges.dropna(subset="side").select("face", "side.*")


def _link_faces_across_cells(faces: DataFrame) -> DataFrame:
    """Return the pairs of faces that share a segment of a cell boundary.

    The two cells may differ in size and in their vertices, so segments are matched by overlap: in
    order along a grid line, each is compared with the last one to start on the opposite side.
    """
    widest_cell = floor((col("start") + col("stop")) / 2 / WIDEST_CELL_DEG)
    sweep_window = (
        Window.partitionBy("axis", "line", widest_cell)
        .orderBy("start", "far")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def last_segment(on_side):
        return last(when(on_side, struct("face", "stop")), ignorenulls=True).over(
            sweep_window
        )

    is_upper = col("far")
    return (
        _cell_boundary_segments(faces)
        .withColumn(
            "facing",
            when(is_upper, last_segment(~is_upper)).otherwise(last_segment(is_upper)),
        )
        .dropna(subset="facing")
        .filter(least("stop", "facing.stop") - col("start") > _GRID_LINE_TOLERANCE)
        .selectExpr("face AS a", "facing.face AS b")
    )


class Coverage:
    """The overlay faces of a layer, classified as covered land or gaps.

    The layer is overlaid with an enclosing frame so that uncovered areas also form faces. Those
    faces are linked across cells, and every connected component is a gap except the exterior one,
    which touches the frame.
    """

    def __init__(self, layer: DataFrame, id_column: str, **overlay_options):
        self.id = id_column
        self._outlines = Outlines.of(layer, id_column, fill_only=True)
        shapes = self._outlines.shapes.selectExpr("shape_id AS owner", "edges")
        shapes, bbox = checkpoint_with_metrics(shapes, **_edge_extent_aggs())
        west, south = ((bbox[name] or 0.0) - _FRAME_MARGIN_DEG for name in BOUNDS[:2])
        east, north = ((bbox[name] or 0.0) + _FRAME_MARGIN_DEG for name in BOUNDS[2:])
        framed = shapes.union(
            _build_frame(layer.sparkSession, west, south, east, north)
        )

        face_cols = {
            "face": monotonically_increasing_id(),
            "owners": array_compact("owners"),
        }
        faces = checkpoint(
            overlay_faces(framed, with_edges=True, **overlay_options).withColumns(
                face_cols
            )
        )
        self._land = faces.filter("size(owners) > 0")
        unowned = faces.filter("size(owners) = 0")
        components = connected_components(_link_faces_across_cells(unowned)).toDF(
            "face", "gap"
        )
        labelled = unowned.join(components, "face", "left").withColumn(
            "gap", coalesce("gap", "face")
        )
        self._unowned = checkpoint(labelled.select("gap", "area", "edges"))
        extent_aggs = (agg.alias(name) for name, agg in _edge_extent_aggs().items())
        summary = self._unowned.groupBy("gap").agg(
            *extent_aggs, F.sum("area").alias("area")
        )
        self._gaps = summary.filter(col("xmin") > west + _FRAME_MARGIN_DEG / 2)

    def gaps(self, min_area: float) -> DataFrame:
        """Return the bounds, ``area_deg2`` and WKB of each enclosed gap larger than ``min_area``."""
        gaps = self._gaps.filter(col("area") > min_area)
        shapes = merge_faces(self._unowned.join(gaps, "gap", "left_semi"), ["gap"])
        return gaps.join(shapes, "gap").select(*BOUNDS, "area_deg2", "geometry")

    def healed(self, max_width: float) -> DataFrame:
        """Return each usable shape with ``gained_deg2``, ``lost_deg2``, ``area_deg2`` and new WKB.

        Overlaps are assigned to the smallest shape, which preserves enclaves, and among duplicates
        to the lowest id. A gap between shapes whose mean width is under ``max_width`` is merged
        into the shape with the longest shared border. Wider gaps and a shape's own holes are
        preserved. A shape with no remaining area has a null geometry.
        """
        face_owners = self._land.select(
            "face", "area", explode("owners").alias("shape_id")
        )
        shape_areas = checkpoint(
            face_owners.groupBy("shape_id").agg(F.sum("area").alias("fill"))
        )
        # Cast to float so that areas differing only by rounding error tie, and the id breaks the tie.
        smallest_owner = min_by(
            "shape_id", struct(col("fill").cast("float"), "shape_id")
        )
        assignments = (
            face_owners.join(shape_areas, "shape_id")
            .groupBy("face")
            .agg(smallest_owner.alias("shape_id"))
        )
        assigned_faces = self._land.join(assignments, "face").selectExpr(
            "shape_id", "edges", "0d AS gained"
        )
        slivers = self._sliver_faces(max_width).select("shape_id", "edges", "area")
        repaired_faces = checkpoint(
            assigned_faces.union(slivers).withColumnRenamed("shape_id", self.id)
        )
        gains = repaired_faces.groupBy(self.id).agg(
            F.sum("gained").alias("gained_deg2")
        )

        members = self._outlines.members
        lost_area = col("fill") + col("gained_deg2") - col("area_deg2")
        area_tolerance = SNAP_TOLERANCE * coalesce("outline_deg", lit(0.0))
        return (
            members.join(shape_areas, "shape_id", "left")
            .join(
                merge_faces(repaired_faces, [self.id]).join(gains, self.id),
                self.id,
                "left",
            )
            .fillna(0.0, ["fill", "gained_deg2", "area_deg2"])
            .withColumn(
                "lost_deg2", when(lost_area > area_tolerance, lost_area).otherwise(0.0)
            )
            .select(
                *members.drop("shape_id", "copies").columns,
                "gained_deg2",
                "lost_deg2",
                "area_deg2",
                "geometry",
            )
        )

    def _sliver_faces(self, max_width: float) -> DataFrame:
        """Return the faces of sliver gaps, with the ``shape_id`` sharing each gap's longest border."""
        faces = self._unowned.join(self._gaps, "gap", "left_semi")
        land = self._land.withColumn("shape_id", array_min("owners"))
        gap_edges = undirected_edges(faces, ["gap"])
        shape_edges = undirected_edges(land, ["shape_id"])
        shared_edges = gap_edges.join(shape_edges, list(SEGMENT_FIELDS)).groupBy(
            "gap", "shape_id"
        )
        border_lengths = shared_edges.agg(
            expr("sum(hypot(x2 - x1, y2 - y1)) AS length")
        )
        gap_stats = border_lengths.groupBy("gap").agg(
            min_by("shape_id", struct(-F.round("length", 9), "shape_id")).alias(
                "shape_id"
            ),
            F.sum("length").alias("rim"),
            count("*").alias("neighbours"),
        )
        is_sliver = (2 * col("area") < max_width * col("rim")) & (col("neighbours") > 1)
        slivers = gap_stats.join(self._gaps, "gap").filter(is_sliver)
        return faces.join(slivers.select("gap", "shape_id"), "gap")
