"""Detect planar OGC validity violations in polygon rings using edge joins.

Each edge is a row, so validating a large shape is distributed across tasks. A self-join on grid
cells finds intersecting edges. Each ring is then probed at its start and after every touch point:
a join with the edges at the probe's y coordinate finds the other rings that contain it. Rings are
only compared within a *scope*, which is one polygon or one MultiPolygon, even inside a collection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    sort_array,
    struct,
    when,
)

from landloom.functions.geometry import remove_repeated_points_sql
from landloom.functions.orientation import orientation_sql
from landloom.kernels.shapes import MULTIPOLYGON, POLYGON

# Grid cell width and height, as a multiple of the shape's average edge width and height.
CELL_SIZE_IN_EDGES = 4

_RING_KEY = ["shape", "scope", "part", "ring"]
_EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
_SAME_RING_SQL = "(a.part = b.part AND a.ring = b.ring)"

# The scope of each part of a collection: the nesting index of its MultiPolygon, or else its own.
_SCOPES_SQL = f"""aggregate(
    sequence(0, size(nesting) - 2, 2),
    named_struct('scopes', slice(nesting, 1, 0), 'multi', 0, 'until', -1),
    (state, at) -> named_struct(
        'scopes', if(nesting[at] > {POLYGON}, state.scopes,
                     array_append(state.scopes, if(at <= state.until, state.multi, at))),
        'multi', if(nesting[at] = {MULTIPOLYGON}, at, state.multi),
        'until', if(nesting[at] = {MULTIPOLYGON}, at + 2 * nesting[at + 1], state.until))).scopes"""

# Whether the sorted ``touches`` connect rings of a polygon into a cycle. Uses union-find: rings that
# share a point are merged into sets, and a link between two rings of the same set closes a cycle.
_TOUCH_CYCLE_SQL = """aggregate(
    filter(transform(touches, (t, i) -> if(t.spot = get(touches, i - 1).spot,
           array(struct(t.spot.part, t.ring), struct(t.spot.part, touches[i - 1].ring AS ring)),
           NULL)), link -> link IS NOT NULL),
    cast(array() AS array<array<struct<part: int, ring: int>>>),
    (sets, link) -> if(exists(sets, rings -> size(array_intersect(link, rings)) = 2), NULL,
        array_append(
            filter(sets, rings -> NOT arrays_overlap(rings, link)),
            array_union(link, flatten(filter(sets, rings -> arrays_overlap(rings, link))))))
) IS NULL"""


def _cell_size_sql(axis: str) -> str:
    delta = f"abs(at.{axis} - path[greatest(i - 1, 0)].{axis})"
    deltas = f"flatten(transform(flatten(parts.rings), path -> transform(path, (at, i) -> {delta})))"
    n_positions = "aggregate(flatten(parts.rings), 1, (n, path) -> n + size(path))"
    total_length = f"aggregate({deltas}, 0d, (total, step) -> total + step)"
    return f"greatest({CELL_SIZE_IN_EDGES} * {total_length} / {n_positions}, 1e-300d)"


def _rings(shapes: DataFrame) -> DataFrame:
    """Return each ring's ``path`` without repeated points, along with its shape's grid cell size."""
    shape_info = f"""inline(array(struct({_cell_size_sql("x")} AS width, {_cell_size_sql("y")} AS height,
        if(nesting IS NULL, NULL, {_SCOPES_SQL}) AS scopes)))"""
    scope = "coalesce(scopes[part], if(kind = 'GeometryCollection', part, 0)) AS scope"
    return (
        shapes.select("shape", "geometry.*")
        .selectExpr("*", "size(flatten(parts.rings)) > 1 AS several", shape_info)
        .selectExpr("*", "posexplode(parts) AS (part, polygon)")
        .filter("polygon.dim = 2")
        .selectExpr("*", scope, "posexplode(polygon.rings) AS (ring, path)")
        .selectExpr(
            *_RING_KEY,
            "width",
            "height",
            "several",
            f"{remove_repeated_points_sql('path')} AS path",
        )
    )


def _edges_by_band(rings: DataFrame) -> DataFrame:
    """Explode rings into one row per edge (index ``i`` of ``n``) and grid row (``band``) it spans."""
    endpoints = "arrays_zip(slice(path, 1, size(path) - 1), slice(path, 2, size(path)))"
    coordinates = [
        f"ends.`{end}`.{axis} AS {axis}{end + 1}" for end in (0, 1) for axis in "xy"
    ]
    return (
        rings.selectExpr("*", "size(path) - 1 AS n")
        .selectExpr("*", f"posexplode({endpoints}) AS (i, ends)")
        .selectExpr(*_RING_KEY, "width", "height", "n", "i", *coordinates)
        .withColumn(
            "band", expr("explode(sequence(floor(y1 / height), floor(y2 / height)))")
        )
    )


def _edges_by_cell(edges: DataFrame) -> DataFrame:
    """Explode edges by grid ``column``, limiting long edges to the columns they cross in each band."""
    fraction = "least(greatest(((band + {}) * height - y1) / (y2 - y1), 0d), 1d)"
    column_bounds = ", ".join(
        f"floor((x1 + {fraction.format(dy)} * (x2 - x1)) / width)" for dy in (-1, 2)
    )
    columns = f"""explode(if(abs(y2 - y1) > 4 * height AND abs(x2 - x1) > 4 * width,
        sequence(least({column_bounds}) - 1, greatest({column_bounds}) + 1),
        sequence(floor(x1 / width), floor(x2 / width)))) AS column"""
    return edges.selectExpr("*", columns)


def _edge_bounds_sql(edge: str, axis: str) -> tuple[str, str]:
    endpoints = f"{edge}.{axis}1, {edge}.{axis}2"
    return f"least({endpoints})", f"greatest({endpoints})"


def _candidate_edge_pairs(edges: DataFrame) -> DataFrame:
    """Pair edges ``a`` and ``b`` whose bounding boxes meet, skipping adjacent ones unless they backtrack."""
    is_ordered = """CASE WHEN a.part != b.part THEN a.part < b.part
        WHEN a.ring != b.ring THEN a.ring < b.ring ELSE a.i < b.i END"""
    boxes_intersect = " AND ".join(
        f"{_edge_bounds_sql(left, axis)[0]} <= {_edge_bounds_sql(right, axis)[1]}"
        for left, right in ("ab", "ba")
        for axis in "xy"
    )
    is_adjacent = f"({_SAME_RING_SQL} AND b.i - a.i IN (1, greatest(a.n, b.n) - 1))"
    cross_product = "(a.x2 - a.x1) * (b.y2 - b.y1) - (a.y2 - a.y1) * (b.x2 - b.x1)"
    dot_product = "(a.x2 - a.x1) * (b.x2 - b.x1) + (a.y2 - a.y1) * (b.y2 - b.y1)"
    backtracks = f"abs({cross_product}) <= -1e-9d * ({dot_product})"
    cells = _edges_by_cell(edges).hint("merge")
    pairs = cells.alias("a").join(
        cells.alias("b"), ["shape", "scope", "band", "column"]
    )
    candidates = pairs.filter(
        f"{is_ordered} AND {boxes_intersect} AND (NOT {is_adjacent} OR {backtracks})"
    )
    fields = ["part", "ring", *_EDGE_COLUMNS, "height"]
    edge_structs = (
        struct(*(f"{side}.{name}" for name in fields)).alias(side) for side in "ab"
    )
    return candidates.select(
        "shape", "scope", *edge_structs, expr(is_adjacent).alias("neighbours")
    )


def _find_edge_intersections(edges: DataFrame) -> DataFrame:
    """Return each ``fault`` between two edges, and the outgoing edges wherever two rings touch."""
    point_edge_pairs = ", ".join(
        f"struct({edge}.x{end} AS x, {edge}.y{end} AS y, {other} AS e)"
        for edge, other in ("ba", "ab")
        for end in "12"
    )
    side = orientation_sql(("t.e.x1", "t.e.y1"), ("t.e.x2", "t.e.y2"), ("t.x", "t.y"))
    in_bbox = " AND ".join(
        "t.{} BETWEEN {} AND {}".format(v, *_edge_bounds_sql("t.e", v)) for v in "xy"
    )
    endpoints = f"transform(array({point_edge_pairs}), t -> struct(t.x, t.y, {side} AS side, {in_bbox} AS within))"
    touch_points = "array_distinct(filter(ends, t -> t.side = 0 AND t.within))"
    fault = f"""CASE
        WHEN ends[0].side * ends[1].side < 0 AND ends[2].side * ends[3].side < 0 THEN 'edges cross'
        WHEN size(spots) > 1 THEN 'edges run along each other'
        WHEN size(spots) = 1 AND {_SAME_RING_SQL} AND NOT neighbours THEN 'edges of one ring touch'
    END"""
    outgoing_edge = ("get(spots, 0).x AS x1", "get(spots, 0).y AS y1", "x2", "y2")
    return (
        _candidate_edge_pairs(edges)
        .selectExpr("*", f"explode(array({endpoints})) AS ends")
        .selectExpr("*", f"{touch_points} AS spots", f"{fault} AS fault")
        .filter(f"fault IS NOT NULL OR (size(spots) = 1 AND NOT {_SAME_RING_SQL})")
        .selectExpr("shape", "scope", "spots", "fault", "inline(array(a, b))")
        .selectExpr(
            *_RING_KEY, *outgoing_edge, "height", "fault", "fault IS NULL AS is_touch"
        )
        .filter("fault IS NOT NULL OR x1 != x2 OR y1 != y2")
    )


def _with_enclosing_rings(probes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``around``: the other rings that contain each probe, by eastward even-odd ray casting.

    A probe is a directed edge. It represents a point an infinitesimal step along the edge and just
    to its left. That point lies on no ring, so the result is exact even if the probe starts on one.
    """
    upward_edge = (
        "if(y1 < y2, struct(x1, y1, x2, y2), struct(x2 x1, y2 y1, x1 x2, y1 y2)) AS w"
    )
    is_downward = "y2 < y1 OR (y2 = y1 AND x2 < x1)"
    in_y_range = (
        f"if({is_downward}, w.y1 < y1 AND y1 <= w.y2, w.y1 <= y1 AND y1 < w.y2)"
    )
    side = orientation_sql(("w.x1", "w.y1"), ("w.x2", "w.y2"), ("at[0]", "at[1]"))
    sides = (
        f"array_remove(transform(array(array(x1, y1), array(x2, y2)), at -> {side}), 0)"
    )
    is_east = f"x1 < least(w.x1, w.x2) OR coalesce(get({sides}, 0) > 0, y2 > y1)"
    crosses_ray = f"{in_y_range} AND x1 <= greatest(w.x1, w.x2) AND other != struct(part, ring) AND ({is_east})"

    join_keys = ["shape", "scope", "band"]
    same_band = " AND ".join(f"probe.{name} = wall.{name}" for name in join_keys)
    ring_edges = edges.filter("y1 != y2").selectExpr(
        *join_keys, "struct(part, ring) AS other", upward_edge
    )
    ring_edges = ring_edges.alias("wall").hint("merge")
    probes = (
        probes.withColumn("band", expr("floor(y1 / height)"))
        .repartition(*join_keys)
        .distinct()
    )
    crossings = probes.alias("probe").join(
        ring_edges, expr(f"{same_band} AND {crosses_ray}"), "left"
    )
    crossing_counts = (
        crossings.select("probe.*", "other").groupBy(*probes.columns, "other").count()
    )
    enclosing_rings = collect_list(when(col("count") % 2 == 1, col("other")))
    return crossing_counts.groupBy(*probes.columns).agg(enclosing_rings.alias("around"))


def validate_rings(shapes: DataFrame) -> DataFrame:
    """Validate the rings of rows with a unique ``shape`` ID and a decoded, finite ``geometry``.

    Returns only shapes with a fault or touching rings: one ``fault`` (or null) and the ``touch`` points.
    """
    rings = _rings(shapes)
    multi_rings = rings.filter("several")
    first_edge = [f"get(path, {end}).{axis}" for end in (0, 1) for axis in "xy"]
    start_probes = multi_rings.selectExpr(
        *_RING_KEY, *first_edge, "height", "NULL AS fault", "false AS is_touch"
    )
    probes = _find_edge_intersections(_edges_by_band(rings)).union(start_probes)
    probes = _with_enclosing_rings(probes, _edges_by_band(multi_rings))

    in_own_shell = "array_contains(around, struct(part, 0 AS ring))"
    in_other_polygon = (
        "o.part != part AND size(filter(around, p -> p.part = o.part)) % 2 = 1"
    )
    fault = f"""CASE WHEN fault IS NOT NULL THEN fault
        WHEN ring > 0 AND NOT {in_own_shell} THEN 'hole outside its shell'
        WHEN exists(around, o -> o.part = part AND o.ring > 0) THEN 'ring inside a hole'
        WHEN exists(around, o -> {in_other_polygon}) THEN 'polygons overlap' END"""
    touch = "if(is_touch, struct(struct(part, x1 + 0d AS x, y1 + 0d AS y) AS spot, ring), NULL)"
    results = probes.selectExpr(
        "shape", f"{fault} AS fault", f"{touch} AS touch"
    ).dropna(thresh=2)
    results = results.groupBy("shape").agg(
        F.min("fault").alias("fault"), sort_array(collect_set("touch")).alias("touches")
    )
    return results.selectExpr(
        "shape",
        f"coalesce(fault, if({_TOUCH_CYCLE_SQL}, 'interior is disconnected', NULL)) AS fault",
        "array_distinct(transform(touches, t -> struct(t.spot.x, t.spot.y))) AS touch",
    )
