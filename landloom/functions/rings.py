"""Single-pass validity check: a sufficient condition that most real-world polygons satisfy.

A ring is *star-shaped* if every edge has the same orientation about the centre of its bounding box
and the ring winds around that centre exactly once. Each edge then spans its own angular sector, so
the ring cannot self-intersect or self-touch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Part bounding boxes are compared pairwise, so the fast path is limited to this many parts.
MAX_FAST_PATH_PARTS = 8


def bbox_centre_sql(path: str) -> str:
    """Build SQL for the centre of a path's bounding box."""
    midpoints = (
        f"array_min({path}.{v}) / 2 + array_max({path}.{v}) / 2 AS {v}" for v in "xy"
    )
    return f"struct({', '.join(midpoints)})"


def _is_star_shaped_sql() -> str:
    """Build SQL testing if ring ``r`` is star-shaped; false if rounding or overflow may matter."""
    cross_product = """(r.path[i - 1].x - r.c.x) * (r.path[i].y - r.c.y)
        - (r.path[i - 1].y - r.c.y) * (r.path[i].x - r.c.x)"""
    area = "(r.east - r.west) * (r.north - r.south)"
    edges = "sequence(1, size(r.path) - 1)"
    scales = f"transform(array(1d, -1d), way -> way / (1e-14d * ({area})))"
    same_sign = f"exists({scales}, scale -> forall({edges}, i -> scale * ({cross_product}) > 1d))"
    windings = (
        f"size(filter({edges}, i -> r.path[i - 1].y < r.c.y AND r.c.y <= r.path[i].y))"
    )
    return f"if({area} > 1e-200d AND {area} < 1e200d, {same_sign} AND {windings} = 1, false)"


def is_trivially_valid(geometry: str = "geometry") -> Column:
    """Return true for a few star-shaped polygons with no holes and disjoint bounding boxes.

    False is inconclusive: the geometry may or may not be valid.
    """
    rings = f"""transform(flatten({geometry}.parts.rings), path -> struct(
        path AS path, {bbox_centre_sql("path")} AS c,
        array_min(path.x) AS west, array_max(path.x) AS east,
        array_min(path.y) AS south, array_max(path.y) AS north))"""
    overlaps = "o.west <= r.east AND r.west <= o.east AND o.south <= r.north AND r.south <= o.north"
    ring_valid = f"size(filter(boxed, o -> {overlaps})) = 1 AND {_is_star_shaped_sql()}"
    shells_only = (
        f"forall({geometry}.parts, part -> part.dim = 2 AND size(part.rings) = 1)"
    )
    all_valid = f"forall(array({rings}), boxed -> forall(boxed, r -> {ring_valid}))"
    return expr(
        f"if(size({geometry}.parts) <= {MAX_FAST_PATH_PARTS} AND {shells_only}, {all_valid}, false)"
    )
