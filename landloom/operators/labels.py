"""Representative points for shapes: centroids and label points (poles of inaccessibility)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from landloom.kernels.faces import MAX_COORDINATE, even_odd_polygons
from landloom.kernels.ragged import first_per_group, expand_ranges
from landloom.kernels.segments import (
    orient_ascending,
    boxes,
    group_bounds,
    is_inside_even_odd,
    build_nearest_segment_lookup,
    segment_distance,
)
from landloom.kernels.shapes import signed_areas
from landloom.operators.batches import flat_map_geometries
from landloom.operators.cover import cover_join
from landloom.operators.lineage import checkpoint

_PATCHES_PER_BATCH = 1 << 14
# A polygon is a sliver if its bounding square is at least this many times its area.
_SLIVER_RATIO = 300


def _oriented_fill_edges(shapes):
    """Return (shape, bbox origin, edge relative to that origin), with the interior on the left."""
    polygons = even_odd_polygons(*shapes.ring_edges(), len(shapes))
    ring, edges = polygons.edges()
    is_reversed = (
        signed_areas(ring, edges, len(polygons.ring_part)) > 0
    ) != polygons.is_shell
    edges = np.where(is_reversed[ring, None], np.roll(edges, 2, axis=1), edges)
    shape = polygons.ring_shape[ring]
    origin = group_bounds(shape, *boxes(edges), len(shapes))[0][shape]
    return shape, *origin.T, *(edges - np.tile(origin, 2)).T


def compute_centroids(layer: DataFrame, id_column: str, least_area: float) -> DataFrame:
    """Return each even-odd fill's centroid (``lon``, ``lat``) and whether its shape covers it.

    Each edge of the fill forms a signed triangle with a corner of the shape's bounding box. The
    centroid is the area-weighted mean of those triangles' centroids.
    """
    layer = layer.select(id_column, "geometry")
    schema = "x0 double, y0 double, x1 double, y1 double, x2 double, y2 double"
    triangles = flat_map_geometries(layer, _oriented_fill_edges, schema).selectExpr(
        "*", "(x1 * y2 - x2 * y1) / 2 area"
    )
    aggregated = triangles.groupBy(id_column).agg(
        F.sum("area").alias("fill"),
        expr("min(x0) + try_divide(sum(area * (x1 + x2)), 3 * sum(area)) AS lon"),
        expr("min(y0) + try_divide(sum(area * (y1 + y2)), 3 * sum(area)) AS lat"),
    )
    centroids = checkpoint(aggregated.filter(col("fill") > least_area).drop("fill"))
    covered = cover_join(centroids, layer, on=[id_column]).selectExpr(
        id_column, "true is_covered"
    )
    return centroids.join(covered, id_column, "left").fillna(False, ["is_covered"])


def _decompose_into_trapezoids(polygon, edges):
    """Slice polygons at each vertex's y, returning (polygon, four corners) for each trapezoid."""
    x1, y1, x2, y2 = orient_ascending(edges, 1).T
    levels, endpoint_levels = np.unique(
        polygon + 1j * np.array([y1, y2]), return_inverse=True
    )
    edge, level = expand_ranges(*endpoint_levels)
    y = levels.imag[[level, level + 1]]
    x = x1[edge] + (y - y1[edge]) / (y2 - y1)[edge] * (x2 - x1)[edge]
    left, right = np.lexsort((x.sum(axis=0), level)).reshape(-1, 2).T
    bottom, top = np.stack([x, y], axis=2)
    return polygon[edge[left]], np.stack(
        [bottom[left], bottom[right], top[right], top[left]], 1
    )


def _initial_patches(polygons):
    """Return (shape, four corners) for convex patches that cover the polygons.

    A polygon normally starts as one bounding square. Slivers start from their trapezoidal
    decomposition instead, because squares would have to be subdivided down to the sliver's width.
    """
    (ring, edges), n_polygons = polygons.edges(), len(polygons.dim)
    polygon = polygons.ring_part[ring]
    low, high = group_bounds(polygon, *boxes(edges), n_polygons)
    ring_area = np.abs(signed_areas(ring, edges, len(polygons.ring_part)))
    area = np.bincount(
        polygons.ring_part,
        np.where(polygons.is_shell, ring_area, -ring_area),
        n_polygons,
    )
    side = (high - low).max(axis=1)
    is_compact = side**2 < _SLIVER_RATIO * area
    squares = low[is_compact, None] + side[is_compact, None, None] * [
        [0, 0],
        [1, 0],
        [1, 1],
        [0, 1],
    ]
    sliver, trapezoids = _decompose_into_trapezoids(
        polygon[~is_compact[polygon]], edges[~is_compact[polygon]]
    )
    return polygons.part_shape[
        np.append(np.flatnonzero(is_compact), sliver)
    ], np.vstack([squares, trapezoids])


def _bisect_patches(shape, corners):
    """Bisect patches through their first and third sides, rotating the corner order by one."""
    a, b, c, d = corners.swapaxes(0, 1)
    mid_ab, mid_cd = (a + b) / 2, (c + d) / 2
    return np.tile(shape, 2), np.hstack(
        [[mid_ab, mid_cd, d, a], [b, c, mid_cd, mid_ab]]
    ).swapaxes(0, 1)


def _subdivide_patches(shape, corners, upper_bound):
    """Split patches in four, or in two if much narrower than their length and clearance bound."""
    sides = np.linalg.norm(corners - np.roll(corners, -1, axis=1), axis=2)
    first, second = np.maximum(sides[:, :2], sides[:, 2:]).T
    corners = np.where(
        (first < second)[:, None, None], np.roll(corners, 1, axis=1), corners
    )
    is_thin = np.tile(
        64 * np.minimum(first, second) < np.minimum(upper_bound, first + second), 2
    )
    shape, corners = _bisect_patches(shape, corners)
    quarter_shape, quarter_corners = _bisect_patches(shape[~is_thin], corners[~is_thin])
    return np.append(shape[is_thin], quarter_shape), np.vstack(
        [corners[is_thin], quarter_corners]
    )


def _find_poles_of_inaccessibility(least_area, share, shapes):
    """Search each fill by branch and bound, pruning patches that cannot beat the best point.

    Two upper bounds apply: clearance grows no faster than the distance from a patch's centre, and
    no point in a patch is farther from the centre's nearest edge than the farthest corner is.
    """
    edge_shape, edges = shapes.ring_edges()
    edges = edges.clip(-MAX_COORDINATE, MAX_COORDINATE)
    polygons = even_odd_polygons(edge_shape, edges, len(shapes))
    is_large = polygons.areas() > least_area
    find_nearest_edge = build_nearest_segment_lookup(edge_shape, edges)
    shape, corners = _initial_patches(polygons)
    pending = [(shape[is_large[shape]], corners[is_large[shape]])]
    best_clearance = np.zeros(len(shapes))
    best_point = np.zeros((len(shapes), 2))
    while pending:
        shape, corners = pending.pop()
        centre = corners.mean(axis=1)
        clearance, edge = find_nearest_edge(shape, centre)
        clearance[
            ~is_inside_even_odd(shape, np.tile(centre, 2), edge_shape, edges)
        ] *= -1
        best = first_per_group(shape, -clearance)
        best = best[clearance[best] > best_clearance[shape[best]]]
        best_clearance[shape[best]], best_point[shape[best]] = (
            clearance[best],
            centre[best],
        )

        corner_points = corners.swapaxes(0, 1)
        radius_bound = clearance + np.max(
            [np.hypot(*(corner - centre).T) for corner in corner_points], axis=0
        )
        edge_bound = np.max(
            [segment_distance(corner, edges[edge]) for corner in corner_points], axis=0
        )
        upper_bound = np.minimum(radius_bound, edge_bound)
        tolerance = 2.0**-46 * np.abs(corners).max(axis=(1, 2))
        candidates = np.flatnonzero(
            upper_bound * share > best_clearance[shape] + tolerance
        )
        for start in range(0, len(candidates), _PATCHES_PER_BATCH):
            rows = candidates[start : start + _PATCHES_PER_BATCH]
            pending.append(
                _subdivide_patches(shape[rows], corners[rows], upper_bound[rows])
            )
    return np.flatnonzero(is_large), *best_point[is_large].T, best_clearance[is_large]


def compute_label_points(
    layer: DataFrame, least_area: float, share: float = 0.92
) -> DataFrame:
    """Find a label point (``lon``, ``lat``, ``clearance_deg``) in each fill above ``least_area``.

    Its clearance, the distance to the nearest ring, is at least ``share`` of the maximum possible.
    """
    schema = "lon double, lat double, clearance_deg double"
    return flat_map_geometries(
        layer, partial(_find_poles_of_inaccessibility, least_area, share), schema
    )
