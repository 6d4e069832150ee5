"""Simplify paths while preserving their topology relative to nearby points.

Douglas-Peucker proposes shortcuts. A shortcut is accepted only if the area between it and the span
it replaces contains no other point, which rules out new crossings and overlaps (Saalfeld, 1999).
A point-in-polygon join collects the points in a narrow corridor around each span, and the few
shortcuts whose corridor contains other points are split until no conflict remains.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
)

from landloom.functions.geometry import POSITIONS_TYPE, polygon
from landloom.kernels.ragged import (
    field_matrix,
    list_lengths,
    counts_to_offsets,
    parent_indices,
    pack_lists,
    pack_structs,
    expand_ranges,
    run_starts,
)
from landloom.kernels.segments import (
    group_bounds,
    is_inside_even_odd,
    build_nearest_segment_lookup,
    segment_distance,
)
from landloom.operators.batches import flat_map_batches
from landloom.operators.cover import cover_join
from landloom.operators.lineage import checkpoint
from landloom.operators.sizing import checkpoint_with_join_hint

# Longer paths are split into chains of this many edges, so they can be simplified in parallel.
EDGES_PER_CHAIN = 20_000

_TOUCH_TOLERANCE = 1e-12


def douglas_peucker(
    xy, start, stop, tolerance, min_depth, must_split=lambda start, stop: False
):
    """Split vertex spans at their farthest vertex until each is within the tolerance.

    A span is split at least ``min_depth`` levels deep, and for as long as ``must_split`` is true.
    Returns the final (start, stop) indices, sorted.
    """
    accepted = [(start[:0], stop[:0])]
    while len(start):
        splittable = stop - start > 1
        accepted.append((start[~splittable], stop[~splittable]))
        start = start[splittable]
        stop = stop[splittable]
        min_depth = min_depth[splittable]
        span, idx = expand_ranges(start + 1, stop)
        distance = segment_distance(xy[idx], np.hstack([xy[start], xy[stop]])[span])
        max_distance = np.maximum.reduceat(
            distance, counts_to_offsets(stop - start - 1)[:-1]
        )
        farthest = np.flatnonzero(~(distance < max_distance[span]))
        pivot = idx[farthest[run_starts(span[farthest])]]
        split = ~(max_distance <= tolerance) | (min_depth > 0)
        split |= must_split(start, stop)
        accepted.append((start[~split], stop[~split]))
        start = np.append(start[split], pivot[split])
        stop = np.append(pivot[split], stop[split])
        min_depth = np.tile(min_depth[split] - 1, 2)
    return tuple(np.sort(np.concatenate(indices)) for indices in zip(*accepted))


def _passes_centre(rays, start, stop):
    """Flag shortcuts that do not clearly wind around the centre in the direction of their first edge.

    ``rays`` are the vectors from the centre to each vertex, and are NaN for a path with no centre.
    """
    (x, y), (next_x, next_y), (last_x, last_y) = (
        rays[idx].T for idx in (start, start + 1, stop)
    )
    orientation = np.sign(x * next_y - y * next_x)
    left = x * last_y
    right = y * last_x
    return orientation * (left - right) <= 1e-14 * (np.abs(left) + np.abs(right))


def _pack_point_lists(counts, xy):
    return pack_lists(counts, pack_structs(xy, "xy"))


def _span_bounding_rectangles(xy, start, stop):
    """Return the ring of each span's bounding rectangle, oriented along its shortcut."""
    (span, idx), z = expand_ranges(start, stop + 1), xy @ [1, 1j]
    heading = np.exp(1j * np.angle(z[stop] - z[start]))
    rotated = ((z[idx] - z[start][span]) / heading[span]).view(float).reshape(-1, 2)
    low, high = group_bounds(span, rotated, rotated, len(start))
    margin = 1e-11 * (1 + np.abs(z[start]) + (high - low).sum(axis=1))[:, None]
    (xmin, ymin), (xmax, ymax) = (low - margin).T, (high + margin).T
    corner_x, corner_y = np.array(
        [[xmin, xmax, xmax, xmin, xmin], [ymin, ymin, ymax, ymax, ymin]]
    )
    corners = corner_x + 1j * corner_y
    ring = (z[start] + heading * corners).T.ravel()
    return _pack_point_lists(
        np.full(len(start), 5), np.column_stack([ring.real, ring.imag])
    )


def _violates_topology(xy, start, stop, span, nearby_xy):
    """Flag shortcuts whose swept area covers more ``nearby_xy`` points than their own inner vertices.

    A shortcut between two shared vertices is also flagged, as it might overlap another path's edge.
    """
    edge_span, idx = expand_ranges(start, stop + 1)
    edges = np.hstack(
        [xy[idx], xy[np.where(idx == stop[edge_span], start[edge_span], idx + 1)]]
    )
    covered = (
        build_nearest_segment_lookup(edge_span, edges)(span, nearby_xy)[0]
        < _TOUCH_TOLERANCE
    )
    covered |= is_inside_even_odd(span, np.tile(nearby_xy, 2), edge_span, edges)
    at_start, at_stop = (
        (nearby_xy == xy[end[span]]).all(axis=1) for end in (start, stop)
    )
    n_covered, n_start, n_stop = (
        np.bincount(span[mask], minlength=len(start))
        for mask in (covered & ~at_start & ~at_stop, at_start, at_stop)
    )
    n_inner = stop - start - 1
    return (n_inner > 0) & ((n_covered > n_inner) | ((n_start > 1) & (n_stop > 1)))


def simplify_paths(
    paths: DataFrame,
    constraint_points: DataFrame,
    tolerance: float,
    on: Sequence[str] = (),
    project: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Simplify each path's ``points`` into rows of ``kept`` points, each with its ``start`` offset.

    Each row's last point is the first of the next. A path is split at least ``forced`` levels deep.
    ``constraint_points`` are the (lon, lat) points to avoid, including the paths' own vertices;
    ``on`` lists the join keys that match them to a path. The tolerance applies after ``project``.

    An isolated ring may specify a ``centre`` around which it is star-shaped. It then stays
    star-shaped and skips the join.
    """
    keys = paths.drop("points", "forced", "centre").columns
    centre = expr("struct(double('NaN') AS x, double('NaN') AS y)")
    if "centre" in paths.columns:
        centre = coalesce("centre", centre)

    def unpack_points(column):
        counts = list_lengths(column)
        return (
            field_matrix(column.flatten(), "xy"),
            counts_to_offsets(counts),
            parent_indices(counts),
        )

    def propose_shortcuts(batch):
        (xy, offsets, row), min_depth = (
            unpack_points(batch["points"]),
            batch["forced"].to_numpy(),
        )
        rays = xy - field_matrix(batch["centre"], "xy")[row]
        full_spans = (offsets[:-1], offsets[1:] - 1)
        must_split = partial(_passes_centre, rays)
        start, stop = douglas_peucker(
            project(xy), *full_spans, tolerance, min_depth, must_split
        )
        span, idx = expand_ranges(start, stop + 1)
        keep_mask = np.isnan(rays[idx, 0]) | (idx == start[span]) | (idx == stop[span])
        pieces = _pack_point_lists(np.bincount(span[keep_mask]), xy[idx[keep_mask]])
        path_offset = (
            batch["start"].to_numpy()[row[start]] + start - offsets[row[start]]
        )
        return (
            row[start],
            path_offset,
            pieces,
            _span_bounding_rectangles(xy, start, stop),
        )

    def refine_shortcuts(batch):
        (xy, offsets, row), (nearby_xy, nearby_offsets, _) = unpack_points(
            batch["points"]
        ), unpack_points(batch["near"])
        projected = project(xy)
        start = offsets[:-1]
        stop = offsets[1:] - 1
        keep_mask = np.zeros(len(xy), bool)
        while len(start):
            keep_mask[start] = keep_mask[stop] = True
            span, idx = expand_ranges(
                nearby_offsets[row[start]], nearby_offsets[row[start] + 1]
            )
            needs_split = _violates_topology(xy, start, stop, span, nearby_xy[idx])
            min_depth = np.ones(needs_split.sum(), int)
            start, stop = douglas_peucker(
                projected, start[needs_split], stop[needs_split], tolerance, min_depth
            )
        return np.arange(len(batch)), _pack_point_lists(
            np.bincount(row[keep_mask]), xy[keep_mask]
        )

    chain_starts = expr(
        f"explode(sequence(0, greatest(size(points) - 2, 0), {EDGES_PER_CHAIN}))"
    )
    chains = paths.withColumn("start", chain_starts)
    chain_points = F.slice("points", col("start") + 1, EDGES_PER_CHAIN + 1)
    chains = chains.withColumns({"points": chain_points, "centre": centre})
    added_schema = f"start int, points {POSITIONS_TYPE}, corridor {POSITIONS_TYPE}"
    shortcuts = flat_map_batches(
        chains.repartition(*keys, "start"), propose_shortcuts, added_schema, keys
    )
    shortcuts = checkpoint(
        shortcuts.withColumn("shortcut", monotonically_increasing_id())
    )

    corridors = shortcuts.filter("size(points) > 2").withColumn("own", size("points"))
    corridor = polygon(col("corridor")).alias("geometry")
    corridors = corridors.select("shortcut", "own", *on, corridor)
    nearby = cover_join(constraint_points, corridors, on=on).groupBy("shortcut", "own")
    nearby = nearby.agg(expr("collect_list(struct(lon AS x, lat AS y)) AS near"))
    nearby = nearby.filter("size(near) > own")
    to_refine = nearby.join(shortcuts.select("shortcut", "points"), "shortcut")
    refined = checkpoint_with_join_hint(
        flat_map_batches(
            to_refine, refine_shortcuts, f"kept {POSITIONS_TYPE}", ["shortcut"]
        )
    )
    endpoints = "if(size(points) > 2, array(points[0], element_at(points, -1)), points)"
    joined = shortcuts.join(refined, "shortcut", "left")
    return joined.selectExpr(*keys, "start", f"coalesce(kept, {endpoints}) AS kept")


def collect_ordered(value: Column, *order: Column | str) -> Column:
    """Aggregate values into an array sorted by ``order``."""
    return sort_array(collect_list(struct(*order, value.alias("value"))))["value"]


def concat_path_pieces(points: Column, *order: Column | str) -> Column:
    """Aggregate consecutive pieces into one path, deduplicating their shared endpoints."""

    def drop_shared_start(piece, index):
        return F.slice(piece, least(index, lit(1)) + 1, size(piece))

    return flatten(transform(collect_ordered(points, *order), drop_shared_start))
