"""Geometric predicates and spatial searches over line segments.

Segments are rows of (x1, y1, x2, y2). A ``group`` array assigns each one to a shape or map cell,
so that a single call handles a whole batch while processing each group independently.
"""

from fractions import Fraction

import numpy as np

from landloom.kernels.ragged import (
    group_max,
    group_min,
    counts_to_offsets,
    positions_in_runs,
    expand_ranges,
    run_starts,
)

SEGMENT_FIELDS = ("x1", "y1", "x2", "y2")
PAIRS_PER_BATCH = 1 << 20


def orientation(a, b, c):
    """Return the exact side of line a-b that c is on: 1 for left, -1 for right, 0 for collinear.

    Uses doubles, falling back to fractions for the few rows where rounding could change the sign.
    """
    left = (b[:, 0] - a[:, 0]) * (c[:, 1] - a[:, 1])
    right = (b[:, 1] - a[:, 1]) * (c[:, 0] - a[:, 0])
    side = (left > right).astype(np.int8) - (left < right)
    is_reliable = np.abs(left - right) >= 2.0**-51 * (np.abs(left) + np.abs(right))
    at_endpoint = (b[:, 0] == c[:, 0]) & (b[:, 1] == c[:, 1])
    for row in np.flatnonzero(~is_reliable & ~at_endpoint):
        ax, ay, bx, by, cx, cy = map(Fraction, (*a[row], *b[row], *c[row]))
        determinant = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        side[row] = (determinant > 0) - (determinant < 0)
    return side


def boxes(segments):
    """Return the lower-left and upper-right corners of each segment's bounding box."""
    x1, y1, x2, y2 = segments.T
    return tuple(
        np.column_stack([op(x1, x2), op(y1, y2)]) for op in (np.minimum, np.maximum)
    )


def group_bounds(group, low, high, size):
    """Return the lower-left and upper-right corners of each group's combined bounding box."""
    return (
        np.column_stack([group_min(group, values, size) for values in low.T]),
        np.column_stack([group_max(group, values, size) for values in high.T]),
    )


def lengths(segments):
    x1, y1, x2, y2 = segments.T
    return np.hypot(x2 - x1, y2 - y1)


def orient_ascending(segments, axis):
    """Orient segments to ascend along ``axis``, breaking ties on the other axis."""
    start = segments[:, axis]
    stop = segments[:, 2 + axis]
    descending = (stop < start) | (
        (stop == start) & (segments[:, 3 - axis] < segments[:, 1 - axis])
    )
    return np.where(descending[:, None], np.roll(segments, 2, axis=1), segments)


def segment_distance(points, segments):
    """Return the distance from each point to the segment in the same row."""
    x1, y1, x2, y2 = segments.T
    dx = x2 - x1
    dy = y2 - y1
    px = points[:, 0] - x1
    py = points[:, 1] - y1
    t = np.clip((px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1)
    return np.sqrt((px - t * dx) ** 2 + (py - t * dy) ** 2)


def _filtered_ranges(first, stop, select):
    """Expand ranges in batches to limit memory use, concatenating the results of ``select``."""
    offsets = counts_to_offsets(np.maximum(stop - first, 0))[:-1]
    batch_bounds = [
        0,
        *np.flatnonzero(run_starts(offsets // PAIRS_PER_BATCH))[1:],
        len(first),
    ]
    results = []
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        parent, value = expand_ranges(first[start:end], stop[start:end])
        results.append(select(parent + start, value))
    return tuple(np.concatenate(column) for column in zip(*results))


def find_overlapping_boxes(group, low, high):
    """Return the pairs of boxes in the same group that intersect or very nearly do.

    Each group is partitioned into horizontal strips about four boxes high. Within a strip, boxes
    are sorted by their west edge, so a box's candidates directly follow it. Each pair is reported
    once, in the first strip that contains both boxes.
    """
    sizes = np.bincount(group)
    corners = group_bounds(group, low, high, len(sizes))
    (left, bottom), (right, top) = (corner.take(group, axis=0).T for corner in corners)
    total_height = np.bincount(group, high[:, 1] - low[:, 1])[group]
    strip_height = np.maximum(
        np.maximum(4 * total_height, top - bottom) / sizes[group], 1e-300
    )
    base = counts_to_offsets(sizes + 2)[group]
    first, last = (
        base + ((y - bottom) / strip_height).astype(np.int64)
        for y in (low[:, 1], high[:, 1])
    )
    # Quantize x to 30 bits so that it fits into one sort key together with the strip index.
    scale = 2.0**30 / np.maximum(right - left, 1e-290)
    west, east = (
        ((x - left) * scale).astype(np.int64) for x in (low[:, 0], high[:, 0])
    )

    box, strip = expand_ranges(first, last + 1)
    order = np.argsort((strip << 31) + west[box])
    box, strip = box[order], strip[order]
    stop = np.searchsorted(
        (strip << 31) + west[box], (strip << 31) + east[box], "right"
    )
    is_first_strip = strip == first[box]
    south = low[:, 1][box]
    north = high[:, 1][box]

    def select_overlapping(i, j):
        overlaps = (
            (is_first_strip[i] | is_first_strip[j])
            & (south[i] <= north[j])
            & (south[j] <= north[i])
        )
        return box[i[overlaps]], box[j[overlaps]]

    return _filtered_ranges(np.arange(1, len(box) + 1), stop, select_overlapping)


def _probe_heights(probes):
    x1, y1, x2, y2 = probes.T
    is_below_start = (y2 < y1) | ((y2 == y1) & (x2 < x1))
    return np.where(is_below_start, np.nextafter(y1, -np.inf), y1)


def ray_crossings(probe_group, probes, group, segments):
    """Return (probe, segment) for each segment crossed by a ray cast east from a probe.

    A probe is a directed segment. It represents the point an infinitesimal step along it and
    just to its left. No segment passes through that point, so the result is exact even when the
    probe starts on a boundary. A zero-length probe represents its own position.
    """
    # Complex numbers sort by their real part first, so this orders by group and then by y.
    keys = probe_group + 1j * _probe_heights(probes)
    order = np.argsort(keys)
    upward = orient_ascending(segments, 1)
    first, stop = (
        np.searchsorted(keys[order], group + 1j * upward[:, end]) for end in (1, 3)
    )

    def select_crossings(segment, sorted_idx):
        probe = order[sorted_idx]
        a, b = np.hsplit(upward.take(segment, axis=0), 2)
        probe_start, probe_end = np.hsplit(probes.take(probe, axis=0), 2)
        side = orientation(a, b, probe_start)
        tie = np.flatnonzero(side == 0)
        end_side = orientation(a[tie], b[tie], probe_end[tie])
        side[tie] = np.where(
            end_side == 0, probe_end[tie, 1] > probe_start[tie, 1], end_side
        )
        return probe[side > 0], segment[side > 0]

    return _filtered_ranges(first, stop, select_crossings)


def is_inside_even_odd(probe_group, probes, group, segments):
    """Return whether each probe is inside its group's segments under the even-odd rule."""
    probe, _ = ray_crossings(probe_group, probes, group, segments)
    return np.bincount(probe, minlength=len(probes)) % 2 == 1


def build_nearest_segment_lookup(group, segments, fanout=8):
    """Return a function mapping (group, points) to (distance, row) of the group's nearest segment.

    Segments must be sorted by group. Consecutive segments form a bounding volume hierarchy, so a
    point is compared only with the parts of a long outline that could be nearest. A node is
    pruned if its box is farther away than the nearest first vertex of any candidate node.
    """
    low, high = boxes(segments)
    vertex, levels = segments[:, :2], []
    while not run_starts(group).all():
        starts = np.flatnonzero(positions_in_runs(group) % fanout == 0)
        levels.append(
            (np.append(starts, len(group)), np.hstack([low, high, vertex]).T.copy())
        )
        low = np.minimum.reduceat(low, starts)
        high = np.maximum.reduceat(high, starts)
        vertex, group = vertex[starts], group[starts]

    def could_be_nearest(point, coords, nodes):
        (x, y), (west, south, east, north, vertex_x, vertex_y) = coords.T, nodes
        upper_bound = group_min(
            point, (x - vertex_x) ** 2 + (y - vertex_y) ** 2, len(point)
        )
        lower_bound = (x - np.clip(x, west, east)) ** 2 + (
            y - np.clip(y, south, north)
        ) ** 2
        return lower_bound <= upper_bound[point]

    def find_nearest(point_group, points):
        point = np.arange(len(points))
        node = np.searchsorted(group, point_group)
        for depth, (offsets, nodes) in reversed(list(enumerate(levels))):
            parent, node = expand_ranges(offsets[node], offsets[node + 1])
            point = point[parent]
            if depth:
                is_candidate = could_be_nearest(
                    point, points.take(point, axis=0), nodes.take(node, axis=1)
                )
                point = point[is_candidate]
                node = node[is_candidate]
        distance = segment_distance(
            points.take(point, axis=0), segments.take(node, axis=0)
        )
        min_distance = group_min(point, distance, len(points))
        nearest = np.zeros(len(points), int)
        is_nearest = distance == min_distance[point]
        nearest[point[is_nearest]] = node[is_nearest]
        return min_distance, nearest

    return find_nearest
