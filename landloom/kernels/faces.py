"""Polygonize line segments: node them at their intersections, then trace the resulting faces."""

import numpy as np

from landloom.kernels.ragged import (
    component_roots,
    factorize,
    first_per_group,
    group_max,
    odd_count_rows,
    counts_to_offsets,
    expand_ranges,
    run_starts,
)
from landloom.kernels.segments import (
    boxes,
    find_overlapping_boxes,
    is_inside_even_odd,
    lengths,
    ray_crossings,
    segment_distance,
)
from landloom.kernels.shapes import (
    assemble_shapes,
    signed_areas,
    make_single_part_shapes,
)

# Intersections cannot be represented exactly, so a vertex this close to an edge is snapped to it.
# The value is in degrees (about a micrometre) and is scaled up for coordinates beyond that range.
SNAP_TOLERANCE = 2.0**-37
MAX_NODING_PASSES = 24
# Coordinates are clipped to this magnitude so that their products do not overflow.
MAX_COORDINATE = 1e100


class Mesh:
    """A planar graph of segments, noded so that they meet only at shared vertices.

    Edge i runs from vertex ``tail[i]`` to vertex ``head[i]`` and is part of input segment
    ``source[i]``. ``xy`` and ``group`` describe the vertices.

    Splitting bends an edge very slightly, which can create new intersections. Edges changed by a
    pass are therefore checked again, with an increasing tolerance if noding does not converge.
    """

    def __init__(self, group, segments, is_split=False):
        self.xy = segments.reshape(-1, 2).clip(-MAX_COORDINATE, MAX_COORDINATE) + 0.0
        self.source = np.arange(len(segments))
        self.group = np.repeat(group, 2)
        self.tail, self.head = 2 * self.source, 2 * self.source + 1
        extent = group_max(
            self.group, np.maximum(*np.abs(self.xy).T), group.max(initial=-1) + 1
        )
        tolerance = SNAP_TOLERANCE * np.maximum(extent / 256, 1)
        dirty = np.ones(len(segments), bool)
        for attempt in range(MAX_NODING_PASSES):
            if not dirty.any():
                return
            dirty = dirty[self._merge_equal_vertices()]
            if is_split:
                return
            dirty = self._split(dirty, tolerance * 2.0 ** max(attempt - 5, 0))
        raise ArithmeticError("segments still cross after being split repeatedly")

    def segments(self, tail, head):
        return self.xy.take(np.column_stack([tail, head]), axis=0).reshape(-1, 4)

    def edge_keys(self):
        """Return an integer key for each undirected edge. Duplicate edges share a key."""
        return np.minimum(self.tail, self.head) * len(self.xy) + np.maximum(
            self.tail, self.head
        )

    def faces(self, edges):
        """Return (group, interior probe, polygon) for each bounded face formed by ``edges``."""
        tail, head = self.tail[edges], self.head[edges]
        tail, head = np.append(tail, head), np.append(head, tail)
        first, ring, steps_left = self._rings(tail, head)
        segments = self.segments(tail, head)
        group = self.group[tail]
        area = signed_areas(ring, segments, len(first))
        shell = _assign_shells(first, ring, area, group, segments)

        order = np.lexsort((-steps_left, ring, area[ring] < 0, shell[ring]))
        order = order[shell[ring[order]] >= 0]
        starts = np.flatnonzero(run_starts(ring[order]))
        n_edges = np.diff(starts, append=len(order))
        path = np.insert(tail[order], starts + n_edges, tail[order[starts]])
        ring_counts = np.bincount(shell[shell >= 0], minlength=len(first))[area > 0]
        probe = first[area > 0]
        polygons = make_single_part_shapes(2, ring_counts, n_edges + 1, self.xy[path])
        return group[probe], segments[probe], polygons

    def fill(self):
        """Return (group, polygons) for the faces that are inside under the even-odd rule."""
        edges = odd_count_rows(self.edge_keys())
        group, probes, faces = self.faces(edges)
        tail, head = self.tail[edges], self.head[edges]
        inside = is_inside_even_odd(
            group, probes, self.group[tail], self.segments(tail, head)
        )
        return group[inside], faces.take(np.flatnonzero(inside))

    def _merge_equal_vertices(self):
        """Deduplicate vertices, drop zero-length edges and return a mask of the edges retained."""
        vertex, first = factorize(self.group, *self.xy.T)
        self.xy, self.group = self.xy.take(first, axis=0), self.group[first]
        tail, head = vertex[self.tail], vertex[self.head]
        has_length = tail != head
        self.tail, self.head, self.source = (
            tail[has_length],
            head[has_length],
            self.source[has_length],
        )
        return has_length

    def _split(self, dirty, group_tolerance):
        """Run one noding pass over the dirty edges and return the updated dirty mask.

        Duplicate edges are treated as one *line*, so that they are all split identically.
        """
        keys, line_of_edge = np.unique(self.edge_keys(), return_inverse=True)
        endpoints = np.array(np.divmod(keys, max(len(self.xy), 1)))
        lines = self.segments(*endpoints)
        group = self.group[endpoints[0]]
        tolerance = group_tolerance[group]
        i, j = _find_candidate_pairs(
            lines, group, np.bincount(line_of_edge, dirty) > 0, 4 * tolerance
        )
        offset, touched, vertex = self._sides(lines, endpoints, tolerance, i, j)

        # A vertex that touches a line near one of its endpoints is snapped to that endpoint.
        distances = np.linalg.norm(
            self.xy[endpoints[:, touched]] - self.xy[vertex], axis=2
        )
        end, row = np.nonzero(distances <= 4 * tolerance[touched])
        merged = component_roots(
            len(self.xy), vertex[row], endpoints[end, touched[row]]
        )
        moved = merged != np.arange(len(merged))

        crossing = np.flatnonzero(
            (offset[0] * offset[1] < 0) & (offset[2] * offset[3] < 0)
        )
        i, j = i[crossing], j[crossing]
        fraction = offset[2, crossing] / (offset[2, crossing] - offset[3, crossing])
        intersections = lines[i, :2] + fraction[:, None] * (lines[i, 2:] - lines[i, :2])
        added = len(self.xy) + np.arange(len(crossing))
        self.xy = np.vstack(
            [self.xy.take(merged, axis=0), np.clip(intersections, *boxes(lines[j]))]
        )
        self.group = np.append(self.group, group[i])
        splits = np.concatenate([touched, i, j]), np.concatenate([vertex, added, added])
        return self._insert(line_of_edge, *splits, moved[self.tail] | moved[self.head])

    def _sides(self, lines, endpoints, tolerance, i, j):
        """Return the signed distance of each endpoint of line j from line i, and vice versa.

        The distance is positive to the left, and 0 where the endpoint touches the line.
        Also returns (line, vertex) for each touch other than a shared endpoint.
        """
        line = np.concatenate([i, i, j, j])
        vertex = np.concatenate([*endpoints[:, j], *endpoints[:, i]])
        (x1, y1, x2, y2), (x, y), length = lines.T, self.xy.T, lengths(lines)
        dx, dy = (x2 - x1) / length, (y2 - y1) / length
        offset = dx[line] * (y[vertex] - y1[line]) - dy[line] * (x[vertex] - x1[line])
        shared = (vertex == endpoints[0][line]) | (vertex == endpoints[1][line])
        touching = np.flatnonzero(~shared & (np.abs(offset) <= tolerance[line]))
        distance = segment_distance(self.xy[vertex[touching]], lines[line[touching]])
        touching = touching[distance <= tolerance[line[touching]]]
        offset[shared] = offset[touching] = 0
        return offset.reshape(4, -1), line[touching], vertex[touching]

    def _insert(self, line_of_edge, line, vertex, dirty):
        """Split every edge of ``line[k]`` at ``vertex[k]`` and return the updated dirty mask."""
        order = np.argsort(line)
        offsets = counts_to_offsets(np.bincount(line, minlength=len(line_of_edge)))
        edge, sorted_idx = expand_ranges(
            offsets[line_of_edge], offsets[line_of_edge + 1]
        )
        vertex = vertex[order[sorted_idx]]
        start = self.xy[self.tail[edge]]
        projection = (
            (self.xy[vertex] - start) * (self.xy[self.head[edge]] - start)
        ).sum(axis=1)
        vertex = vertex[np.lexsort((projection, edge))]
        self.tail = np.insert(self.tail, edge + 1, vertex)
        self.head = np.insert(self.head, edge, vertex)
        n_pieces = np.bincount(edge, minlength=len(line_of_edge)) + 1
        self.source = np.repeat(self.source, n_pieces)
        return np.repeat(dirty | (n_pieces > 1), n_pieces)

    def _rings(self, tail, head):
        """Trace rings with a face on their left.

        Returns (first edge per ring, ring per edge, steps to the end of the ring per edge).

        Always taking the leftmost turn traverses one face. The traversal visits a vertex twice
        where a hole touches the shell; turning right there instead separates the rings.
        """
        x1, y1, x2, y2 = self.segments(tail, head).T
        angle = np.arctan2([y2 - y1, y1 - y2], [x2 - x1, x1 - x2])
        # An edge and its reverse have the same angle at a vertex. The incoming edge must sort
        # before the outgoing one, or every traversal would immediately turn back.
        angle_rank = 2 * np.unique(angle, return_inverse=True)[1] + [[1], [0]]
        node = np.array([tail, head])
        successor = _find_next_edges(node, angle_rank, turn=-1)
        min_edge = _min_edge_in_cycle(successor)

        visit_keys = min_edge * len(self.xy) + node
        sorted_keys = np.sort(visit_keys[0])
        touching = np.flatnonzero(
            np.isin(min_edge, sorted_keys[~run_starts(sorted_keys)] // len(self.xy))
        )
        if len(touching):
            node = np.unique(visit_keys[:, touching], return_inverse=True)[1]
            next_edge = _find_next_edges(node, angle_rank[:, touching], turn=1)
            successor[touching], min_edge[touching] = touching[
                [next_edge, _min_edge_in_cycle(next_edge)]
            ]
        return *np.unique(min_edge, return_inverse=True), _steps_to_cycle_end(
            min_edge, successor
        )


def _find_candidate_pairs(lines, group, changed, margin):
    """Return line pairs i < j whose padded boxes overlap and where at least one line changed."""
    active = np.flatnonzero(np.isin(group, group[changed]))
    (low, high), pad = boxes(lines.take(active, axis=0)), margin[active, None]
    i, j = (
        active[side]
        for side in find_overlapping_boxes(group[active], low - pad, high + pad)
    )
    either_changed = changed[i] | changed[j]
    return np.minimum(i, j)[either_changed], np.maximum(i, j)[either_changed]


def _find_next_edges(node, angle_rank, turn):
    """Return each edge's successor: the adjacent outgoing edge in angular order at its end node.

    Both arrays have one row for the edge starts and one row for the edge ends.
    """
    order = np.argsort(node * (angle_rank.max(initial=0) + 1) + angle_rank, axis=None)
    is_run_start = run_starts(node.ravel()[order])
    run_id = np.cumsum(is_run_start) - 1
    first = np.flatnonzero(is_run_start)[run_id]
    size = np.bincount(run_id)[run_id]
    neighbor = np.empty_like(order)
    neighbor[order] = order[first + (np.arange(len(order)) - first + turn) % size]
    return neighbor[len(order) // 2 :]


def _min_edge_in_cycle(successor):
    """Return the minimum edge index in each edge's cycle, using pointer jumping."""
    min_edge = np.arange(len(successor))
    jump = successor
    while not np.array_equal(updated := np.minimum(min_edge, min_edge[jump]), min_edge):
        min_edge, jump = updated, jump[jump]
    return min_edge


def _steps_to_cycle_end(min_edge, successor):
    """Count the edges that follow each edge before its cycle returns to ``min_edge``."""
    is_last = successor == min_edge
    steps = (~is_last).astype(np.int64)
    jump = np.where(is_last, np.arange(len(is_last)), successor)
    while (extra_steps := steps[jump]).any():
        steps, jump = steps + extra_steps, jump[jump]
    return steps


def _assign_shells(first, ring, area, group, segments):
    """Map each shell to itself, each hole to its smallest enclosing shell, and the rest to -1."""
    shell = np.where(area > 0, np.arange(len(first)), -1)
    holes = np.flatnonzero(area < 0)
    shell_edges = np.flatnonzero(area[ring] > 0)
    probes = first[holes]
    hole, edge = ray_crossings(
        group[probes], segments[probes], group[shell_edges], segments[shell_edges]
    )
    enclosed = odd_count_rows(hole, ring[shell_edges[edge]])
    hole = hole[enclosed]
    enclosing_shell = ring[shell_edges[edge[enclosed]]]
    smallest = first_per_group(hole, area[enclosing_shell])
    shell[holes[hole[smallest]]] = enclosing_shell[smallest]
    return shell


def even_odd_polygons(group, segments, size, is_split=False):
    """Return the even-odd fill of each of ``size`` groups as a valid Polygon or MultiPolygon."""
    return assemble_shapes(size, Mesh(group, segments, is_split).fill())
