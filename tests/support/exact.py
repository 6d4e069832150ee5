"""Compute the boundary of a union of even-odd fills using exact rational arithmetic."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tests.support import shapes as S


def _orientation(edge, x, y):
    x1, y1, x2, y2 = edge
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _edge_split_points(edge, other_edges) -> list[tuple]:
    """Return an edge's endpoints and its intersections with other edges, in sorted order."""
    points = {edge[:2], edge[2:]}
    for other in other_edges:
        start_side, end_side = _orientation(edge, *other[:2]), _orientation(
            edge, *other[2:]
        )
        points.update(
            endpoint
            for endpoint, side in ((other[:2], start_side), (other[2:], end_side))
            if not side
        )
        if start_side * end_side < 0:
            t = start_side / (start_side - end_side)
            points.add(tuple(a + t * (b - a) for a, b in zip(other[:2], other[2:])))
    return sorted(point for point in points if edge[:2] <= point <= edge[2:])


def union_outline_length(shapes: list[dict]) -> float:
    """Return the total length of edge segments that have the union's interior on exactly one side."""
    shape_ids = {}
    for shape_id, shape in enumerate(shapes):
        for a, b in (
            sorted(ends) for ends in S.edges(S.rings(shape)) if ends[0] != ends[1]
        ):
            shape_ids[*a, *b] = shape_ids.get((*a, *b), set()) ^ {shape_id}
    edges = [tuple(map(Fraction, edge)) for edge in shape_ids]
    x1, y1, x2, y2 = np.reshape([*shape_ids], (-1, 4)).T
    shape_ids, ymin, ymax = (
        list(shape_ids.values()),
        np.minimum(y1, y2),
        np.maximum(y1, y2),
    )

    def is_inside(x, y):
        candidates = np.flatnonzero(
            (ymin <= float(y)) & (float(y) <= ymax) & (float(x) <= x2)
        )
        crossings = Counter()
        for i in candidates:
            is_trivial_crossing = float(x) < x1[i] and ymin[i] < float(y) < ymax[i]
            direction = (
                (edges[i][1] <= y) - (edges[i][3] <= y)
                if not is_trivial_crossing
                else 0
            )
            if is_trivial_crossing or direction * _orientation(edges[i], x, y) > 0:
                crossings.update(shape_ids[i])
        return any(count % 2 for count in crossings.values())

    segments = set()
    for i, edge in enumerate(edges):
        bbox_matches = np.flatnonzero(
            (x1 <= x2[i]) & (x1[i] <= x2) & (ymin <= ymax[i]) & (ymin[i] <= ymax)
        )
        segments.update(
            pairwise(_edge_split_points(edge, (edges[j] for j in bbox_matches)))
        )
    total_length, epsilon = 0.0, Fraction(1, 2**400)
    for (ax, ay), (bx, by) in segments:
        x, y, dx, dy = (
            (ax + bx) / 2,
            (ay + by) / 2,
            epsilon * (ay - by),
            epsilon * (bx - ax),
        )
        if is_inside(x + dx, y + dy) != is_inside(x - dx, y - dy):
            total_length += math.hypot(bx - ax, by - ay)
    return total_length
