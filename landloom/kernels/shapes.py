"""Geometry batches stored as flat arrays, with conversion to and from Arrow struct columns."""

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landloom.kernels.ragged import (
    field_matrix,
    field_values,
    list_lengths,
    counts_to_offsets,
    parent_indices,
    pack_lists,
    pack_structs,
    expand_ranges,
    run_starts,
)

# The geometry type names, in the order of their WKB type codes. Code 0 marks a missing shape.
KIND_NAMES = (
    None,
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
    "GeometryCollection",
)
MISSING, POINT, LINE, POLYGON, MULTIPOINT, MULTILINE, MULTIPOLYGON, COLLECTION = range(
    8
)


@dataclass
class Shapes:
    """A columnar batch of geometries, nested as shapes, parts, rings and positions.

    A part is one point, line or polygon (``dim`` 0, 1 or 2); points and lines have one "ring".
    ``nesting`` maps the row of each collection to the type code and member count of all its
    members, depth first, so that nested collections round-trip unchanged.

    A property named ``a_b`` gives, for each a, the b that it belongs to.
    """

    kind: np.ndarray
    part_counts: np.ndarray
    dim: np.ndarray
    ring_counts: np.ndarray
    position_counts: np.ndarray
    xy: np.ndarray
    nesting: dict = field(default_factory=dict)

    def __len__(self):
        return len(self.kind)

    @cached_property
    def part_shape(self):
        return parent_indices(self.part_counts)

    @cached_property
    def ring_part(self):
        return parent_indices(self.ring_counts)

    @cached_property
    def ring_shape(self):
        return self.part_shape[self.ring_part]

    @cached_property
    def ring_dim(self):
        return self.dim[self.ring_part]

    @cached_property
    def is_shell(self):
        return run_starts(self.ring_part)

    @cached_property
    def position_ring(self):
        return parent_indices(self.position_counts)

    @cached_property
    def position_shape(self):
        return self.ring_shape[self.position_ring]

    @cached_property
    def n_positions(self):
        return np.bincount(self.position_shape, minlength=len(self))

    @cached_property
    def finite(self):
        x, y = np.isfinite(self.xy).T
        return np.bincount(self.position_shape[~(x & y)], minlength=len(self)) == 0

    @cached_property
    def usable(self):
        return self.finite & (self.n_positions > 0)

    def edges(self):
        """Return (ring, segment) for each edge of non-zero length in the finite shapes."""
        ring, (x, y) = self.position_ring, self.xy.T
        is_edge = (ring[1:] == ring[:-1]) & ((x[1:] != x[:-1]) | (y[1:] != y[:-1]))
        start = np.flatnonzero(is_edge & self.finite[self.position_shape[1:]])
        return ring[start], np.column_stack(
            [x[start], y[start], x[start + 1], y[start + 1]]
        )

    def ring_edges(self):
        """Return (shape, segment) for polygon edges only."""
        ring, segments = self.edges()
        is_polygon = self.ring_dim[ring] == 2
        return self.ring_shape[ring[is_polygon]], segments[is_polygon]

    def outline(self):
        """Return (ring, segment) for the whole boundary, in a form suited to the even-odd rule.

        Line edges are duplicated so that they enclose nothing. Points, and rings that collapse
        to a point, become zero-length segments.
        """
        ring, segments = self.edges()
        is_line = self.ring_dim[ring] == 1
        has_no_edges = np.bincount(ring, minlength=len(self.ring_part)) == 0
        point_rings = np.flatnonzero(has_no_edges & self.finite[self.ring_shape])
        point_segments = np.tile(
            self.xy[counts_to_offsets(self.position_counts)[point_rings]], 2
        )
        ring = np.concatenate([ring, ring[is_line], point_rings])
        order = np.argsort(ring, kind="stable")
        return (
            ring[order],
            np.vstack([segments, segments[is_line], point_segments])[order],
        )

    def areas(self):
        """Return the planar area of each shape, without validating or repairing its rings."""
        ring, segments = self.edges()
        ring_areas = np.abs(signed_areas(ring, segments, len(self.ring_part))) * (
            self.ring_dim == 2
        )
        signed = np.where(self.is_shell, ring_areas, -ring_areas)
        return np.bincount(self.ring_shape, signed, len(self)).astype(float)

    def take(self, rows):
        """Return the shapes at the given row indices."""
        kind = self.kind[rows]
        collections = (
            i for i in np.flatnonzero(kind == COLLECTION) if rows[i] in self.nesting
        )
        nesting = {i: self.nesting[rows[i]] for i in collections}
        parts = self._parts(_members(self.part_counts, rows))
        return Shapes(kind, self.part_counts[rows], *parts, nesting)

    def put(self, rows, replacements):
        """Return a copy with the given rows set to ``replacements``."""
        source = np.arange(len(self))
        source[rows] = len(self) + np.arange(len(replacements))
        return concat_shapes([self, replacements]).take(source)

    def _parts(self, parts):
        rings = _members(self.ring_counts, parts)
        xy = self.xy.take(_members(self.position_counts, rings), axis=0)
        return self.dim[parts], self.ring_counts[parts], self.position_counts[rings], xy


def _members(counts, rows):
    offsets = counts_to_offsets(counts)
    return expand_ranges(offsets[rows], offsets[rows + 1])[1]


def concat_shapes(batches):
    """Concatenate several batches of shapes into one."""
    names = ("kind", "part_counts", "dim", "ring_counts", "position_counts", "xy")
    arrays = (
        np.concatenate([getattr(batch, name) for batch in batches]) for name in names
    )
    nesting = {
        start + row: codes
        for start, batch in zip(
            counts_to_offsets([len(batch) for batch in batches]), batches
        )
        for row, codes in batch.nesting.items()
    }
    return Shapes(*arrays, nesting)


def signed_areas(ring, segments, size):
    """Return the signed area of each ring, positive if it runs counter-clockwise."""
    origin = np.zeros((size, 2))
    origin[ring] = segments[:, :2]
    x1, y1, x2, y2 = (segments - np.tile(origin[ring], 2)).T
    return np.bincount(ring, x1 * y2 - x2 * y1, size) / 2


def make_single_part_shapes(dim, ring_counts, position_counts, xy):
    """Build shapes that each consist of a single point, line or polygon."""
    ones = np.ones(len(ring_counts), np.int64)
    return Shapes(ones * (dim + 1), ones, ones * dim, ring_counts, position_counts, xy)


def points(xy):
    """Build one Point per position."""
    ones = np.ones(len(xy), np.int64)
    return make_single_part_shapes(0, ones, ones, xy)


def assemble_shapes(size, *pieces):
    """Combine (target rows, single-part shapes) pairs into ``size`` shapes.

    Each row gets the simplest type that holds its parts. A row with no parts is an empty polygon.
    """
    row = np.concatenate([rows for rows, _ in pieces])
    combined = concat_shapes([shapes for _, shapes in pieces])
    counts = np.bincount(row, minlength=size)
    kind = np.full(size, POLYGON)
    kind[row] = combined.kind
    mixed_rows = np.unique(row[kind[row] != combined.kind])
    kind[counts > 1] += MULTIPOINT - POINT
    kind[mixed_rows] = COLLECTION
    return Shapes(kind, counts, *combined._parts(np.argsort(row, kind="stable")))


def fold_shapes(shapes, rings, make_leaf, make_container):
    """Yield each shape rebuilt bottom-up from one value per ring, or None for a missing shape.

    ``make_leaf(kind, rings)`` builds a point, line or polygon, and
    ``make_container(kind, members)`` builds a multi-geometry or collection.
    """
    offsets = counts_to_offsets(shapes.ring_counts).tolist()
    leaves = [
        make_leaf(dim + 1, rings[start:stop])
        for dim, start, stop in zip(shapes.dim.tolist(), offsets, offsets[1:])
    ]

    def build_nested(codes, members):
        kind, count = next(codes), next(codes)
        if kind <= POLYGON:
            return next(members)
        return make_container(
            kind, [build_nested(codes, members) for _ in range(count)]
        )

    offsets = counts_to_offsets(shapes.part_counts).tolist()
    for row, kind in enumerate(shapes.kind.tolist()):
        members = leaves[offsets[row] : offsets[row + 1]]
        if kind == MISSING:
            yield None
        elif kind <= POLYGON:
            yield members[0] if members else make_leaf(kind, [])
        elif row in shapes.nesting:
            yield build_nested(iter(shapes.nesting[row]), iter(members))
        else:
            yield make_container(kind, members)


def from_structs(column):
    """Build shapes from an Arrow column of decoded geometry structs or of (x, y) points."""
    if column.type.num_fields == 2:
        is_valid = column.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
        valid_points = points(field_matrix(column.drop_null(), "xy"))
        return replace(valid_points, kind=is_valid * POINT, part_counts=is_valid)
    kinds, parts, nesting = column.flatten()
    kind = (
        pc.index_in(kinds, pa.array(KIND_NAMES))
        .fill_null(MISSING)
        .to_numpy()
        .astype(np.int64)
    )
    rings = parts.flatten().field("rings")
    positions = rings.flatten()
    return Shapes(
        kind,
        list_lengths(parts),
        field_values(parts.flatten(), "dim").astype(np.int64),
        list_lengths(rings),
        list_lengths(positions),
        field_matrix(positions.flatten(), "xy"),
        {row: nesting[row].as_py() for row in np.flatnonzero(list_lengths(nesting))},
    )


def to_structs(shapes):
    """Convert shapes to an Arrow column of decoded geometry structs."""
    positions = pack_lists(shapes.position_counts, pack_structs(shapes.xy, "xy"))
    rings = pack_lists(shapes.ring_counts, positions)
    parts = pa.StructArray.from_arrays(
        [shapes.dim.astype(np.int8), rings], ["dim", "rings"]
    )
    nesting = pa.array(
        map(shapes.nesting.get, range(len(shapes))), pa.list_(pa.int32())
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(KIND_NAMES).take(shapes.kind),
            pack_lists(shapes.part_counts, parts),
            nesting,
        ],
        ["kind", "parts", "nesting"],
        mask=pa.array(shapes.kind == MISSING),
    )
