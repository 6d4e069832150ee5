"""Schema of the decoded geometry column, and JVM-native expressions that operate on it.

A decoded geometry is ``struct<kind, parts, nesting>``. ``kind`` is the GeoJSON type name. Each part
is a point, line or polygon (``dim`` 0, 1 or 2) with ``rings`` of positions; a polygon's first
ring is its shell. ``nesting`` records how a collection groups its parts. Null means missing or
unparseable, and a geometry with no positions is empty.

The expressions take a column name, which defaults to ``geometry``.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    lit,
    md5,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from landloom.kernels.shapes import to_structs
from landloom.kernels.wkb import read_shapes, to_wkb
from landloom.operators.batches import configure_arrow_batch_size

POSITIONS_TYPE = "array<struct<x: double, y: double>>"
GEOMETRY_TYPE = f"""struct<
    kind: string,
    parts: array<struct<dim: tinyint, rings: array<{POSITIONS_TYPE}>>>,
    nesting: array<int>>"""
BOUNDS = ("xmin", "ymin", "xmax", "ymax")


def _decode(column: pa.Array) -> pa.Array:
    pa.set_memory_pool(pa.system_memory_pool())
    return to_structs(read_shapes(column))


def _encode_wkb(column: pa.Array) -> pa.Array:
    pa.set_memory_pool(pa.system_memory_pool())
    return to_wkb(read_shapes(column))


def from_wkb(wkb: Column | str) -> Column:
    """Decode 2D WKB in either byte order. Unparseable values become null."""
    return arrow_udf(_decode, GEOMETRY_TYPE)(wkb)


def as_wkb(geometry: Column | str = "geometry") -> Column:
    """Encode a geometry as little-endian 2D WKB."""
    return arrow_udf(_encode_wkb, BinaryType())(geometry)


def eval_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once.

    Predicate pushdown inlines an ordinary expression into every filter pushed past it, which
    re-evaluates it. Spark cannot push a filter on a generator's output past the generator.
    """
    return explode(array(value))


def expand_struct(value: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it only once (see ``eval_once``)."""
    return inline(array(value))


def with_geometry(layer: DataFrame, geometry: Column) -> DataFrame:
    """Replace ``geometry`` with an expensive expression, keeping column order and CRS metadata."""
    metadata = layer.schema["geometry"].metadata
    updated_df = layer.withColumn("geometry", eval_once(geometry))
    return updated_df.withMetadata("geometry", metadata) if metadata else updated_df


def has_wkb_geometry(layer: DataFrame) -> bool:
    """Return whether the layer's ``geometry`` column is WKB."""
    return isinstance(layer.schema["geometry"].dataType, BinaryType)


def decode_geometry(layer: DataFrame) -> DataFrame:
    """Decode the layer's ``geometry`` column from WKB, unless it is already decoded."""
    configure_arrow_batch_size(layer.sparkSession)
    return (
        with_geometry(layer, from_wkb("geometry")) if has_wkb_geometry(layer) else layer
    )


def make_part(dim: int, rings: Column) -> Column:
    """Build a geometry part: a point (``dim`` 0), line (1) or polygon (2)."""
    return struct(lit(dim).cast("byte").alias("dim"), rings.alias("rings"))


def make_geometry(kind: Column, parts: Column) -> Column:
    """Build a decoded geometry of any type except GeometryCollection."""
    nesting = lit(None).cast("array<int>")
    return struct(kind.alias("kind"), parts.alias("parts"), nesting.alias("nesting"))


def polygon(ring: Column) -> Column:
    """Build a decoded polygon without holes."""
    return make_geometry(lit("Polygon"), array(make_part(2, array(ring))))


def make_bbox_polygon() -> Column:
    """Build a rectangle from the ``xmin``, ``ymin``, ``xmax`` and ``ymax`` columns."""
    xs = ("xmin", "xmax", "xmax", "xmin", "xmin")
    ys = ("ymin", "ymin", "ymax", "ymax", "ymin")
    corners = ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in zip(xs, ys))
    return polygon(expr(f"array({corners})"))


def _paths_sql(geometry: str) -> str:
    return f"flatten({geometry}.parts.rings)"


def _parts_sql(geometry: str, dim: int) -> str:
    return (
        f"filter({geometry}.parts, part -> part.dim = {dim} AND size(part.rings) > 0)"
    )


def remove_repeated_points_sql(path: str) -> str:
    """Build SQL that removes consecutive duplicate positions from a path."""
    return f"filter({path}, (at, i) -> NOT at <=> get({path}, i - 1))"


def get_paths(geometry: str = "geometry") -> Column:
    """Return every ring, line and point of a geometry, each as an array of positions."""
    return expr(_paths_sql(geometry))


def geometry_hash(layer: DataFrame) -> Column:
    """Return a hash of at least 96 bits for identifying duplicate geometries."""
    if has_wkb_geometry(layer):
        return md5("geometry")
    hash_inputs = col("geometry"), transform(get_paths(), size)
    return struct(
        xxhash64(*hash_inputs).alias("long"), F.hash(*hash_inputs).alias("short")
    )


def parts_of_dimension(dim: int, geometry: str = "geometry") -> Column:
    """Return the non-empty points (``dim`` 0), lines (1) or polygons (2) of a geometry."""
    return expr(_parts_sql(geometry, dim))


def position_count(geometry: str = "geometry") -> Column:
    """Count the positions, including closing and repeated ones."""
    return expr(f"aggregate({_paths_sql(geometry)}, 0, (n, path) -> n + size(path))")


def ring_count(geometry: str = "geometry") -> Column:
    """Count the polygon rings, both shells and holes."""
    return expr(
        f"aggregate({_parts_sql(geometry, 2)}, 0, (n, part) -> n + size(part.rings))"
    )


def is_empty(geometry: str = "geometry") -> Column:
    """Return whether a geometry has no positions. Null geometries return false."""
    return expr(f"forall({geometry}.parts, part -> size(part.rings) = 0) IS TRUE")


def bounds(geometry: str = "geometry") -> Column:
    """Return the bounding box as ``struct<xmin, ymin, xmax, ymax>``, or null if not usable.

    NaN sorts above every number, so a finite bounding box implies finite coordinates.
    """
    bbox = f"""transform(array(flatten({_paths_sql(geometry)})), at -> named_struct(
        'xmin', array_min(at.x), 'ymin', array_min(at.y),
        'xmax', array_max(at.x), 'ymax', array_max(at.y)))"""
    is_finite = (
        "greatest(-box.xmin, -box.ymin, box.xmax, box.ymax) < double('Infinity')"
    )
    return expr(f"get(filter({bbox}, box -> {is_finite}), 0)")


def is_usable(geometry: str = "geometry") -> Column:
    """Return whether a geometry is non-null, non-empty and finite. It may still be invalid."""
    return bounds(geometry).isNotNull()


def finite_or_null(geometry: str = "geometry") -> Column:
    """Return the geometry, or null if any coordinate is NaN or infinite."""
    return when(is_usable(geometry) | is_empty(geometry), col(geometry))


def map_positions(
    transform_fn: Callable[[Column, Column], tuple[Column, Column]],
    geometry: str = "geometry",
) -> Column:
    """Apply ``transform_fn(x, y)`` to every position of a geometry."""

    def transform_position(position):
        x, y = transform_fn(position["x"], position["y"])
        return struct(x.alias("x"), y.alias("y"))

    def transform_part(part):
        rings = transform(
            part["rings"], lambda ring: transform(ring, transform_position)
        )
        return part.withField("rings", rings)

    geometry_col = col(geometry)
    return geometry_col.withField(
        "parts", transform(geometry_col["parts"], transform_part)
    )


def swap_xy(geometry: str = "geometry") -> Column:
    """Swap the x and y coordinates of a geometry."""
    return map_positions(lambda x, y: (y, x), geometry)


def _edge_sum_sql(term: str) -> str:
    """Build SQL that sums ``term`` over the edges of ``path``, each from position i - 1 to i."""
    total = (
        f"aggregate(sequence(1, size(path) - 1), 0d, (so_far, i) -> so_far + {term})"
    )
    return f"if(size(path) > 1, {total}, 0d)"


def planar_length(geometry: str = "geometry") -> Column:
    """Return the total length of all rings and lines, in coordinate units."""
    length = _edge_sum_sql(
        "hypot(path[i].x - path[i - 1].x, path[i].y - path[i - 1].y)"
    )
    return expr(
        f"aggregate({_paths_sql(geometry)}, 0d, (total, path) -> total + {length})"
    )


def planar_area(geometry: str = "geometry") -> Column:
    """Return the area of the shells minus the holes, in squared coordinate units.

    For a valid geometry, this is the area of its interior. Y values are measured relative to
    each ring's first position to preserve precision for small rings.
    """
    heights = "(path[i - 1].y - path[0].y) + (path[i].y - path[0].y)"
    ring_area = _edge_sum_sql(f"(path[i - 1].x - path[i].x) * ({heights}) / 2")
    signed_areas = (
        f"transform(part.rings, (path, ring) -> if(ring = 0, 1, -1) * abs({ring_area}))"
    )
    areas = f"flatten(transform({_parts_sql(geometry, 2)}, part -> {signed_areas}))"
    return expr(f"aggregate({areas}, 0d, (total, area) -> total + area)")
