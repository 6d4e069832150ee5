"""Geometries as GeoJSON-like dictionaries, with WKT/WKB conversion and exact planar predicates."""

import io
import json
import math
import re
import struct
from fractions import Fraction

GEOMETRY_TYPES = [
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
]
COLLECTION_TYPE = "GeometryCollection"


def from_wkt(wkt: str) -> dict:
    """Parse WKT into a shape. Geometry collections are not supported."""
    wkt_type, body = re.fullmatch(r"(\w+) ?(.*)", wkt).groups()
    geom_type = next(
        candidate for candidate in GEOMETRY_TYPES if candidate.upper() == wkt_type
    )
    nested = re.sub(r"([-\w.]+) ([-\w.]+)", r"(\1, \2)", body).replace("EMPTY", "()")
    coordinates = json.loads(
        nested.replace("(", "[").replace(")", "]"), parse_int=float
    )
    if geom_type == "Point" and coordinates:
        (coordinates,) = coordinates
    return {"type": geom_type, "coordinates": coordinates}


def point(x, y) -> dict:
    return {"type": "Point", "coordinates": [float(x), float(y)]}


def box(west, south, east, north) -> dict:
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return {
        "type": "Polygon",
        "coordinates": [[[float(x), float(y)] for x, y in corners]],
    }


def collection(*geometries: dict) -> dict:
    return {"type": COLLECTION_TYPE, "geometries": list(geometries)}


def members(shape: dict) -> list[dict]:
    if shape["type"] == COLLECTION_TYPE:
        return shape["geometries"]
    geom_type = shape["type"].removeprefix("Multi")
    return [{"type": geom_type, "coordinates": part} for part in shape["coordinates"]]


def leaves(shape: dict) -> list[dict]:
    """Flatten a shape into its non-empty points, lines and polygons."""
    if shape["type"] in GEOMETRY_TYPES[:3]:
        return [shape] if shape["coordinates"] else []
    return [leaf for member in members(shape) for leaf in leaves(member)]


def polygons(shape: dict) -> list:
    return [leaf["coordinates"] for leaf in leaves(shape) if leaf["type"] == "Polygon"]


def rings(shape: dict) -> list:
    return [ring for polygon in polygons(shape) for ring in polygon]


def paths(shape: dict) -> list:
    """Return every ring, line and point as a list of positions."""
    result = []
    for leaf in leaves(shape):
        coordinates = leaf["coordinates"]
        paths_by_type = {
            "Point": [[coordinates]],
            "LineString": [coordinates],
            "Polygon": coordinates,
        }
        result += paths_by_type[leaf["type"]]
    return result


def positions(shape: dict) -> list:
    return [position for path in paths(shape) for position in path]


def edges(path_list: list) -> list:
    return [edge for path in path_list for edge in zip(path, path[1:] or path)]


def is_finite(shape: dict | None) -> bool:
    return shape is not None and all(
        math.isfinite(v) for xy in positions(shape) for v in xy
    )


def is_empty(shape: dict | None) -> bool:
    return shape is not None and not positions(shape)


def is_usable(shape: dict | None) -> bool:
    return is_finite(shape) and not is_empty(shape)


def bounds(shape: dict | None) -> dict:
    if not is_usable(shape):
        return dict.fromkeys(("xmin", "ymin", "xmax", "ymax"))
    xs, ys = zip(*positions(shape))
    return {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys)}


def map_positions(shape: dict, transform) -> dict:
    """Return the shape with ``transform(x, y)`` applied to every position."""
    if shape["type"] == COLLECTION_TYPE:
        return collection(
            *(map_positions(member, transform) for member in shape["geometries"])
        )

    def transform_coords(coords):
        if coords and not isinstance(coords[0], list):
            return [float(value) for value in transform(*coords[:2])]
        return [transform_coords(child) for child in coords]

    return {
        "type": shape["type"],
        "coordinates": transform_coords(shape["coordinates"]),
    }


def to_wkb(shape: dict, order: str = "<") -> bytes:
    def pack_with_count(chunks):
        return struct.pack(order + "I", len(chunks)) + b"".join(chunks)

    def pack_path(coordinates):
        return pack_with_count([struct.pack(order + "dd", *xy) for xy in coordinates])

    geom_type = shape["type"]
    header = struct.pack(
        order + "BI",
        order == "<",
        [*GEOMETRY_TYPES, COLLECTION_TYPE].index(geom_type) + 1,
    )
    if geom_type == "Point":
        return header + struct.pack(
            order + "dd", *shape["coordinates"] or [math.nan] * 2
        )
    if geom_type == "LineString":
        return header + pack_path(shape["coordinates"])
    if geom_type == "Polygon":
        return header + pack_with_count(
            [pack_path(ring) for ring in shape["coordinates"]]
        )
    return header + pack_with_count(
        [to_wkb(member, order) for member in members(shape)]
    )


def _read_wkb_geometry(stream) -> dict:
    order = "><"[stream.read(1)[0]]

    def unpack(fmt):
        return struct.unpack(order + fmt, stream.read(struct.calcsize(fmt)))

    def read_list(read_item):
        return [read_item() for _ in range(*unpack("I"))]

    def read_path():
        return read_list(lambda: list(unpack("dd")))

    geom_type = dict(enumerate([*GEOMETRY_TYPES, COLLECTION_TYPE], 1))[unpack("I")[0]]
    if geom_type == "Point":
        position = list(unpack("dd"))
        return {
            "type": geom_type,
            "coordinates": [] if all(map(math.isnan, position)) else position,
        }
    if geom_type in GEOMETRY_TYPES[1:3]:
        return {
            "type": geom_type,
            "coordinates": (
                read_path() if geom_type == "LineString" else read_list(read_path)
            ),
        }
    parts = read_list(lambda: _read_wkb_geometry(stream))
    if geom_type == COLLECTION_TYPE:
        return collection(*parts)
    return {"type": geom_type, "coordinates": [part["coordinates"] for part in parts]}


def well_formed_or_none(shape: dict) -> dict | None:
    rings_closed = all(
        len(ring) > 3 and str(ring[0]) == str(ring[-1]) for ring in rings(shape)
    )
    return shape if rings_closed else None


def from_wkb(wkb: bytes | None) -> dict | None:
    """Parse WKB into a shape, returning None for null or malformed input."""
    try:
        return well_formed_or_none(_read_wkb_geometry(io.BytesIO(wkb)))
    except (LookupError, struct.error):
        return None


def covers(shape: dict | None, x: float, y: float) -> bool:
    """Return whether a point is inside (even-odd rule) or on the boundary, in exact arithmetic."""

    def orientation(a, b):
        (x1, y1), (x2, y2) = map(Fraction, a), map(Fraction, b)
        return (x2 - x1) * (Fraction(y) - y1) - (y2 - y1) * (Fraction(x) - x1)

    def is_on_segment(a, b):
        in_bbox = all(min(p, q) <= v <= max(p, q) for p, q, v in zip(a, b, (x, y)))
        return in_bbox and orientation(a, b) == 0

    straddling_edges = [
        (a, b) for a, b in edges(rings(shape)) if (a[1] > y) != (b[1] > y)
    ]
    crossings = sum(
        (orientation(a, b) > 0) == (b[1] > a[1]) for a, b in straddling_edges
    )
    return crossings % 2 == 1 or any(
        is_on_segment(a, b) for a, b in edges(paths(shape))
    )


def distance_to_paths(path_list: list, x: float, y: float) -> float:
    def distance_to_segment(a, b):
        dx = b[0] - a[0]
        dy = b[1] - a[1]
        px = x - a[0]
        py = y - a[1]
        t = min(max((px * dx + py * dy) / (dx * dx + dy * dy or 1), 0), 1)
        return math.hypot(px - t * dx, py - t * dy)

    return min(distance_to_segment(a, b) for a, b in edges(path_list))


def douglas_peucker_count(path: list, tolerance: float) -> int:
    """Count the vertices kept by the standard recursive Douglas-Peucker algorithm."""
    distances = [
        distance_to_paths([[path[0], path[-1]]], *position) for position in path[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return min(len(path), 2)
    split_index = distances.index(max(distances)) + 1
    halves = path[: split_index + 1], path[split_index:]
    return sum(douglas_peucker_count(half, tolerance) for half in halves) - 1
