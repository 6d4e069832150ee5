"""Synthetic edge-case rows that are appended to every input table."""

import json
import math
from datetime import UTC, datetime, timedelta

from tests.support.shapes import box, collection, map_positions, point, to_wkb, from_wkt

FIRST_ID = 900_000
NAN, INFINITY = math.nan, math.inf

# Geometries with known validity, as (shape, is_valid, area under the even-odd fill rule).
SQUARE = "(0 0,4 0,4 4,0 4,0 0)"
VALIDITY_CASES = {
    "bow-tie": (from_wkt("POLYGON((0 0,4 4,4 0,0 4,0 0))"), False, 8),
    "spike": (from_wkt("POLYGON((0 0,4 0,4 4,6 6,4 4,0 4,0 0))"), False, 16),
    "inward spike": (from_wkt("POLYGON((0 0,4 0,4 4,2 2,4 4,0 4,0 0))"), False, 16),
    "stray hole": (from_wkt(f"POLYGON({SQUARE},(5 5,6 5,6 6,5 6,5 5))"), False, 17),
    "nested hole": (
        from_wkt(f"POLYGON((-1 -1,11 -1,-1 11,-1 -1),{SQUARE},(1 1,3 1,1 2,1 1))"),
        False,
        57,
    ),
    "overlapping parts": (
        from_wkt(f"MULTIPOLYGON(({SQUARE}),((2 2,6 2,6 6,2 6,2 2)))"),
        False,
        24,
    ),
    "nested parts": (
        from_wkt(f"MULTIPOLYGON(({SQUARE}),((1 1,2 1,2 2,1 2,1 1)))"),
        False,
        15,
    ),
    "parts with a shared side": (
        from_wkt(f"MULTIPOLYGON(({SQUARE}),((4 1,5 1,4 3,4 1)))"),
        False,
        17,
    ),
    "collapsed ring": (from_wkt("POLYGON((0 0,1 1,2 2,0 0))"), False, 0),
    "ring on one spot": (from_wkt("POLYGON((1 1,1 1,1 1,1 1))"), False, 0),
    "ring touches itself": (from_wkt("POLYGON((0 0,4 0,4 4,2 0,0 4,0 0))"), False, 8),
    "hole splits the interior": (
        from_wkt(f"POLYGON({SQUARE},(0 2,2 1,4 2,2 3,0 2))"),
        False,
        12,
    ),
    "hole touches once": (from_wkt(f"POLYGON({SQUARE},(0 2,2 1,2 3,0 2))"), True, 14),
    "parts meet at a corner": (
        from_wkt(f"MULTIPOLYGON(({SQUARE}),((4 4,5 4,5 5,4 4)))"),
        True,
        16.5,
    ),
    "repeated vertex": (from_wkt("POLYGON((0 0,4 0,4 0,4 4,0 4,0 0))"), True, 16),
    "overlap in a collection": (collection(box(0, 0, 4, 4), box(2, 2, 6, 6)), True, 24),
    "nested collection": (
        collection(
            collection(box(0, 0, 4, 4), point(5, 5)),
            from_wkt("LINESTRING(0 6,3 7,6 6)"),
        ),
        True,
        16,
    ),
    "line": (from_wkt("LINESTRING(0 0,4 4,4 0,0 4)"), True, 0),
    "points": (from_wkt("MULTIPOINT(0 0,2 2)"), True, 0),
}
UNUSABLE_GEOMETRIES = [
    None,
    b"",
    to_wkb(box(0, 0, 1, 1))[:-5],
    to_wkb(from_wkt("POLYGON((0 0,1 0,1 1,0 1))")),
    to_wkb(from_wkt("POLYGON((0 0,1 0,0 0))")),
    to_wkb(from_wkt("POLYGON((0 0,1 0,NaN 1,0 0))")),
    to_wkb(from_wkt("POLYGON EMPTY")),
    to_wkb(from_wkt("POINT EMPTY")),
    to_wkb(collection(from_wkt("POLYGON EMPTY"))),
    to_wkb(point(NAN, 1)),
    to_wkb(point(1, -INFINITY), ">"),
]
EDGE_CASE_NAMES = [
    None,
    "",
    " Pad\u00a0",
    'Quote "d", with\nbreak\\',
    "Café",
    "CAFE\u0301",
    "東京",
]


def _place_in_slot(shape: dict, slot: int) -> dict:
    """Scale a test shape down and translate it to its own slot along a line of latitude."""
    return map_positions(shape, lambda x, y: (-40 + slot + x / 16, 20 + y / 16))


def _shapes() -> list[bytes | None]:
    cases = [
        _place_in_slot(shape, slot)
        for slot, (shape, *_) in enumerate(VALIDITY_CASES.values())
    ]
    polygons_around_gap = [
        from_wkt("POLYGON((3 30,5 30,4.5 31,3.5 31,3 30))"),
        from_wkt("POLYGON((5 30,5 34,4.5 33,4.5 31,5 30))"),
        from_wkt("POLYGON((5 34,3 34,3.5 33,4.5 33,5 34))"),
        from_wkt("POLYGON((3 34,3 30,3.5 31,3.5 33,3 34))"),
    ]
    sliver_neighbor = from_wkt("POLYGON((5 30,6 30,6 34,5 34,5.001 32,5 30))")
    enclosing = from_wkt(
        "POLYGON((8 30,9 30,9 31,8 31,8 30),(8.25 30.25,8.5 30.25,8.5 30.5,8.25 30.25))"
    )
    enclave = from_wkt("POLYGON((8.5 30.5,8.5 30.25,8.25 30.25,8.5 30.5))")
    antimeridian = from_wkt(
        "MULTIPOLYGON(((179 0,180 0,180 1,179 0)),((-180 0,-179 0,-180 1,-180 0)))"
    )
    shapes = [
        *cases,
        *polygons_around_gap,
        sliver_neighbor,
        enclosing,
        enclave,
        antimeridian,
        box(181, 5, 182, 6),
    ]
    duplicates = [to_wkb(polygons_around_gap[0], ">")] * 3
    return [*map(to_wkb, shapes), *duplicates, *UNUSABLE_GEOMETRIES]


def _build_positions() -> list[tuple]:
    offsets = [
        (0, 0),
        (2, 2),
        (4, 2),
        (1, 2),
        (3, 3),
        (5, 5),
        (5.5, 5.5),
        (1.25, 1.25),
        (7, 1),
    ]
    case_positions = [
        _place_in_slot(point(*offset), slot)["coordinates"]
        for slot in range(len(VALIDITY_CASES))
        for offset in offsets
    ]
    extremes = [
        (180, 0.5),
        (-180, 0.5),
        (179.999, 0.5),
        (0, 90),
        (90, 89.999),
        (0, 0),
        (181.5, 5),
    ]
    return [
        *case_positions,
        *extremes,
        (4, 30.5),
        (4, 32),
        (5, 30),
        (30.5, 4),
        (8.4, 30.3),
    ]


def _cycle(values: list, index: int):
    return values[index % len(values)]


def _timestamp_at(hours: float) -> datetime:
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(hours=hours)


def _build_regions() -> list[dict]:
    return [
        {
            "adm1_code": _cycle(
                ["ODD-1", "\tODD-1\u00a0", None, "", "odd-1", "ODD-2"], i
            ),
            "name": _cycle(EDGE_CASE_NAMES, i),
            "admin": _cycle(["Canada", None, "Oddland", "Canada "], i),
            "adm0_a3": _cycle(["ODD", "ODD", None], i),
            "geometry": geometry,
        }
        for i, geometry in enumerate(_shapes())
    ]


def _build_cities() -> list[dict]:
    duplicate_positions = [(4.25, 30.5)] * 205
    wkb_points = [
        to_wkb(point(*xy), _cycle("<>", i))
        for i, xy in enumerate(_build_positions() + duplicate_positions)
    ]
    return [
        {
            "name": _cycle(EDGE_CASE_NAMES, i),
            "adm0_a3": _cycle(["ODD", "CAN", "can", None, "ODD", "", "a/b=%"], i),
            "pop_max": (
                _cycle([None, -99, 0, 120_000, 1_000_000, 7, 7, 7], i)
                if i < 190
                else None
            ),
            "geometry": geometry,
        }
        for i, geometry in enumerate(
            [*wkb_points, *UNUSABLE_GEOMETRIES, to_wkb(box(0, 0, 1, 1))]
        )
    ]


def _fixes() -> list[dict]:
    invalid_positions = [(None, 1), (NAN, 1), (NAN, None), (1, INFINITY), (-999, -999)]
    return [
        {
            "lon": lon,
            "lat": lat,
            "device_id": _cycle([FIRST_ID, FIRST_ID, FIRST_ID + 1, None], i),
            "observed_at": _timestamp_at(i // 2 * 3),
            "received_at": _timestamp_at(
                i // 2 * 3 + _cycle([0, 1, 1.001, -200, 0.5], i)
            ),
        }
        for i, (lon, lat) in enumerate(_build_positions() + invalid_positions)
    ]


def _build_changes(key_column: str, rows: list[dict]) -> list[dict]:
    """Build out-of-order change events with tied timestamps. Every other one targets a hot key."""
    return [
        {
            **row,
            key_column: FIRST_ID
            + (1 if i % 2 else _cycle([0, 2, 3, 5, 8, 50_000, 50_001], i)),
            "op": _cycle(["upsert"] * 8 + ["delete", "UPSERT", "upsert"], i),
            "changed_at": _timestamp_at(i * 37 % 101 * 2),
            "received_at": _timestamp_at(i),
        }
        for i, row in enumerate(rows)
    ]


def _build_files(geometries: list) -> list[dict]:
    properties = [
        {
            "ADM1_CODE": " ODD-1\t",
            "NAME": "Café",
            "ADMIN": "Canada",
            " Pop-Max ": 1200.0,
        },
        {
            "adm1_code": "ODD-1",
            "name": 'a "b"\n',
            "adm0_a3": "CAN",
            "pop_max": "12",
            "x.`y`": [1],
        },
        {
            "adm1_code": "",
            "pop_max": 1.5,
            "ISO-3166/2": "OD-1",
            "it's": {"a": None},
            "ok": True,
        },
        {"name": None, "POP_MAX": -99, "ratio": NAN},
        None,
    ]
    malformed = [
        None,
        {"type": "Point", "coordinates": []},
        {"type": "Point", "coordinates": [1]},
        {"type": "Point", "coordinates": [NAN, 1]},
        {"type": "Point", "coordinates": [4, 30.5, 99]},
        {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]},
        {"type": "Circle", "coordinates": [0, 0]},
    ]
    features = [
        {"type": "Feature", "geometry": geometry, "properties": _cycle(properties, i)}
        for i, geometry in enumerate(geometries + malformed)
    ]

    def to_geojson(crs=None, members=features):
        named_crs = crs and {"type": "name", "properties": {"name": crs}}
        return json.dumps(
            {"features": members, "crs": named_crs, "type": "FeatureCollection"}
        )

    valid = [
        to_geojson(),
        "\ufeff" + to_geojson("urn:ogc:def:crs:OGC:1.3:CRS84"),
        to_geojson(members=[]),
    ]
    valid += [
        to_geojson("EPSG:3857", features[:1]),
        to_geojson(members=[None, features[0]]),
    ]
    # The remaining files are intentionally invalid.
    invalid = [
        to_geojson("EPSG:27700"),
        to_geojson()[:-1],
        to_geojson() + "x",
        to_geojson() + to_geojson(),
        "",
        "<html>",
        "[]",
    ]
    invalid += ['{"type": "FeatureCollection"}', '{"type": "Feature", "features": []}']
    return [
        {"path": f"odd/{i}.geojson", "landed_at": _timestamp_at(-i), "content": content}
        for i, content in enumerate(valid + invalid)
    ]


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows for each table, without their IDs."""
    numeric_strings = [
        "+7.",
        " 1.2e3\t",
        "1,024",
        "12d",
        "NaN",
        "1e999",
        "",
        None,
        "-13.5",
        "1234567.5",
    ]
    viewports = [
        (170, -5, -170, 5),
        (-180, -90, 180, 90),
        (-500, -100, 500, 100),
        (4.25, 30, 5, 31),
        (4, 30, 4.5, 31),
        (4, 30, 4.5, 31),
        (0, 1, 5, 1),
        (0, 2, 5, 1),
        (NAN, 0, 1, 1),
        (None, 0, 1, 1),
    ]
    cases = [
        _place_in_slot(shape, slot)
        for slot, (shape, *_) in enumerate(VALIDITY_CASES.values())
    ]
    return {
        "admin1": _build_regions(),
        "cities": _build_cities(),
        "urban_areas": [
            {
                "name": _cycle(EDGE_CASE_NAMES, i),
                "pop_est": _cycle([900, None, -99], i),
                "geometry": geometry,
            }
            for i, geometry in enumerate(_shapes())
        ],
        "survey_points": _fixes(),
        "city_changes": _build_changes("city_id", _build_cities()[::3]),
        "admin1_changes": _build_changes("region_id", _build_regions() * 3),
        "region_metrics": [
            {
                "adm1_code": _cycle(["ODD-1 ", None, "odd-1", "\u2003ODD-2"], i),
                "city_count": value,
                "sum_pop_max": numeric_strings[-1 - i],
            }
            for i, value in enumerate(numeric_strings)
        ],
        "map_views": [
            dict(zip(("xmin", "ymin", "xmax", "ymax"), viewport))
            for viewport in viewports
        ],
        "admin1_files": _build_files(cases),
        "city_files": _build_files(
            [point(*position) for position in _build_positions()] + cases[:1]
        ),
    }
