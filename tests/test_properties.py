"""Property-based tests on random geometries, drawn on a coarse grid so that they often touch."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landloom.functions.geojson import as_geojson, from_geojson
from landloom.functions.geometry import as_wkb, decode_geometry
from landloom.functions.rings import is_trivially_valid
from landloom.operators.buffer import buffer_shapes
from landloom.operators.simplify import simplify_shapes
from landloom.operators.validity import make_valid, with_quality_flags
from tests.support import earth
from tests.support import shapes as S
from tests.support.simplified import assert_simplified

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


def _geometry_strategy(geometry_type, coordinates):
    return coordinates.map(lambda value: {"type": geometry_type, "coordinates": value})


def _collection_strategy(member):
    return st.lists(member, max_size=3).map(lambda members: S.collection(*members))


position = st.lists(st.integers(0, 6).map(float), min_size=2, max_size=2)
ring = st.lists(position, min_size=3, max_size=7).map(lambda path: path + path[:1])
polygon = st.lists(ring, min_size=1, max_size=3)
areal_geometry = _geometry_strategy("Polygon", polygon) | _geometry_strategy(
    "MultiPolygon", st.lists(polygon, max_size=3)
)
single_geometry = (
    areal_geometry
    | _geometry_strategy("Point", position | st.just([]))
    | _geometry_strategy("LineString", ring)
)
any_geometry = st.recursive(single_geometry, _collection_strategy)


def _draw_examples(strategy, count: int) -> list:
    """Draw examples from a strategy up front so that a single Spark job can process them all."""
    examples = []
    record_examples = given(strategy)(lambda shape: examples.append(shape))
    settings(deterministic_settings, max_examples=count)(record_examples)()
    return examples


def _generate_nearly_valid_shapes(count: int) -> list[dict]:
    """Generate squares with small, often touching triangles as holes or additional parts."""
    rng = random.Random(3)

    def random_triangle():
        x, y = rng.randint(0, 4), rng.randint(0, 4)
        corners = [
            [float(x + rng.randint(0, 2)), float(y + rng.randint(0, 2))] for _ in "abc"
        ]
        return corners + corners[:1]

    def random_shape():
        square = S.box(0.0, 0.0, 5.0, 5.0)["coordinates"]
        hole = S.box(1.0, 1.0, 4.0, 4.0)["coordinates"]
        triangles = [random_triangle() for _ in range(rng.randint(1, 3))]
        triangle_parts = [[triangle] for triangle in triangles]
        layouts = (
            [square + triangles],
            [square + hole + triangles],
            triangle_parts,
            [square + hole, *triangle_parts],
        )
        parts = rng.choice(layouts)
        return {"type": "MultiPolygon", "coordinates": parts}

    return [random_shape() for _ in range(count)]


def _generate_star_polygons(count: int) -> list[dict]:
    """Generate star polygons of either orientation. Some wind twice, backtrack or lie near a second star."""
    rng = np.random.default_rng(5)

    def random_star(centre_x):
        n = rng.integers(5, 40)
        winding_number = rng.choice([1, 1, -1, -1, 2])
        jitter = rng.uniform(0, rng.choice([1, 1, 1.5]), n)
        angles = (np.arange(n) + jitter) * 2 * np.pi * winding_number / n + rng.uniform(
            0, 7
        )
        vertices = centre_x + rng.uniform(rng.choice([0.1, 1.5]), 2, n) * np.exp(
            1j * angles
        )
        path = np.column_stack([vertices.real, vertices.imag]).round(2).tolist()
        return [path + path[:1]]

    centres_per_shape = (
        [0, rng.uniform(2, 6)][: rng.integers(1, 3)] for _ in range(count)
    )
    return [
        {"type": "MultiPolygon", "coordinates": [*map(random_star, centres)]}
        for centres in centres_per_shape
    ]


def _create_layer(spark, shapes):
    return spark.createDataFrame(
        [*enumerate(map(S.to_wkb, shapes))], "id long, geometry binary"
    )


def _collect_shapes(layer) -> list[dict]:
    return [
        S.from_wkb(wkb) for _, wkb in sorted(layer.select("id", as_wkb()).collect())
    ]


def test_geojson_round_trip(spark):
    lines = _geometry_strategy(
        "MultiLineString", st.lists(ring | st.just([]), max_size=2)
    )
    points = _geometry_strategy("MultiPoint", st.lists(position, max_size=2))
    shapes = _draw_examples(
        st.recursive(single_geometry | lines | points, _collection_strategy), 400
    )
    layer = decode_geometry(_create_layer(spark, shapes)).withColumn(
        "text", as_geojson()
    )
    for row in layer.withColumn("parsed", from_geojson("text")).collect():
        assert json.loads(row.text) == shapes[row.id] and row.parsed == row.geometry


def test_validity_matches_jts(spark, jts):
    shapes = _draw_examples(any_geometry, 600) + _generate_nearly_valid_shapes(3000)
    shapes += [S.collection(S.point(0, 0), *shapes[i : i + 2]) for i in range(600, 900)]
    flags = (
        with_quality_flags(_create_layer(spark, shapes))
        .select("id", "reason")
        .collect()
    )
    assert [
        shapes[i] for i, reason in flags if jts.is_valid(shapes[i]) != (not reason)
    ] == []
    assert len({reason for _, reason in flags}) == 9


def test_trivially_valid_shapes_are_valid(spark, jts):
    huge = 1e308
    overflow_ring = [
        [-huge, -huge],
        [huge, huge],
        [huge, -huge],
        [-huge, huge],
        [-huge, -huge],
    ]
    shapes = [
        *_generate_star_polygons(1000),
        {"type": "Polygon", "coordinates": [overflow_ring]},
    ]
    flagged_df = with_quality_flags(_create_layer(spark, shapes))
    flags = flagged_df.select("id", "is_invalid", is_trivially_valid()).collect()
    assert [
        shapes[i] for i, invalid, _ in flags if jts.is_valid(shapes[i]) == invalid
    ] == []
    assert sum(trivially_valid for _, _, trivially_valid in flags) > 200


@pytest.mark.parametrize("scale", [1, 0.1, 1e-4])
def test_repair_is_valid_preserves_fill_and_is_idempotent(spark, jts, scale):
    def scale_and_translate(x, y):
        return x * scale + 100, y * scale - 40

    shapes = _draw_examples(areal_geometry, 150)
    repaired_df = make_valid(
        _create_layer(
            spark, [S.map_positions(shape, scale_and_translate) for shape in shapes]
        )
    )
    assert repaired_df.filter("is_invalid").isEmpty()
    assert make_valid(repaired_df.select("id", "geometry")).filter("repaired").isEmpty()
    sample_points = np.random.default_rng(0).uniform(0, 6, (12, 2))
    for before, after in zip(shapes, _collect_shapes(repaired_df), strict=True):
        assert jts.is_valid(after) and S.is_empty(after) == S.is_empty(before)
        assert all(
            S.covers(after, *scale_and_translate(*point)) == S.covers(before, *point)
            for point in sample_points
        )


@pytest.mark.parametrize("metres", [30_000, 200_000])
def test_simplified_shapes_stay_valid(spark, jts, metres):
    valid_shapes = _collect_shapes(
        make_valid(
            _create_layer(
                spark,
                _draw_examples(areal_geometry, 450)
                + _generate_nearly_valid_shapes(500),
            )
        )
    )
    simplified = _collect_shapes(
        simplify_shapes(_create_layer(spark, valid_shapes), metres)
    )
    for before, after in zip(valid_shapes, simplified, strict=True):
        assert jts.is_valid(after)
        assert_simplified(
            *(S.map_positions(shape, earth.to_mercator) for shape in (before, after)),
            metres,
        )


@pytest.mark.parametrize("metres", [100_000, 1_000_000])
def test_simplify_with_repair_matches_repair_then_simplify(spark, jts, metres):
    def shift_towards_pole(x, y):
        return x, y + 82

    shapes = (
        _draw_examples(areal_geometry, 200)
        + _generate_nearly_valid_shapes(200)
        + _generate_star_polygons(300)
    )
    layer = _create_layer(
        spark,
        shapes + [S.map_positions(shape, shift_towards_pole) for shape in shapes[::7]],
    )
    simplified = _collect_shapes(simplify_shapes(layer, metres, repair=True))
    assert all(map(jts.is_valid, simplified))
    assert simplified == _collect_shapes(simplify_shapes(make_valid(layer), metres))


@pytest.mark.parametrize("stretch_edges", [3, 256])
def test_buffer_matches_jts_regardless_of_chunk_size(spark, jts, stretch_edges):
    shapes = [
        *filter(S.is_usable, _draw_examples(any_geometry, 40)),
        *_generate_star_polygons(15),
        S.box(179, 89, 180, 90),
    ]
    buffers_df = buffer_shapes(
        _create_layer(spark, shapes), "id", 0.25, stretch_edges=stretch_edges
    )
    for shape, row in zip(shapes, sorted(buffers_df.collect()), strict=True):
        edges = S.edges([path + path[-1:] for path in S.paths(shape)])
        outline = jts.read({"type": "MultiLineString", "coordinates": edges})
        min_buffer, max_buffer = (
            outline.buffer(distance, 32).union(jts.fill(shape))
            for distance in (0.2475, 0.2525)
        )
        actual = jts.read(row.geometry)
        assert (
            actual.isValid() and actual.covers(min_buffer) and max_buffer.covers(actual)
        )
