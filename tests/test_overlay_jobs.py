"""Tests for polygon overlay, dissolve and coverage jobs."""

import math
from itertools import combinations, groupby, product

import numpy as np
import pytest

from landloom.operators.combine import dissolve
from landloom.operators.coverage import Coverage
from landloom.plans import overlays, updates
from landloom.plans.inputs import read_regions
from tests.support import shapes as S
from tests.support.compare import assert_same_rows, close, collect, index_by_key
from tests.support.exact import union_outline_length
from tests.support.simplified import assert_simplified, douglas_peucker_vertex_limit

MIN_AREA_DEG2 = 1e-7


@pytest.fixture(scope="module")
def fills(usable_regions, jts):
    return {key: jts.fill(row["shape"]) for key, row in usable_regions.items()}


@pytest.fixture(scope="module")
def land(fills, jts):
    return jts.union(fills.values())


@pytest.fixture(scope="module")
def assert_same_ground(jts):
    def check(geometry: bytes, expected):
        actual = jts.read(geometry)
        assert actual.isValid() and actual.getGeometryType() in (
            "Polygon",
            "MultiPolygon",
        )
        assert jts.difference_area(actual, expected) < 1e-9

    return check


def _pairwise_intersections(
    jts, shapes: dict, pairs, least: float = MIN_AREA_DEG2
) -> dict:
    """Return the intersection of the fills for each key pair, if its area exceeds `least`."""
    boxes = {key: S.bounds(shape) for key, shape in shapes.items()}

    def boxes_overlap(a, b):
        return all(
            a[f"{v}min"] < b[f"{v}max"] and b[f"{v}min"] < a[f"{v}max"] for v in "xy"
        )

    intersections = {
        (a, b): jts.fill(shapes[a]).intersection(jts.fill(shapes[b]))
        for a, b in pairs
        if boxes_overlap(boxes[a], boxes[b])
    }
    significant = {
        pair: overlap
        for pair, overlap in intersections.items()
        if overlap.getArea() > least
    }
    return {pair: jts.fill(jts.shape(overlap)) for pair, overlap in significant.items()}


def _expected_overlaps(jts, shapes: dict, least: float = MIN_AREA_DEG2) -> dict:
    return _pairwise_intersections(jts, shapes, combinations(sorted(shapes), 2), least)


def _shapes(rows: dict) -> dict:
    return {key: row["shape"] for key, row in rows.items()}


def test_overlaps(run, usable_regions, fills, jts):
    expected = [
        {
            "region_a": a,
            "region_b": b,
            "overlap_deg2": overlap.getArea(),
            "share_of_smaller": overlap.getArea()
            / min(fills[a].getArea(), fills[b].getArea()),
        }
        for (a, b), overlap in _expected_overlaps(jts, _shapes(usable_regions)).items()
    ]
    assert_same_rows(run(overlays.region_overlaps), expected)


def _assert_gaps(rows, land, jts):
    faces = jts.faces(S.rings(jts.shape(land)))
    gaps = [face for face in faces if not land.intersects(face.getInteriorPoint())]
    expected = [
        {**S.bounds(jts.shape(gap)), "area_deg2": gap.getArea()} for gap in gaps
    ]
    for row in rows:
        gap = jts.read(row.pop("geometry"))
        assert gap.isValid() and gap.getGeometryType() == "Polygon"
        assert gap.getArea() == close(row["area_deg2"])
    assert_same_rows(
        rows, [gap for gap in expected if gap["area_deg2"] > MIN_AREA_DEG2]
    )


def test_gaps(run, land, jts):
    _assert_gaps(run(overlays.coverage_gaps), land, jts)


def test_gaps_when_dense_cells_are_subdivided(
    spark, data_dir, land, jts, as_on_a_cluster
):
    coverage = Coverage(read_regions(spark, data_dir), "region_id", edges_per_cell=100)
    _assert_gaps(collect(coverage.gaps(MIN_AREA_DEG2)), land, jts)


@pytest.mark.parametrize("edges_per_cell", [None, 100])
def test_dissolve(
    spark, data_dir, usable_regions, fills, jts, assert_same_ground, edges_per_cell
):
    if edges_per_cell:
        dissolved_df = dissolve(
            read_regions(spark, data_dir, "admin"),
            "admin",
            edges_per_cell=edges_per_cell,
        )
    else:
        dissolved_df = overlays.dissolve_countries(spark, data_dir)
    countries = index_by_key(
        collect(dissolved_df.withColumnRenamed("n_shapes", "n_regions")), "admin"
    )
    assert set(countries) == {row["admin"] for row in usable_regions.values()}
    for name, row in countries.items():
        parts = [
            fills[key]
            for key, region in usable_regions.items()
            if region["admin"] == name
        ]
        expected = jts.union(parts)
        assert row["n_regions"] == len(parts)
        assert row["area_deg2"] == close(expected.getArea())
        shapes = [
            region["shape"]
            for region in usable_regions.values()
            if region["admin"] == name
        ]
        assert row["outline_deg"] == close(union_outline_length(shapes))
        assert_same_ground(row["geometry"], expected)


@pytest.fixture(scope="module")
def urban_areas(table):
    return {
        row["urban_id"]: row
        for row in table("urban_areas")
        if S.is_usable(row["shape"])
    }


@pytest.fixture(scope="module")
def urban_pieces(urban_areas, usable_regions, jts):
    urban_shapes = {("urban", key): row["shape"] for key, row in urban_areas.items()}
    pairs = product(urban_shapes, usable_regions)
    pieces = _pairwise_intersections(jts, urban_shapes | _shapes(usable_regions), pairs)
    return {
        (urban_id, region_id): piece
        for ((_, urban_id), region_id), piece in pieces.items()
    }


def test_urban_overlay(run, urban_areas, urban_pieces, fills, jts, assert_same_ground):
    pieces = index_by_key(run(overlays.urban_region_overlay), "urban_id", "region_id")
    assert set(pieces) == set(urban_pieces)
    for (urban_id, region_id), row in pieces.items():
        area = urban_pieces[urban_id, region_id].getArea()
        assert row["overlap_deg2"] == close(area)
        assert row["urban_share"] == close(
            area / jts.fill(urban_areas[urban_id]["shape"]).getArea()
        )
        assert row["region_share"] == close(area / fills[region_id].getArea())
        assert_same_ground(row["geometry"], urban_pieces[urban_id, region_id])


def test_apportioned_population(run, urban_areas, urban_pieces, usable_regions, jts):
    def apportion_population(urban_id, piece):
        total_area = jts.fill(urban_areas[urban_id]["shape"]).getArea()
        return (
            max(urban_areas[urban_id]["pop_est"] or 0, 0) * piece.getArea() / total_area
        )

    expected = []
    for key in usable_regions:
        pieces = {
            urban_id: piece
            for (urban_id, region_id), piece in urban_pieces.items()
            if region_id == key
        }
        expected.append(
            {
                "region_id": key,
                "n_urban": len(pieces),
                "urban_pop": math.fsum(
                    apportion_population(*item) for item in pieces.items()
                ),
                "built_up_deg2": jts.union(pieces.values()).getArea(),
            }
        )
    assert_same_rows(run(overlays.apportion_urban_population), expected)


def test_split_regions_by_grid(run, fills, jts, assert_same_ground):
    pieces = index_by_key(
        run(overlays.split_regions_by_grid), "region_id", "cell_x", "cell_y"
    )
    totals = dict.fromkeys(fills, 0.0)
    world_extent = jts.read(S.box(-180, -90, 180, 90))
    for (key, x, y), row in pieces.items():
        totals[key] += row["area_deg2"]
        cell = S.box(x, y, x + 1, y + 1)
        if row["area_deg2"] == 1:
            assert S.bounds(S.from_wkb(row["geometry"])) == S.bounds(cell)
        else:
            expected = jts.fill(jts.shape(fills[key].intersection(jts.read(cell))))
            assert row["area_deg2"] == close(expected.getArea())
            assert_same_ground(row["geometry"], expected)
    for key, total in totals.items():
        assert total == pytest.approx(
            fills[key].intersection(world_extent).getArea(), abs=4 * MIN_AREA_DEG2
        )


def test_rasterize_regions(run, usable_regions):
    expected = np.full((2880, 5760), -1)
    xs = (np.arange(5760) + 0.5) / 16 - 180
    ys = (np.arange(2880) + 0.5) / 16 - 90
    for key in sorted(usable_regions, reverse=True):
        shape = usable_regions[key]["shape"]
        box = S.bounds(shape)
        columns = np.flatnonzero((xs >= box["xmin"]) & (xs <= box["xmax"]))
        all_edges = np.reshape(
            S.edges(S.rings(shape)) + S.edges(S.paths(shape)), (-1, 4)
        )
        is_ring_edge = np.arange(len(all_edges)) < len(S.edges(S.rings(shape)))
        for row in np.flatnonzero((ys >= box["ymin"]) & (ys <= box["ymax"])):
            x, y = xs[columns, None], ys[row]
            spans_scanline = (all_edges[:, 1] - y) * (all_edges[:, 3] - y) <= 0
            x1, y1, x2, y2 = all_edges[spans_scanline].T
            side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            crossings = (
                is_ring_edge[spans_scanline]
                & ((y1 > y) != (y2 > y))
                & ((side > 0) == (y2 > y1))
            )
            on_edge = (side == 0) & ((x1 - x) * (x2 - x) <= 0)
            expected[
                row, columns[(crossings.sum(axis=1) % 2 == 1) | on_edge.any(axis=1)]
            ] = key

    spans = run(overlays.rasterize_regions)
    actual = np.full_like(expected, -1)
    for span in spans:
        actual[span["grid_row"], span["first_col"] : span["last_col"] + 1] = span[
            "region_id"
        ]
    assert np.array_equal(actual, expected)
    assert len(spans) == ((np.diff(expected, prepend=-1) != 0) & (expected != -1)).sum()


def test_heal_coverage_removes_overlaps_and_slivers(run, fills, land, jts):
    healed = index_by_key(run(overlays.heal_coverage), "region_id")
    assert set(healed) == set(fills)
    shapes = {
        key: S.from_wkb(row["geometry"])
        for key, row in healed.items()
        if row["geometry"]
    }
    assert all(map(jts.is_valid, shapes.values()))
    assert not _expected_overlaps(jts, shapes, least=1e-10)
    gained = sum(row["gained_deg2"] for row in healed.values())
    assert sum(row["area_deg2"] for row in healed.values()) == close(
        land.getArea() + gained
    )
    for key, row in healed.items():
        assert (row["status"] == "emptied") == (key not in shapes)
        changed_area = jts.difference_area(fills[key], jts.fill(shapes.get(key)))
        assert changed_area == pytest.approx(
            row["gained_deg2"] + row["lost_deg2"], abs=1e-8
        )

    def is_covered(x, y):
        return any(S.covers(shape, x, y) for shape in shapes.values())

    sliver_point, lake_point = (5.0005, 32), (4, 32)
    assert is_covered(*sliver_point) and not is_covered(*lake_point)


def test_simplification_preserves_shared_borders(run, usable_regions, jts):
    before = {
        key: shape
        for key, shape in _shapes(usable_regions).items()
        if shape["type"].endswith("Polygon") and jts.is_valid(shape)
    }
    rows = index_by_key(run(overlays.simplify_shared_borders), "region_id")
    after = {key: S.from_wkb(row["geometry"]) for key, row in rows.items()}
    assert set(after) == set(before)
    retained_flags, adjacency = {}, {}
    for key, shape in before.items():
        assert jts.is_valid(after[key])
        assert_simplified(shape, after[key], 0.005)
        retained_vertices = S.positions(after[key])
        assert rows[key]["positions_in"] == len(S.positions(shape))
        assert rows[key]["positions_out"] == len(retained_vertices)
        for a, b in S.edges(S.rings(shape)):
            retained_flags.setdefault(tuple(a), set()).add(a in retained_vertices)
            for vertex, neighbour in ((a, b), (b, a)) if a != b else ():
                adjacency.setdefault(tuple(vertex), set()).add(tuple(neighbour))
    assert all(len(flags) == 1 for flags in retained_flags.values())
    assert all(
        retained_flags[vertex] == {True}
        for vertex, neighbours in adjacency.items()
        if len(neighbours) > 2
    )
    assert set(_expected_overlaps(jts, after, least=0)) <= set(
        _expected_overlaps(jts, before, least=0)
    )
    vertex_limit = sum(
        douglas_peucker_vertex_limit(shape, 0.005) for shape in before.values()
    )
    assert sum(row["positions_out"] for row in rows.values()) <= 2 * vertex_limit


def test_boundary_changes(run, table, jts):
    stored = index_by_key(table("admin1"), "region_id")
    valid_changes = [
        row for row in table("admin1_changes") if row["op"] in ("upsert", "delete")
    ]
    valid_changes.sort(
        key=lambda row: (row["region_id"], row["changed_at"], row["change_id"])
    )
    expected = []
    for key, (*_, latest) in groupby(valid_changes, lambda row: row["region_id"]):
        old, new = stored.get(key), latest if latest["op"] == "upsert" else None
        old_fill, new_fill = (
            jts.fill(state and state["shape"]) for state in (old, new)
        )
        areas = (
            new_fill.difference(old_fill).getArea(),
            old_fill.difference(new_fill).getArea(),
        )
        gained, lost = (area if area > MIN_AREA_DEG2 else 0.0 for area in areas)
        if old and new:
            same_labels = all(
                old[name] == new[name] for name in ("adm1_code", "name", "admin")
            )
            status = (
                "reshaped"
                if gained or lost
                else "unchanged" if same_labels else "relabelled"
            )
        elif old or new:
            status = "added" if new else "removed"
        else:
            continue
        area_changes = {"gained_deg2": gained, "lost_deg2": lost}
        expected.append({"region_id": key, "status": status, **area_changes})
    assert_same_rows(run(updates.boundary_change_report), expected)
