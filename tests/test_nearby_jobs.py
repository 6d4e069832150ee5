"""Proximity searches, checked against brute-force pairwise comparison."""

from unicodedata import normalize

import numpy as np
import pytest

from landloom.functions.geometry import as_wkb, planar_area
from landloom.operators.clusters import dbscan_clusters
from landloom.operators.nearest import knn_join
from landloom.operators.totals import aggregate_within_boxes, aggregate_within_radius
from landloom.operators.voronoi import voronoi_cells
from landloom.plans import nearby
from tests.support import graphs
from tests.support import shapes as S
from tests.support.compare import assert_same_rows, close, collect, index_by_key
from tests.support.earth import haversine_distances

POINT_SCHEMA = "id long, lon double, lat double, weight long"


def _near(coords_by_id: dict, metres: float) -> dict:
    ids = np.array(list(coords_by_id))
    positions = np.array(list(coords_by_id.values()))
    return {
        key: set(
            ids[haversine_distances(coords_by_id[key], positions) <= metres].tolist()
        )
        for key in coords_by_id
    }


def test_density_clusters(run, located_cities):
    neighbours = _near({row["city_id"]: row["at"] for row in located_cities}, 500)
    core_ids = {key for key in neighbours if len(neighbours[key]) >= 5}
    expected = [
        {
            "city_id": key,
            "n_near": len(neighbours[key]),
            "role": (
                "core" if key in core_ids else "noise" if cluster is None else "edge"
            ),
            "cluster_id": cluster,
        }
        for key, cluster in graphs.density_clusters(neighbours, core_ids).items()
    ]
    assert_same_rows(run(nearby.city_density_clusters), expected)


def test_duplicate_cities(run, located_cities):
    cities = {
        row["city_id"]: row for row in located_cities if (row["name"] or "").strip()
    }
    names = {
        key: normalize("NFC", row["name"].strip()).lower()
        for key, row in cities.items()
    }
    neighbours = _near({key: row["at"] for key, row in cities.items()}, 1000)
    matches = {
        key: {other for other in neighbours[key] if names[other] == names[key]}
        for key in neighbours
    }
    groups = {}
    for key, group in graphs.components(matches).items():
        groups.setdefault(group, []).append(key)

    def sort_key(key):
        return cities[key]["pop_max"] is None, -(cities[key]["pop_max"] or 0), key

    expected = [
        dict(
            city_id=key,
            group_id=group,
            group_size=len(ids),
            keep=key == min(ids, key=sort_key),
        )
        for group, ids in groups.items()
        for key in ids
        if len(ids) > 1
    ]
    assert_same_rows(run(nearby.duplicate_cities), expected)


def _assert_voronoi(cells: list[tuple], sites: dict, jts):
    min_id_by_coords = {
        coords: key for key, coords in sorted(sites.items(), reverse=True)
    }
    assert sorted(key for key, _, _ in cells) == sorted(min_id_by_coords.values())
    assert sum(area for _, area, _ in cells) == close(64800)
    site_coords = np.array(list(min_id_by_coords))
    for key, area, geometry in cells:
        cell = jts.read(geometry)
        assert cell.isValid() and cell.getGeometryType() == "Polygon"
        assert [cell.getArea(), cell.convexHull().getArea()] == close([area, area])
        for vertex in np.array(S.positions(S.from_wkb(geometry))):
            assert (
                np.hypot(*vertex - sites[key])
                <= np.hypot(*(site_coords - vertex).T).min() + 1e-9
            )


def test_service_areas(run, located_cities, jts):
    large_cities = (row for row in located_cities if (row["pop_max"] or 0) >= 100_000)
    sites = {row["city_id"]: row["at"] for row in large_cities}
    _assert_voronoi(
        [tuple(row.values()) for row in run(nearby.city_service_areas)], sites, jts
    )


@pytest.fixture(scope="module")
def positions() -> dict:
    """Return dense, duplicate, antimeridian, polar, uniformly random and grid points by ID."""
    rng = np.random.default_rng(5)
    antimeridian = rng.normal((0, 10), 0.01, (80, 2))
    antimeridian[:, 0] -= 180 * np.sign(antimeridian[:, 0])
    groups = [
        rng.normal((20, 40), 0.008, (400, 2)),
        np.tile((20.001, 40.001), (150, 1)),
        antimeridian,
        np.column_stack([rng.uniform(-180, 180, 50), 90 - rng.uniform(0, 0.02, 50)]),
        rng.uniform((-180, -90), (180, 90), (120, 2)),
        np.argwhere(np.ones((5, 5))),
    ]
    return dict(enumerate(map(tuple, rng.permutation(np.vstack(groups)).tolist())))


@pytest.fixture
def points(spark, positions, as_on_a_cluster):
    return spark.createDataFrame(
        [(key, *coords, key % 7) for key, coords in positions.items()], POINT_SCHEMA
    )


def test_aggregate_within_radius_with_multiple_levels_of_small_blocks(
    points, positions
):
    actual = index_by_key(collect(aggregate_within_radius(points, 1500, block=8)), "id")
    assert len(actual) == len(positions)
    for key, neighbours in _near(positions, 1500).items():
        expected = len(neighbours), sum(other % 7 for other in neighbours)
        assert (actual[key]["near_count"], actual[key]["near_total"]) == expected


@pytest.mark.parametrize("block", [4, 64])
def test_knn_join_with_small_blocks(points, positions, block):
    target_ids = [key for key in positions if key % 3]
    target_coords = np.array([positions[key] for key in target_ids])
    expected = []
    for key, coords in positions.items():
        nearest = sorted(
            zip(
                haversine_distances(coords, target_coords).round(3).tolist(), target_ids
            )
        )[:3]
        expected += [(key, rank, match) for rank, (_, match) in enumerate(nearest, 1)]
    result_df = knn_join(points, points.filter("id % 3 != 0"), 3, block)
    assert (
        sorted(map(tuple, result_df.select("id", "rank", "match").collect()))
        == expected
    )


def test_knn_join_with_fewer_than_k_targets(points):
    result_df = knn_join(points.filter("id < 5"), points.filter("id IN (7, 8)"), 3)
    pairs = sorted(map(tuple, result_df.select("id", "match").collect()))
    assert pairs == [(key, match) for key in range(5) for match in (7, 8)]


def test_aggregate_within_boxes_with_small_blocks(spark, points, positions):
    boxes = [
        (-180.0, -90.0, 180.0, 90.0),
        (19.99, 39.99, 20.001, 41.0),
        (0.0, 0.0, 3.0, 3.0),
    ]
    schema = "id long, xmin double, ymin double, xmax double, ymax double"
    boxes_df = spark.createDataFrame(
        [(key, *box) for key, box in enumerate(boxes)], schema
    )
    actual = index_by_key(
        collect(aggregate_within_boxes(boxes_df, points, block=4)), "id"
    )
    for key, (west, south, east, north) in enumerate(boxes):
        inside_ids = [
            i
            for i, (x, y) in positions.items()
            if west < x < east and south < y < north
        ]
        total = sum(i % 7 for i in inside_ids)
        top_id = max(inside_ids, key=lambda i: (i % 7, -i))
        assert actual[key] == {
            "id": key,
            "count": len(inside_ids),
            "total": total,
            "top_id": top_id,
        }


def test_dbscan_with_small_blocks_clusters_each_kind_separately(points, positions):
    all_neighbours = _near(positions, 250)
    neighbours = {
        key: {other for other in all_neighbours[key] if other % 2 == key % 2}
        for key in positions
    }
    labelled_df = points.selectExpr(
        "*", "id % 5 != 0 AS core", f"id % 2 + {2**60} AS kind"
    )
    result_df = dbscan_clusters(labelled_df, 250, block=8).select("id", "cluster")
    assert dict(result_df.collect()) == graphs.density_clusters(
        neighbours, {k for k in neighbours if k % 5}
    )


def test_voronoi_cells_with_small_blocks(points, positions, jts):
    cells = (
        voronoi_cells(points, block=32).select("id", planar_area(), as_wkb()).collect()
    )
    _assert_voronoi(
        [(key, area, bytes(wkb)) for key, area, wkb in cells], positions, jts
    )
