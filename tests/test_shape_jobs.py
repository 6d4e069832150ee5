"""Tests for jobs that validate, repair, measure or transform individual geometries."""

import math

import pytest

from landloom.operators.crs import get_crs
from landloom.plain_sql import load_job_sql
from landloom.plans import basics, joins, quality, reports, shapes
from landloom.sources.reports import read_report
from tests.support import earth
from tests.support import shapes as S
from tests.support.compare import assert_same_rows, close, collect, index_by_key
from tests.support.simplified import assert_simplified, douglas_peucker_vertex_limit


@pytest.fixture(scope="module")
def region_measures(table):
    return {
        row["region_id"]: earth.geodesic_measures(row["shape"])
        for row in table("admin1")
    }


def _validity_flags(jts, shape) -> dict:
    return dict(
        is_null=not shape,
        is_empty=S.is_empty(shape),
        is_invalid=not jts.is_valid(shape),
    )


def _geometry_issue_counts(jts, rows) -> dict:
    flags = [_validity_flags(jts, row["shape"]) for row in rows]
    return {
        f"{name[3:]}_geom": sum(row_flags[name] for row_flags in flags)
        for name in _validity_flags(jts, None)
    }


def test_quality_flags(run, table, jts):
    actual = run(quality.flag_geometry_quality)
    assert all((row.pop("reason") is not None) == row["is_invalid"] for row in actual)
    expected = [
        {"layer": layer, "feature_id": row[key], **_validity_flags(jts, row["shape"])}
        for layer, key in (("admin1", "region_id"), ("urban_areas", "urban_id"))
        for row in table(layer)
    ]
    assert_same_rows(actual, expected)


def test_city_profile(run, table, jts, located_cities):
    located_ids = {row["city_id"] for row in located_cities}
    profile = index_by_key(run(quality.city_layer_profile), "adm0_a3")
    assert set(profile) == {row["adm0_a3"] for row in table("cities")}
    for code, actual in profile.items():
        rows = [row for row in table("cities") if row["adm0_a3"] == code]
        usable = (row for row in rows if S.is_usable(row["shape"]))
        point_ids = {
            row["city_id"] for row in usable if row["shape"]["type"] == "Point"
        }
        assert actual == {
            "adm0_a3": code,
            "n_rows": len(rows),
            **_geometry_issue_counts(jts, rows),
            "out_of_range": len(point_ids - located_ids),
            **{
                f"nulls_{name}": sum(row[name] is None for row in rows)
                for name in ("name", "adm0name", "sov_a3", "pop_max")
            },
        }


def test_layer_profiles(run, table, jts):
    expected = [
        {
            "layer": name,
            "rows": len(table(name)),
            "cols": len(table(name)[0]) - 1,
            "crs": "EPSG:4326",
            **_geometry_issue_counts(jts, table(name)),
        }
        for name in ("admin1", "cities", "urban_areas")
    ]
    assert_same_rows(run(basics.geometry_profiles), expected)


def test_checks_before_and_after_repair(run, table, jts):
    checks = index_by_key(run(basics.checks_before_and_after_repair), "check")
    regions = table("admin1")
    raw_counts = _geometry_issue_counts(jts, table("admin1"))
    assert checks["invalid_geom"]["raw"] == str(raw_counts["invalid_geom"])
    unrepairable_count = sum(not S.is_finite(row["shape"]) for row in regions)
    assert checks["invalid_geom"]["standardized"] == str(unrepairable_count)
    assert checks["rows"]["standardized"] == str(
        len(regions) - raw_counts["empty_geom"]
    )


def test_invalid_cities_are_dropped(run, table, jts):
    usable = (row for row in table("cities") if S.is_usable(row["shape"]))
    valid_ids = {row["city_id"] for row in usable if jts.is_valid(row["shape"])}
    assert set(index_by_key(run(basics.sound_cities), "city_id")) == valid_ids


def test_repair_preserves_fill_and_linework(run, usable_regions, jts):
    repaired = index_by_key(run(shapes.repair_geometries), "region_id")
    assert set(repaired) == set(usable_regions)
    for key, row in repaired.items():
        before, after = usable_regions[key]["shape"], S.from_wkb(row["geometry"])
        assert row["repaired"] != jts.is_valid(before)
        assert jts.is_valid(after)
        assert row["n_polygons"] == len(S.polygons(after))
        assert row["area_deg2"] == close(jts.read(after).getArea())
        assert row["has_lines"] == any(
            leaf["type"] == "LineString" for leaf in S.leaves(after)
        )
        if not row["repaired"]:
            assert after == before
            continue
        assert row["n_polygons"] == len(S.polygons(jts.shape(jts.fill(before))))
        assert jts.difference_area(jts.fill(before), jts.fill(after)) < 1e-10
        for position in S.positions(before):
            assert position in S.positions(after) or S.covers(after, *position)


def test_geodesic_measures(run, region_measures):
    measured = index_by_key(run(shapes.geodesic_measures), "region_id")
    assert set(measured) == set(region_measures)
    for key, row in measured.items():
        assert row == close({"region_id": key, **region_measures[key]}, 1e-8, 1e-5)


def test_area_ranking(spark, run, table, region_measures, tmp_path):
    canada_regions = [row for row in table("admin1") if row["admin"] == "Canada"]
    areas = {key: measures["area_km2"] for key, measures in region_measures.items()}
    areas = {key: area and round(area, 2) for key, area in areas.items()}

    def sort_key(row):
        area = areas[row["region_id"]]
        code = row["adm1_code"]
        return area is None, -(area or 0), code is None, code, row["region_id"]

    label_columns = ("region_id", "name", "adm1_code")
    expected = [
        {
            "rank": rank,
            **{name: row[name] for name in label_columns},
            "area_km2": areas[row["region_id"]],
        }
        for rank, row in enumerate(sorted(canada_regions, key=sort_key), 1)
    ]
    assert_same_rows(run(reports.region_area_ranking, out_dir=str(tmp_path)), expected)
    schema = "name string, adm1_code string, area_km2 double"
    written = collect(read_report(spark, f"{tmp_path}/area_ranking", schema))
    assert written == [{name: row[name] for name in written[0]} for row in expected]
    assert spark.table("landloom.admin1").columns[-1] == "geom"


def test_density(run, sql, usable_regions, region_measures):
    pairs = sql(load_job_sql("spatial_join"))
    densities = run(joins.region_population_density)
    assert set(index_by_key(densities, "region_id")) == set(usable_regions)
    for row in densities:
        populations = [
            pair["pop_max"] or 0
            for pair in pairs
            if pair["region_id"] == row["region_id"]
        ]
        area = region_measures[row["region_id"]]["area_km2"]
        assert (row["city_count"], row["sum_pop_max"]) == (
            len(populations),
            sum(populations),
        )
        assert row["area_km2"] == close(area, 1e-8, 1e-5)
        has_area = (row["area_km2"] or 0) > 0
        assert row["pop_per_km2"] == (
            close(sum(populations) / row["area_km2"]) if has_area else None
        )


def test_urban_sizes(run, table):
    sizes = index_by_key(run(basics.urban_area_sizes), "urban_id")
    rounded = index_by_key(run(basics.rounded_urban_figures), "urban_id")
    for row in table("urban_areas"):
        key = row["urban_id"]
        area = earth.geodesic_measures(row["shape"])["area_km2"]
        assert sizes[key]["area_m2"] == close(area and area * 1e6, 1e-8, 10)
        assert rounded[key]["area_km2"] == (area and round(area, 2))
        assert rounded[key]["pop_est"] == (row["pop_est"] or 0)


def test_flip_coordinates(run, table):
    expected = []
    for row in table("admin1"):
        shape = row["shape"] and S.map_positions(row["shape"], lambda x, y: (y, x))
        geometry = shape and S.to_wkb(shape)
        expected.append(
            {"region_id": row["region_id"], **S.bounds(shape), "geometry": geometry}
        )
    assert_same_rows(run(shapes.flip_coordinates), expected)


def test_reprojection(spark, data_dir, table):
    layer = shapes.reproject_layer(spark, data_dir)
    assert get_crs(layer) == "EPSG:3857"
    projected = index_by_key(collect(layer), "region_id")
    for row in table("admin1"):
        actual = projected.pop(row["region_id"])
        if not S.is_finite(row["shape"]):
            assert set(actual.values()) == {row["region_id"], None}
            continue
        expected, shape = S.map_positions(row["shape"], earth.to_mercator), S.from_wkb(
            actual["geometry"]
        )
        assert S.map_positions(shape, lambda x, y: (0, 0)) == S.map_positions(
            expected, lambda x, y: (0, 0)
        )
        assert sum(S.positions(shape), []) == close(
            sum(S.positions(expected), []), 0, 1e-6
        )
        assert actual["n_positions"] == len(S.positions(expected))
        assert actual["length_m"] == close(
            sum(math.dist(*e) for e in S.edges(S.paths(expected)))
        )
        assert S.bounds(shape).items() <= actual.items()


def test_regions_within_envelope(run, usable_regions):
    def is_within(shape):
        is_covered = all(
            -141 <= x <= -52 and 41 <= y <= 84 for x, y in S.positions(shape)
        )
        midpoints = [
            ((a[0] + b[0]) / 2, (a[1] + b[1]) / 2) for a, b in S.edges(S.paths(shape))
        ]
        return is_covered and any(-141 < x < -52 and 41 < y < 84 for x, y in midpoints)

    regions_within = [row for row in usable_regions.values() if is_within(row["shape"])]
    label_columns = ("region_id", "adm1_code", "name", "admin")
    expected = [
        {**{name: row[name] for name in label_columns}, "n_within": len(regions_within)}
        for row in regions_within
    ]
    assert_same_rows(run(shapes.regions_within_envelope), expected)
    assert run(basics.count_stored_regions_within) == [
        {"n_within": len(regions_within)}
    ]


def test_simplification(run, usable_regions, jts):
    simplified = index_by_key(run(shapes.simplify_layer), "region_id")
    vertex_count = 0
    vertex_limit = 0
    assert set(simplified) == set(usable_regions)
    for key, row in simplified.items():
        before, after = usable_regions[key]["shape"], S.from_wkb(row["geometry"])
        expected_counts = (
            len(S.rings(before)),
            len(S.positions(before)),
            len(S.positions(after)),
        )
        assert (
            row["n_rings"],
            row["positions_in"],
            row["positions_out"],
        ) == expected_counts
        if not jts.is_valid(before):
            assert after == before
            continue
        assert jts.is_valid(after)
        before, after = (
            S.map_positions(shape, earth.to_mercator) for shape in (before, after)
        )
        assert_simplified(before, after, 5000)
        vertex_count = vertex_count + row["positions_out"]
        vertex_limit = vertex_limit + douglas_peucker_vertex_limit(before, 5000)
    assert vertex_count <= 1.5 * vertex_limit


def _fills_with_area(usable_regions, jts) -> dict:
    fills = {key: jts.fill(row["shape"]) for key, row in usable_regions.items()}
    return {key: fill for key, fill in fills.items() if fill.getArea() > 1e-9}


def test_centroids(run, usable_regions, jts):
    centroids = index_by_key(run(shapes.region_centroids), "region_id")
    fills = _fills_with_area(usable_regions, jts)
    assert set(centroids) == set(fills)
    for key, row in centroids.items():
        centroid = [row["lon"], row["lat"]]
        assert centroid == pytest.approx(
            jts.shape(fills[key].getCentroid())["coordinates"], abs=1e-8
        )
        assert row["is_covered"] == S.covers(usable_regions[key]["shape"], *centroid)


def test_label_points(run, usable_regions, jts):
    labels = index_by_key(run(shapes.region_label_points), "region_id")
    fills = _fills_with_area(usable_regions, jts)
    assert set(labels) == set(fills)
    for key, row in labels.items():
        region = usable_regions[key]
        label_point = (row["lon"], row["lat"])
        rings = S.rings(region["shape"])
        assert row["label"] == (region["name"] or "Unknown")
        assert S.covers(region["shape"], *label_point)
        assert row["clearance_deg"] == close(S.distance_to_paths(rings, *label_point))
        inscribed_centre = jts.inscribed_centre(fills[key], row["clearance_deg"] / 200)
        assert row["clearance_deg"] >= 0.9 * S.distance_to_paths(
            rings, *inscribed_centre
        )


def test_buffer_urban_areas(run, table, jts):
    usable = {row["urban_id"]: row["shape"] for row in table("urban_areas")}
    usable = {key: shape for key, shape in usable.items() if S.is_usable(shape)}
    buffers = index_by_key(run(shapes.buffer_urban_areas), "urban_id")
    assert set(buffers) == set(usable)
    for key, row in buffers.items():
        actual = jts.read(row["geometry"])
        edges = S.edges(S.paths(usable[key]))
        assert actual.isValid() and actual.getGeometryType() in (
            "Polygon",
            "MultiPolygon",
        )
        assert row["area_deg2"] == close(actual.getArea())
        outline = jts.read({"type": "MultiLineString", "coordinates": edges})
        fill = jts.fill(usable[key])
        min_buffer, max_buffer = (
            outline.buffer(distance, 32).union(fill) for distance in (0.0099, 0.0101)
        )
        assert actual.covers(min_buffer) and max_buffer.covers(actual)


def test_settlement_hulls(run, sql, located_cities, jts):
    city_coords = {row["city_id"]: row["at"] for row in located_cities}
    points_by_region = {}
    for pair in sql(load_job_sql("spatial_join")):
        if pair["city_id"] in city_coords:
            points_by_region.setdefault(pair["region_id"], []).append(
                city_coords[pair["city_id"]]
            )
    hulls = index_by_key(run(joins.settlement_hulls), "region_id")
    assert set(hulls) == set(points_by_region)
    for key, row in hulls.items():
        expected = jts.read(
            {"type": "MultiPoint", "coordinates": points_by_region[key]}
        ).convexHull()
        assert jts.read(row["geometry"]).equalsTopo(expected)
        assert row["city_count"] == len(points_by_region[key])
        assert row["area_deg2"] == close(
            expected.getArea() * (expected.getArea() >= 1e-9)
        )
        assert row["perimeter_deg"] == close(
            expected.getLength() * (3 - expected.getDimension())
        )
