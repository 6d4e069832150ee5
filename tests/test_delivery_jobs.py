"""Tests for the jobs that ingest delivered files and produce layers and reports."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landloom.operators.crs import get_crs
from landloom.plans import basics, ingest, joins, publish, refresh, standardize
from landloom.sources.geoparquet import read_geoparquet
from landloom.sources.landing import LandingZone
from landloom.sources.reports import read_report
from landloom.streaming.cities import stream_city_files
from tests.support import deliveries as D
from tests.support import shapes as S
from tests.support.compare import assert_same_rows, close, collect, index_by_key

FILE_TABLES = {"admin1": "admin1_files", "cities": "city_files"}
REGION_LABELS = ("adm1_code", "name", "admin", "adm0_a3", "iso_3166_2")
CITY_LABELS = ("name", "adm0name", "adm0_a3", "sov_a3")
JSON_TYPES = {list: "array", bool: "boolean", dict: "object", str: "string"}


@pytest.fixture(scope="module")
def regions(table):
    return D.expected_regions(table("admin1_files"))


@pytest.fixture(scope="module")
def cities(table):
    return D.expected_cities(table("city_files"))


def _expected_labels(feature: dict, columns) -> dict:
    feature_key = {"file_id": feature["file_id"], "pos": feature["pos"]}
    return feature_key | {name: feature["tidy"].get(name) for name in columns}


def _city_population(city: dict) -> int | None:
    return D.to_int_or_none(city["tidy"].get("pop_max"))


def _expected_manifest_row(layer: str, file: dict) -> dict:
    parsed = D.document(file)
    status = (
        "unreadable" if not parsed else "ok" if D.epsg_code(parsed) else "unknown_crs"
    )
    geometries = parsed and [
        (feature or {}).get("geometry") for feature in parsed["features"]
    ]
    return {
        "layer": layer,
        "file_id": file["file_id"],
        "path": file["path"],
        "status": status,
        "crs": parsed and D.crs_name(parsed),
        "n_features": parsed and len(geometries),
        "n_null_geometry": parsed and geometries.count(None),
    }


def test_ingestion_is_idempotent(spark, data_dir, run, table, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/admin1_raw")
    zone.land(ingest.deliveries(spark, data_dir, "admin1").filter("file_id % 2 = 0"))
    expected = [
        _expected_manifest_row(layer, file)
        for layer in FILE_TABLES
        for file in table(FILE_TABLES[layer])
    ]
    for _ in range(2):
        assert_same_rows(
            run(ingest.ingest_feature_files, out_dir=str(tmp_path)), expected
        )
    landed = collect(zone.features().select("file_id", "pos"))
    assert_same_rows(
        landed,
        [
            _expected_labels(feature, ())
            for feature in D.features(table("admin1_files"))
        ],
    )
    quarantined = {
        (row["content"], row["reason"]) for row in collect(zone.quarantine())
    }
    file_statuses = {
        (f["content"], _expected_manifest_row("", f)["status"])
        for f in table("admin1_files")
    }
    assert quarantined == {entry for entry in file_statuses if entry[1] != "ok"}


def test_schema_drift(run, table):
    occurrences_by_property = defaultdict(list)
    for layer, table_name in FILE_TABLES.items():
        for feature in D.features(table(table_name)):
            for raw_name, value in feature["raw"].items():
                occurrences_by_property[layer, raw_name].append(
                    (feature["file_id"], value)
                )
    expected = []
    for (layer, raw_name), occurrences in occurrences_by_property.items():
        file_ids, values = zip(*occurrences)
        types = {
            JSON_TYPES.get(type(value), "number")
            for value in values
            if value is not None
        }
        expected.append(
            {
                "layer": layer,
                "raw_name": raw_name,
                "column_name": D.column_name(raw_name),
                "n_files": len(set(file_ids)),
                "n_features": len(values),
                "n_null": values.count(None),
                "json_types": ",".join(sorted(types)),
            }
        )
    assert_same_rows(run(ingest.property_schema_drift), expected)


def test_standardized_regions(spark, run, regions, jts, tmp_path):
    actual = index_by_key(
        run(standardize.standardize_polygons, out_dir=str(tmp_path)), "file_id", "pos"
    )
    assert len(actual) == len(regions)
    for feature in regions:
        row, shape = actual[feature["file_id"], feature["pos"]], feature["shape"]
        assert _expected_labels(feature, REGION_LABELS).items() <= row.items()
        assert row["in_sample"] == (row["admin"] == "Canada")
        assert row["repaired"] == (S.is_usable(shape) and not jts.is_valid(shape))
        if not S.is_usable(shape):
            assert row["geometry"] is None and row["area_deg2"] is None
            continue
        expected = jts.fill(shape) if row["repaired"] else jts.read(shape)
        result = jts.read(row["geometry"])
        assert result.isValid() and (
            row["repaired"] or result.equalsExact(expected, 1e-9)
        )
        assert [row["area_deg2"], result.getArea()] == close([expected.getArea()] * 2)

    layer_df = read_geoparquet(spark, f"{tmp_path}/admin1_standardized")
    sample_df = read_geoparquet(spark, f"{tmp_path}/admin1_sample")
    assert get_crs(layer_df) == "EPSG:4326"
    assert {name for feature in regions for name in feature["tidy"]} <= set(
        layer_df.columns
    )
    assert sample_df.count() == sum(row["in_sample"] for row in actual.values())


def test_standardized_cities(run, cities):
    sample = [city for city in cities if city["tidy"].get("adm0_a3") == "CAN"][:200]
    expected = [
        {
            **_expected_labels(city, CITY_LABELS),
            "pop_max": _city_population(city),
            **dict(zip(("lon", "lat"), city["shape"]["coordinates"])),
            "in_sample": any(city is other for other in sample),
        }
        for city in cities
    ]
    assert_same_rows(run(standardize.standardize_points), expected)


def test_qa_report(spark, run, table, regions, jts, tmp_path):
    all_features = D.features(table("admin1_files"))

    def compute_checks(features, properties_key, crs, is_null, is_valid):
        key_counts = Counter(
            feature[properties_key].get("adm1_code") for feature in features
        )
        metrics = {
            "rows": len(features),
            "cols": len(
                {name for feature in all_features for name in feature[properties_key]}
            )
            + 1,
            "crs": crs,
            "null_geom": sum(is_null(feature["shape"]) for feature in features),
            "empty_geom": sum(S.is_empty(feature["shape"]) for feature in features),
            "invalid_geom": sum(not is_valid(feature["shape"]) for feature in features),
            "unique_key_used": "adm1_code",
            "duplicate_rows_on_key": sum(
                count for count in key_counts.values() if count > 1
            ),
        }
        for name in standardize.AUDITED_FIELDS:
            null_count = sum(
                feature[properties_key].get(name) is None for feature in features
            )
            is_present = any(
                name in feature[properties_key] for feature in all_features
            )
            metrics[f"nulls_{name}"] = null_count if is_present else "n/a"
        return {name: str(value) for name, value in metrics.items()}

    source_crs = " / ".join(
        sorted({f"EPSG:{feature['epsg']}" for feature in all_features})
    )
    raw = compute_checks(
        all_features, "raw", source_crs, lambda shape: not shape, jts.is_valid
    )
    standardized = compute_checks(
        regions, "tidy", "EPSG:4326", lambda shape: not S.is_finite(shape), S.is_finite
    )
    report_rows = [
        {"check": name, "raw": raw[name], "standardized": standardized[name]}
        for name in raw
    ]
    expected = [
        {"position": position, **row} for position, row in enumerate(report_rows, 1)
    ]
    assert_same_rows(run(standardize.qa_report, out_dir=str(tmp_path)), expected)
    assert collect(read_report(spark, f"{tmp_path}/qa_report")) == report_rows


def test_repair_audit(run, table, jts):
    expected = []
    for file in table("admin1_files"):
        if _expected_manifest_row("", file)["status"] == "ok":
            shapes = [feature["shape"] for feature in D.features([file])]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "rows_in": len(shapes),
                    "null_geom": shapes.count(None),
                    "invalid_before": sum(not jts.is_valid(shape) for shape in shapes),
                    "invalid_after": sum(not S.is_finite(shape) for shape in shapes),
                    "empty_dropped": sum(map(S.is_empty, shapes)),
                    "rows_out": sum(not S.is_empty(shape) for shape in shapes),
                }
            )
    assert_same_rows(run(standardize.repair_audit), expected)


def test_upsert_keeps_latest_per_code_with_out_of_order_deliveries(
    spark, data_dir, run, regions, tmp_path
):
    by_code = defaultdict(list)
    for feature in regions:
        by_code[(feature["tidy"].get("adm1_code") or "").strip()].append(feature)
    expected = []
    for code, versions in by_code.items():
        latest = max(
            versions,
            key=lambda version: (
                version["landed_at"],
                version["file_id"],
                version["pos"],
            ),
        )
        labels = _expected_labels(latest, ("name", "admin"))
        expected += (
            [{"adm1_code": code, **labels, "n_features": len(versions)}] if code else []
        )
    features_df = ingest.land_layer(spark, data_dir, str(tmp_path), "admin1").features()
    ingest.merge_deliveries(features_df.filter("file_id % 2 = 1"), str(tmp_path))
    assert_same_rows(
        run(ingest.upsert_region_deliveries, out_dir=str(tmp_path)), expected
    )


def test_features_are_parsed_into_rows(run, table):
    features = D.features(table("admin1_files"))
    rows = index_by_key(run(basics.delivered_regions), "file_id", "pos")
    bboxes = index_by_key(run(basics.delivered_bounds_in_degrees), "file_id", "pos")
    assert len(rows) == len(bboxes) == len(features)
    for feature in features:
        key, bbox = (feature["file_id"], feature["pos"]), S.bounds(feature["shape"])
        assert _expected_labels(feature, REGION_LABELS).items() <= rows[key].items()
        assert S.bounds(S.from_wkb(rows[key]["geometry"])) == close(bbox)
        assert {name: bboxes[key][name] for name in bbox} == close(bbox)
        assert bboxes[key]["source_crs"] == f"EPSG:{feature['epsg']}"


def test_properties_become_typed_columns(run, table):
    rows = index_by_key(run(basics.delivered_city_attributes), "file_id", "pos")
    for feature in D.features(table("city_files")):
        row, properties = (
            rows.pop((feature["file_id"], feature["pos"])),
            feature["tidy"],
        )
        assert _expected_labels(feature, (*CITY_LABELS, "ok")).items() <= row.items()
        assert row["pop_max"] == _city_population(feature)
        assert row["ratio"] == close(properties.get("ratio"))
        assert all(
            json.loads(row[name] or "null") == properties.get(name)
            for name in ("it's", "x.`y`")
        )
    assert not rows


def test_city_file_stream_aggregates_by_country(run, cities):
    by_country, expected = defaultdict(list), []
    for city in cities:
        by_country[city["tidy"].get("adm0_a3")].append(city)
    for code, country_cities in by_country.items():
        expected.append(
            {
                "adm0_a3": code,
                "n_files": len({city["file_id"] for city in country_cities}),
                "city_count": len(country_cities),
                "sum_pop_max": sum(
                    _city_population(city) or 0 for city in country_cities
                ),
                **S.bounds(S.collection(*(city["shape"] for city in country_cities))),
            }
        )
    assert_same_rows(run(stream_city_files), expected)


@pytest.fixture(scope="module")
def busiest(regions, cities):
    """Map each (adm1_code, admin, name) group of regions to the populations of cities it covers."""
    populations = defaultdict(list)
    for region in (feature for feature in regions if S.is_usable(feature["shape"])):
        west, south, east, north = S.bounds(region["shape"]).values()
        for city in cities:
            x, y = city["shape"]["coordinates"]
            if (
                west <= x <= east
                and south <= y <= north
                and S.covers(region["shape"], x, y)
            ):
                group = tuple(
                    region["tidy"].get(name) for name in ("adm1_code", "admin", "name")
                )
                populations[group].append(_city_population(city) or 0)
    return populations


@pytest.fixture(scope="module")
def refreshed(run, tmp_path_factory) -> tuple[Path, list[dict]]:
    """Run an interrupted and resumed refresh, returning its output directory and output list."""
    out_dir = tmp_path_factory.mktemp("refreshed")
    return out_dir, run(refresh.resume_full_refresh, out_dir=str(out_dir))


def test_resumed_refresh_reuses_completed_outputs(
    table, regions, cities, busiest, refreshed
):
    canada_region_count = sum(
        region["tidy"].get("admin") == "Canada" for region in regions
    )
    canada_city_count = sum(city["tidy"].get("adm0_a3") == "CAN" for city in cities)
    _, outputs = refreshed
    assert {row["output"]: (row["n_rows"], row["reused"]) for row in outputs} == {
        "admin1_raw": (len(D.features(table("admin1_files"))), True),
        "cities_raw": (len(D.features(table("city_files"))), True),
        "admin1_standardized": (len(regions), True),
        "admin1_sample": (canada_region_count, False),
        "cities_standardized": (len(cities), False),
        "cities_sample": (min(canada_city_count, 200), False),
        "qa_report": (18, False),
        "area_ranking": (canada_region_count, False),
        "top_regions": (min(len(busiest), 50), False),
        "country_breakdown": (sum(group[1] == "Canada" for group in busiest), False),
    }


def test_repeated_refresh_returns_same_result_without_new_commits(
    run, busiest, refreshed
):
    out_dir, _ = refreshed

    def sort_key(group):
        labels = [(label is None, label) for label in group]
        return -len(busiest[group]), -sum(busiest[group]), labels

    expected = [
        {
            "rank": rank,
            **dict(zip(("adm1_code", "admin_country", "admin1_name"), group)),
            "city_count": len(busiest[group]),
            "sum_pop_max": float(sum(busiest[group])),
        }
        for rank, group in enumerate(sorted(busiest, key=sort_key)[:50], 1)
    ]
    commits_before = set(out_dir.rglob("_log/*.json"))
    assert_same_rows(run(refresh.full_refresh, out_dir=str(out_dir)), expected)
    assert set(out_dir.rglob("_log/*.json")) == commits_before


def test_publishes_web_map_from_deliveries(run, regions, busiest, refreshed):
    out_dir, _ = refreshed
    canada_regions = [
        region["tidy"] for region in regions if region["tidy"].get("admin") == "Canada"
    ]
    report_rows = sorted(
        ((len(p), sum(p), g[0] or "") for g, p in busiest.items() if g[1] == "Canada")
    )
    metrics_by_code = {
        code.strip(): (count, population)
        for count, population, code in reversed(report_rows)
    }
    actual = index_by_key(
        run(publish.publish_web_map, out_dir=str(out_dir)), "region_id"
    )
    documents = (
        json.loads(path.read_bytes()) for path in out_dir.glob("web/admin1/*.geojson")
    )
    exported = {
        feature["id"]: feature["properties"]
        for doc in documents
        for feature in doc["features"]
    }
    assert len(actual) == len(exported) == len(canada_regions)
    for region_id, region in enumerate(canada_regions, 1):
        expected = metrics_by_code.get((region.get("adm1_code") or "").strip(), (0, 0))
        assert (
            actual[region_id]["city_count"],
            actual[region_id]["sum_pop_max"],
        ) == expected
        assert exported[region_id]["name"] == region.get("name")


def test_published_layers_are_readable_by_downstream_jobs(
    spark, run, regions, cities, busiest, refreshed
):
    out_dir, _ = refreshed
    layer_stats = index_by_key(
        run(publish.publish_layers, out_dir=str(out_dir)), "layer"
    )
    assert (layer_stats["admin1"]["n_rows"], layer_stats["cities"]["n_rows"]) == (
        len(regions),
        len(cities),
    )
    pairs = collect(joins.spatial_join(spark, f"{out_dir}/layers"))
    assert len(pairs) == sum(map(len, busiest.values()))
    assert all(
        row["city_name"] == cities[row["city_id"] - 1]["tidy"].get("name")
        for row in pairs
    )


def test_refresh_from_geojson_files_recomputes_only_affected_outputs(spark, tmp_path):
    input_dir = tmp_path / "in box"
    out_dir = str(tmp_path / "out put")
    region = {"ADMIN": "Canada", "NAME": "Lakeside", "adm1_code": "L-1"}
    D.write_delivery(
        input_dir / "admin1_files",
        "a.geojson",
        (region, S.box(-79.55, 43.58, -79.15, 43.8)),
    )
    D.write_delivery(
        input_dir / "city_files",
        "a.geojson",
        ({"POP_MAX": 19923152}, S.point(-79.38, 43.65)),
    )
    refresh.Refresh(spark, str(input_dir), out_dir).run()
    D.write_delivery(
        input_dir / "city_files",
        "b.geojson",
        ({"POP_MAX": None}, S.point(-79.15, 43.6)),
    )
    second_run = refresh.Refresh(spark, str(input_dir), out_dir).run()

    recomputed = {output for output, reused in second_run.reused.items() if not reused}
    assert {name for name in recomputed if "cities" not in name} == {
        "top_regions",
        "country_breakdown",
    }
    (report_path,) = Path(out_dir, "country_breakdown").glob("*.csv")
    header, line = report_path.read_text().splitlines()
    assert header == "province,adm1_code,city_count,sum_pop_max"
    assert line == "Lakeside,L-1,2,19923152.0"
    assert collect(second_run.read("area_ranking"))[0]["area_km2"] == "788.27"
    parquet_path = next(Path(out_dir, "cities_standardized").glob("*.parquet"))
    assert (
        json.loads(pq.read_metadata(parquet_path).metadata[b"geo"])["primary_column"]
        == "geometry"
    )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="admin1_files"):
        refresh.full_refresh(spark, str(tmp_path))
