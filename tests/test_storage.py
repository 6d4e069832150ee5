"""Tests for storage format round trips and atomic output overwrites."""

import json
import math
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from landloom.operators.crs import get_crs, points_from_columns
from landloom.operators.layout import sort_spatially
from landloom.plans import basics, storage, web_map
from landloom.plans.inputs import read_input_layer
from landloom.sources import geojson, geoparquet
from landloom.sources.stored import KeyedTable
from landloom.sources.vector_tiles import write_vector_tiles
from tests.support import earth
from tests.support import shapes as S
from tests.support.compare import assert_same_rows, close, collect, index_by_key
from tests.support.simplified import assert_simplified, douglas_peucker_vertex_limit


def _attributes(row: dict) -> dict:
    return {
        name: value for name, value in row.items() if name not in ("geometry", "shape")
    }


def _finite_or_none(shape):
    return shape if S.is_finite(shape) else None


def _read_written_features(directory: Path) -> list[list[dict]]:
    documents = [json.loads(path.read_bytes()) for path in directory.glob("*.geojson")]
    assert {doc["type"] for doc in documents} == {"FeatureCollection"}
    return [doc["features"] for doc in documents]


def test_geojson_shards_preserve_all_features(run, table):
    actual = index_by_key(run(storage.export_geojson_shards), "region_id")
    assert len(actual) == len(table("admin1"))
    for region in table("admin1"):
        row = actual[region["region_id"]]
        shape = _finite_or_none(region["shape"])
        feature = {
            "type": "Feature",
            "properties": _attributes(region),
            "geometry": shape,
        }
        assert json.loads(row.pop("feature")) == feature
        assert row.pop("kind") == (shape and shape["type"])
        assert row.pop("n_positions") == (shape and len(S.positions(shape)))
        assert row.items() <= region.items()


def test_geojson_files_respect_max_features(spark, data_dir, table, tmp_path):
    geojson.write_geojson(
        read_input_layer(spark, data_dir, "admin1"), str(tmp_path), max_features=7
    )
    sizes = [len(features) for features in _read_written_features(tmp_path)]
    assert (max(sizes), sum(sizes)) == (7, len(table("admin1")))


def test_geojson_round_trip(run, table):
    expected = [
        {
            **_attributes(row),
            "geometry": _finite_or_none(row["shape"]) and S.to_wkb(row["shape"]),
        }
        for row in table("urban_areas")
    ]
    assert_same_rows(run(basics.export_urban_areas), expected)


def test_read_geojson_raises_on_malformed_file(spark, tmp_path):
    # Intentionally truncated JSON.
    (tmp_path / "short.geojson").write_text(
        '{"type": "FeatureCollection", "features": ['
    )
    with pytest.raises(ValueError, match="short.geojson: unreadable"):
        geojson.read_geojson(spark, str(tmp_path))


def test_export_web_layers(run, table, jts, tmp_path):
    actual = index_by_key(
        run(storage.export_web_layers, out_dir=str(tmp_path)), "layer", "feature_id"
    )
    usable = (row for row in table("cities") if S.is_usable(row["shape"]))
    points = [
        row
        for row in usable
        if row["shape"]["type"] == "Point" and row["adm0_a3"] == "CAN"
    ]
    for city in sorted(points, key=lambda row: row["city_id"])[:200]:
        row = actual.pop(("cities", city["city_id"]))
        assert json.loads(row["geometry"]) == city["shape"] and row["admin"] is None
        assert all(row[name] == city[name] for name in storage.WEB_CITY_ATTRIBUTES)
    vertex_count = vertex_limit = 0
    for region in table("admin1"):
        if region["admin"] != "Canada" or S.is_empty(region["shape"]):
            continue
        row, before = actual.pop(("admin1", region["region_id"])), region["shape"]
        assert all(row[name] == region[name] for name in storage.WEB_REGION_ATTRIBUTES)
        assert row["adm0_a3"] is None and (row["geometry"] is None) == (
            not S.is_usable(before)
        )
        after = json.loads(row["geometry"] or "null")
        assert after is None or jts.is_valid(after)
        if jts.is_valid(before):
            before, after = (
                S.map_positions(shape, earth.to_mercator) for shape in (before, after)
            )
            assert_simplified(before, after, 7000)
            vertex_count += len(S.positions(after))
            vertex_limit += douglas_peucker_vertex_limit(before, 7000)
    assert not actual and vertex_count <= 1.5 * vertex_limit
    written = sum(_read_written_features(tmp_path / "web/admin1"), [])
    assert {tuple(feature["properties"]) for feature in written} == {
        ("name", "adm1_code", "admin")
    }


def test_geoparquet_round_trip(run, table):
    expected = [
        {
            **_attributes(row),
            "geometry": row["shape"] and S.to_wkb(row["shape"]),
            **S.bounds(row["shape"]),
        }
        for row in table("admin1")
    ]
    assert_same_rows(run(basics.regions_as_geoparquet), expected)


def test_geoparquet_preserves_projected_crs(run, table):
    actual = index_by_key(run(basics.urban_areas_in_mercator), "urban_id")
    for row in table("urban_areas"):
        stored = actual[row["urban_id"]]
        expected = _finite_or_none(row["shape"]) and S.map_positions(
            row["shape"], earth.to_mercator
        )
        assert stored["crs"] == "EPSG:3857"
        assert S.bounds(S.from_wkb(stored["geometry"])) == close(S.bounds(expected))


def test_read_geoparquet_supports_custom_geometry_column_name(
    spark, data_dir, tmp_path
):
    arrow_table = pq.read_table(f"{data_dir}/urban_areas.parquet").rename_columns(
        {"geometry": "outline"}
    )
    geo = {"primary_column": "outline", "columns": {"outline": {"encoding": "WKB"}}}
    geo_table = arrow_table.replace_schema_metadata({"geo": json.dumps(geo)})
    pq.write_table(geo_table, tmp_path / "a.geoparquet")
    layer = geoparquet.read_geoparquet(spark, str(tmp_path / "a.geoparquet"))
    assert (get_crs(layer), layer.columns[-1], layer.count()) == (
        "EPSG:4326",
        "geometry",
        len(arrow_table),
    )
    with pytest.raises(ValueError, match="not GeoParquet"):
        geoparquet.read_geoparquet(spark, f"{data_dir}/urban_areas.parquet")


def test_read_partition_scans_only_the_requested_country(spark, run, table, tmp_path):
    run(storage.geoparquet_by_country, out_dir=str(tmp_path))
    for code in ("CAN", "can", "a/b=%", "", None):
        df = geoparquet.read_partition(spark, f"{tmp_path}/cities_by_country", code)
        scanned_df = spark.read.parquet(*df.inputFiles())
        assert (
            df.count()
            == scanned_df.count()
            == sum(c["adm0_a3"] == code for c in table("cities"))
        )


def test_read_window_prunes_files_outside_bbox(spark, tmp_path, as_on_a_cluster):
    grid = spark.range(4000).selectExpr(
        "id", "id % 80 * 4 - 158 lon", "id div 80 * 3 - 73 lat"
    )
    geoparquet.write_geoparquet(
        sort_spatially(points_from_columns(grid), "id"), str(tmp_path)
    )
    window_df = geoparquet.read_window(spark, str(tmp_path), (100, 40, 110, 50))
    assert len(window_df.inputFiles()) < len(list(tmp_path.glob("*.parquet")))
    expected = grid.filter("lon BETWEEN 100 AND 110 AND lat BETWEEN 40 AND 50")
    assert window_df.count() == expected.count()


def test_points_from_columns(run, table):
    def expected_wkb(row):
        is_finite = all(
            row[axis] is not None and math.isfinite(row[axis])
            for axis in ("lon", "lat")
        )
        return S.to_wkb(S.point(row["lon"], row["lat"])) if is_finite else None

    expected = [
        {name: row[name] for name in ("point_id", "name", "device_id")}
        | {"geometry": expected_wkb(row)}
        for row in table("survey_points")
    ]
    assert_same_rows(run(basics.fixes_as_points), expected)


def test_csv_round_trip(run):
    assert_same_rows(run(basics.country_report), run(basics.ranked_countries))


def test_reload_overwrites_table(spark, run, tmp_path):
    for _ in range(2):
        run(basics.country_totals_table, out_dir=str(tmp_path))
    stored = collect(spark.sql("SELECT * FROM landloom.country_totals"))
    assert_same_rows(stored, run(basics.country_totals))


def test_failed_write_preserves_previous_output(spark, tmp_path):
    layer = points_from_columns(
        spark.range(0, 40, 1, 4).selectExpr("id", "id lon", "id lat")
    )
    failing_df = layer.filter(assert_true(col("id") < 39).isNull())
    with pytest.raises(PySparkException):
        geoparquet.write_geoparquet(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        geoparquet.read_geoparquet(spark, str(tmp_path))
    geoparquet.write_geoparquet(layer.filter("id < 5"), str(tmp_path))
    with pytest.raises(PySparkException):
        geoparquet.write_geoparquet(failing_df, str(tmp_path))
    assert geoparquet.read_geoparquet(spark, str(tmp_path)).count() == 5
    geoparquet.write_geoparquet(layer.limit(0), str(tmp_path))
    assert geoparquet.read_geoparquet(spark, str(tmp_path)).count() == 0


def test_task_retry_does_not_drop_or_duplicate_rows(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1000})

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 4 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    df = spark.range(0, 12_000, 1, 2).mapInArrow(fail_first_attempt, "id long")
    layer = points_from_columns(df, "id", "id")
    assert geoparquet.write_geoparquet(layer, f"{tmp_path}/parquet") == 12_000
    stored = geoparquet.read_geoparquet(spark, f"{tmp_path}/parquet")
    assert sorted(stored.toArrow()["id"].to_pylist()) == list(range(12_000))
    geojson.write_geojson(layer, f"{tmp_path}/json", id_column="id")
    written_ids = [
        feature["id"]
        for file in _read_written_features(tmp_path / "json")
        for feature in file
    ]
    assert sorted(written_ids) == list(range(12_000))


def test_compaction_preserves_upserts(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], max_upserts=2)
    for step in range(5):
        keyed_table.upsert(spark.range(step, step + 2).withColumn("step", lit(step)))
    assert dict(keyed_table.rows().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert dict(keyed_table.rows(version=1).collect()) == {0: 0, 1: 0}
    assert {row.id for row in keyed_table.keys_changed_since(2).collect()} == {
        2,
        3,
        4,
        5,
    }


def _decode_varint(stream) -> int | None:
    value = 0
    for index, byte in enumerate(stream):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value
    return None


def _decode_message(data: bytes) -> dict[int, list]:
    """Decode a protobuf message into lists of values keyed by field number."""
    fields, stream = defaultdict(list), iter(data)
    while (tag := _decode_varint(stream)) is not None:
        value = _decode_varint(stream)
        fields[tag >> 3].append(
            bytes(next(stream) for _ in range(value)) if tag & 7 else value
        )
    return fields


def _decode_paths(commands: bytes) -> list:
    paths, cursor, stream = [], [0, 0], iter(commands)
    while (command := _decode_varint(stream)) is not None:
        if command & 7 == 7:
            paths[-1].append(paths[-1][0])
            continue
        paths += [[]] if command & 7 == 1 else []
        for _ in range(command >> 3):
            deltas = _decode_varint(stream), _decode_varint(stream)
            cursor = [
                value + ((delta >> 1) ^ -(delta & 1))
                for value, delta in zip(cursor, deltas)
            ]
            paths[-1].append(cursor)
    return paths


def _read_tile_features(path: Path) -> list[tuple[str, int, list]]:
    layers = map(_decode_message, _decode_message(path.read_bytes())[3])
    return [
        (layer[1][0].decode(), feature[1][0], _decode_paths(feature[4][0]))
        for layer in layers
        for feature in map(_decode_message, layer[2])
    ]


def test_vector_tiles(run, usable_regions, located_cities, jts, tmp_path):
    manifest = run(web_map.vector_tile_export, out_dir=str(tmp_path), max_zoom=4)
    world_size = 4096 << 4
    tiles_dir = tmp_path / "tiles"

    def to_tile_units(lon, lat):
        x, y = earth.to_mercator(max(min(lon, 180), -180), lat)
        return (0.5 + x / earth.A / math.tau) * world_size, (
            0.5 - y / earth.A / math.tau
        ) * world_size

    city_xy = {row["city_id"]: to_tile_units(*row["at"]) for row in located_cities}
    areas = defaultdict(float)
    for tile in manifest:
        features = _read_tile_features(tiles_dir / tile["path"])
        assert len(features) == tile["n_features"]
        assert sum(layer == "cities" for layer, _, _ in features) <= 200
        for layer, feature_id, paths in features:
            assert all(
                0 <= value <= 4096 for path in paths for xy in path for value in xy
            )
            if tile["zoom"] == 4 and layer == "cities":
                x, y = paths[0][0]
                actual_xy = tile["tile_x"] * 4096 + x, tile["tile_y"] * 4096 + y
                assert math.dist(actual_xy, city_xy[feature_id]) < 1.5
            elif tile["zoom"] == 4:
                areas[feature_id] += (
                    sum(a[0] * b[1] - b[0] * a[1] for a, b in S.edges(paths)) / 2
                )
    assert {tile["zoom"] for tile in manifest} == set(range(5))
    for feature_id, region in usable_regions.items():
        fill = jts.fill(S.map_positions(region["shape"], to_tile_units))
        assert areas[feature_id] == pytest.approx(
            fill.getArea(), abs=1.5 * fill.getLength() + 1
        )


def test_dense_tile_writes_all_features_to_one_file(spark, tmp_path):
    tile_exprs = (
        "0 AS zoom",
        "0 AS tile_x",
        "0 AS tile_y",
        "if(id < 9, 'few', 'many') AS layer",
    )
    rings_expr = "array(array(struct(int(id % 4096) AS x, 1 AS y))) AS rings"
    attribute_exprs = "nullif(string(id % 7), '0') AS name", "id AS weight"
    features = spark.range(60_000).selectExpr(
        "id", *tile_exprs, *attribute_exprs, rings_expr
    )
    (manifest_row,) = collect(write_vector_tiles(features, str(tmp_path)))
    (tile_path,) = tmp_path.rglob("*.mvt")
    assert (manifest_row["path"], manifest_row["n_features"]) == ("0/0/0.mvt", 60_000)
    actual = {}
    for layer in map(_decode_message, _decode_message(tile_path.read_bytes())[3]):
        values = [
            value
            for message in map(_decode_message, layer[4])
            for (value,) in message.values()
        ]
        for feature in map(_decode_message, layer[2]):
            stream = iter(feature[2][0])
            tags = list(iter(lambda: _decode_varint(stream), None))
            actual[feature[1][0]] = {
                layer[3][k]: values[v] for k, v in zip(tags[::2], tags[1::2])
            }
    names = [{}, *({b"name": b"%d" % digit} for digit in range(1, 7))]
    assert actual == {key: {b"weight": key} | names[key % 7] for key in range(60_000)}
