"""Tests for stored layer maintenance: overwrites, file reloads, CRS handling and audits."""

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landloom.operators.crs import points_from_columns, to_crs
from landloom.plans import joins, standardize, storage, upkeep
from landloom.sources import footers, outputs
from landloom.sources.geojson import write_geojson
from landloom.sources.geoparquet import (
    read_geoparquet,
    read_as_lonlat,
    write_geoparquet,
)
from landloom.sources.landing import LandingZone
from landloom.sources.reports import read_report, write_report
from tests.support import earth
from tests.support import shapes as S
from tests.support.compare import close, collect, index_by_key
from tests.support.deliveries import write_delivery

BOW_TIE = S.from_wkt("POLYGON((0 0,4 4,4 0,0 4,0 0))")


def _write_external_geoparquet(
    path: Path, rows: list[dict], column: str = "geometry", epsg: int | None = None
) -> None:
    """Write rows with a ``shape`` key to one GeoParquet file, simulating an external tool."""
    crs = {"crs": {"id": {"authority": "EPSG", "code": epsg}}} if epsg else {}
    geo = {"primary_column": column, "columns": {column: {"encoding": "WKB", **crs}}}
    shapes = [
        (
            S.map_positions(row["shape"], earth.to_mercator)
            if epsg == 3857
            else row["shape"]
        )
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [{k: v for k, v in row.items() if k != "shape"} for row in rows]
    )
    table = table.append_column(
        column, pa.array([s and S.to_wkb(s) for s in shapes], pa.binary())
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.replace_schema_metadata({"geo": json.dumps(geo)}), path)


def test_external_readers_see_only_the_latest_write(spark, tmp_path):
    for num_rows, num_partitions in ((40, 4), (7, 1)):
        df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
            "id", "id % 3 AS kind"
        )
        layer = points_from_columns(df, "id", "id")
        write_geoparquet(layer, f"{tmp_path}/plain")
        write_geoparquet(layer, f"{tmp_path}/divided", divide_by="kind")
        write_geojson(layer, f"{tmp_path}/json")
        write_report(df, f"{tmp_path}/report")
    assert spark.read.parquet(f"{tmp_path}/plain").count() == 7
    assert (
        len(pq.read_table(tmp_path / "plain"))
        == len(pq.read_table(tmp_path / "divided"))
        == 7
    )
    (geojson_path,), (csv_path,) = tmp_path.glob("json/**/*.geojson"), tmp_path.glob(
        "report/**/*.csv"
    )
    assert len(json.loads(geojson_path.read_bytes())["features"]) == 7
    assert len(csv_path.read_text().splitlines()[1:]) == 7


def test_reader_completes_commit_interrupted_between_renames(
    spark, tmp_path, monkeypatch
):
    report_dir = f"{tmp_path}/report"
    original_rename = outputs.rename
    write_report(spark.range(1), report_dir)

    def fail_final_rename(session, source, target):
        if target.endswith("/report"):
            raise OSError("stopped")
        original_rename(session, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(outputs, "rename", fail_final_rename)
        write_report(spark.range(2), report_dir)
    assert read_report(spark, report_dir).count() == 2


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_report(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["mine.txt"]


def test_jobs_reproject_mercator_inputs_to_lonlat(spark, tmp_path):
    region = (1, "R-1", "Lakeside", "Canada", S.to_wkb(S.box(-80, 43, -79, 44)))
    regions = spark.createDataFrame(
        [region], ["region_id", "adm1_code", "name", "admin", "geometry"]
    )
    write_geoparquet(to_crs(regions, "EPSG:3857"), f"{tmp_path}/admin1.parquet")
    city = {
        "city_id": 5,
        "name": "Port",
        "adm0name": "Canada",
        "adm0_a3": "CAN",
        "pop_max": 9,
    }
    _write_external_geoparquet(
        tmp_path / "cities.parquet",
        [city | {"shape": S.point(-79.5, 43.5)}],
        "geom",
        3857,
    )
    assert [row[:2] for row in joins.spatial_join(spark, str(tmp_path)).collect()] == [
        (5, 1)
    ]
    exported = index_by_key(
        collect(storage.export_web_layers(spark, str(tmp_path))), "layer"
    )
    assert S.bounds(json.loads(exported["admin1"]["geometry"])) == close(
        S.bounds(S.box(-80, 43, -79, 44))
    )
    assert json.loads(exported["cities"]["geometry"])["coordinates"] == close(
        [-79.5, 43.5]
    )


@pytest.mark.parametrize("few_files", [footers.FEW_FILES, 1])
def test_read_rejects_mixed_or_unsupported_crs(spark, tmp_path, monkeypatch, few_files):
    monkeypatch.setattr(footers, "FEW_FILES", few_files)
    for name, epsg in (("a", None), ("b", 3857), ("c", 27700)):
        _write_external_geoparquet(
            tmp_path / f"{name}.parquet", [{"id": 1, "shape": S.point(1, 2)}], epsg=epsg
        )
    with pytest.raises(ValueError, match="differ in CRS"):
        read_geoparquet(spark, str(tmp_path))
    with pytest.raises(ValueError, match="EPSG:27700"):
        read_as_lonlat(spark, str(tmp_path))


def test_reprojection_preserves_matches_on_region_boundaries(spark, tmp_path):
    shapes = (
        S.box(10.1, 50.3, 10.5, 50.7),
        S.box(10.5, 50.3, 11.3, 50.7),
        S.box(0, 0, 1, 1),
    )
    regions = [{"region_id": key, "shape": shape} for key, shape in enumerate(shapes)]
    city_coords = [
        (10.5, 50.5),
        (10.1, 50.3),
        (10.5, 50.7),
        (11.3, 50.7),
        (10.5 - 5e-10, 50.4),
        (11.3 + 2e-9, 50.5),
    ]
    cities = [
        {"city_id": n, "pop_max": 10**n, "shape": S.point(*xy)}
        for n, xy in enumerate(city_coords)
    ]
    for name, rows in (("my regions", regions), ("cities", cities)):
        _write_external_geoparquet(tmp_path / name / "even.parquet", rows[::2])
        _write_external_geoparquet(
            tmp_path / name / "odd ones.parquet", rows[1::2], "geom", 3857
        )
    totals = upkeep.harmonise_layers(
        spark, *(f"{tmp_path}/{x}" for x in ("my regions", "cities", "out"))
    )
    totals = totals.select("region_id", "source_crs", "city_count", "sum_pop_max")
    assert sorted(totals.collect()) == [
        (0, "EPSG:4326", 4, 10111.0),
        (1, "EPSG:3857", 4, 11101.0),
        (2, "EPSG:4326", 0, 0.0),
    ]
    stored = (
        pq.read_table(tmp_path / "out/cities_degrees")
        .sort_by("city_id")["geometry"]
        .to_pylist()
    )
    assert [S.from_wkb(wkb)["coordinates"] for wkb in stored] == [
        close(xy) for xy in city_coords
    ]


def test_reload_handles_corrected_removed_and_moved_files(spark, tmp_path):
    inbox = tmp_path / "in 100%"
    out_dir = f"{tmp_path}/out"
    write_delivery(
        inbox / "admin1_files", "a.geojson", ({"name": "Only"}, S.box(0, 0, 1, 1))
    )
    for lon, name in enumerate(("b.geojson", "c é.geojson", "d.geojson")):
        write_delivery(inbox / "city_files", name, ({"NAME": name[0]}, S.point(lon, 0)))
    # Simulate a failed upload with an empty file.
    (inbox / "city_files/e.geojson").touch()

    def reload(inbox_dir):
        files = collect(
            upkeep.reload_inboxes(spark, str(inbox_dir), out_dir).filter(
                "layer = 'cities'"
            )
        )
        return {
            file["path"][0]: (file["change"], file["sound"], file["xmin"])
            for file in files
        }

    assert reload(inbox)["e"] == ("added", False, None)
    moved_inbox = shutil.copytree(
        inbox, tmp_path / "elsewhere", ignore=shutil.ignore_patterns("d.*")
    )
    for lon, name in ((7, "a.geojson"), (8, "b.geojson"), (9, "e.geojson")):
        write_delivery(
            moved_inbox / "city_files",
            name,
            ({"NAME": name[0].upper()}, S.point(lon, 0)),
        )
    assert reload(moved_inbox) == {
        "a": ("added", True, 7),
        "b": ("corrected", True, 8),
        "c": ("unchanged", True, 1),
        "e": ("corrected", True, 9),
    }
    zone = LandingZone(spark, f"{out_dir}/cities_raw")
    assert zone.quarantine().isEmpty() and zone.table.read(["manifest"]).count() == 7
    stored = pq.read_table(f"{out_dir}/cities_standardized").sort_by("file_id")
    assert stored["name"].to_pylist() == ["A", "B", "c", "E"]


def test_audit_classifies_discrepancies_in_stored_layer(spark, tmp_path):
    square = S.box(0, 0, 4, 4)
    inbox = str(tmp_path)
    out_dir = f"{tmp_path}/out"
    source_shapes = [square] * 6 + [None, BOW_TIE]
    write_delivery(
        tmp_path / "admin1_files",
        "a.geojson",
        *(({"name": "N"}, shape) for shape in source_shapes),
    )
    stored_shapes = [
        (1, square),
        (1, square),
        (3, S.box(0, 0, 4, 4.1)),
        (4, None),
        (5, square),
        (6, None),
    ]
    stored_shapes += [(7, BOW_TIE), (8, square)]
    rows = [
        {"file_id": 1, "pos": pos, "name": "N", "shape": shape}
        for pos, shape in stored_shapes
    ]
    rows.append({"file_id": 1, "pos": 2, "name": None, "shape": square})
    _write_external_geoparquet(tmp_path / "out/admin1_standardized/all.parquet", rows)

    audit_rows = (
        upkeep.audit_layer(spark, inbox, f"{out_dir}/admin1_standardized", out_dir)
        .orderBy("pos")
        .collect()
    )
    expected_statuses = (
        "missing repeated altered displaced displaced ok ok invalid unexpected"
    )
    assert [row.status for row in audit_rows] == expected_statuses.split()
    assert [row.n_stored for row in audit_rows] == [0, 2] + [1] * 7
    report = standardize.qa_report(spark, inbox, out_dir).drop("position")
    assert collect(report) == collect(read_report(spark, f"{out_dir}/layer_audit"))
    assert {("rows", "8", "9"), ("invalid_geom", "2", "3")} <= set(report.collect())
