"""Check that a refresh avoids redundant scans and recomputation."""

import pytest
from pyspark.sql.functions import lit

from landloom.functions.geometry import as_wkb
from landloom.operators.cover import sum_points_by_shape
from landloom.plans import reports, standardize
from landloom.plans.inputs import DEFAULT_COUNTRY
from landloom.plans.refresh import Refresh
from landloom.sources.catalog import load_layer
from landloom.sources.landing import LandingZone
from tests.support import shapes as S
from tests.support.deliveries import write_delivery
from tests.support.plans import stage_totals


def _parquet_round_trip(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.parquet(str(path))


def _spy_on_calls(monkeypatch, target, name) -> list:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_resumed_run_validates_raw_shapes_once_and_joins_once(
    spark, monkeypatch, tmp_path
):
    square = S.box(0, 0, 4, 4)
    canada_properties = {"admin": "Canada", "name": None, "adm1_code": "A"}
    degenerate_shapes = (
        None,
        {"type": "Polygon", "coordinates": []},
        S.from_wkt("POLYGON((1 1,1 1,1 1,1 1))"),
    )
    regions = [(canada_properties, square)] * 2 + [
        ({"admin": None, "name": "Nowhere"}, square)
    ]
    regions += [
        ({"admin": "Canada", "name": "Odd"}, shape) for shape in degenerate_shapes
    ]
    cities = [
        ({"pop_max": population}, S.point(1, 1)) for population in (5, 5, None)
    ] + [({}, None)]
    write_delivery(tmp_path / "admin1_files", "a.geojson", *regions)
    write_delivery(tmp_path / "city_files", "a.geojson", *cities)
    parse_calls = _spy_on_calls(monkeypatch, standardize, "as_shapes")
    join_calls = _spy_on_calls(monkeypatch, reports, "totals_per_shape")
    Refresh(spark, str(tmp_path), f"{tmp_path}/out").run(
        stop_after="admin1_standardized"
    )
    read = Refresh(spark, str(tmp_path), f"{tmp_path}/out").run().read
    assert (len(parse_calls), len(join_calls)) == (1, 1)

    layers = read("admin1_raw"), read("admin1_standardized")
    checks = (
        standardize.write_qa_report(*layers, f"{tmp_path}/checks")
        .drop("position")
        .collect()
    )
    assert read("qa_report").collect() == checks
    assert {("null_geom", "1", "1"), ("empty_geom", "1", "0")} <= set(checks)
    ranking_df = reports.rank_country_regions(
        read("tables/admin1"), read("tables/cities"), DEFAULT_COUNTRY
    )
    assert ranking_df.collect() == [(1, None, "A", 6, 20.0), (2, "Odd", None, 3, 10.0)]
    (report_path,) = tmp_path.glob("out/country_breakdown/*.csv")
    assert report_path.read_text().splitlines()[1:] == [",A,6,20.0", "Odd,,3,10.0"]


def test_already_ingested_files_are_skipped_by_id(spark, monkeypatch, tmp_path):
    columns = (
        "id AS file_id",
        "'a' AS path",
        "timestamp(NULL) AS landed_at",
        "'' AS content",
    )
    landing_zone = LandingZone(spark, str(tmp_path))
    land_batch_calls = _spy_on_calls(monkeypatch, landing_zone, "land_batch")
    assert [
        landing_zone.land(spark.range(n).selectExpr(*columns)) for n in (2, 2, 3)
    ] == [1, 2, 2]
    assert len(land_batch_calls) == 2 and landing_zone.manifest().count() == 3


@pytest.mark.parametrize(
    "shapes, passes",
    [([], 1), ([S.point(1, 2)] * 3, 1), ([S.point(1, 2), None, S.box(0, 0, 1, 1)], 2)],
)
def test_cleaned_points_are_scanned_once_and_other_rows_preserved(
    spark, tmp_path, shapes, passes
):
    rows = [(key, shape and S.to_wkb(shape)) for key, shape in enumerate(shapes)]
    layer = _parquet_round_trip(
        spark, rows, "id long, geometry binary", tmp_path / "layer"
    )
    with stage_totals(spark) as metrics:
        loaded_df = load_layer(
            layer, f"{tmp_path}/places", mostly_points=True, cleaned=True
        )
    assert metrics["inputRecords"] == passes * len(rows)
    assert sorted(loaded_df.select("id", as_wkb("geom")).collect()) == rows


def test_shuffle_aggregation_scans_points_once(spark, as_on_a_cluster, tmp_path):
    rows = [
        (1.0, 1.0),
        (1.0, 1.0),
        (2.0, 0.5),
        (9.0, 9.0),
        (None, None),
        (float("nan"), 1.0),
    ]
    points_df = _parquet_round_trip(
        spark, rows * 100, "lon double, lat double", tmp_path / "points"
    )
    shapes = [(1, S.to_wkb(S.box(0, 0, 2, 2))), (2, None)]
    layer = spark.createDataFrame(shapes, "id long, geometry binary")
    with stage_totals(spark) as metrics:
        assert sum_points_by_shape(points_df, layer, n=lit(1)).collect() == [(1, 300)]
    assert metrics["inputRecords"] == 600
