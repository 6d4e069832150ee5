"""Tests for operator results and query plans on small inputs with known answers."""

import math
import random
import struct

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, row_number

from landloom.functions import geometry as G
from landloom.functions.points import with_lonlat
from landloom.operators import classify, columns, ordering, profile
from landloom.operators.cover import CoverIndex, cover_join
from landloom.operators.crs import get_crs, set_crs, to_crs
from landloom.operators.geodesic import with_geodesic_measures
from landloom.operators.labels import compute_label_points
from landloom.operators.selection import SampleRule, filter_within_envelope
from landloom.operators.sizing import salt_join_sides
from landloom.operators.validity import make_valid, with_quality_flags
from landloom.plans import joins
from landloom.sources.geoparquet import read_geoparquet, write_geoparquet
from tests.support import shapes as S
from tests.support.compare import assert_same_rows, close, collect
from tests.support.odd_rows import VALIDITY_CASES


@pytest.fixture
def layer(spark):
    def build(*shapes):
        rows = list(enumerate(map(S.to_wkb, shapes)))
        return spark.createDataFrame(rows, "id long, geometry binary")

    return build


def _explain_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def test_invalid_geometries_are_flagged_and_repair_is_idempotent(layer):
    shapes, is_valid, areas = zip(*VALIDITY_CASES.values())
    flags = with_quality_flags(layer(*shapes)).orderBy("id").collect()
    assert [not row.is_invalid for row in flags] == list(is_valid)
    repaired_df = make_valid(layer(*shapes))
    for row in repaired_df.withColumn("area", G.planar_area()).collect():
        assert not row.is_invalid and (is_valid[row.id] or row.area == areas[row.id])
    second_pass_df = make_valid(repaired_df.select("id", "geometry"))
    assert second_pass_df.filter("repaired").isEmpty()


def test_geodesic_areas_match_known_values(layer):
    octant = S.from_wkt("POLYGON((0 0,90 0,0 90,0 0))")
    hemisphere = S.from_wkt("POLYGON((0 0,90 0,180 0,-90 0,0 0))")
    shapes = (
        S.box(0, 0, 1, 1),
        S.box(-110, 49, -102, 60),
        S.box(16, -70, 0, -56),
        octant,
        hemisphere,
    )
    actual = [
        row.area_km2
        for row in with_geodesic_measures(layer(*shapes)).orderBy("id").collect()
    ]
    expected = [12308.78, 632616.17, 1250762.70, 63758202.716, 4 * 63758202.7155]
    assert actual == pytest.approx(expected, abs=0.005)


def test_label_points_of_long_slivers(layer):
    bent_sliver = S.from_wkt("POLYGON((0 0,5 3,9 0,5 3.000002,0 0))")
    straight_label, bent_label = (
        compute_label_points(layer(S.box(0, 0, 10, 2e-6), bent_sliver), 1e-9)
        .orderBy("id")
        .collect()
    )
    assert 0.9e-6 <= straight_label.clearance_deg <= 1e-6
    assert bent_label.clearance_deg > 0.77e-6 and S.covers(
        bent_sliver, bent_label.lon, bent_label.lat
    )


def test_points_are_decoded_bit_for_bit(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 5e-324, -1.7976931348623157e308, math.inf, math.nan, 43.6532]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    pairs = list(zip(values, values[::-1]))
    rows = [
        (key, S.to_wkb(S.point(*xy), "<>"[key % 2])) for key, xy in enumerate(pairs)
    ]
    encoded_df = spark.createDataFrame(rows, "id long, geometry binary")
    expected = [xy if all(map(math.isfinite, xy)) else (None, None) for xy in pairs]
    for df in (encoded_df, G.decode_geometry(encoded_df)):
        actual = with_lonlat(df).orderBy("id").select("lon", "lat").collect()
        assert repr([tuple(row) for row in actual]) == repr(expected)


def test_projection(layer):
    wgs84_df = to_crs(layer(S.point(-79.3832, 43.6532)))
    mercator_df = to_crs(wgs84_df, "EPSG:3857")
    projected, round_trip = (
        with_lonlat(df).first() for df in (mercator_df, to_crs(mercator_df))
    )
    assert (get_crs(wgs84_df), get_crs(mercator_df)) == ("EPSG:4326", "EPSG:3857")
    assert (projected.lon, projected.lat) == pytest.approx(
        (-8836897.4015, 5411929.9991), abs=1e-4
    )
    assert (round_trip.lon, round_trip.lat) == pytest.approx(
        (-79.3832, 43.6532), abs=1e-9
    )
    with pytest.raises(ValueError, match="EPSG:27700"):
        to_crs(set_crs(wgs84_df, "EPSG:27700"))


@pytest.mark.parametrize("broadcast_bytes", [-1, 30_000, 1 << 30])
def test_cover_join_matches_exact_arithmetic_at_every_scale(
    spark, layer, configure, broadcast_bytes
):
    configure({"spark.landloom.broadcastBytes": broadcast_bytes})
    rng, shapes, coords = random.Random(11), [], []
    for scale, num_vertices in (
        (1e-5, 9),
        (0.003, 200),
        (0.125, 30),
        (0.7, 400),
        (9, 12),
        (4e5, 20),
    ):
        ring = [[0, 0]]
        for _ in range(num_vertices):
            ring.append([value + rng.randint(-2, 2) for value in ring[-1]])
        ring = [[x * scale + 0.5, y * scale] for x, y in ring + ring[:1]]
        shapes.append({"type": "Polygon", "coordinates": [ring]})
        for (x1, y1), (x2, y2) in rng.choices(S.edges([ring]), k=40):
            coords += (
                (x1, y1),
                ((x1 + x2) / 2, (y1 + y2) / 2),
                (x1 + scale * rng.random(), y2),
            )
    rows = [(key, float(x), float(y)) for key, (x, y) in enumerate(coords)]
    points_df = spark.createDataFrame(rows, "point long, lon double, lat double")
    index = CoverIndex.of(layer(*shapes))
    assert (index.vicinities is not None) == (broadcast_bytes == 30_000)
    actual = index.join(points_df).select("point", "id").collect()
    expected = [
        (p, s)
        for p, *xy in rows
        for s, shape in enumerate(shapes)
        if S.covers(shape, *xy)
    ]
    assert sorted(map(tuple, actual)) == expected


def test_spatial_join_uses_equi_join_and_prunes_columns(spark, data_dir, configure):
    broadcast_plan = _explain_plan(joins.spatial_join(spark, data_dir))
    configure({"spark.landloom.broadcastBytes": 1000})
    shuffle_plan = _explain_plan(joins.spatial_join(spark, data_dir))
    assert (
        "BroadcastHashJoin" in broadcast_plan and "SortMergeJoin" not in broadcast_plan
    )
    assert "SortMergeJoin" in shuffle_plan and "Broadcast" not in shuffle_plan
    for unwanted in ("Cartesian", "NestedLoop", "Python", "MapInArrow", "featurecla"):
        assert unwanted not in broadcast_plan + shuffle_plan


def test_skewed_cell_is_split_across_tasks(spark, layer, as_on_a_cluster, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.landloom.broadcastBytes": "200",
        }
    )
    points_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS point", "id / 1e5 AS lon", "0.1d lat"
    )
    pairs_df = cover_join(
        points_df, layer(S.box(0, 0, 0.25, 0.25)), keep_uncovered=True
    )
    counts_df = pairs_df.groupBy("id").count()
    assert dict(counts_df.collect()) == {0: 25_001, None: 4_999}
    assert "skew=true" in _explain_plan(counts_df)


def test_within_filter_requires_interior_intersection_and_is_pushed_down(
    spark, layer, tmp_path
):
    inside = S.point(2, 2), S.from_wkt("LINESTRING(0 0,4 4)"), S.box(0, 0, 4, 4)
    outside = S.point(0, 2), S.from_wkt("LINESTRING(0 0,4 0,4 4)"), S.box(1, 1, 5, 2)
    write_geoparquet(layer(*inside, *outside), str(tmp_path))
    within_df = filter_within_envelope(
        read_geoparquet(spark, str(tmp_path)), (0, 0, 4, 4)
    )
    assert sorted(row.id for row in within_df.collect()) == [0, 1, 2]
    assert "GreaterThanOrEqual(bbox.xmin,0.0)" in _explain_plan(within_df)


def test_normalize_column_names(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], [" Pop-Max ", "A/B C", "a--b", "camelCase"]
    )
    assert columns.normalize_column_names(df).columns == [
        "pop_max",
        "a_b_c",
        "a__b",
        "camelcase",
    ]
    with pytest.raises(ValueError, match="pop_max"):
        columns.normalize_column_names(df.withColumn("POP_MAX", lit(1)))


def test_sample_rule_falls_back_on_missing_columns_not_on_empty_results(spark):
    df = spark.range(10).selectExpr(
        "id", "'x' AS first", "if(id > 3, 'CAN', NULL) AS second"
    )
    rule = SampleRule({"first": "CAN", "second": "CAN"}, fallback_rows=3, cap=2)
    input_dfs = df, df.drop("first"), df.select("id")
    actual = [
        [row.id for row in rule.apply(input_df, ["id"]).collect()]
        for input_df in input_dfs
    ]
    assert actual == [[], [4, 5], [0, 1, 2]]


def test_compare_layers_handles_missing_keys_and_columns(layer):
    raw_df = layer(S.point(0, 0), S.point(1, 1))
    clean_df = raw_df.selectExpr("*", "double('NaN') AS code")

    def get_report_rows(keys):
        report_df = profile.compare_layers(
            raw_df, clean_df, ["code", "absent"], keys
        ).orderBy("position")
        return [tuple(row) for row in report_df.collect()][6:]

    assert get_report_rows([["absent"]]) == [
        (7, "unique_key_used", "None found", "None found"),
        (8, "nulls_code", "n/a", "2"),
    ]
    assert get_report_rows([["absent"], ["code"]])[1] == (
        8,
        "duplicate_rows_on_key",
        "n/a",
        "2",
    )


def test_clean_metrics_raises_on_missing_required_column(spark):
    metrics_df = spark.range(3).selectExpr("id AS line", "'X' AS key", "'1' AS count")
    with pytest.raises(ValueError, match="No people in the figures"):
        classify.clean_metrics(metrics_df, "key", ["count", "people"], "line")


def test_quantile_classes(spark, as_on_a_cluster):
    counts = [1, 4, 5, 11, 14, 16, 20, 21, 22, 22, 31, 40, 47]
    df = spark.createDataFrame(zip(counts), "n long")
    classified = classify.with_classes(df, "n").orderBy("n").collect()
    assert classified[0].breaks == [5, 14, 21, 22, 40]
    assert [row.class_index for row in classified] == [
        0,
        0,
        1,
        1,
        2,
        2,
        2,
        3,
        4,
        4,
        4,
        5,
        5,
    ]
    assert classify.lower_quantiles(df.limit(0), "n").first().breaks == [0] * 5


@pytest.mark.parametrize("few", [0, 1000])
def test_window_columns_are_correct_across_partitions_of_skewed_group(
    spark, as_on_a_cluster, few
):
    df = spark.range(600).selectExpr(
        "id",
        "if(id % 3 > 0, NULL, id % 7) AS kind",
        "if(id % 250 = 1, id, NULL) AS rare",
    )
    window = Window.partitionBy("kind").orderBy("id")
    id_col = col("id")
    result_df = ordering.with_window_columns(
        df,
        ["id"],
        ["kind"],
        few,
        number=ordering.row_number(),
        so_far=ordering.running_sum(id_col),
        total=ordering.group_sum(id_col),
        before=ordering.previous_non_null(col("rare")),
    )
    expected_columns = {
        "number": row_number().over(window),
        "so_far": F.sum(id_col).over(window),
        "total": F.sum(id_col).over(Window.partitionBy("kind")),
        "before": last("rare", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    assert_same_rows(collect(result_df), collect(df.withColumns(expected_columns)))


def test_rank_rows_avoids_single_partition_for_large_input(spark, as_on_a_cluster):
    size = 2 * ordering.SMALL_INPUT_ROWS
    ranked_df = ordering.rank_rows(spark.range(size), [desc("id")])
    assert "SinglePartition" not in _explain_plan(ranked_df)
    assert ranked_df.filter(f"rank + id = {size}").count() == size


def test_salting_splits_hot_key_and_preserves_all_matches(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS key")
    left_df, right_df = salt_join_sides(
        skewed_df, spark.range(-1, 50).toDF("key"), "key", F.hash("id"), 100
    )
    groups = collect(
        left_df.join(right_df, ["key", "salt"]).groupBy("key", "salt").count()
    )
    sizes = [group["count"] for group in groups]
    assert sum(sizes) == 3000 and max(sizes) < 150


def test_planar_measures_of_geometry_collection(layer):
    shape = S.collection(
        S.box(0, 0, 3, 4), S.from_wkt("LINESTRING(0 0,3 4)"), S.point(9, -1)
    )
    measures = (
        G.planar_area(),
        G.planar_length(),
        G.position_count(),
        G.ring_count(),
        G.bounds(),
    )
    *values, bbox = G.decode_geometry(layer(shape)).select(*measures).first()
    assert values == close([12, 19, 8, 1]) and tuple(bbox) == (0, -1, 9, 4)
