"""Skew, large geometries, long table histories and dirty data change the plan, not the result."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from landloom.functions import geometry as G
from landloom.functions.sphere import VECTOR, with_unit_vector
from landloom.kernels import faces
from landloom.operators import natural_breaks, zones
from landloom.operators.adjacency import AdjacencyGraph
from landloom.operators.borders import simplify_borders
from landloom.operators.combine import dissolve
from landloom.operators.cover import PAIRS_PER_TASK, cover_join, sum_points_by_shape
from landloom.operators.features import MAX_PROPERTY_NAMES, with_property_columns
from landloom.operators.labels import compute_label_points
from landloom.operators.prediction import predict_naive_bayes
from landloom.operators.ring_checks import validate_rings
from landloom.operators.simplify import simplify_shapes
from landloom.operators.validity import make_valid
from landloom.sources.stored import KeyedTable
from tests.support import shapes as S
from tests.support.plans import get_plan_metrics


def _create_layer(spark, *shapes):
    return spark.createDataFrame(
        [*enumerate(map(S.to_wkb, shapes))], "id long, geometry binary"
    )


def test_skewed_cell_with_duplicate_geometries_is_split_across_tasks(spark, configure):
    configure(
        {
            "spark.landloom.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    duplicates_df = _create_layer(spark, *[S.box(0, 0, 0.25, 0.25)] * 1000)
    points_df = spark.range(4000).selectExpr(
        "id AS point", "id % 2 / 10 AS lon", "0.1d AS lat"
    )
    pairs_df = cover_join(points_df, duplicates_df).select(
        spark_partition_id().alias("task")
    )
    pair_counts = [row["count"] for row in pairs_df.groupBy("task").count().collect()]
    assert sum(pair_counts) == 4_000_000 and max(pair_counts) < 3 * PAIRS_PER_TASK
    totals_df = sum_points_by_shape(
        points_df, duplicates_df, n=lit(1), total=col("point")
    )
    assert sorted(totals_df.collect()) == [
        (key, 4000, sum(range(4000))) for key in range(1000)
    ]


def test_hops_avoid_pairwise_links_when_many_polygons_share_an_edge(spark):
    # Three squares in a row, plus triangles that all share the edge between the first two.
    squares = [S.box(x, 0, x + 1, 1) for x in range(3)]
    triangles = [
        S.from_wkt(f"POLYGON((1 0,1 1,-1 {2 + n / 100},1 0))") for n in range(3000)
    ]
    adjacency = AdjacencyGraph(_create_layer(spark, *squares, *triangles), "id")
    assert adjacency._routes().links.count() == 2 * 3002 + 2
    result_df = adjacency.hops_from(spark.range(2, 3)).select("id", "hops", "origin")
    expected = [
        (0, 2, 2),
        (1, 1, 2),
        (2, 0, 2),
        *((key, 2, 2) for key in range(3, 3003)),
    ]
    assert sorted(result_df.collect()) == expected


def test_million_vertex_polygon_is_validated_across_multiple_tasks(spark):
    # A circle with one vertex moved beyond the opposite side, causing a self-intersection.
    angle = "i % 1000000 * 2e-6 * pi()"
    radius = "if(i = 123456, -2, 1)"
    vertex_expr = f"struct({radius} * cos({angle}) AS x, {radius} * sin({angle}) AS y)"
    ring = expr(f"transform(sequence(int(id), 1000000), i -> {vertex_expr})")
    errors_df = validate_rings(
        spark.range(1).select(
            col("id").alias("shape"), G.polygon(ring).alias("geometry")
        )
    )
    assert [row.fault for row in errors_df.collect()] == ["edges cross"]
    blocks_fetched = get_plan_metrics(errors_df, "Exchange", "localBlocksFetched")
    shuffled_rows = get_plan_metrics(errors_df, "Exchange", "shuffleRecordsWritten")
    assert (
        max(shuffled_rows) > 1_000_000
        and blocks_fetched[shuffled_rows.index(max(shuffled_rows))] >= 4
    )


def test_make_valid_skips_valid_geometries_and_flags_failed_repairs(spark, monkeypatch):
    monkeypatch.setattr(faces, "MAX_NODING_PASSES", 2)
    bow_tie = S.from_wkt("POLYGON((0 0,4 4,4 0,0 4,0 0))")
    hole_outside_shell = S.from_wkt("POLYGON((0 0,4 0,4 4,0 0),(5 5,6 5,6 6,5 5))")
    result_df = make_valid(
        _create_layer(spark, S.box(0, 0, 1, 1), bow_tie, hole_outside_shell).coalesce(1)
    )
    flags = sorted(result_df.select("id", "repaired", "is_invalid").collect())
    assert flags == [(0, False, False), (1, True, True), (2, True, False)]


def test_extreme_coordinates_do_not_hang_or_fail_jobs(spark):
    rings = [
        ring
        for extreme in (1e15, 1e160, 1e308)
        for ring in (
            [[0, 0], [1, 0], [extreme, extreme], [0.5, 1], [0, 1], [0, 0]],
            [
                [-extreme, -extreme],
                [extreme, extreme],
                [extreme, -extreme],
                [-extreme, extreme],
                [-extreme, -extreme],
            ],
        )
    ]
    extreme_polygons = ({"type": "Polygon", "coordinates": [ring]} for ring in rings)
    layer_df = _create_layer(spark, S.box(0, 0, 2, 2), *extreme_polygons).coalesce(1)
    assert min(compute_label_points(layer_df, 1e-9).collect()) == (0, 1, 1, 1)
    assert min(dissolve(layer_df, "id").collect())[:4] == (0, 1, 4, 8)
    repaired_df = make_valid(layer_df)
    assert [row.repaired for row in sorted(repaired_df.collect())][:3] == [
        False,
        False,
        True,
    ]
    assert len(simplify_shapes(repaired_df).collect()) == 7


def test_key_lookup_scan_stays_bounded_as_table_grows(spark, tmp_path):
    rows_read = []
    for size in (100_000, 1_000_000):
        table = KeyedTable(spark, f"{tmp_path}/{size}", ["id"], max_upserts=2)
        table.upsert(spark.range(size).withColumn("step", lit(0)))
        base_segment = table.record()["segments"][0]
        for step in range(1, 6):
            table.upsert(spark.range(step, step + 2).withColumn("step", lit(step)))
        assert (
            table.record()["segments"][0] == base_segment
            and len(table.record()["segments"]) <= 3
        )
        result_df = table.rows(
            among=spark.createDataFrame(zip([3, size // 2, size - 1]), "id long")
        )
        assert dict(result_df.collect()) == {3: 3, size // 2: 0, size - 1: 0}
        rows_read.append(
            sum(get_plan_metrics(result_df, "Scan parquet", "numOutputRows"))
        )
    assert 0 < max(rows_read) < 10_000


def test_naive_bayes_predicts_every_row_with_high_cardinality_labels(spark):
    label_expr = (
        "if(id < 1300, concat('misspelt ', id), concat('class ', id % 3)) AS label"
    )
    predictions_df = predict_naive_bayes(
        spark.range(9000).selectExpr("id", "id % 3 AS size", label_expr),
        ["size"],
        "label",
    )
    assert (
        predictions_df.filter(
            "predicted = concat('class ', size) AND confidence > 0.5"
        ).count()
        == 9000
    )


def test_simplified_border_near_islets_keeps_few_vertices(spark):
    # A slightly curved shoreline, with islets between it and the chord joining its endpoints.
    shore = [[x, 0.004 * (1 - x * x)] for x in np.linspace(-1, 1, 2001).tolist()]
    land = {"type": "Polygon", "coordinates": [[*shore, [0.0, 1.0], shore[0]]]}
    islets = [S.box(x, y - 2e-5, x + 1e-5, y - 1e-5) for x, y in shore[100::450]]
    simplified_df = simplify_borders(
        _create_layer(spark, land, *islets), "id", 0.005
    ).filter("id = 0")
    simplified_land = S.from_wkb(simplified_df.select(G.as_wkb()).first()[0])
    assert len(S.positions(simplified_land)) < 30
    assert not any(
        S.covers(simplified_land, *vertex)
        for islet in islets
        for vertex in S.positions(islet)
    )


@pytest.mark.parametrize("per_pass", [7, 1000])
def test_kmeans_cost_is_at_most_farthest_first_with_poor_initial_centres(
    spark, monkeypatch, per_pass
):
    # Five well-separated clusters, with all but one of the initial centres in the first.
    points_df = spark.range(500).selectExpr(
        "id", "id % 5 * 20 + id / 1e3 AS lon", "id % 7 / 1e2 AS lat"
    )
    vectors = np.array(with_unit_vector(points_df).select(VECTOR).collect())
    monkeypatch.setattr(
        zones, "_starting_centres", lambda *_: vectors[[0, 150, 300, 450, 3]].T
    )
    monkeypatch.setattr(zones, "FARTHEST_PER_PASS", per_pass)
    min_sq_dist = ((vectors - vectors[0]) ** 2).sum(axis=1)
    for _ in range(4):
        min_sq_dist = np.minimum(
            min_sq_dist, ((vectors - vectors[min_sq_dist.argmax()]) ** 2).sum(axis=1)
        )
    centres_df = (
        zones.kmeans_zones(points_df, 5)
        .orderBy("id")
        .selectExpr("centre_lon lon", "centre_lat lat")
    )
    centres = np.array(with_unit_vector(centres_df).select(VECTOR).collect())
    assert ((vectors - centres) ** 2).sum() <= min_sq_dist.sum()


def test_natural_breaks_refines_only_bins_with_approximation_error(spark, monkeypatch):
    monkeypatch.setattr(natural_breaks, "FIRST_BINS", 4)
    monkeypatch.setattr(natural_breaks, "NARROWED_BINS", 3)
    values_df = spark.range(30).selectExpr(
        "array(1000000, 1001000, 900000000)[int(id % 3)] + id % 2 AS v"
    )
    classes_df = natural_breaks.classify_natural_breaks(values_df, "v", 3)
    assert sorted(row.low for row in classes_df.collect()) == [
        1_000_000,
        1_001_000,
        900_000_000,
    ]


def test_properties_beyond_column_limit_are_kept_in_other_properties(spark):
    wide_properties = {f"p{number:05d}": number for number in range(60_000)}
    rows = [
        (1, 0, json.dumps(wide_properties)),
        (2, 0, '{"zone": "a"}'),
        (2, 1, '{"zone": "b"}'),
    ]
    features_df = spark.createDataFrame(
        rows, "file_id long, pos int, properties string"
    )
    layer_df = with_property_columns(
        features_df.selectExpr("*", "'' AS crs", "'' AS geometry")
    )
    assert len(layer_df.columns) == MAX_PROPERTY_NAMES + 5
    wide_row, *normal_rows = sorted(
        layer_df.select("file_id", "zone", "p00007", "other_properties").collect()
    )
    assert [tuple(row) for row in normal_rows] == [
        (2, "a", None, None),
        (2, "b", None, None),
    ]
    assert wide_row.p00007 == 7
    assert json.loads(wide_row.other_properties) == dict(
        list(wide_properties.items())[MAX_PROPERTY_NAMES - 1 :]
    )
