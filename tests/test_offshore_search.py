"""Finding uncovered points and their nearest shapes shuffles little, with or without broadcast."""

import pytest
from pyspark.sql.functions import lit

from landloom.operators.boxes import BoxTree
from landloom.operators.cover import cover_anti_join
from landloom.operators.distances import find_nearest_shapes
from tests.support import shapes as S
from tests.support.plans import get_plan_metrics


def test_box_tree_does_not_shuffle_queries_once_per_child_box(spark, configure):
    configure({"spark.landloom.broadcastBytes": "-1"})
    leaves_df = spark.range(64).selectExpr(
        "id AS box_id", "id / 1 AS x_min", "id + 0.25d AS x_max"
    )
    queries_df = spark.range(1000).selectExpr(
        "id", "id % 64 + 0.125d AS x", "100d AS reach"
    )
    result_df = (
        BoxTree(leaves_df, ["x"], {})
        .near(queries_df, lit(True), 0.0)
        .select("id", "box_id")
    )
    assert sorted(result_df.collect()) == [(n, n % 64) for n in range(1000)]
    assert sum(get_plan_metrics(result_df, "Exchange", "shuffleRecordsWritten")) < 5000


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_uncovered_points_match_lowest_id_among_duplicate_shapes(
    spark, configure, broadcast_bytes
):
    configure({"spark.landloom.broadcastBytes": broadcast_bytes})
    boxes = [S.box(20.01, 0.01, 20.04, 0.04), *[S.box(1, 1, 7, 7)] * 2]
    layer_df = spark.createDataFrame(
        [*enumerate(map(S.to_wkb, boxes))], "id long, geometry binary"
    )
    coords = [(2.0, 2.0), (7.0, 3.0), (20.02, 0.02), (7.125, 3.0), (50.0, 50.0)]
    rows = [(key, *xy) for key, xy in enumerate(coords)]
    uncovered_df = cover_anti_join(
        spark.createDataFrame(rows, "id long, lon double, lat double"), layer_df
    )
    assert sorted(uncovered_df.collect()) == rows[3:]
    assert find_nearest_shapes(uncovered_df, layer_df, 0.25).collect() == [
        (3, 0.125, 1)
    ]
