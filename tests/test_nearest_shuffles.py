"""The nearest-neighbour search shuffles little data and returns exact results for edge cases."""

import numpy as np

from landloom.operators.nearest import knn_join
from tests.support.earth import haversine_distances
from tests.support.plans import stage_totals

POINT_SCHEMA = "id long, lon double, lat double"


def test_coordinates_are_shuffled_without_unit_vectors(spark):
    def generate_points(count, seed):
        coord_exprs = f"rand({seed}) * 40 AS lon", f"rand({seed + 100}) * 40 AS lat"
        return spark.range(0, count, 1, 4).selectExpr("id", *coord_exprs)

    with stage_totals(spark) as metrics:
        assert (
            len(
                knn_join(
                    generate_points(500, 1), generate_points(40_000, 11), 3
                ).collect()
            )
            == 1500
        )
    # Each target is shuffled at most four times, as an ID and two doubles.
    assert 0 < metrics["shuffleWriteBytes"] < 40_000 * 4 * 30


def test_null_and_duplicate_ids_get_one_ranking_per_id(spark, as_on_a_cluster):
    origins = [
        (None, 1.2, 1.3),
        (None, 5.1, 2.4),
        (1, 3.3, 3.1),
        (1, 0.2, 4.1),
        (3, -179.0, -80.0),
    ]
    origins += [(2, 2.2, 2.1)] * 2
    targets = [(key, float(key % 7), float(key // 7 % 6)) for key in range(50)]
    target_coords = np.array([target[1:] for target in targets])
    expected = set()
    for key in (None, 1, 2, 3):
        distances = (
            haversine_distances(coords, target_coords).round(3).tolist()
            for origin_id, *coords in origins
            if origin_id == key
        )
        nearest = sorted(
            pair for metres in distances for pair in zip(metres, range(50))
        )[:3]
        expected |= {(key, rank, match) for rank, (_, match) in enumerate(nearest, 1)}
    origins, targets = (
        spark.createDataFrame(rows, POINT_SCHEMA) for rows in (origins, targets)
    )
    actual = knn_join(origins, targets, 3, 8).select("id", "rank", "match").collect()
    assert len(actual) == len(expected) and set(actual) == expected


def test_returns_no_rows_when_either_side_is_empty(spark):
    point_df = spark.createDataFrame([(1, 0.0, 0.0)], POINT_SCHEMA)
    assert knn_join(point_df, point_df.limit(0), 3).isEmpty()
    assert knn_join(point_df.limit(0), point_df, 3).isEmpty()
