"""Test that approximations and model predictions stay within their documented error bounds."""

import logging
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from landloom.operators.natural_breaks import classify_natural_breaks
from landloom.operators.prediction import predict_naive_bayes, predict_smoothed_means
from landloom.operators.zones import kmeans_zones
from landloom.plain_sql import prepend_view_definitions
from landloom.plans import estimates, web_map
from tests.support.compare import close, collect, index_by_key
from tests.support.earth import unit_vectors


def _min_classification_error(values: list[int], num_classes: int) -> float:
    distinct, weights = np.unique(np.log10(values), return_counts=True)
    cum_count, cum_sum, cum_squares = (
        np.append(0, np.cumsum(weights * distinct**power)) for power in range(3)
    )
    min_sse = np.append(0, np.full(len(distinct), np.inf))
    for _ in range(num_classes):
        for end in range(len(distinct), 0, -1):
            count = cum_count[end] - cum_count[:end]
            total = cum_sum[end] - cum_sum[:end]
            last_class_sse = cum_squares[end] - cum_squares[:end] - total**2 / count
            min_sse[end] = (min_sse[:end] + last_class_sse).min()
    return min_sse[-1]


def test_natural_breaks(run, table):
    values = [row["pop_max"] for row in table("cities") if (row["pop_max"] or 0) > 0]
    classes = sorted(run(estimates.natural_breaks), key=lambda row: row["min_pop"])
    assert [row["class_index"] for row in classes] == list(range(6))
    assert sum(row["n_cities"] for row in classes) == len(values)
    for row in classes:
        class_values = [
            value for value in values if row["min_pop"] <= value <= row["max_pop"]
        ]
        assert (row["min_pop"], row["max_pop"], row["n_cities"]) == (
            min(class_values),
            max(class_values),
            len(class_values),
        )
        assert row["sse"] == close(np.log10(class_values).var() * len(class_values))
    assert sum(row["sse"] for row in classes) <= 1.01 * _min_classification_error(
        values, 6
    )


def test_natural_breaks_with_fewer_distinct_values_than_classes(spark):
    df = spark.createDataFrame([(5,), (5,), (10**9,), (10**9 + 1,)], "value long")
    result_df = classify_natural_breaks(df, "value", 6).select(
        "class_index", "low", "count", "sse"
    )
    expected = [(0, 5, 2, 0), (1, 10**9, 1, 0), (2, 10**9 + 1, 1, 0)]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_approximate_breaks(run, table):
    by_country = defaultdict(list)
    for row in table("cities"):
        if row["pop_max"] is not None:
            by_country[row["adm0_a3"]].append(row["pop_max"])
    actual = index_by_key(run(estimates.approx_population_breaks), "adm0_a3", "pct")
    assert set(actual) == {
        (code, pct) for code in by_country for pct in (20, 40, 60, 80, 95)
    }
    for (code, pct), row in actual.items():
        values, n = sorted(by_country[code]), len(by_country[code])
        ranks = [
            rank for rank, value in enumerate(values) if value == row["break_value"]
        ]
        assert row["n_cities"] == n
        assert min(abs(rank - pct * (n - 1) // 100) for rank in ranks) <= 0.01 * n + 1


def test_approximate_distinct_device_counts(run, sql):
    exact_query = """
        SELECT if(grouping(region_id) = 0, 'region', 'country') AS level, admin, region_id,
               count(DISTINCT device_id) AS n
        FROM located_fixes JOIN fix_regions USING (point_id) JOIN admin1 USING (region_id)
        WHERE device_id IS NOT NULL
        GROUP BY admin, ROLLUP (region_id)"""
    expected = index_by_key(
        sql(prepend_view_definitions(exact_query)), "level", "admin", "region_id"
    )
    actual = index_by_key(
        run(estimates.approx_devices_per_region), "level", "admin", "region_id"
    )
    assert set(actual) == set(expected)
    for key, row in actual.items():
        assert row["approx_devices"] == pytest.approx(
            expected[key]["n"], rel=0.05, abs=1
        )


def test_approximate_region_counts_differ_only_near_borders(run, sql, usable_regions):
    candidates_query = """
        SELECT region_id, greatest(city_points.pop_max, 0) AS people, gap > 0.005 AS certain
        FROM city_border_distances
        JOIN city_points USING (city_id)
        LEFT JOIN city_regions USING (city_id, region_id)
        WHERE gap <= 0.005 OR city_regions.located"""
    pairs = sql(prepend_view_definitions(candidates_query))
    actual = index_by_key(run(estimates.approx_region_counts), "region_id")
    assert set(actual) == set(usable_regions)
    for region_id, row in actual.items():
        possible = [pair for pair in pairs if pair["region_id"] == region_id]
        certain = [pair for pair in possible if pair["certain"]]
        min_pop, max_pop = (
            sum(pair["people"] for pair in matches) for matches in (certain, possible)
        )
        assert len(certain) <= row["approx_count"] <= len(possible)
        assert min_pop <= row["approx_pop"] <= max_pop


def test_kmeans_zones(run, located_cities):
    actual = index_by_key(run(estimates.city_kmeans), "city_id")
    rows = [actual.pop(city["city_id"]) for city in located_cities]
    assert not actual
    zone_ids = np.array([row["zone"] for row in rows])
    assert list(dict.fromkeys(zone_ids)) == list(range(20))
    zone_centroids = sorted(
        {(row["zone"], row["centre_lon"], row["centre_lat"]) for row in rows}
    )
    assert len(zone_centroids) == 20
    centroids = unit_vectors(np.array(zone_centroids)[:, 1:])
    city_vectors = unit_vectors([city["at"] for city in located_cities])

    def squared_distances(targets):
        return ((city_vectors[:, None] - targets) ** 2).sum(axis=2)

    assigned_costs = squared_distances(centroids)[
        np.arange(len(city_vectors)), zone_ids
    ]
    assert (assigned_costs <= squared_distances(centroids).min(axis=1) + 1e-12).all()
    means = np.array(
        [city_vectors[zone_ids == index].mean(axis=0) for index in range(20)]
    )
    means /= np.linalg.norm(means, axis=1, keepdims=True)
    assert ((city_vectors - means[zone_ids]) ** 2).sum() >= 0.99 * assigned_costs.sum()
    farthest_first = [0]
    while len(farthest_first) < 20:
        farthest_first.append(
            squared_distances(city_vectors[farthest_first]).min(axis=1).argmax()
        )
    assert (
        assigned_costs.sum()
        <= squared_distances(city_vectors[farthest_first]).min(axis=1).sum()
    )


def test_kmeans_with_fewer_distinct_positions_than_zones(spark):
    rows = [(4, 10.0, 10.0), (2, -170.0, 5.0), (9, 10.0, 10.0), (7, 10.00001, 10.0)]
    zones_df = kmeans_zones(
        spark.createDataFrame(rows, "id long, lon double, lat double"), 20
    )
    assert dict(zones_df.select("id", "zone").collect()) == {2: 0, 4: 1, 7: 2, 9: 1}


def test_imputed_populations(run, table, caplog):
    with caplog.at_level(logging.INFO, "landloom"):
        actual = index_by_key(run(estimates.impute_population), "city_id")
    assert "Held-out" in caplog.text and len(actual) == len(table("cities"))
    by_class, model_sse = defaultdict(list), 0.0
    for city in table("cities"):
        row = actual[city["city_id"]]
        is_known = (city["pop_max"] or 0) > 0
        assert row["known"] == is_known and 0 < row["predicted_pop"] < math.inf
        assert row["filled_pop"] == (
            city["pop_max"] if is_known else int(row["predicted_pop"] + 0.5)
        )
        if is_known:
            by_class[city["featurecla"]].append(math.log10(city["pop_max"]))
            model_sse += math.log10(row["predicted_pop"] / city["pop_max"]) ** 2
    baseline_sse = sum(np.var(values) * len(values) for values in by_class.values())
    assert math.sqrt(model_sse) <= 1.05 * math.sqrt(baseline_sse)


def test_predicted_classes(run, table, caplog):
    with caplog.at_level(logging.INFO, "landloom"):
        actual = index_by_key(run(estimates.predict_city_class), "city_id")
    assert "Held-out" in caplog.text and len(actual) == len(table("cities"))
    labels = {city["featurecla"] for city in table("cities")} - {None}
    by_rank = defaultdict(Counter)
    for city in table("cities"):
        row = actual[city["city_id"]]
        assert row["featurecla"] == city["featurecla"]
        assert row["predicted_class"] in labels and 0 <= row["confidence"] <= 1
        if city["featurecla"] is not None:
            by_rank[city["scalerank"]][city["featurecla"]] += 1
    correct_count = sum(
        row["predicted_class"] == row["featurecla"] for row in actual.values()
    )
    assert correct_count >= sum(max(counts.values()) for counts in by_rank.values())


def test_predictions_have_no_target_leakage(spark):
    rows = [(key, "usual", 1.0, "a") for key in range(40)] + [(40, "unique", 9.0, "b")]
    df = spark.createDataFrame(rows, "id long, kind string, size double, label string")
    means = index_by_key(
        collect(predict_smoothed_means(df, ["kind"], "size", [0.1])), "id"
    )
    classes = index_by_key(collect(predict_naive_bayes(df, ["kind"], "label")), "id")
    assert (means[40]["predicted"], classes[40]["predicted"]) == (close(1.0), "a")
    small_sample_df = predict_smoothed_means(
        df.filter("id < 9"), ["kind"], "size", [0.1]
    )
    assert [row["predicted"] for row in collect(small_sample_df)] == [None] * 9


def test_balanced_shards(run, located_cities):
    shards = run(web_map.balanced_map_shards)
    assert sorted(row["shard"] for row in shards) == list(range(64))
    bboxes = np.array(
        [[row[name] for name in ("xmin", "ymin", "xmax", "ymax")] for row in shards]
    )
    low, high = bboxes[:, :2], bboxes[:, 2:]
    overlap = np.minimum(high[:, None], high) - np.maximum(low[:, None], low)
    assert np.array_equal((overlap > 0).all(axis=2), np.eye(64, dtype=bool))
    assert (np.abs(bboxes) <= [180, 90] * 2).all()
    assert (high - low).prod(axis=1).sum() == close(64800)
    coords = np.array([city["at"] for city in located_cities])
    max_ties = max(max(Counter(values).values()) for values in coords.T)
    for row, start, stop in zip(shards, low, high):
        inside = (coords >= start) & ((coords < stop) | (stop == [180, 90]))
        assert row["city_count"] == inside.all(axis=1).sum()
        assert row["city_count"] <= 1.25 * len(coords) / 64 + 2 * max_ties
