"""Compute exact counts and sums of the points within a radius or a bounding box.

Each query is joined only to the few point blocks it may intersect, and fully contained blocks are
answered from their precomputed totals. Pairs of nearby points are never materialized.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, struct

from landloom.functions.geometry import eval_once
from landloom.functions.sphere import SPOT, VECTOR, chord_length, with_unit_vector
from landloom.kernels.nearness import iter_candidate_distances
from landloom.operators.batches import table_to_matrix
from landloom.operators.blocks import POINTS_PER_BLOCK, BlockIndex
from landloom.operators.sizing import repartition_by_row_count

_SUM_COLUMNS = ["count", "total"]


def _sum_sql(values: str) -> str:
    return f"aggregate({values}, 0L, (so_far, value) -> so_far + value)"


def _sum_in_radius(limit: float, searches: pa.Table, spots: pa.Table) -> pa.Table:
    values = table_to_matrix(spots, _SUM_COLUMNS)
    sums = np.zeros((len(_SUM_COLUMNS), len(searches)), np.int64)

    def accumulate_and_prune(query_idx, candidates, min_sq_dist, max_sq_dist):
        fully_inside = max_sq_dist <= limit
        if fully_inside.any():
            sums[:, query_idx] += values.take(candidates[fully_inside], axis=1).sum(
                axis=1, keepdims=True
            )
        return (min_sq_dist <= limit) & ~fully_inside

    batches = iter_candidate_distances(
        table_to_matrix(searches, VECTOR),
        table_to_matrix(spots, VECTOR),
        accumulate_and_prune,
    )
    for query_idx, candidates, sq_dist in batches:
        inside = (sq_dist <= limit).astype(np.int64)
        sums[:, query_idx] += np.einsum(
            "ij,kj->ki", inside, values.take(candidates, axis=1)
        )
    return pa.table(
        [*searches.select(SPOT).columns, *sums], [*SPOT, *_SUM_COLUMNS]
    ).filter(sums[0] > 0)


def aggregate_within_radius(
    points: DataFrame, radius_m: float, block: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Add ``near_count`` and ``near_total`` to rows of (id, lon, lat, weight).

    These are the count and total weight of the points within ``radius_m`` metres on the sphere,
    including the point itself. Points with identical coordinates are pre-aggregated into one *spot*.
    """
    chord = chord_length(radius_m)
    aggs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    point_measures = points.selectExpr("id", *SPOT, "1L AS count", "weight AS total")
    spots = point_measures.groupBy(*SPOT).agg(F.min("id").alias("id"), *aggs)
    block_aggs = {name: (_sum_sql(f"points.{name}"), F.sum) for name in _SUM_COLUMNS}
    index = BlockIndex(with_unit_vector(spots), VECTOR, block, block_aggs)
    neighbours = index.neighbours(chord, whole_boxes=True)
    schema = "lon double, lat double, count long, total long"
    partial_sums = index.compare(
        neighbours, chord, partial(_sum_in_radius, chord**2), schema
    )

    contained = neighbours.dropna(subset="whole").select("home_id", "whole.*")
    block_sums = (
        contained.groupBy(col("home_id").alias("box_id"))
        .agg(*aggs)
        .join(index.rows, "box_id")
    )
    block_sums = block_sums.select(explode("points").alias("p"), *_SUM_COLUMNS).select(
        "p.lon", "p.lat", *_SUM_COLUMNS
    )
    totals = (
        partial_sums.union(block_sums)
        .groupBy(*SPOT)
        .agg(*aggs)
        .toDF(*SPOT, "near_count", "near_total")
    )
    return points.join(totals.hint("merge"), SPOT)


def aggregate_within_boxes(
    query_boxes: DataFrame, points: DataFrame, block: int = 256
) -> DataFrame:
    """Return ``id``, ``count``, ``total`` and ``top_id`` for the points strictly inside each box.

    Query boxes are rows of (id, xmin, ymin, xmax, ymax); several disjoint boxes may share an id.
    Points are rows of (id, lon, lat, weight). The top point has the highest weight, with ties
    broken by lowest id. Boxes that contain no points may be omitted.
    """

    def within_box_sql(west, south, east, north):
        return f"xmin < {west} AND ymin < {south} AND {east} < xmax AND {north} < ymax"

    block_aggs = {
        "n_points": ("bigint(size(points))", F.sum),
        "total": (_sum_sql("points.weight"), F.sum),
        "top": (
            "array_min(transform(points, p -> struct(~p.weight AS lightness, p.id)))",
            F.min,
        ),
    }
    index = BlockIndex(points.select("id", *SPOT, "weight"), SPOT, block, block_aggs)
    matched_blocks = index.boxes.covering(
        repartition_by_row_count(query_boxes, ["id"], rows_per_task=20_000),
        meets=expr(within_box_sql("lon_max", "lat_max", "lon_min", "lat_min")),
        holds=expr(within_box_sql("lon_min", "lat_min", "lon_max", "lat_max")),
    )
    points_inside = expr(
        f"filter(points, p -> {within_box_sql('p.lon', 'p.lat', 'p.lon', 'p.lat')})"
    )
    partial_totals = struct(
        *(expr(sql).alias(name) for name, (sql, _) in block_aggs.items())
    )
    return (
        matched_blocks.join(index.rows, "box_id", "left")
        .withColumn("points", eval_once(points_inside))
        .select("id", coalesce("whole", partial_totals).alias("found"))
        .groupBy("id")
        .agg(
            *(
                agg_fn(f"found.{name}").alias(name)
                for name, (_, agg_fn) in block_aggs.items()
            )
        )
        .selectExpr("id", "n_points AS count", "total", "top.id AS top_id")
    )
