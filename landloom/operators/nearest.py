"""Exact k-nearest-neighbour (kNN) join for points on the sphere."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landloom.functions.sphere import (
    EARTH_RADIUS_M,
    SPOT,
    VECTOR,
    UNIT_VECTOR_SQL,
    with_unit_vector,
)
from landloom.kernels.nearness import iter_candidate_distances, filter_candidate_pairs
from landloom.kernels.ragged import run_starts
from landloom.operators.batches import table_to_matrix
from landloom.operators.blocks import POINTS_PER_BLOCK, BlockIndex
from landloom.operators.boxes import SEARCHES_PER_TASK
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import top_per_group
from landloom.operators.sizing import repartition_by_row_count
from landloom.session import run_concurrently

# Distances are ranked in millimetres, so a point up to two millimetres farther may still tie.
_TIE_TOLERANCE = 0.002 / EARTH_RADIUS_M
# Exceeds the distance between any two unit vectors.
_UNBOUNDED_RADIUS = 3.0


def _knn_in_block(k: int, searches: pa.Table, targets: pa.Table) -> pa.Table:
    """Return the k nearest targets of each query point, including ties.

    Only the first row of each query carries its updated search radius, ``reach``.
    """
    query_vectors = table_to_matrix(searches, VECTOR)
    target_vectors = table_to_matrix(targets, VECTOR)
    radius = searches["reach"].to_numpy().copy()

    def kth_distance(sq_distances):
        if sq_distances.shape[-1] < k:
            return _UNBOUNDED_RADIUS
        return np.sqrt(np.partition(sq_distances, k - 1)[..., k - 1]) + _TIE_TOLERANCE

    def is_candidate(indices, _, min_sq_distances, max_sq_distances):
        return (
            min_sq_distances
            <= min(kth_distance(max_sq_distances), radius[indices].max()) ** 2
        )

    def select_nearest(indices, sq_distances):
        radius[indices] = np.minimum(radius[indices], kth_distance(sq_distances))
        return sq_distances <= radius[indices, None] ** 2

    query_idx, target_idx = filter_candidate_pairs(
        iter_candidate_distances(query_vectors, target_vectors, is_candidate),
        select_nearest,
    )
    a = query_vectors[:, query_idx]
    b = target_vectors[:, target_idx]
    angle = 2 * np.arctan2(np.linalg.norm(a - b, axis=0), np.linalg.norm(a + b, axis=0))
    ids = searches["id"].take(query_idx), targets["id"].take(target_idx)
    distance_m = (angle * EARTH_RADIUS_M).round(3)
    updated_radius = pa.array(radius[query_idx], mask=~run_starts(query_idx))
    return pa.table(
        [*ids, distance_m, updated_radius], ["id", "match", "distance_m", "reach"]
    )


def _tighten_search_radius(searches: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Set each query's ``reach`` to the minimum for its id, repartitioning by id in one shuffle."""
    radii_df = matches_df.select("id", "reach").dropna(subset="reach")
    combined_df = repartition_by_row_count(
        searches.unionByName(radii_df, allowMissingColumns=True),
        ["id"],
        SEARCHES_PER_TASK,
    )
    min_radius = F.min("reach").over(Window.partitionBy("id"))
    return combined_df.withColumn("reach", min_radius).dropna(subset=SPOT)


def knn_join(
    origins: DataFrame, targets: DataFrame, k: int, block_size: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Join each origin to its k nearest targets on the sphere, with no distance limit.

    Both inputs have columns (id, lon, lat). Returns ``id``, ``match``, ``distance_m`` and ``rank``,
    ranked by distance in whole millimetres and then by target id.

    Among targets with identical coordinates, only the k lowest ids are candidates. The first pass
    searches the blocks whose bounding box contains the origin. This is usually sufficient, and
    otherwise bounds the radius of a second pass over nearby blocks. Coordinates are shuffled in
    degrees and converted to unit vectors afterwards.
    """
    candidates_df = top_per_group(targets.select("id", *SPOT), SPOT, ["id"], k).drop(
        "rank"
    )
    block_index, searches = run_concurrently(
        origins.sparkSession,
        lambda: BlockIndex(candidates_df, VECTOR, block_size, derived=UNIT_VECTOR_SQL),
        lambda: checkpoint(origins.select("id", *SPOT)).withColumn(
            "reach", lit(_UNBOUNDED_RADIUS)
        ),
    )
    is_inside_box = block_index.boxes.least_distance() == 0

    def search_blocks(probes_df):
        return block_index.visit(
            probes_df.select("id", *SPOT, "reach", "box_id"),
            partial(_knn_in_block, k),
            "id long, match long, distance_m double, reach double",
        )

    first_pass_df = checkpoint(
        search_blocks(
            block_index.boxes.meeting(with_unit_vector(searches), is_inside_box)
        )
    )
    bounded_df = with_unit_vector(_tighten_search_radius(searches, first_pass_df))
    nearby_df = block_index.boxes.near(
        bounded_df, col("n_points") >= k, _TIE_TOLERANCE, is_dealt=True
    )
    second_pass_df = search_blocks(checkpoint(nearby_df.filter(~is_inside_box)))
    return top_per_group(
        first_pass_df.union(second_pass_df).drop("reach"),
        ["id"],
        ["distance_m", "match"],
        k,
    )
