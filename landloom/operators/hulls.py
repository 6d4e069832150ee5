"""Convex hulls of groups of points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, flatten, lit, pmod

from landloom.functions.geometry import POSITIONS_TYPE, make_geometry
from landloom.kernels.ragged import (
    factorize,
    field_matrix,
    list_lengths,
    parent_indices,
    pack_lists,
    pack_structs,
    run_starts,
)
from landloom.kernels.segments import orientation
from landloom.operators.batches import table_to_matrix, cluster_by_key, flat_map_batches

_MERGE_FANOUT = 256


def compute_hull_vertices(group: np.ndarray, xy: np.ndarray) -> pa.Array:
    """Return the convex hull vertices of each group, in counter-clockwise order.

    Uses the monotone chain algorithm: sort points by x and repeatedly remove those that do not
    make a left turn, leaving the lower hull. Repeating in reverse order gives the upper hull.
    """

    def compute_half_hull(chain):
        while True:
            inner = np.flatnonzero(group[chain[:-2]] == group[chain[2:]]) + 1
            turn = orientation(
                *(xy.take(chain[inner + offset], axis=0) for offset in (-1, 0, 1))
            )
            if (turn > 0).all():
                return chain, inner
            chain = np.delete(chain, inner[turn <= 0])

    unique_indices = factorize(group, *xy.T)[1]
    (lower, _), (upper, inner) = compute_half_hull(unique_indices), compute_half_hull(
        unique_indices[::-1]
    )
    vertices = np.append(lower, upper[inner])
    vertices = vertices[np.argsort(group[vertices], kind="stable")]
    return pack_lists(np.bincount(group[vertices]), pack_structs(xy[vertices], "xy"))


def build_hull_geometries(df: DataFrame) -> DataFrame:
    """Replace the hull vertices in ``corners`` with a decoded point, line or polygon geometry."""
    dim_sql = "least(size(corners) - 1, 2)"
    path_sql = "if(size(corners) > 2, array_append(corners, corners[0]), corners)"
    geometry_type = expr(f"array('Point', 'LineString', 'Polygon')[{dim_sql}]")
    parts = expr(
        f"array(struct(tinyint({dim_sql}) AS dim, array({path_sql}) AS rings))"
    )
    return df.withColumn("geometry", make_geometry(geometry_type, parts)).drop(
        "corners"
    )


def _merge_hull_vertices(batch):
    group = parent_indices(list_lengths(batch["corners"]))
    positions = batch["corners"].flatten()
    return np.arange(len(batch)), compute_hull_vertices(
        group, field_matrix(positions, "xy")
    )


def convex_hulls(points: DataFrame, key: str) -> DataFrame:
    """Return ``n_points`` and the decoded hull ``geometry`` of each key's points (lon, lat).

    Merging partial hulls gives the exact hull, so each batch is first reduced to its hull vertices.
    These are merged in two stages, the first one salted, so no task processes all of a large group.
    """

    def compute_partial_hulls(batch):
        is_group_start = run_starts(batch[key].to_numpy(zero_copy_only=False))
        group = np.cumsum(is_group_start) - 1
        xy = table_to_matrix(batch, ["lon", "lat"]).T.copy()
        return (
            np.flatnonzero(is_group_start),
            np.bincount(group),
            compute_hull_vertices(group, xy),
        )

    def merge_hulls(grouped):
        vertices = flatten(collect_list("corners")).alias("corners")
        aggregated = grouped.agg(F.sum("n_points").alias("n_points"), vertices)
        return flat_map_batches(
            aggregated,
            _merge_hull_vertices,
            f"corners {POSITIONS_TYPE}",
            [key, "n_points"],
        )

    clustered = cluster_by_key(points.select(key, "lon", "lat"), key)
    partial_hulls = flat_map_batches(
        clustered,
        compute_partial_hulls,
        f"n_points long, corners {POSITIONS_TYPE}",
        [key],
    )
    salt = pmod(F.hash("corners"), lit(_MERGE_FANOUT)).alias("salt")
    return build_hull_geometries(
        merge_hulls(merge_hulls(partial_hulls.groupBy(key, salt)).groupBy(key))
    )
