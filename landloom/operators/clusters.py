"""Distance-based (DBSCAN-style) clustering of points on the sphere.

Points are deduplicated by position, and each distinct position is a *spot*. Neighbouring blocks of
spots are then compared, with each pair of blocks emitting at most one link per spot. The clusters
are the connected components of those links.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    sequence,
    xxhash64,
)

from landloom.functions.sphere import SPOT, VECTOR, chord_length, with_unit_vector
from landloom.kernels.nearness import iter_candidate_distances, filter_candidate_pairs
from landloom.kernels.ragged import component_roots
from landloom.operators.batches import table_to_matrix
from landloom.operators.blocks import POINTS_PER_BLOCK, BlockIndex
from landloom.operators.columns import existing_columns
from landloom.operators.graph import connected_components
from landloom.operators.lineage import checkpoint

# Encode the high and low 32 bits of ``kind`` as two extra axes, scaled so that points of different
# kinds are never within the search radius.
_KIND_AXES = {
    "kind_high": "4d * shiftright(kind, 32)",
    "kind_low": f"4d * (kind & {2**32 - 1})",
}


def _spanning_links(
    axes: list, limit: float, searches: pa.Table, cores: pa.Table
) -> np.ndarray:
    """Return a spanning forest of the pairs within the radius, with at most one link per spot."""
    ids, node = np.unique(np.append(searches["id"], cores["id"]), return_inverse=True)
    search_nodes, core_nodes = np.split(node, [len(searches)])
    root = np.arange(len(ids))

    def merge_components(a, b):
        root[:] = component_roots(len(root), root[a], root[b])[root]

    def needs_exact_check(members, candidates, min_sq_dist, max_sq_dist):
        if (max_sq_dist <= limit).any():
            linked_nodes = np.append(
                search_nodes[members], core_nodes[candidates[max_sq_dist <= limit]]
            )
            merge_components(linked_nodes, np.full_like(linked_nodes, linked_nodes[0]))
        roots = root[search_nodes[members]]
        connected = (roots == roots[0]).all() & (
            root[core_nodes[candidates]] == roots[0]
        )
        return (min_sq_dist <= limit) & ~connected

    batches = iter_candidate_distances(
        table_to_matrix(searches, axes), table_to_matrix(cores, axes), needs_exact_check
    )
    search_idx, core_idx = filter_candidate_pairs(
        batches, lambda _, sq_dist: sq_dist <= limit
    )
    merge_components(search_nodes[search_idx], core_nodes[core_idx])
    return np.array([ids, ids[root]])[:, ids != ids[root]]


def _find_links_in_radius(
    axes: list, limit: float, searches: pa.Table, spots: pa.Table
) -> pa.Table:
    """Link core searches with ``_spanning_links``, and non-core ones to every core in the radius."""
    is_core = searches["core"].to_numpy()
    cores = spots.filter(spots["core"])
    core_links = _spanning_links(axes, limit, searches.filter(is_core), cores)

    def needs_exact_check(members, candidates, min_sq_dist, max_sq_dist):
        return min_sq_dist <= limit

    non_core = searches.filter(~is_core)
    batches = iter_candidate_distances(
        table_to_matrix(non_core, axes), table_to_matrix(cores, axes), needs_exact_check
    )
    search_idx, core_idx = filter_candidate_pairs(
        batches, lambda _, sq_dist: sq_dist <= limit
    )
    a, b = np.hstack(
        [
            core_links,
            [non_core["id"].to_numpy()[search_idx], cores["id"].to_numpy()[core_idx]],
        ]
    )
    return pa.table({"a": a, "b": b, "core": np.arange(len(a)) < core_links.shape[1]})


def prune_isolated_points(
    points: DataFrame, kind_col: str, radius_m: float
) -> DataFrame:
    """Cheaply drop most points (id, lon, lat) with no neighbour of the same kind within the radius.

    Each point is counted in the few coarse cells that its search radius touches. A point that is
    the only one counted in its own cell is guaranteed to be isolated.
    """
    chord_radius = chord_length(radius_m)

    def cell_index(axis, offset=0.0):
        return floor((col(axis) + offset) / (16 * chord_radius))

    vectors = exploded = with_unit_vector(points)
    for axis in VECTOR:
        cells = sequence(
            cell_index(axis, -chord_radius), cell_index(axis, chord_radius)
        )
        exploded = exploded.withColumn(axis, explode(cells))
    shared_cells = (
        exploded.groupBy(xxhash64(kind_col, *VECTOR).alias("_cell"))
        .count()
        .filter("count > 1")
    )
    keyed_points = vectors.withColumn(
        "_cell", xxhash64(kind_col, *map(cell_index, VECTOR))
    )
    return keyed_points.join(shared_cells, "_cell", "left_semi").select(*points.columns)


def dbscan_clusters(
    points: DataFrame, radius_m: float, block: int = POINTS_PER_BLOCK
) -> DataFrame:
    """Add a DBSCAN ``cluster`` label to rows of (id, lon, lat, core).

    Core points connected by hops of at most ``radius_m`` metres form a cluster, labelled with its
    lowest id. A non-core point gets the lowest label within the radius, or null; such points must
    have few core neighbours. Points that differ in the optional long column ``kind`` are never linked.
    """
    chord_radius = chord_length(radius_m)
    kind_cols = existing_columns(points, ["kind"])
    kind_axes = (
        {axis: expr(sql) for axis, sql in _KIND_AXES.items()} if kind_cols else {}
    )
    spot_keys = [*kind_cols, "core", *SPOT]
    axes = [*VECTOR, *kind_axes]
    spots = checkpoint(points.groupBy(*spot_keys).agg(F.min("id").alias("id")))
    blocks = BlockIndex(
        with_unit_vector(spots).withColumns(kind_axes),
        axes,
        block,
        sort_first=kind_cols,
    )
    find_links = partial(_find_links_in_radius, axes, chord_radius**2)
    schema = "a long, b long, core boolean"
    links = checkpoint(
        blocks.compare(
            blocks.neighbours(chord_radius), chord_radius, find_links, schema
        )
    )

    components = connected_components(links.filter("core"))
    core_spots = spots.filter("core").selectExpr("id AS node", *spot_keys)
    border_spots = spots.join(
        links.filter("NOT core").selectExpr("a AS id", "b AS node"), "id"
    )
    clusters = (
        core_spots.union(border_spots.select(*core_spots.columns))
        .join(components, "node", "left")
        .groupBy(*spot_keys)
        .agg(F.min(coalesce("component", "node")).alias("cluster"))
    )
    return points.join(clusters.hint("merge"), spot_keys, "left")
