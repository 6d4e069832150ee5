"""Voronoi cells: the part of a bounding box that is nearer to one site than to any other.

A neighbour clips a site's cell only if it is nearer to one of the cell's vertices than the site
is, so neighbours (the ``rivals`` column) are found by a radius search from each vertex. Initially
a cell is the whole box and every site is a candidate. Cells are therefore clipped by a sparse
random sample of the sites, then by denser samples, and finally by all sites. Each pass leaves
cells small enough that the next finds few neighbours (Clarkson and Shor, 1989).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, xxhash64

from landloom.functions.geometry import POSITIONS_TYPE
from landloom.functions.projection import WORLD_BOUNDS
from landloom.kernels.nearness import squared_box_distance_bounds, kd_partition
from landloom.kernels.ragged import field_matrix, list_lengths, counts_to_offsets
from landloom.operators.batches import table_to_matrix, flat_map_batches
from landloom.operators.blocks import BlockIndex
from landloom.operators.hulls import compute_hull_vertices, build_hull_geometries
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.sizing import task_count

SITES_PER_BLOCK = 2048
GROWTH_PER_PASS = 64

_AXES = ["lon", "lat"]
_SITES_PER_TASK = 20_000
_CELLS_PER_BATCH = 64
_NEIGHBOUR_COUNT_STEPS = [128, 512]


def _pad_position_lists(position_lists: pa.Array, origins: np.ndarray) -> np.ndarray:
    """Make each non-empty list relative to its origin and pad it by repeating its last position."""
    counts = list_lengths(position_lists)
    indices = counts_to_offsets(counts)[:-1, None] + np.minimum(
        np.arange(counts.max()), counts[:, None] - 1
    )
    return field_matrix(position_lists.flatten(), "xy")[indices] - origins[:, None]


def _clip_by_bisector(cells, neighbour):
    """Clip each padded convex cell to the half-plane nearer to the origin than to its neighbour."""
    offset = (cells * neighbour[:, None]).sum(axis=2) - (neighbour * neighbour).sum(
        axis=1
    )[:, None] / 2
    next_vertices = np.roll(cells, -1, axis=1)
    next_offset = np.roll(offset, -1, axis=1)
    crosses = np.sign(offset) * np.sign(next_offset) < 0
    fraction = offset / np.where(crosses, offset - next_offset, np.inf)
    vertices = np.stack(
        [cells, cells + fraction[..., None] * (next_vertices - cells)], axis=2
    )
    keep_mask = np.stack(
        [(offset <= 0) & (cells != next_vertices).any(axis=2), crosses], axis=2
    )
    keep_mask = keep_mask.reshape(len(cells), -1)
    vertices = vertices.reshape(len(cells), -1, 2)
    counts = keep_mask.sum(axis=1)
    padded_indices = np.minimum(
        np.arange(max(counts.max(), cells.shape[1])), counts[:, None] - 1
    )
    vertex_indices = np.take_along_axis(
        np.argsort(~keep_mask, axis=1, kind="stable"), padded_indices, axis=1
    )
    return np.take_along_axis(vertices, vertex_indices[..., None], axis=1)


def _clip_by_neighbours(cells, neighbours):
    """Clip each cell by its neighbours, nearest first. Return (cells, mask of neighbours used)."""
    half_sq_dist = (neighbours * neighbours).sum(axis=2) / 2
    used = np.zeros(half_sq_dist.shape, bool)
    active = np.arange(len(cells))
    while True:
        can_clip = (
            (cells[active] @ neighbours[active].mT).max(axis=1) > half_sq_dist[active]
        ) & ~used[active]
        active = active[can_clip.any(axis=1)]
        can_clip = can_clip[can_clip.any(axis=1)]
        if not len(active):
            return cells, used
        nearest = np.where(can_clip, half_sq_dist[active], np.inf).argmin(axis=1)
        used[active, nearest] = True
        clipped = _clip_by_bisector(cells[active], neighbours[active, nearest])
        cells = cells[:, np.minimum(np.arange(clipped.shape[1]), cells.shape[1] - 1)]
        cells[active] = clipped


def _find_neighbours_in_block(sites: pa.Table, block: pa.Table) -> pa.Table:
    """Return (site id, neighbour x, neighbour y) for the block's sites that clip each given cell."""
    site_xy = table_to_matrix(sites, _AXES).T
    block_xy = table_to_matrix(block, _AXES).T
    pairs = []
    corners = sites["corners"].combine_chunks()
    for members in kd_partition(site_xy.T, _CELLS_PER_BATCH):
        cells = _pad_position_lists(corners.take(members), site_xy[members])
        min_sq_dist, _ = squared_box_distance_bounds(site_xy[members].T, block_xy.T)
        for candidates in np.split(np.argsort(min_sq_dist), _NEIGHBOUR_COUNT_STEPS):
            # A neighbour more than twice as far as the farthest vertex cannot clip the cell.
            sq_radius = 4 * (cells * cells).sum(axis=2).max(axis=1)
            candidates = candidates[min_sq_dist[candidates] <= sq_radius.max()]
            if not len(candidates):
                break
            members = members[sq_radius >= min_sq_dist[candidates[0]]]
            cells = cells[sq_radius >= min_sq_dist[candidates[0]]]
            cells, used = _clip_by_neighbours(
                cells, block_xy[candidates] - site_xy[members, None]
            )
            member_index, neighbour_index = np.nonzero(used)
            pairs.append((members[member_index], candidates[neighbour_index]))
    site_index, neighbour_index = map(np.concatenate, zip(*pairs))
    return pa.table(
        {
            "id": sites["id"].take(site_index),
            "x": block_xy[neighbour_index, 0],
            "y": block_xy[neighbour_index, 1],
        }
    )


def _compute_cell_vertices(box, batch):
    """Clip the box by each site's neighbours, bucketing sites by neighbour count for padding."""
    site_xy = table_to_matrix(batch, _AXES).T
    row_indices = []
    vertices = []
    box_corners = np.array(box)[[[0, 1], [2, 1], [2, 3], [0, 3]]]
    size_class = np.ceil(np.log2(list_lengths(batch["rivals"]) + 16))
    for bucket in (
        np.flatnonzero(size_class == value) for value in np.unique(size_class)
    ):
        cells, _ = _clip_by_neighbours(
            box_corners - site_xy[bucket, None],
            _pad_position_lists(batch["rivals"].take(bucket), site_xy[bucket]),
        )
        row_indices.append(np.repeat(bucket, cells.shape[1]))
        vertices.append((cells + site_xy[bucket, None]).reshape(-1, 2))
    vertices = np.vstack(vertices)
    for bound in (box[:2], box[2:]):
        vertices = np.where(np.abs(vertices - bound) < 1e-12, bound, vertices)
    return np.arange(len(batch)), compute_hull_vertices(
        np.concatenate(row_indices), vertices
    )


def _with_more_neighbours(cells: DataFrame, block_index: BlockIndex) -> DataFrame:
    vertices = cells.selectExpr(
        "id", "lon AS site_x", "lat AS site_y", "inline(corners)"
    )
    radius_sql = "hypot(x - site_x, y - site_y) * (1 + 1e-9d) AS reach"
    queries = vertices.selectExpr("id", "x AS lon", "y AS lat", radius_sql)
    candidate_blocks = block_index.boxes.meeting(
        queries, block_index.boxes.least_distance() <= col("reach")
    )
    cell_block_pairs = (
        candidate_blocks.select("id", "box_id")
        .distinct()
        .join(cells.drop("rivals"), "id")
    )
    neighbours = block_index.visit(
        checkpoint(cell_block_pairs),
        _find_neighbours_in_block,
        "id long, x double, y double",
    )
    neighbours_by_site = neighbours.groupBy("id").agg(
        collect_list(struct("x", "y")).alias("more")
    )
    merged_neighbours_sql = (
        "sort_array(array_union(rivals, coalesce(more, rivals))) AS rivals"
    )
    return cells.join(neighbours_by_site, "id", "left").selectExpr(
        "id", *_AXES, merged_neighbours_sql
    )


def voronoi_cells(
    points: DataFrame,
    box: tuple[float, ...] = WORLD_BOUNDS,
    block: int = SITES_PER_BLOCK,
) -> DataFrame:
    """Return ``id`` and the decoded planar cell ``geometry`` of each distinct position in ``box``.

    Points are rows of (id, lon, lat). They are deduplicated by position, keeping the lowest id.
    """
    sites = points.groupBy(*_AXES).agg(F.min("id").alias("id"))
    sites, metrics = checkpoint_with_metrics(sites, n=count("*"))
    num_partitions = task_count(points.sparkSession, metrics["n"], _SITES_PER_TASK)

    def with_cell_vertices(df):
        partitioned_df = df.repartition(num_partitions, *_AXES)
        return flat_map_batches(
            partitioned_df,
            partial(_compute_cell_vertices, box),
            f"corners {POSITIONS_TYPE}",
            df.columns,
        )

    sample_fractions = [1.0]
    while metrics["n"] * sample_fractions[0] > 2 * block:
        sample_fractions.insert(0, sample_fractions[0] / GROWTH_PER_PASS)
    sample_key = F.abs(xxhash64("id") / 2.0**63)
    # Seed each neighbour list with the site itself so it is non-empty; a site never clips its cell.
    cells = sites.selectExpr(
        "id", *_AXES, "array(struct(lon AS x, lat AS y)) AS rivals"
    )
    for fraction in sample_fractions:
        block_index = BlockIndex(sites.filter(sample_key <= fraction), _AXES, block)
        cells = _with_more_neighbours(
            checkpoint(with_cell_vertices(cells)), block_index
        )
    return build_hull_geometries(with_cell_vertices(cells).select("id", "corners"))
