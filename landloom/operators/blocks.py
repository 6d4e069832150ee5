"""Spatial index that packs points into bounded-size blocks for distance and window queries."""

from collections.abc import Callable, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, collect_list, count, expr, lit

from landloom.functions.projection import z_order
from landloom.kernels.nearness import kd_partition
from landloom.kernels.ragged import pack_lists
from landloom.operators.batches import table_to_matrix, coalesce_batches, map_in_arrow
from landloom.operators.boxes import BoxTree, max_distance_sql, min_distance_sql
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.sizing import salt_join_sides, task_count

POINTS_PER_BLOCK = 1 << 14

_POINTS_PER_SPLIT_BATCH = 1 << 20
_POINTS_PER_OUTPUT_BATCH = 1 << 15
_BLOCKS_PER_TASK = 4


def _partition_spatially(
    points: DataFrame, sort_first: Sequence, size: int
) -> DataFrame:
    """Range-partition points along a Z-order curve, with enough points per task for a block."""
    keyed_points, metrics = checkpoint_with_metrics(
        points.withColumn("_place", z_order()), n=count("*")
    )
    sort_keys = [*sort_first, "_place", "id"]
    points_per_task = _POINTS_PER_SPLIT_BATCH // 2
    n_tasks = min(
        task_count(points.sparkSession, metrics["n"], points_per_task),
        2 * metrics["n"] // size + 1,
    )
    partitioned = keyed_points.repartitionByRange(n_tasks, *sort_keys)
    if metrics["n"] > n_tasks * points_per_task:
        partitioned = partitioned.sortWithinPartitions(*sort_keys)
    return partitioned.drop("_place")


def _pack_blocks(points: DataFrame, axes: Sequence[str], size: int) -> DataFrame:
    """Split each task's points into non-overlapping k-d blocks, one ``points`` row per block."""

    def pack_partition(batches):
        for table in coalesce_batches(batches, _POINTS_PER_SPLIT_BATCH):
            blocks = iter(list(kd_partition(table_to_matrix(table, axes), size)))
            while chunk := list(
                islice(blocks, max(_POINTS_PER_OUTPUT_BATCH // size, 1))
            ):
                chunk_points = (
                    table.take(np.concatenate(chunk)).to_struct_array().combine_chunks()
                )
                yield pa.record_batch(
                    [pack_lists(list(map(len, chunk)), chunk_points)], ["points"]
                )

    return map_in_arrow(
        points, pack_partition, f"points array<{points.schema.simpleString()}>"
    )


def _unpack_block(points: pa.ListScalar) -> pa.Table:
    return pa.Table.from_struct_array(points.values)


class BlockIndex:
    """Point index: ``rows`` holds each block's ``box_id`` and ``points``; ``boxes`` indexes them.

    Points have ``id``, ``lon``, ``lat`` and one column per axis. They are range-partitioned by
    any ``sort_first`` columns, then along a Z-order curve. Each box has ``n_points`` and any extra
    ``aggregates``, given as (SQL over a block's points, aggregate function that rolls it up).

    Axes computed from ``lon`` and ``lat`` can be passed as SQL in ``derived`` instead of as
    columns. They are then evaluated after the shuffles that build and ``visit`` the blocks.
    """

    def __init__(
        self,
        points: DataFrame,
        axes: Sequence[str],
        size: int = POINTS_PER_BLOCK,
        aggregates: Mapping[str, tuple[str, Callable]] | None = None,
        sort_first: Sequence[Column | str] = (),
        derived: Mapping[str, str] | None = None,
    ):
        spark = points.sparkSession
        self.axes = axes
        self.size = size
        aggregates = {"n_points": ("bigint(size(points))", F.sum), **(aggregates or {})}
        self._given = points.columns
        self._derived = derived or {}
        derived_exprs = (f"{sql} AS {axis}" for axis, sql in self._derived.items())
        partitioned = _partition_spatially(points, sort_first, size).selectExpr(
            "*", *derived_exprs
        )
        blocks = _pack_blocks(partitioned, axes, size).selectExpr(
            "monotonically_increasing_id() AS box_id",
            "points",
            *(
                f"array_{bound}(points.{a}) AS {a}_{bound}"
                for a in axes
                for bound in ("min", "max")
            ),
            *(f"{sql} AS {name}" for name, (sql, _) in aggregates.items()),
        )
        blocks = checkpoint(blocks)
        agg_funcs = {name: agg_func for name, (_, agg_func) in aggregates.items()}
        self.rows = blocks.select("box_id", "points").hint("merge")
        self.boxes = BoxTree(blocks.drop("points"), axes, agg_funcs)
        self._tasks = task_count(spark, self.boxes.n_leaves, _BLOCKS_PER_TASK)

    def visit(self, block_queries: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup queries with blocks on ``box_id`` and call ``func(queries, points)`` per group.

        Both arguments are Arrow tables of bounded size, as blocks with many queries are salted.
        Any ``derived`` axes replace ``lon`` and ``lat`` in both.
        """

        def process_group(queries, block):
            return func(queries, _unpack_block(block["points"][0]))

        group_keys = ["box_id", "salt"]
        point_arrays = self.rows.select(
            "box_id", *(f"points.{name}" for name in self._given)
        )
        queries, blocks = (
            # Both sides may share lineage; re-alias the columns to avoid self-join ambiguity.
            side.toDF(*side.columns).repartition(self._tasks, *group_keys)
            for side in salt_join_sides(
                block_queries, point_arrays, "box_id", F.hash("id"), self.size
            )
        )
        for axis, sql in self._derived.items():
            queries = queries.withColumn(axis, expr(sql))
            blocks = blocks.withColumn(
                axis, expr(f"zip_with(lon, lat, (lon, lat) -> {sql})")
            )
        if self._derived:
            queries, blocks = queries.drop("lon", "lat"), blocks.drop("lon", "lat")
        blocks = blocks.select(
            *group_keys, arrays_zip(*blocks.drop(*group_keys).columns).alias("points")
        )
        return (
            queries.groupBy(*group_keys)
            .cogroup(blocks.groupBy(*group_keys))
            .applyInArrow(process_group, schema)
        )

    def neighbours(self, radius: float, whole_boxes: bool = False) -> DataFrame:
        """Pair each block (``home_id``, ``home``) with the ``box_id`` of each block in ``radius``.

        With ``whole_boxes``, a box entirely within ``radius`` of every point in the home block is
        returned as its aggregates instead, as in ``BoxTree.covering``.
        """
        home_blocks = self.boxes.leaves.selectExpr(
            "box_id AS home_id", "struct(*) AS home"
        )
        intersects = (
            expr(min_distance_sql(self.axes, "home.{}_min", "home.{}_max")) <= radius
        )
        contains = (
            expr(max_distance_sql(self.axes, "home.{}_min", "home.{}_max")) < radius
        )
        return checkpoint(
            self.boxes.covering(home_blocks, intersects, contains & lit(whole_boxes))
        )

    def compare(
        self, neighbours: DataFrame, radius: float, func: Callable, schema: str
    ) -> DataFrame:
        """Call ``func(points, other_points)`` for each block with itself and with each neighbour.

        Only points within ``radius`` of the neighbour's bounding box are shuffled. The data is
        partitioned by block pair, so a block with many neighbours needs no salting.
        """

        def process_pairs(batches):
            for sides in (row for batch in batches for row in batch["sides"]):
                tables = [_unpack_block(side) for side in sides]
                if all(map(len, tables)):
                    for points, other_points in zip(tables, reversed(tables)):
                        yield from func(points, other_points).to_batches()

        distance_sql = min_distance_sql(self.axes, "p.{}", "p.{}", box="home.")
        candidates_sql = f"if(box_id = home_id, points, filter(points, p -> {distance_sql} <= {radius!r}d)) AS side"
        pairs = (
            neighbours.join(self.rows, "box_id")
            .selectExpr("sort_array(array(box_id, home_id)) AS pair", candidates_sql)
            .repartition(self._tasks, "pair")
            .groupBy("pair")
            .agg(collect_list("side").alias("sides"))
        )
        return map_in_arrow(pairs, process_pairs, schema)
