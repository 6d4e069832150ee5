"""Bounding box hierarchy that finds candidate leaves for spatial queries, level by level.

A uniform grid is skewed in dense regions and finds no candidates in sparse ones. Instead, items
are grouped into *leaves* of bounded size regardless of density, and the boxes of neighbouring
leaves are aggregated into parents until only a few remain. A query takes one equi-join on the
parent id per level. The upper levels are small enough to broadcast, so queries are rarely
shuffled.

A box has the columns ``<axis>_min`` and ``<axis>_max`` for each axis, and a point query has one
column per axis.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    monotonically_increasing_id,
    struct,
    when,
)

from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.sizing import (
    broadcast_limit,
    repartition_by_row_count,
    with_join_hint,
)

CHILDREN_PER_BOX = 64
SEARCHES_PER_TASK = 200_000
# Leaf ids follow monotonically_increasing_id: the partition id, then this many row position bits.
POSITION_BITS = 33

_BYTES_PER_BOX = 200


def _euclidean_norm_sql(deltas) -> str:
    return f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})"


def min_distance_sql(
    axes: Sequence[str], min_template: str, max_template: str, box: str = ""
) -> str:
    """Build SQL for the minimum distance from a box to another, given by per-axis templates."""
    return _euclidean_norm_sql(
        f"greatest({box}{a}_min - {max_template.format(a)}, {min_template.format(a)} - {box}{a}_max, 0d)"
        for a in axes
    )


def max_distance_sql(axes: Sequence[str], min_template: str, max_template: str) -> str:
    """Build SQL for the maximum distance from a box to another, given by per-axis templates."""
    return _euclidean_norm_sql(
        f"greatest({max_template.format(a)} - {a}_min, {a}_max - {min_template.format(a)})"
        for a in axes
    )


class BoxTree:
    """Tree of bounding boxes, built bottom-up from its leaves.

    ``leaves`` has a spatially ordered ``box_id``, the box bounds, and one column per entry of
    ``agg_funcs``, which maps the column name to the aggregate function that rolls it up.
    """

    def __init__(
        self, leaves: DataFrame, axes: Sequence[str], agg_funcs: Mapping[str, Callable]
    ):
        self.axes, self._totals = axes, list(agg_funcs)
        position_sql = f"box_id % {1 << POSITION_BITS}"
        leaves, metrics = checkpoint_with_metrics(
            leaves,
            n=count("*"),
            last=F.max("box_id"),
            longest=expr(f"max({position_sql})"),
        )
        self.leaves, self.n_leaves = leaves, metrics["n"]
        stride = 1 << (metrics["longest"] or 0).bit_length()
        level_size = (((metrics["last"] or 0) >> POSITION_BITS) + 1) * stride
        leaf_index_sql = (
            f"(shiftright(box_id, {POSITION_BITS}) * {stride} + {position_sql})"
        )
        parent_aggs = [
            expr(f"{bound}({a}_{bound}) AS {a}_{bound}")
            for a in axes
            for bound in ("min", "max")
        ]
        parent_aggs += [
            agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
        ]

        level = leaves.selectExpr(
            "*", f"{leaf_index_sql} div {CHILDREN_PER_BOX} AS parent"
        )
        sized_levels = [(level, level_size * _BYTES_PER_BOX)]
        while level_size > CHILDREN_PER_BOX:
            level_size = math.ceil(level_size / CHILDREN_PER_BOX)
            level = level.groupBy(col("parent").alias("box_id")).agg(*parent_aggs)
            level = level.selectExpr("*", f"box_id div {CHILDREN_PER_BOX} AS parent")
            sized_levels.insert(0, (level, level_size * _BYTES_PER_BOX))
        self._levels = [with_join_hint(*sized_level) for sized_level in sized_levels]
        self._n_broadcast = sum(
            n_bytes <= broadcast_limit(leaves.sparkSession)
            for _, n_bytes in sized_levels
        )

    def least_distance(self) -> Column:
        """Return the distance from a query point to the nearest point of a box."""
        return expr(min_distance_sql(self.axes, "{}", "{}"))

    def greatest_distance(self) -> Column:
        """Return the distance from a query point to the farthest corner of a box."""
        return expr(max_distance_sql(self.axes, "{}", "{}"))

    def _descend(self, queries: DataFrame, join_funcs: Sequence[Callable]) -> DataFrame:
        frontier = queries.selectExpr("*", "explode(array(0L)) AS parent")
        for level, join_func in zip(self._levels, join_funcs):
            matches = join_func(frontier, level)
            frontier = matches.selectExpr(*queries.columns, "box_id AS parent")
        return matches

    def meeting(self, queries: DataFrame, meets: Column) -> DataFrame:
        """Join each query to the leaves satisfying ``meets``, which their ancestors must too."""

        def join_level(frontier, level):
            return frontier.join(level, "parent").filter(meets)

        return self._descend(queries, [join_level] * len(self._levels))

    def near(
        self,
        queries: DataFrame,
        has_enough_items: Column,
        slack: float,
        is_dealt: bool = False,
    ) -> DataFrame:
        """Join each query (``id``, point, ``reach``) to leaves that may hold its nearest items.

        If a box satisfies ``has_enough_items``, its farthest corner bounds the distance to the
        nearest items. The search radius ``reach`` therefore shrinks at every level, and even an
        unbounded query visits few leaves. A level too large to broadcast is joined twice, first
        only to shrink the radius, so the many (query, child box) pairs are never shuffled.

        Queries are first repartitioned by ``id``, unless ``is_dealt`` says they already are.
        """
        upper_bound = when(has_enough_items, self.greatest_distance())
        within_radius = self.least_distance() <= col("reach")

        def join_children(frontier, level):
            return frontier.join(level, "parent").filter(within_radius)

        def shrink_radius(candidates, bound):
            tightest_bound = F.min(bound).over(Window.partitionBy("id"))
            return candidates.withColumn(
                "reach", least("reach", tightest_bound + slack)
            )

        def join_broadcast_level(frontier, level):
            return shrink_radius(join_children(frontier, level), upper_bound).filter(
                within_radius
            )

        def join_shuffled_level(frontier, level):
            indexed = frontier.withColumn("_row", monotonically_increasing_id())
            bound_aggs = F.min(upper_bound).alias("_bound"), F.min(
                self.least_distance()
            ).alias("_least")
            parents = (
                join_children(indexed, level).groupBy(*indexed.columns).agg(*bound_aggs)
            )
            parents = shrink_radius(parents, "_bound").filter("_least <= reach")
            return join_children(parents.select(*frontier.columns), level)

        join_funcs = [join_broadcast_level] * self._n_broadcast
        join_funcs += [join_shuffled_level] * (len(self._levels) - self._n_broadcast)
        if not is_dealt:
            queries = repartition_by_row_count(queries, ["id"], SEARCHES_PER_TASK)
        return self._descend(queries, join_funcs)

    def covering(self, queries: DataFrame, meets: Column, holds: Column) -> DataFrame:
        """Return the boxes each query contains (``holds``) and the leaves it only ``meets``.

        Contained boxes are not traversed further and have their aggregates in the struct
        ``whole``. Leaves that only intersect the query have a ``box_id`` instead.
        """
        frontier = queries.selectExpr(
            "*", "explode(array(0L)) AS opened", "NULL AS whole"
        )
        join_condition = (col("opened") == col("parent")) & meets
        partial_box_id = when(~holds, col("box_id")).alias("opened")
        contained_totals = coalesce("whole", when(holds, struct(*self._totals))).alias(
            "whole"
        )
        for level in self._levels:
            frontier = frontier.join(level, join_condition, "left").select(
                *queries.columns, partial_box_id, contained_totals
            )
            frontier = frontier.filter("opened IS NOT NULL OR whole IS NOT NULL")
        return frontier.withColumnRenamed("opened", "box_id")
