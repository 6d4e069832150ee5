"""Shape adjacency. Two shapes are neighbours if they share an edge with identical endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from landloom.functions.projection import z_order
from landloom.functions.sphere import great_circle_m
from landloom.kernels.segments import SEGMENT_FIELDS
from landloom.operators.districts import PartitionedGraph
from landloom.operators.graph import symmetrize_links, connected_components
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import with_window_columns, row_number
from landloom.operators.outlines import Outlines

_EDGE_COLUMNS = list(SEGMENT_FIELDS)


class AdjacencyGraph:
    """Adjacency graph of a layer. Nodes are deduplicated outlines, so duplicates add no cost.

    Unless noted otherwise, methods return the layer's attributes for each usable shape.
    """

    def __init__(self, layer: DataFrame, id_column: str):
        outlines = Outlines.of(layer, id_column, fill_only=False)
        self.id = id_column
        self._shapes = outlines.shapes
        self._members = outlines.members
        self._edges = outlines.shapes.select(
            "shape_id", "copies", inline("edges")
        ).hint("merge")

    def pairs(self) -> DataFrame:
        """Return each adjacent pair once: attributes ``a`` and ``b``, ``n_edges``, ``border_m``."""
        attribute_columns = self._members.drop(self.id, "shape_id", "copies").columns
        members = self._members.select("shape_id", struct(self.id, *attribute_columns))
        return (
            self._borders()
            .join(members.toDF("a", "one"), "a")
            .join(members.toDF("b", "other"), "b")
            .filter("a != b OR one < other")
            .selectExpr(
                "least(one, other) a", "greatest(one, other) b", "n_edges", "border_m"
            )
        )

    def components(self, **options) -> DataFrame:
        """Add ``component``, the minimum id in each shape's connected component.

        Linking the shapes on an edge to the one with the minimum id gives the same components
        as linking all pairs.
        """
        edge_stats = self._edges.groupBy(*_EDGE_COLUMNS).agg(
            F.min("shape_id").alias("a"), expr("count(*) n")
        )
        star_links = self._edges.join(
            edge_stats.filter("n > 1"), _EDGE_COLUMNS
        ).selectExpr("a", "shape_id AS b")
        labels = connected_components(star_links.filter("a != b").distinct(), **options)
        return self._per_member(
            self._members, labels, component="coalesce(component, shape_id)"
        )

    def hops_from(self, sources: DataFrame, **options) -> DataFrame:
        """Add ``hops`` to the nearest source and its id as ``origin``, or nulls if unreachable.

        Ties go to the lowest source id. A duplicate of a source is one hop away from it, unless
        it is a source itself.
        """
        source_nodes = self._members.join(sources, self.id, "left_semi").select(
            "shape_id", self.id
        )
        distances = self._routes(**options).hops_from(
            source_nodes.toDF("node", "origin")
        )
        source_flags = sources.selectExpr(self.id, "true AS _source").distinct()
        return self._per_member(
            self._members.join(source_flags, self.id, "left"),
            distances,
            hops="CASE WHEN _source THEN 0 WHEN hops = 0 THEN 1 ELSE hops END",
            origin=f"if(_source, {self.id}, origin)",
        ).drop("_source")

    def neighbourhood_sums(self, values: DataFrame, value_column: str) -> DataFrame:
        """Add ``value_column`` (default 0), and the neighbourhood size ``k`` and ``local_sum``."""
        members = self._members.join(values, self.id, "left").fillna(0, [value_column])
        sum_aggs = F.sum("k").alias("k"), F.sum("local_sum").alias("local_sum")
        member_values = members.selectExpr(
            "shape_id AS b", "1 AS k", f"{value_column} AS local_sum"
        )
        node_sums = member_values.groupBy("b").agg(*sum_aggs)
        contributions = (
            self._links()
            .join(node_sums, "b")
            .unionByName(node_sums.withColumn("a", col("b")))
        )
        return self._per_member(
            members, contributions.groupBy(col("a").alias("node")).agg(*sum_aggs)
        )

    def colours(self, **options) -> DataFrame:
        """Add ``n_neighbours`` and a greedy ``colour``, the lowest not yet used by a neighbour.

        Duplicates are adjacent to each other, so the nth copy of an outline gets its nth colour.
        """
        graph = PartitionedGraph(self._nodes(), self._links(), **options)
        neighbours = graph.links.join(
            graph.nodes.selectExpr("node AS b", "copies"), "b"
        )
        degrees = (
            neighbours.groupBy("a").agg(F.sum("copies")).toDF("node", "n_neighbours")
        )
        nth_colour = """aggregate(colours, struct(_copy - 1 AS colour, 0L AS seen), (at, span) ->
            struct(at.colour + if(at.colour >= at.seen, span[0] - at.seen, 0) AS colour,
                   span[1] AS seen)).colour"""
        return self._per_member(
            with_window_columns(
                self._members, [self.id], ["shape_id"], _copy=row_number()
            ),
            graph.greedy_colours().join(degrees, "node", "left"),
            n_neighbours="coalesce(n_neighbours, 0) + copies - 1",
            colour=f"int({nth_colour})",
        ).drop("_copy", "colours")

    def _borders(self) -> DataFrame:
        """Return outline pairs a <= b that share edges. A duplicated outline pairs with itself."""
        left, right = (
            self._edges.toDF(side, f"{side}_copies", *_EDGE_COLUMNS) for side in "ab"
        )
        shared_edges = left.join(right, _EDGE_COLUMNS).filter(
            "a < b OR (a = b AND a_copies * b_copies > 1)"
        )
        border_length = F.sum(great_circle_m(*map(col, _EDGE_COLUMNS))).alias(
            "border_m"
        )
        return shared_edges.groupBy("a", "b").agg(
            count("*").alias("n_edges"), border_length
        )

    def _links(self) -> DataFrame:
        return symmetrize_links(self._borders().filter("a != b"))

    def _nodes(self) -> DataFrame:
        spatial_key = z_order("get(edges, 0).x1", "get(edges, 0).y1").alias("place")
        return self._shapes.select(col("shape_id").alias("node"), "copies", spatial_key)

    def _routes(self, **options) -> PartitionedGraph:
        """Build a linear-size graph with the same distances as the full adjacency graph.

        When more than two shapes share an edge, they connect through a *hub* node that costs one
        hop to enter and none to leave. The hub id is a hash of those shape ids, so all edges of
        a shared border use the same hub.
        """
        edge_aggs = map(
            expr, ["min(shape_id) AS a", "max(shape_id) AS b", "count(*) AS n"]
        )
        hub_id = bit_xor(xxhash64("shape_id")).alias("hub")
        shared_edges = checkpoint(
            self._edges.groupBy(*_EDGE_COLUMNS).agg(*edge_aggs, hub_id).filter("n > 1")
        )
        direct_links = symmetrize_links(shared_edges.filter("n = 2"))
        hub_edges = shared_edges.filter("n > 2")
        hub_links_sql = "stack(2, shape_id, hub, 1, hub, shape_id, 0) AS (a, b, cost)"
        hub_links = self._edges.join(hub_edges, _EDGE_COLUMNS).selectExpr(hub_links_sql)
        links = direct_links.withColumn("cost", lit(1)).union(hub_links).distinct()
        hubs = hub_edges.groupBy("hub").agg(F.min(z_order("x1", "y1")))
        return PartitionedGraph(
            self._nodes().drop("copies").union(hubs), links, **options
        )

    @staticmethod
    def _per_member(
        members: DataFrame, node_results: DataFrame, **column_exprs: str
    ) -> DataFrame:
        """Join per-outline results back to the member shapes and add the given SQL columns."""
        joined = members.join(
            node_results.withColumnRenamed("node", "shape_id"), "shape_id", "left"
        )
        result = joined.withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )
        return result.drop("shape_id", "copies")
