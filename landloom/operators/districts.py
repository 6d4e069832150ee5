"""Shortest paths and greedy colouring on a graph split into spatial partitions (districts).

Each task solves its own partition to convergence, so another iteration is needed only when a path
or a colour conflict crosses a partition boundary. Every iteration is materialized to a table.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
)

from landloom.kernels.ragged import (
    first_per_group,
    counts_to_offsets,
    expand_ranges,
    run_starts,
)
from landloom.operators.lineage import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table_with_metrics,
    scratch_table,
)

NODES_PER_PARTITION = 200_000

_MESSAGE_SCHEMA = "node long, district int, hops long, origin long, news boolean"
_COLOUR_RANGES_TYPE = "array<array<long>>"


class PartitionedGraph:
    """A graph whose ``nodes`` and link endpoints are tagged with a partition id (``district``).

    Input nodes need a ``node`` id and a locality-preserving sort key, ``place``. Input links must
    be listed in both directions. Each link counts as one hop unless there is a ``cost`` column.
    """

    def __init__(
        self, nodes: DataFrame, links: DataFrame, district_size=NODES_PER_PARTITION
    ):
        nodes, metrics = checkpoint_with_metrics(nodes, n=count("*"))
        parallelism = nodes.sparkSession.sparkContext.defaultParallelism
        self._n_districts = max(parallelism, math.ceil(metrics["n"] / district_size))
        partitioned = nodes.repartitionByRange(self._n_districts, "place", "node").drop(
            "place"
        )
        self.nodes = scratch_table(
            partitioned.withColumn("district", spark_partition_id())
        )
        for endpoint, partition_column in (("a", "district"), ("b", "b_district")):
            links = links.join(
                self.nodes.select("node", "district").toDF(endpoint, partition_column),
                endpoint,
            )
        if "cost" not in links.columns:
            links = links.withColumn("cost", lit(1))
        self.links = checkpoint(links)

    def hops_from(self, sources: DataFrame) -> DataFrame:
        """Compute multi-source shortest paths from rows of (node, origin).

        Returns ``node``, ``hops`` and the nearest ``origin``, the lowest one in case of a tie.
        The ``news`` flag marks distances that their own partition has yet to propagate. Each
        iteration processes only the partitions with such pending updates.
        """
        seeds = sources.groupBy("node").agg(F.min("origin").alias("origin"))
        state = seeds.join(self.nodes, "node")
        state = state.selectExpr(
            "node", "district", "0L AS hops", "origin", "true AS news"
        )
        while True:
            state, metrics = scratch_table_with_metrics(state, news=count_if("news"))
            if not metrics["news"]:
                return state.select("node", col("hops").cast("int"), "origin")
            active_partitions = state.filter("news").select("district").distinct()
            distances, links = (
                df.join(active_partitions, "district", "left_semi").groupBy("district")
                for df in (state, self.links)
            )
            messages = distances.cogroup(links).applyInArrow(
                _propagate_distances, _MESSAGE_SCHEMA
            )
            messages = messages.unionByName(state.withColumn("news", lit(False)))
            best = F.min(struct("hops", "origin", "news")).alias("best")
            state = messages.groupBy("node", "district").agg(best)
            state = state.select("node", "district", "best.*")

    def greedy_colours(self) -> DataFrame:
        """Assign each ``node`` as many ``colours`` as it has ``copies``, as [start, stop) ranges.

        Each node gets the lowest colours not used by its neighbours. On a cross-partition link,
        the node whose partition has the higher hash is deferred (``yields``) until the other
        node's colours (``taken``) are known.
        """
        neighbour_has_priority = (
            "array(hash(b_district), b_district) < array(hash(district), district)"
        )
        pending = (
            self.nodes.withColumnRenamed("node", "a")
            .join(self.links, ["a", "district"], "left")
            .withColumn("yields", expr(f"b IS NOT NULL AND {neighbour_has_priority}"))
            .withColumn("taken", lit(None).cast(_COLOUR_RANGES_TYPE))
        )
        coloured = None
        while True:
            partitions = pending.repartition(self._n_districts, "district").groupBy(
                "district"
            )
            assigned = partitions.applyInArrow(
                _colour_partition, f"a long, colours {_COLOUR_RANGES_TYPE}"
            )
            assigned, metrics = scratch_table_with_metrics(
                assigned, left=count_if(isnull("colours"))
            )
            assigned = assigned.dropna()
            coloured = assigned if coloured is None else coloured.union(assigned)
            if not metrics["left"]:
                return coloured.toDF("node", "colours")
            pending = scratch_table(
                pending.join(assigned, "a", "left_anti")
                .join(assigned.toDF("b", "colours"), "b", "left")
                .withColumn("taken", coalesce("taken", "colours"))
                .drop("colours")
            )


def _propagate_distances(known: pa.Table, links: pa.Table) -> pa.Table:
    """Relax one partition's links to convergence, flagging other partitions' nodes as ``news``."""
    a = links["a"].to_numpy()
    b = links["b"].to_numpy()
    seeds = known["node"].to_numpy()
    nodes, index = np.unique(np.concatenate([a, b, seeds]), return_inverse=True)
    a, b, seeds = np.split(index, [len(a), 2 * len(a)])
    current_partition = known["district"][0].as_py()
    partition = np.full(len(nodes), current_partition, np.int32)
    partition[b] = links["b_district"].to_numpy()
    unreached = np.iinfo(np.int64).max
    hops, origin = np.full((2, len(nodes)), unreached)
    hops[seeds], origin[seeds] = known["hops"].to_numpy(), known["origin"].to_numpy()

    offsets = counts_to_offsets(np.bincount(a, minlength=len(nodes)))
    order = np.argsort(a)
    b = b[order]
    cost = links["cost"].to_numpy()[order]
    frontier = seeds[known["news"].to_numpy()]
    while len(frontier):
        sender, link = expand_ranges(offsets[frontier], offsets[frontier + 1])
        sender = frontier[sender]
        target = b[link]
        new_hops = hops[sender] + cost[link]
        new_origin = origin[sender]
        best = first_per_group(target, new_hops, new_origin)
        target = target[best]
        new_hops = new_hops[best]
        new_origin = new_origin[best]
        improved = (new_hops < hops[target]) | (
            (new_hops == hops[target]) & (new_origin < origin[target])
        )
        frontier = target[improved]
        hops[frontier], origin[frontier] = new_hops[improved], new_origin[improved]
    messages = {"node": nodes, "district": partition, "hops": hops, "origin": origin}
    return pa.table({**messages, "news": partition != current_partition}).filter(
        hops < unreached
    )


def _lowest_free_colours(used_ranges: list, n_needed: int) -> list:
    """Return the lowest ``n_needed`` colours outside ``used_ranges``, as [start, stop) ranges."""
    free_ranges, colour = [], 0
    for start, stop in [*sorted(used_ranges), (math.inf, math.inf)]:
        if n_needed and colour < start:
            length = min(n_needed, start - colour)
            free_ranges.append([colour, colour + length])
            n_needed -= length
        colour = max(colour, stop)
    return free_ranges


def _colour_partition(links: pa.Table) -> pa.Table:
    """Colour one partition's nodes in descending order of degree. Deferred nodes get null."""
    links = links.sort_by("a")
    starts = np.flatnonzero(run_starts(links["a"].to_numpy())).tolist()
    a, copies, b, yields, taken = (
        links[name].to_pylist() for name in ("a", "copies", "b", "yields", "taken")
    )
    colours = {}
    for rows in sorted(
        map(range, starts, [*starts[1:], len(links)]), key=len, reverse=True
    ):
        used_ranges = [
            span for row in rows for span in taken[row] or colours.get(b[row]) or ()
        ]
        is_deferred = any(yields[row] and taken[row] is None for row in rows)
        colours[a[rows[0]]] = (
            None if is_deferred else _lowest_free_colours(used_ranges, copies[rows[0]])
        )
    assigned = pa.array(colours.values(), pa.list_(pa.list_(pa.int64())))
    return pa.table({"a": pa.array(colours.keys(), pa.int64()), "colours": assigned})
