"""Connected components of a table of links (``a``, ``b``) between node ids of type long.

Map graphs have a large diameter, so label propagation at one hop per Spark job would take
thousands of jobs. Instead, each task contracts a bounded subset of the links locally, which leaves
a much smaller graph for the next iteration.
"""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from landloom.kernels.ragged import component_roots, first_per_group
from landloom.operators.batches import table_to_matrix, coalesce_batches
from landloom.operators.lineage import (
    checkpoint_with_metrics,
    scratch_table_with_metrics,
)

LINKS_PER_TASK = 1_000_000


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions."""
    return links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def _local_components(
    links: DataFrame, batch_size: int, rank: Callable[[str], Column]
) -> DataFrame:
    """Return (node, root) per batch of links, rooting each component at its lowest-ranked node."""

    def contract_batches(batches):
        for table in coalesce_batches(batches, batch_size):
            nodes, endpoints = np.unique(
                table_to_matrix(table, ["a", "b"]), return_inverse=True
            )
            component = component_roots(len(nodes), *endpoints)
            ranks = np.empty_like(nodes)
            ranks[endpoints] = table_to_matrix(table, ["a_rank", "b_rank"])
            root_indices = first_per_group(component, ranks)
            root = np.empty_like(nodes)
            root[component[root_indices]] = nodes[root_indices]
            yield pa.record_batch([nodes, root[component]], ["node", "root"])

    ranked = links.select(
        "a", "b", rank("a").alias("a_rank"), rank("b").alias("b_rank")
    )
    return ranked.mapInArrow(contract_batches, "node long, root long")


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label every linked ``node`` with its ``component``, the lowest node id connected to it.

    When tasks assign different roots to a node, those roots are linked in the next iteration.
    Roots are chosen by hash, so tasks tend to agree and no id ordering can prevent a chain from
    contracting. The number of iterations is logarithmic in the graph size, and the loop stops once
    the row count shows that the remaining graph fits in one task.
    """
    label_mappings = []
    batch_size = 2 * links_per_task
    for seed in count():
        node_roots = _local_components(
            links, batch_size, rank=partial(xxhash64, lit(seed))
        )
        node_roots, metrics = checkpoint_with_metrics(node_roots, n=F.count("*"))
        if metrics["n"] <= links_per_task:
            break
        label_mappings.append(
            node_roots.groupBy("node").agg(F.min("root").alias("label"))
        )
        conflicts = node_roots.join(label_mappings[-1], "node").filter("root != label")
        links = conflicts.selectExpr("root AS a", "label AS b").distinct()
        links, metrics = scratch_table_with_metrics(links, n=F.count("*"))
        links = symmetrize_links(links).repartition(
            metrics["n"] // links_per_task + 1, "a"
        )

    labels = _local_components(
        node_roots.toDF("a", "b").coalesce(1), batch_size, rank=col
    )
    if not label_mappings:
        return labels.toDF("node", "component")
    for mapping in reversed(label_mappings):
        joined = mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.selectExpr("node", "coalesce(later, label) AS label")
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(component_ids, "label").drop("label")
