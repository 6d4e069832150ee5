"""Represent shapes as sets of ring edges and deduplicate identical shapes.

Overlay and adjacency cost is quadratic in the number of shapes at one location. Duplicate shapes,
regardless of winding order or start vertex, are therefore processed once, and the result is joined
back to each duplicate.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, size, when

from landloom.kernels.ragged import (
    factorize,
    field_matrix,
    list_lengths,
    odd_count_rows,
    counts_to_offsets,
    parent_indices,
    pack_lists,
    pack_structs,
)
from landloom.kernels.segments import SEGMENT_FIELDS, orient_ascending
from landloom.operators.batches import flat_map_geometries
from landloom.operators.lineage import checkpoint

EDGES_TYPE = "array<struct<x1: double, y1: double, x2: double, y2: double>>"


def pack_edges(group_idx, segments, n_groups):
    """Pack segments into an Arrow column of ``n_groups`` edge lists."""
    sorted_segments = segments[np.argsort(group_idx, kind="stable")]
    return pack_lists(
        np.bincount(group_idx, minlength=n_groups),
        pack_structs(sorted_segments, SEGMENT_FIELDS),
    )


def unpack_edges(column):
    """Flatten an Arrow column of edge lists into (row indices, segments)."""
    return parent_indices(list_lengths(column)), field_matrix(
        column.flatten(), SEGMENT_FIELDS
    )


def extract_edge_sets(layer: DataFrame, fill_only: bool) -> DataFrame:
    """Return the distinct undirected ring ``edges`` and their ``digest`` per finite, non-empty shape.

    With ``fill_only``, edges that occur an even number of times are dropped, as they bound no area
    under the even-odd fill rule.
    """

    def canonicalize_edges(shapes):
        usable_idx = np.flatnonzero(shapes.finite & (shapes.n_positions > 0))
        shape_idx, edges = shapes.ring_edges()
        edges = orient_ascending(edges, 0) + 0.0
        distinct_idx = (
            odd_count_rows(shape_idx, *edges.T)
            if fill_only
            else factorize(shape_idx, *edges.T)[1]
        )
        row_idx, edges = np.searchsorted(
            usable_idx, shape_idx[distinct_idx]
        ), np.ascontiguousarray(edges[distinct_idx])
        offsets = counts_to_offsets(np.bincount(row_idx, minlength=len(usable_idx)))
        digests = [
            hashlib.sha256(edges[start:stop].tobytes()).digest()
            for start, stop in zip(offsets, offsets[1:])
        ]
        return (
            usable_idx,
            pack_edges(row_idx, edges, len(usable_idx)),
            pa.array(digests, pa.binary()),
        )

    return flat_map_geometries(
        layer, canonicalize_edges, f"edges {EDGES_TYPE}, digest binary"
    )


@dataclass(frozen=True)
class Outlines:
    """The deduplicated outlines of a layer.

    ``shapes`` has ``shape_id`` (the lowest id among the duplicates), ``copies`` and ``edges``.
    ``members`` has the attributes of each finite, non-empty shape, ``shape_id`` and ``copies``.
    """

    shapes: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, layer: DataFrame, id_column: str, fill_only: bool) -> "Outlines":
        """Deduplicate shapes by edge set. Shapes without edges are never treated as duplicates."""
        fallback_digest = col(id_column).cast("string").cast("binary")
        digest = when(size("edges") > 0, col("digest")).otherwise(fallback_digest)
        edge_sets_df = checkpoint(
            extract_edge_sets(layer, fill_only).withColumn("digest", digest)
        )
        aggs = F.min(id_column).alias("shape_id"), count("*").alias("copies")
        shapes_df = edge_sets_df.groupBy("digest").agg(
            *aggs, first("edges").alias("edges")
        )
        members_df = edge_sets_df.drop("edges").join(
            edge_sets_df.groupBy("digest").agg(*aggs), "digest"
        )
        return cls(shapes_df.drop("digest"), members_df.drop("digest"))
