"""Validate geometries against the planar OGC rules and repair the invalid ones.

Column expressions classify the trivially invalid and trivially valid geometries; the joins in
``ring_checks`` validate the rest. Only invalid geometries are passed to the NumPy repair kernels.
"""

from contextlib import suppress
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from landloom.functions.geometry import (
    GEOMETRY_TYPE,
    POSITIONS_TYPE,
    decode_geometry,
    is_empty,
    is_usable,
)
from landloom.functions.points import split_points
from landloom.functions.rings import is_trivially_valid
from landloom.kernels.faces import Mesh
from landloom.kernels.segments import is_inside_even_odd
from landloom.kernels.shapes import (
    assemble_shapes,
    points,
    make_single_part_shapes,
    concat_shapes,
    to_structs,
)
from landloom.operators.batches import flat_map_geometries
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.ring_checks import validate_rings
from landloom.operators.sizing import checkpoint_with_join_hint

# Rebuilding uses hundreds of bytes per position, so cap the size of multi-geometry batches.
POSITIONS_PER_REPAIR_BATCH = 1 << 14


def _structural_error(geometry_col: str) -> Column:
    """Return the validation error detectable without comparing edges, or null if there is none.

    A line needs two distinct positions and a ring needs three.
    """
    prefix_has_enough = "size(array_distinct(slice(path, 1, 3))) > part.dim"
    other_positions = "array(filter(path, at -> at != path[0]))"
    rest_has_enough = (
        "if(part.dim = 1, size(rest) > 0, exists(rest, at -> at != rest[0]))"
    )
    has_enough_positions = f"forall(part.rings, path -> {prefix_has_enough} OR forall({other_positions}, rest -> {rest_has_enough}))"
    return (
        when(isnull(geometry_col), "null or unreadable")
        .when(
            ~is_usable(geometry_col) & ~is_empty(geometry_col),
            "coordinate is not finite",
        )
        .when(
            ~expr(f"forall({geometry_col}.parts, part -> {has_enough_positions})"),
            "too few distinct positions",
        )
    )


def _precheck_geometry(geometry_col: str, shape_id: Column) -> Column:
    has_rings = array_contains(f"{geometry_col}.parts.dim", 2)
    return struct(
        shape_id.alias("shape"),
        _structural_error(geometry_col).alias("fault"),
        lit(None).cast(POSITIONS_TYPE).alias("touch"),
        (has_rings & ~is_trivially_valid(geometry_col)).alias("intricate"),
    )


def with_validity_check(layer: DataFrame, **columns: str) -> DataFrame:
    """Decode the layer and add the validation result as the struct column ``_check``.

    Its fields are ``shape`` (a unique id), ``fault`` (one validation error or null), ``touch`` (any
    points where rings touch) and ``intricate`` (whether the rings are not trivially valid).
    ``columns`` overrides the default by mapping output struct names to decoded geometry columns.
    All columns are validated with one shared set of joins.
    """
    columns = columns or {"_check": "geometry"}
    base_id = monotonically_increasing_id() * len(columns)
    prechecks = {
        check: _precheck_geometry(columns[check], base_id + i)
        for i, check in enumerate(columns)
    }
    needs_ring_check = {
        check: expr(f"{check}.fault IS NULL AND {check}.intricate") for check in columns
    }
    count_aggs = {check: count_if(needs_ring_check[check]) for check in columns}
    checked_df, pending_counts = checkpoint_with_metrics(
        decode_geometry(layer).withColumns(prechecks), **count_aggs
    )
    pending_dfs = {
        check: checked_df.filter(needs_ring_check[check]).selectExpr(
            f"{check}.shape", f"{column} AS geometry"
        )
        for check, column in columns.items()
        if pending_counts[check]
    }
    if not pending_dfs:
        return checked_df
    ring_results = validate_rings(reduce(DataFrame.union, pending_dfs.values()))
    ring_results = checkpoint_with_join_hint(
        ring_results.toDF("_shape", "_fault", "_touch")
    )
    for check in pending_dfs:
        updated_check = col(check).withField(
            "fault", coalesce(f"{check}.fault", "_fault")
        )
        checked_df = checked_df.join(
            ring_results, expr(f"{check}.shape = _shape"), "left"
        )
        checked_df = checked_df.withColumn(
            check, updated_check.withField("touch", col("_touch"))
        )
        checked_df = checked_df.drop(*ring_results.columns)
    return checked_df


def with_quality_flags(layer: DataFrame, mostly_points: bool = False) -> DataFrame:
    """Decode the geometry and add ``is_null``, ``is_empty``, ``is_invalid`` and its ``reason``.

    A missing geometry is both null and invalid. Empty geometries and finite points are valid.
    With ``mostly_points``, finite points skip validation.
    """
    if mostly_points:
        finite_points, other_geometries = split_points(layer)
        checked_df = with_validity_check(other_geometries).unionByName(
            finite_points, allowMissingColumns=True
        )
    else:
        checked_df = with_validity_check(layer)
    reason = col("_check.fault")
    flags = {"is_null": isnull("geometry"), "is_empty": is_empty()}
    flags |= {"is_invalid": reason.isNotNull(), "reason": reason}
    return checked_df.withColumns(flags).drop("_check")


def _collapsed_lines(mesh):
    """Return (shape indices, lines) for edge chains with no polygon interior on either side."""
    _, first_index, multiplicity = np.unique(
        mesh.edge_keys(), return_index=True, return_counts=True
    )
    group = mesh.group[mesh.tail]
    segments = mesh.segments(mesh.tail, mesh.head)
    collapsed = np.sort(first_index[multiplicity % 2 == 0])
    boundary = first_index[multiplicity % 2 == 1]
    collapsed = collapsed[
        ~is_inside_even_odd(
            group[collapsed], segments[collapsed], group[boundary], segments[boundary]
        )
    ]
    tail = mesh.tail[collapsed]
    head = mesh.head[collapsed]
    starts = np.flatnonzero(tail != np.append(-1, head)[:-1])
    counts = np.diff(np.append(starts, len(collapsed))) + 1
    path = np.insert(head, starts, tail[starts])
    return group[collapsed[starts]], make_single_part_shapes(
        1, np.ones_like(counts), counts, mesh.xy[path]
    )


def rebuild_shapes(shapes):
    """Rebuild the shapes as valid geometries with the same even-odd fill.

    Collapsed parts outside the fill are preserved as lines and points.
    """
    ring_index, segments = shapes.outline()
    shape_index = shapes.ring_shape[ring_index]
    mesh = Mesh(shape_index, segments)
    point_index = np.unique(ring_index, return_index=True)[1]
    point_index = point_index[
        ~np.isin(ring_index[point_index], ring_index[mesh.source])
    ]
    edges = mesh.segments(mesh.tail, mesh.head)
    point_index = point_index[
        ~is_inside_even_odd(
            shape_index[point_index],
            segments[point_index],
            shape_index[mesh.source],
            edges,
        )
    ]
    isolated_points = shape_index[point_index], points(segments[point_index, :2])
    return assemble_shapes(
        len(shapes), mesh.fill(), _collapsed_lines(mesh), isolated_points
    )


def _try_rebuild_shapes(shapes):
    """Return (failure mask, rebuilt shapes), leaving those with unresolved crossings unchanged."""
    if len(shapes) == 1 or len(shapes.xy) <= POSITIONS_PER_REPAIR_BATCH:
        with suppress(ArithmeticError):
            return np.zeros(len(shapes), bool), rebuild_shapes(shapes)
    if len(shapes) == 1:
        return np.ones(1, bool), shapes
    halves = map(shapes.take, np.array_split(np.arange(len(shapes)), 2))
    failed, results = zip(*map(_try_rebuild_shapes, halves))
    return np.concatenate(failed), concat_shapes(results)


def validate_and_repair(layer: DataFrame) -> DataFrame:
    """Repair geometries like ``make_valid``, but also return the post-repair ``_check`` struct.

    Rebuilt rings touch only at shared vertices, so no extra touch points are listed for them.
    """

    def repair_batch(shapes):
        failed, results = _try_rebuild_shapes(shapes)
        return (
            np.arange(len(shapes)),
            np.ones(len(shapes), bool),
            failed,
            to_structs(results),
        )

    checked_df = with_validity_check(layer)
    is_invalid = isnotnull("_check.fault")
    is_repairable = is_invalid & is_usable()
    unchanged_df = checked_df.filter(~is_repairable).withColumns(
        {"repaired": lit(False), "is_invalid": is_invalid}
    )
    added_schema = f"repaired boolean, is_invalid boolean, geometry {GEOMETRY_TYPE}"
    check_sql = f"""struct(_check.shape, if(is_invalid, _check.fault, NULL) AS fault,
        cast(NULL AS {POSITIONS_TYPE}) AS touch, true AS intricate)"""
    repaired_df = flat_map_geometries(
        checked_df.filter(is_repairable), repair_batch, added_schema
    ).withColumn("_check", expr(check_sql))
    # Checkpoint the repaired rows, or a task that writes them would hold a second Python worker.
    return unchanged_df.selectExpr("* EXCEPT (geometry)", "geometry").union(
        checkpoint(repaired_df)
    )


def make_valid(layer: DataFrame) -> DataFrame:
    """Repair invalid geometries and flag them as ``repaired``. The geometry is returned decoded.

    Valid geometries keep their type and positions. A repair succeeds only once no edge crossings
    remain. Geometries that cannot be repaired, including missing and non-finite ones, are left
    unchanged with ``is_invalid`` set.
    """
    return validate_and_repair(layer).drop("_check")
