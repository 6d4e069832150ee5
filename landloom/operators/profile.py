"""Data quality profiling for layers: geometry errors, nulls and duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode,
)
from pyspark.sql.types import DoubleType, FloatType

from landloom.functions.geometry import BOUNDS
from landloom.functions.text import named, quoted
from landloom.operators.columns import existing_columns
from landloom.operators.crs import get_crs
from landloom.operators.validity import with_quality_flags
from landloom.session import run_concurrently

KeyColumns = Sequence[str]

# Maps each geometry error metric to the quality flag that it counts.
GEOMETRY_ERROR_FLAGS = {
    "null_geom": "is_null",
    "empty_geom": "is_empty",
    "invalid_geom": "is_invalid",
}


def box_extent_aggs(bbox_column: str = "bbox") -> list[Column]:
    """Return aggregates ``xmin``, ``ymin``, ``xmax`` and ``ymax`` over a bounding box column."""
    agg_fns = (F.min, F.min, F.max, F.max)
    return [
        agg_fn(f"{bbox_column}.{name}").alias(name)
        for agg_fn, name in zip(agg_fns, BOUNDS)
    ]


def point_extent_aggs() -> list[Column]:
    """Return aggregates ``xmin``, ``ymin``, ``xmax`` and ``ymax`` over ``lon`` and ``lat``."""
    aggs = F.min("lon"), F.min("lat"), F.max("lon"), F.max("lat")
    return [agg.alias(name) for agg, name in zip(aggs, BOUNDS)]


def geometry_error_aggs() -> list[Column]:
    """Return aggregates ``null_geom``, ``empty_geom`` and ``invalid_geom`` over quality flags."""
    return [count_if(flag).alias(name) for name, flag in GEOMETRY_ERROR_FLAGS.items()]


def null_count_aggs(df: DataFrame, fields: Sequence[str]) -> list[Column]:
    """Return an aggregate ``nulls_<field>`` for each listed field that exists. NaN counts as null."""

    def count_nulls(name):
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        value_sql = f"nanvl({quoted(name)}, NULL)" if is_float else quoted(name)
        return expr(f"count_if({value_sql} IS NULL) AS {quoted('nulls_' + name)}")

    return [count_nulls(name) for name in existing_columns(df, fields)]


def format_key(key: KeyColumns) -> str:
    return " / ".join(key)


def select_key(df: DataFrame, candidates: Sequence[KeyColumns]) -> KeyColumns:
    """Return the first candidate key whose columns all exist, or ``()``. Values are not checked."""
    return next(
        (key for key in candidates if existing_columns(df, key) == list(key)), ()
    )


def audit_keys(df: DataFrame, keys: Sequence[KeyColumns]) -> DataFrame:
    """Compute distinct, duplicate and null counts for several candidate keys in one scan.

    Nulls compare as equal, and ``duplicate_rows`` counts every occurrence of a duplicated value.
    """
    key_values = array(
        *(array(*(named(name).cast("string") for name in key)) for key in keys)
    )
    counts_df = (
        df.select(posexplode(key_values).alias("key", "value"))
        .groupBy("key", "value")
        .count()
    )
    zero_counts_df = df.sparkSession.range(len(keys), numPartitions=1).selectExpr(
        "int(id) key", "0 count"
    )
    key_name = get(lit([format_key(key) for key in keys]), "key")
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy((col("key") + 1).alias("preference"), key_name.alias("key_name"))
        .agg(
            expr("count_if(count > 0) AS n_values"),
            expr("count_if(count > 1) AS duplicate_values"),
            expr("sum(if(count > 1, count, 0)) AS duplicate_rows"),
            expr("sum(if(exists(value, part -> part IS NULL), count, 0)) AS null_rows"),
        )
    )


def profile_layer(
    layer: DataFrame,
    fields: Sequence[str] = (),
    key: KeyColumns = (),
    mostly_points=False,
    **metadata,
) -> DataFrame:
    """Return one row with ``rows``, ``cols``, ``crs``, geometry error counts and null counts.

    With a ``key``, ``duplicate_rows_on_key`` is computed in the same pass. ``metadata`` adds literal
    columns, and can override ``cols`` and ``crs`` where the DataFrame's own values would mislead.
    If it supplies every metric in ``GEOMETRY_ERROR_FLAGS``, geometry validation is skipped.
    """
    metadata = {"cols": len(layer.columns), "crs": str(get_crs(layer)), **metadata}
    required_cols = dict.fromkeys([*existing_columns(layer, fields), *key, "geometry"])
    df = layer.selectExpr(*map(quoted, required_cols))
    error_aggs = []
    if GEOMETRY_ERROR_FLAGS.keys() - metadata.keys():
        df = with_quality_flags(df, mostly_points)
        error_aggs = geometry_error_aggs()
    count_aggs = count("*").alias("rows"), *error_aggs, *null_count_aggs(layer, fields)
    profile_df = df.groupBy(*map(named, key)).agg(*count_aggs)
    if key:
        metric_names = map(quoted, profile_df.columns[len(key) :])
        total_exprs = (f"ifnull(sum({name}), 0) AS {name}" for name in metric_names)
        duplicates_expr = (
            "ifnull(sum(if(rows > 1, rows, 0)), 0) AS duplicate_rows_on_key"
        )
        profile_df = profile_df.selectExpr(*total_exprs, duplicates_expr)
    metadata_cols = (lit(value).alias(name) for name, value in metadata.items())
    return profile_df.select(
        "rows", *metadata_cols, *map(named, profile_df.columns[1:])
    )


def compare_layers(
    raw: DataFrame,
    standardized: DataFrame,
    fields: Sequence[str],
    keys: Sequence[KeyColumns],
    **raw_metadata,
) -> DataFrame:
    """Compare the quality checks of two layers side by side, with 'n/a' where one lacks a field.

    Both sides use the first candidate key present in the standardized layer. Quality issues are
    only reported and never raise an error.
    """
    key = select_key(standardized, keys)

    def run_checks(layer, value_column, **metadata):
        metadata["unique_key_used"] = format_key(key) or "None found"
        profile_df = profile_layer(layer, fields, select_key(layer, [key]), **metadata)
        string_exprs = (
            f"string({name}) AS {name}" for name in map(quoted, profile_df.columns)
        )
        return profile_df.selectExpr(*string_exprs).unpivot(
            [], None, "check", value_column
        )

    check_order = [
        "rows",
        "cols",
        "crs",
        "null_geom",
        "empty_geom",
        "invalid_geom",
        "unique_key_used",
    ]
    check_order += ["duplicate_rows_on_key"] if key else []
    check_order += [
        f"nulls_{name}"
        for name in fields
        if name in {*raw.columns, *standardized.columns}
    ]
    position = (
        array_position(lit(check_order), col("check")).cast("int").alias("position")
    )
    raw_checks_df, standardized_checks_df = run_concurrently(
        raw.sparkSession,
        lambda: run_checks(raw, "raw", **raw_metadata),
        lambda: run_checks(standardized, "standardized"),
    )
    return (
        raw_checks_df.join(standardized_checks_df, "check", "full")
        .fillna("n/a")
        .select(position, "*")
    )
