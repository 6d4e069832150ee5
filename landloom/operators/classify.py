"""Choropleth classification: external metrics, exact quantile breaks, colours and legends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from landloom.functions.text import format_thousands, number_or_zero, trim_whitespace
from landloom.operators.columns import require_columns
from landloom.operators.ordering import (
    group_sum,
    with_window_columns,
    get_latest_per_key,
    running_sum,
)
from landloom.operators.sizing import checkpoint_with_join_hint

# The quantile of each class break, and the colours of the six classes from low to high.
BREAK_QUANTILES = (0.2, 0.4, 0.6, 0.8, 0.95)
CLASS_COLOURS = ("#ccebc5", "#7bccc4", "#4eb3d3", "#2b8cbe", "#0868ac", "#084081")


def _normalize_code(column: str) -> Column:
    return coalesce(trim_whitespace(column), lit("")).alias("code")


def clean_metrics(
    metrics: DataFrame, key: str, value_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Trim the key into ``code`` and parse the value columns, replacing non-numeric values with 0."""
    require_columns(metrics, [key, *value_cols, order_col], "the figures")
    numeric_cols = (
        number_or_zero(col(name).cast("string")).alias(name) for name in value_cols
    )
    return metrics.select(_normalize_code(key), order_col, *numeric_cols)


def filter_matching_metrics(df: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Semi-join the metrics to ``df`` on the trimmed key. Useful when ``df`` has few of the keys."""
    require_columns(metrics, [key], "the figures")
    codes = df.select(_normalize_code(key).alias("_wanted"))
    return metrics.join(codes, _normalize_code(key) == col("_wanted"), "left_semi")


def join_latest_metrics(
    df: DataFrame,
    metrics: DataFrame,
    key: str,
    value_cols: Sequence[str],
    order_col: str,
) -> DataFrame:
    """Left-join the latest metrics record for each trimmed key, filling unmatched rows with 0."""
    latest = get_latest_per_key(
        clean_metrics(metrics, key, value_cols, order_col), ["code"], [order_col]
    )
    return (
        df.select("*", _normalize_code(key))
        .join(latest, "code", "left")
        .fillna(0.0, list(value_cols))
    )


def lower_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    quantiles: Sequence[float] = BREAK_QUANTILES,
) -> DataFrame:
    """Compute ``breaks`` per group: its n sorted values at zero-based indexes floor(p * (n - 1)).

    The results are exact and differ from Spark's percentiles, which interpolate or round the other
    way. Only distinct values are sorted. Nulls are ignored, and an empty input yields zeros.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_n"))
    )
    n = col("_n")
    cumulative = with_window_columns(
        counts, [value_col], group_cols, running=running_sum(n), total=group_sum(n)
    )

    def quantile_agg(p):
        reaches_rank = col("running") > floor(p * (col("total") - 1))
        return coalesce(F.min(when(reaches_rank, col(value_col))), lit(0))

    return cumulative.groupBy(*group_cols).agg(
        array(*map(quantile_agg, quantiles)).alias("breaks")
    )


def with_classes(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the group's ``breaks``, ``class_index`` (the count of breaks <= the value) and ``color``."""
    breaks = lower_quantiles(df, value_col, group_cols)
    if group_cols:
        group_key = struct(*group_cols).alias("_group")
        breaks = checkpoint_with_join_hint(breaks.select(group_key, "breaks"))
        df = df.select("*", group_key).join(breaks, "_group").drop("_group")
    else:
        df = df.withColumn(
            "breaks", lit(breaks.first()[0]).cast(breaks.schema[0].dataType)
        )
    break_flags = (
        (col("breaks")[i] <= col(value_col)).cast("int")
        for i in range(len(BREAK_QUANTILES))
    )
    classified = df.withColumn("class_index", sum(break_flags))
    return classified.withColumn("color", get(lit(list(CLASS_COLOURS)), "class_index"))


def legend_label() -> Column:
    """Format the range of each row's class, such as '< 5', '5–14' or '≥ 1,040'."""
    low, high = (
        format_thousands(get("breaks", col("class_index") + i)) for i in (-1, 0)
    )
    return coalesce(
        concat(low, lit("–"), high), concat(lit("< "), high), concat(lit("≥ "), low)
    )
