"""Ranking, running totals and lag functions that scale to groups of any size.

A standard window sends a whole group to one task. Here the rows are range-partitioned, windows are
evaluated within each partition, and per-partition summaries carry results across the boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from landloom.operators.lineage import checkpoint, checkpoint_with_metrics

SortOrder = Sequence[Column | str]

# Inputs of up to this many rows are not worth range-partitioning.
SMALL_INPUT_ROWS = 50_000


@dataclass(frozen=True)
class PartitionedWindowFunction:
    """A window function evaluated over range partitions in three steps.

    ``summary`` aggregates one partition. ``across(summary, window)`` computes the value carried
    over from the group's other partitions. ``inside(carry, window)`` computes each row's result.
    """

    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    inside: Callable[[Column, WindowSpec], Column]


def _cumulative_window(window: WindowSpec, end: int = Window.currentRow) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def row_number() -> PartitionedWindowFunction:
    """Number the rows of each group, starting at 1."""
    return PartitionedWindowFunction(
        struct(count("*").alias("n"), F.max("_place").alias("last")),
        lambda summary, window: F.sum(summary["n"]).over(_cumulative_window(window))
        - summary["last"],
        lambda offset, _: col("_place") + offset,
    )


def running_sum(value: Column) -> PartitionedWindowFunction:
    """Sum ``value`` up to and including the current row. The value must not be null."""
    return PartitionedWindowFunction(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_window(window))
        - summary,
        lambda carry, window: carry + F.sum(value).over(_cumulative_window(window)),
    )


def group_sum(value: Column) -> PartitionedWindowFunction:
    """Sum ``value`` over the current row's entire group."""
    return PartitionedWindowFunction(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        lambda total, _: total,
    )


def previous_non_null(value: Column) -> PartitionedWindowFunction:
    """Get the last non-null value in preceding rows. Wrap ``value`` in a struct for a plain lag."""

    def last_non_null(column, window):
        return last(column, ignorenulls=True).over(_cumulative_window(window, -1))

    return PartitionedWindowFunction(
        max_by(value, when(value.isNotNull(), col("_place"))),
        last_non_null,
        lambda carry, window: coalesce(last_non_null(value, window), carry),
    )


def with_window_columns(
    rows: DataFrame,
    order: SortOrder,
    group_cols: Sequence[str] = (),
    small_input_rows: int = SMALL_INPUT_ROWS,
    **new: PartitionedWindowFunction,
) -> DataFrame:
    """Add window function columns, evaluated per group. ``order`` should have no ties."""
    helper_cols = {
        "_group": struct(*group_cols) if group_cols else lit(0),
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    rows, metrics = checkpoint_with_metrics(rows, n=count("*"))
    if metrics["n"] > small_input_rows:
        sorted_df = checkpoint(
            rows.orderBy(*group_cols, *order).withColumns(helper_cols)
        )
    else:
        sorted_df = (
            rows.coalesce(1)
            .sortWithinPartitions(*group_cols, *order)
            .withColumns(helper_cols)
        )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    row_window = Window.partitionBy("_group", "_slice").orderBy("_place")
    summary_df = sorted_df.groupBy("_group", "_slice").agg(
        *(fn.summary.alias(name) for name, fn in new.items())
    )
    summary_df = summary_df.withColumns(
        {name: fn.across(col(name), summary_window) for name, fn in new.items()}
    )
    result_cols = {name: fn.inside(col(name), row_window) for name, fn in new.items()}
    return (
        sorted_df.join(summary_df, ["_group", "_slice"])
        .withColumns(result_cols)
        .drop(*helper_cols)
    )


def rank_rows(rows: DataFrame, order: SortOrder, limit: int | None = None) -> DataFrame:
    """Sort the rows and prepend an integer ``rank``, optionally keeping only the first ``limit``."""
    if limit is None:
        rows, metrics = checkpoint_with_metrics(rows, n=count("*"))
        if metrics["n"] > SMALL_INPUT_ROWS:
            ranked_df = with_window_columns(rows, order, rank=row_number())
            return ranked_df.select(col("rank").cast("int"), *rows.columns).orderBy(
                "rank"
            )
        limit = metrics["n"]
    rank = F.row_number().over(Window.orderBy(*order))
    return top_n_rows(rows, order, limit).select(rank.alias("rank"), "*")


def top_n_rows(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``. Each task keeps only its local top ``limit``."""
    return rows.orderBy(*order).limit(limit)


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank``.

    Spark pushes a limit of up to 1000 into each task before the shuffle, so a skewed group is
    never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the ``order`` columns."""
    return top_per_group(rows, keys, [desc(name) for name in order], 1).drop("rank")
