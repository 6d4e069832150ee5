"""Helpers for joining a small result back to a large table whose keys may be heavily skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct

from landloom.llm.columns import unique_column_name
from landloom.operators.lineage import scratch_table_with_metrics
from landloom.operators.sizing import broadcast_limit, with_join_hint

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000
# Per-entry overhead of a broadcast hash table, excluding the values.
ENTRY_BYTES = 64


def join_group_stats(
    df: DataFrame, key: Column, stats: DataFrame, name: str
) -> DataFrame:
    """Left-join per-group stats onto ``df`` as the struct column ``name``, null if unmatched.

    ``stats`` has one row per ``key``, which may be null, with the group's row count in ``n_rows``.
    It is broadcast if its measured size is within the limit. Otherwise only the hot keys are
    broadcast, so their rows avoid a shuffle, and the remaining rows use a sort-merge join.
    """
    stats, metrics = scratch_table_with_metrics(
        stats.select(struct("*").alias(name)),
        size=F.sum(octet_length(col(name).cast("string")) + ENTRY_BYTES),
        n_rows=F.sum(col(name)["n_rows"]),
    )
    join_condition = key.eqNullSafe(col(name)["key"])
    if (metrics["size"] or 0) <= broadcast_limit(df.sparkSession):
        return df.join(broadcast(stats), join_condition, "left")
    is_hot = col(name)["n_rows"] > (metrics["n_rows"] or 0) / MAX_HOT_KEYS
    hot_stats = broadcast(stats.filter(is_hot))
    cold_df = df.join(hot_stats, join_condition, "left_anti")
    cold_df = cold_df.join(stats.filter(~is_hot).hint("merge"), join_condition, "left")
    return df.join(hot_stats, join_condition).union(cold_df)


def join_ids(
    docs: DataFrame, ids: DataFrame, how: str, id_col: str | None = None
) -> DataFrame:
    """Join documents to a single-column id table, broadcasting it if small to avoid a shuffle.

    With ``how="left"``, the column ``id_col`` holds the id of each matched document.
    """
    id_col = id_col or unique_column_name(docs, "listed_id")
    ids, metrics = scratch_table_with_metrics(ids.toDF(id_col).distinct(), n=count("*"))
    return docs.join(
        with_join_hint(ids, ENTRY_BYTES * metrics["n"]),
        col("doc_id") == col(id_col),
        how,
    )
