"""Choose join strategies, task counts and salts from measured rather than estimated sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, octet_length, pmod, struct

from landloom.functions.text import named
from landloom.operators.lineage import checkpoint_with_metrics

# Session config key that overrides the broadcast join threshold, in bytes.
BROADCAST_BYTES_CONF = "spark.landloom.broadcastBytes"
MAX_BROADCAST_BYTES = 256 << 20

_UNIT_BITS = {"k": 10, "m": 20, "g": 30, "t": 40}


def _heap_bytes(spark: SparkSession, conf_key: str) -> int:
    size = spark.conf.get(conf_key, "1g").lower().removesuffix("b")
    return int(size) << 20 if size.isdigit() else int(size[:-1]) << _UNIT_BITS[size[-1]]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes: by default a tenth of the smallest heap, up to a cap."""
    override = spark.conf.get(BROADCAST_BYTES_CONF, None)
    if override is not None:
        return int(override)
    memory_keys = ["spark.driver.memory"]
    if spark.sparkContext.master.partition("[")[0] != "local":
        memory_keys.append("spark.executor.memory")
    return min(
        MAX_BROADCAST_BYTES, *(_heap_bytes(spark, key) // 10 for key in memory_keys)
    )


def with_join_hint(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Hint a broadcast join if the measured size is small enough, and a sort-merge join otherwise.

    Spark's own size estimate is unreliable for data that was computed rather than scanned.
    """
    return df.hint(
        "broadcast"
        if (size_bytes or 0) <= broadcast_limit(df.sparkSession)
        else "merge"
    )


def checkpoint_with_join_hint(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and apply ``with_join_hint`` using its measured size."""
    row_string = struct(*map(named, df.columns)).cast("string")
    size_bytes = F.sum(octet_length(row_string) + 16 * len(df.columns) + 64)
    df, metrics = checkpoint_with_metrics(df, size=size_bytes)
    return with_join_hint(df, metrics["size"])


def max_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, raised to at least four per core to balance task load."""
    cores = spark.sparkContext.defaultParallelism
    return max(4 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count for expensive work: at least one per core, scaling with the row count.

    Adaptive query execution coalesces partitions by size in bytes, which leaves too little
    parallelism for data that is small but slow to process.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(max(math.ceil(row_count / rows_per_task), cores), max_task_count(spark))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Checkpoint and count the rows, then repartition by ``keys`` into ``task_count`` partitions."""
    df, metrics = checkpoint_with_metrics(df, n=count("*"))
    return df.repartition(
        task_count(df.sparkSession, metrics["n"], rows_per_task), *keys
    )


def salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    salt_source: Column,
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both join sides, splitting each key of ``skewed_df`` into bounded groups.

    The number of salts per key scales with its row count. Rows are assigned by ``salt_source``,
    which should be uniformly distributed, and matching ``other_df`` rows are replicated per salt.
    """
    salt_counts = skewed_df.groupBy(key).agg(
        ceil(count("*") / rows_per_salt).alias("salt")
    )
    salt_counts, metrics = checkpoint_with_metrics(salt_counts, n=count("*"))
    salt_counts = with_join_hint(salt_counts, 64 * metrics["n"])
    return (
        skewed_df.join(salt_counts, key).withColumn("salt", pmod(salt_source, "salt")),
        other_df.join(salt_counts, key).withColumn(
            "salt", expr("explode(sequence(0, salt - 1))")
        ),
    )
