"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

from landloom.folders import get_checkpoint_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Use this instead of ``checkpoint`` in loops.

    A checkpoint inherits the size estimate of its plan, and every join multiplies estimates.
    After a few iterations they have millions of digits and stall the planner. Reading from files
    resets the estimate to the actual size. The files are written under ``folder``, which defaults
    to the shared checkpoint directory.
    """
    spark = rows.sparkSession
    path = f"{folder or get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def tidy_scratch_table(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Run ``scratch_table``, removing shuffle files immediately instead of at garbage collection."""
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return scratch_table(rows, folder)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return scratch_table(rows, folder)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and collect aggregate metrics in the same pass."""
    return _materialize_with_metrics(checkpoint, rows, metrics)


def scratch_table_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write ``rows`` to a scratch table and collect aggregate metrics in the same pass."""
    return _materialize_with_metrics(scratch_table, rows, metrics)


def _materialize_with_metrics(
    materialize: Callable, rows: DataFrame, metrics: dict
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
