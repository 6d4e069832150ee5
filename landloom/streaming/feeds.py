"""Helpers for running micro-batch handlers on streams and replaying stored feeds as streams."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landloom.folders import list_dir, set_modification_time
from landloom.sources.tables import read_table
from landloom.sources.versions import VersionStore

REPLAY_BATCHES = 3

# The schema handlers expect for each feed, whether it is replayed or read from a live source.
FEED_SCHEMAS = {
    "city_files": "file_id bigint, path string, landed_at timestamp, content string",
    "city_changes": """change_id bigint, city_id bigint, op string, changed_at timestamp,
        received_at timestamp, name string, adm0_a3 string, pop_max bigint, geometry binary""",
    "survey_points": """point_id bigint, name string, lon double, lat double, device_id bigint,
        observed_at timestamp, received_at timestamp""",
}

BatchHandler = Callable[[DataFrame, int], None]


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and conform it to the feed's declared schema."""
    return read_table(spark, data_dir, name).to(StructType.fromDDL(FEED_SCHEMAS[name]))


def start_stream(
    stream: DataFrame, handler: BatchHandler, folder: str, **trigger
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``.

    The checkpoint is stored under ``folder``, so a restart resumes where the last run stopped.
    A restart may reprocess the last batch with the same batch ID, so every handler in this
    package is idempotent. Without a ``trigger``, the query processes the available data and stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/progress")
    return (
        writer.foreachBatch(handler)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def replay_feed(
    feed: DataFrame, arrival_col: str, folder: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored feed as a stream of several micro-batches, for backfills.

    The feed is written once under ``folder``, range-partitioned by ``arrival_col``. File
    modification times are set in the same order because the file source reads oldest files first.
    """
    spark = feed.sparkSession
    staging = VersionStore(spark, f"{folder}/inbox")
    if not staging.version:
        name, path = staging.draft()
        n_files = batches * max(feed.rdd.getNumPartitions(), 1)
        feed.repartitionByRange(n_files, arrival_col, feed.columns[0]).write.parquet(
            path
        )
        files = [file for file in list_dir(spark, path) if file.startswith("part-")]
        for age_seconds, file in enumerate(reversed(files)):
            set_modification_time(spark, f"{path}/{file}", time.time() - age_seconds)
        staging.publish(files=name, per_batch=max(len(files) // batches, 1))
    metadata = staging.record()
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", metadata["per_batch"]
    )
    return reader.parquet(f"{staging.folder}/{metadata['files']}")


def backfill(
    feed: DataFrame, arrival_col: str, handler: BatchHandler, folder: str, batches: int
):
    """Replay a stored feed through ``handler`` and block until it is fully processed."""
    start_stream(
        replay_feed(feed, arrival_col, folder, batches), handler, folder
    ).awaitTermination()
