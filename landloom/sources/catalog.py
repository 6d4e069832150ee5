"""Register layers as SQL tables and views. Each table is named after its folder."""

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from landloom.functions.geometry import decode_geometry
from landloom.functions.points import split_points
from landloom.functions.text import quoted
from landloom.operators.columns import rename_and_move_last
from landloom.sources.outputs import OutputFolder, require_path

DATABASE = "landloom"

_TABLE_REPLACE_LOCK = threading.Lock()


def _get_path_and_schema(spark: SparkSession, folder: str) -> tuple[str, StructType]:
    path = require_path(spark, folder, "the table")
    return path, StructType.fromJson(OutputFolder(spark, folder).record()["schema"])


def save_table(
    df: DataFrame,
    folder: str,
    database: str = DATABASE,
    extra_dfs: Iterable[DataFrame] = (),
) -> DataFrame:
    """Create or replace a table. The previous version stays readable until the write completes.

    ``extra_dfs`` is consumed and appended only after ``df`` has been written.
    """
    output = OutputFolder(df.sparkSession, folder)
    staging_path = output.draft()
    df.write.parquet(staging_path)
    for extra_df in extra_dfs:
        extra_df.write.parquet(staging_path, mode="append")
    output.publish(staging_path, schema=df.schema.jsonValue())
    return register_table(df.sparkSession, output.folder, database)


def register_table(
    spark: SparkSession, folder: str, database: str = DATABASE
) -> DataFrame:
    """Register the files last written by ``save_table`` in the catalog and return the table.

    The table is external, so replacing it deletes no files. A managed table is never replaced.
    """
    (path, schema), (parent_dir, name) = _get_path_and_schema(
        spark, folder
    ), folder.rsplit("/", 1)
    table = f"{quoted(database)}.{quoted(name)}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {{at}}",
        at=parent_dir,
    )
    with _TABLE_REPLACE_LOCK:
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} exists and is not an external table.")
            spark.sql(f"DROP TABLE {table}")
        return spark.catalog.createTable(table, path, "parquet", schema)


def read_saved_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows last written by ``save_table``, even if the table is not in the catalog."""
    path, schema = _get_path_and_schema(spark, folder)
    return spark.read.schema(schema).parquet(path)


def load_layer(
    layer: DataFrame,
    folder: str,
    database: str = DATABASE,
    mostly_points: bool = False,
    cleaned: bool = False,
) -> DataFrame:
    """Save a layer as a table, with its geometry decoded, renamed to ``geom`` and placed last.

    With ``mostly_points``, only rows that are not finite points are decoded in Python. A
    ``cleaned`` layer should have no such rows, so it is rescanned only if some were observed.
    """

    def to_table_schema(df):
        return rename_and_move_last(decode_geometry(df), "geometry", "geom")

    if mostly_points and cleaned:
        input_metrics = Observation()
        point_metrics = Observation()
        points, _ = split_points(layer.observe(input_metrics, count("*").alias("n")))
        points = points.observe(point_metrics, count("*").alias("n"))

        def iter_non_points():
            if input_metrics.get != point_metrics.get:
                yield to_table_schema(split_points(layer)[1])

        return save_table(to_table_schema(points), folder, database, iter_non_points())
    if mostly_points:
        points, non_points = split_points(layer)
        layer = points.union(decode_geometry(non_points))
    return save_table(to_table_schema(layer), folder, database)


def create_temp_view(df: DataFrame, name: str) -> str:
    """Create or replace a session-scoped temporary view and return its name."""
    df.createOrReplaceTempView(name)
    return name
