"""Generate layers with large geometry payloads in a single Spark partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions.geometry import polygon


def generate_circles(spark: SparkSession, count: int, n_vertices: int) -> DataFrame:
    angle_sql = f"i % {n_vertices} * 2 * pi() / {n_vertices}"
    vertex_sql = f"struct(id + cos({angle_sql}) AS x, sin({angle_sql}) AS y)"
    ring = expr(f"transform(sequence(0, {n_vertices}), i -> {vertex_sql})")
    return spark.range(0, count, 1, 1).withColumn("geometry", polygon(ring))
