"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from landloom.folders import get_size_bytes

_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its id column if it is too small to give each core a split."""
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if get_size_bytes(spark, path) < cores * _BYTES_PER_CORE:
        return df.repartition(cores, df.columns[0])
    return df


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled high quality and non-toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")
