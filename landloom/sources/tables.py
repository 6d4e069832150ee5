"""Read input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from landloom.sources.geoparquet import read_as_lonlat


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with any geometry in lon/lat. Raises ``FileNotFoundError`` if missing."""
    return read_as_lonlat(spark, f"{data_dir}/{name}.parquet", f"the {name} table")


def rebalance_small_scan(
    df: DataFrame, *key_columns: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores by ``key_columns`` (default: the first column).

    A scan with no more partitions than cores may have all its rows in one partition, since row
    groups are not splittable. A larger scan already uses every core and is not shuffled. If ``df``
    is derived from a scan, pass it as ``scan`` to check that partition count instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() > cores:
        return df
    return df.repartition(cores, *(key_columns or df.columns[:1]))
