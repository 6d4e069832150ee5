"""Read GeoParquet metadata from the footer of each file in a Parquet folder."""

import json
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from landloom.folders import iter_data_files, read_tail
from landloom.functions.projection import LONLAT
from landloom.sources.task_files import resolve_arrow_path

# Up to this many files, reading footers on the driver is faster than starting a Spark job.
FEW_FILES = 16


class GeoMetadata(NamedTuple):
    """A file's geometry column and CRS. Both are ``None`` for a plain Parquet file."""

    column: str | None
    crs: str | None


def _parse_geo_metadata(footer: pq.FileMetaData, file: str) -> GeoMetadata:
    if b"geo" not in (footer.metadata or {}):
        return GeoMetadata(None, None)
    geo = json.loads(footer.metadata[b"geo"])
    column_meta = geo["columns"][geo["primary_column"]]
    if column_meta["encoding"] != "WKB" or any(
        " " in geom_type for geom_type in column_meta.get("geometry_types", [])
    ):
        raise ValueError(f"{file} does not hold 2D WKB geometry.")
    crs = column_meta.get("crs", LONLAT)
    if isinstance(crs, dict):
        crs = (
            "{authority}:{code}".format(**crs["id"])
            if "id" in crs
            else crs.get("name", "?")
        )
    return GeoMetadata(geo["primary_column"], LONLAT if crs == "OGC:CRS84" else crs)


def _read_footer(spark: SparkSession, file: str) -> pq.FileMetaData:
    # A Parquet file ends with the footer, a 4-byte footer length and a 4-byte magic number.
    footer_length = int.from_bytes(read_tail(spark, file, 8)[:4], "little")
    return pq.read_metadata(pa.BufferReader(read_tail(spark, file, footer_length + 8)))


def read_geo_metadata_by_file(spark: SparkSession, location: str) -> DataFrame:
    """Return (file, column, crs) for every file, reading the footers on the executors."""

    def read_footers(batches):
        for batch in batches:
            rows = []
            for file in batch["file"].to_pylist():
                fs, path = resolve_arrow_path(file, quoted=True)
                rows.append(
                    (
                        file,
                        *_parse_geo_metadata(
                            pq.read_metadata(path, filesystem=fs), file
                        ),
                    )
                )
            columns = [pa.array(values, pa.string()) for values in zip(*rows)]
            yield pa.record_batch(columns, ["file", *GeoMetadata._fields])

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    files = files.selectExpr("_metadata.file_path AS file")
    return files.mapInArrow(read_footers, "file string, column string, crs string")


def read_distinct_geo_metadata(spark: SparkSession, location: str) -> set[GeoMetadata]:
    """Return the distinct (column, crs) pairs across all files."""
    first_files = list(islice(iter_data_files(spark, location), FEW_FILES + 1))
    if len(first_files) <= FEW_FILES:
        return {
            _parse_geo_metadata(_read_footer(spark, file), file) for file in first_files
        }
    distinct_metadata = (
        read_geo_metadata_by_file(spark, location).drop("file").distinct()
    )
    return {GeoMetadata(*row) for row in distinct_metadata.collect()}
