"""Read and write GeoParquet 1.1: Parquet with a WKB column described by ``geo`` footer metadata."""

import json
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from landloom.functions.geometry import BOUNDS, as_wkb
from landloom.functions.projection import LONLAT, MERCATOR
from landloom.functions.text import named
from landloom.kernels.ragged import run_starts
from landloom.kernels.segments import group_bounds
from landloom.kernels.wkb import read_shapes, to_wkb
from landloom.operators.batches import map_in_arrow
from landloom.operators.crs import get_crs, set_crs, to_crs
from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.sizing import with_join_hint
from landloom.sources.footers import (
    GeoMetadata,
    read_distinct_geo_metadata,
    read_geo_metadata_by_file,
)
from landloom.sources.outputs import OutputFolder, require_path
from landloom.sources.task_files import new_file, part_file_name

# Row groups are buffered in memory, where they take several times this size until flushed.
ROW_GROUP_BYTES = 4 << 20
# Above this many files, a read scans the whole folder and relies on Parquet statistics to skip data.
MAX_EXPLICIT_PATHS = 10_000

_BBOX_TYPE = pa.struct([(name, pa.float64()) for name in BOUNDS])
_MANIFEST_SCHEMA = (
    "file string, n_rows long, xmin double, ymin double, xmax double, ymax double"
)


def _build_coordinate_system(subtype, unit, *axes):
    keys = ("name", "abbreviation", "direction")
    return {
        "subtype": subtype,
        "axis": [{**dict(zip(keys, axis)), "unit": unit} for axis in axes],
    }


def _build_epsg_definition(name, code, **members):
    return {"name": name, **members, "id": {"authority": "EPSG", "code": code}}


# PROJJSON definitions of the two supported coordinate reference systems.
_WGS84 = _build_epsg_definition(
    "WGS 84",
    4326,
    type="GeographicCRS",
    datum={
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    coordinate_system=_build_coordinate_system(
        "ellipsoidal",
        "degree",
        ("Geodetic latitude", "Lat", "north"),
        ("Geodetic longitude", "Lon", "east"),
    ),
)
_WEB_MERCATOR = _build_epsg_definition(
    "WGS 84 / Pseudo-Mercator",
    3857,
    type="ProjectedCRS",
    base_crs=_WGS84,
    conversion={
        "name": "Popular Visualisation Pseudo-Mercator",
        "method": _build_epsg_definition("Popular Visualisation Pseudo Mercator", 1024),
        "parameters": [
            _build_epsg_definition(
                "Latitude of natural origin", 8801, value=0, unit="degree"
            ),
            _build_epsg_definition(
                "Longitude of natural origin", 8802, value=0, unit="degree"
            ),
            _build_epsg_definition("False easting", 8806, value=0, unit="metre"),
            _build_epsg_definition("False northing", 8807, value=0, unit="metre"),
        ],
    },
    coordinate_system=_build_coordinate_system(
        "Cartesian", "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
    ),
)
_PROJJSON_BY_CRS = {LONLAT: _WGS84, MERCATOR: _WEB_MERCATOR, None: None}


def _build_file_schema(layer: DataFrame) -> pa.Schema:
    if get_crs(layer) not in _PROJJSON_BY_CRS:
        raise ValueError(
            f"Cannot describe {get_crs(layer)}; use {LONLAT} or {MERCATOR}."
        )
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [],
        "crs": _PROJJSON_BY_CRS[get_crs(layer)],
        "covering": {"bbox": {name: ["bbox", name] for name in BOUNDS}},
    }
    geo = {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": {"geometry": column_metadata},
    }
    schema = to_arrow_schema(layer.schema)
    schema = schema.set(
        schema.get_field_index("geometry"), pa.field("geometry", pa.binary())
    )
    return schema.append(pa.field("bbox", _BBOX_TYPE)).with_metadata(
        {"geo": json.dumps(geo)}
    )


def _encode_batch(
    batch: pa.RecordBatch, schema: pa.Schema
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the batch in the file schema, and the bounding boxes of its usable geometries."""
    shapes = read_shapes(batch["geometry"])
    is_finite = shapes.finite[shapes.position_shape]
    xy = shapes.xy[is_finite]
    bboxes = np.hstack(
        group_bounds(shapes.position_shape[is_finite], xy, xy, len(shapes))
    )
    geo_columns = {
        "geometry": to_wkb(shapes),
        "bbox": pa.StructArray.from_arrays(
            list(bboxes.T), BOUNDS, mask=pa.array(~shapes.usable)
        ),
    }
    columns = [
        geo_columns[name] if name in geo_columns else batch[name]
        for name in schema.names
    ]
    return pa.record_batch(columns, schema=schema), bboxes[shapes.usable]


def _write_file(folder: str, schema: pa.Schema, batches) -> dict:
    """Write one GeoParquet file and return its manifest entry."""
    n_rows, pending, min_xy, max_xy = 0, [], np.full(2, np.inf), np.full(2, -np.inf)
    name = part_file_name(0, ".parquet")
    with new_file(f"{folder}/{name}") as stream, pq.ParquetWriter(
        stream, schema
    ) as writer:
        for batch in batches:
            encoded, bboxes = _encode_batch(batch, schema)
            min_xy, max_xy = np.vstack([min_xy, bboxes[:, :2]]).min(0), np.vstack(
                [max_xy, bboxes[:, 2:]]
            ).max(0)
            n_rows += len(encoded)
            pending.append(encoded)
            if sum(buffered.nbytes for buffered in pending) >= ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(pending))
                pending = []
        if pending:
            writer.write_table(pa.Table.from_batches(pending))
    return {"file": name, "n_rows": n_rows, **dict(zip(BOUNDS, (*min_xy, *max_xy)))}


def _split_batches_by_folder(batches):
    for batch in batches:
        starts = np.flatnonzero(
            run_starts(batch["_folder"].to_numpy(zero_copy_only=False))
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def _partition_folder_name(value: Column) -> Column:
    """Return a partition folder name that is safe on any file system, even a case-insensitive one."""
    text = value.cast("string")
    label = when(text.rlike(r"^[A-Z0-9_-]{1,40}\z"), text).otherwise(md5(text))
    return concat(lit("key-"), coalesce(label, lit("_none_")), lit("/"))


def write_geoparquet(
    layer: DataFrame, folder: str, divide_by: str | None = None
) -> int:
    """Write a layer as GeoParquet, overwriting any previous output, and return the row count.

    Each row gets a ``bbox``, and each file's bounds are recorded in the ``_files`` manifest, so
    window queries can prune row groups and files. ``divide_by`` partitions the output into one
    subfolder per value of that column; a skewed value is still written by multiple tasks.
    """
    layer = layer.drop("bbox")
    output = OutputFolder(layer.sparkSession, folder)
    schema = _build_file_schema(layer)
    staging_path = output.draft()
    df = layer.withColumn(
        "_folder", _partition_folder_name(named(divide_by)) if divide_by else lit("")
    )
    if divide_by:
        df = df.hint("rebalance", "_folder").sortWithinPartitions("_folder")

    def write_partition(batches):
        for subfolder, group in groupby(
            _split_batches_by_folder(batches), lambda batch: batch["_folder"][0].as_py()
        ):
            entry = _write_file(
                f"{staging_path}/{subfolder}".rstrip("/"), schema, group
            )
            yield pa.RecordBatch.from_pylist(
                [{**entry, "file": subfolder + entry["file"]}]
            )

    observation = Observation()
    manifest = map_in_arrow(df, write_partition, _MANIFEST_SCHEMA).observe(
        observation, F.sum("n_rows").alias("n_rows")
    )
    manifest.write.parquet(f"{staging_path}/_files/list")
    n_rows = observation.get["n_rows"] or 0
    if not n_rows:
        _write_file(staging_path, schema, [])
    output.publish(staging_path, n_rows=n_rows, divide_by=divide_by, crs=get_crs(layer))
    return n_rows


def write_point_layer(layer: DataFrame, folder: str) -> int:
    """Write decoded points with ``write_geoparquet``, passing plain coordinates for faster transfer."""
    positions = layer.withColumn("geometry", expr("geometry.parts[0].rings[0][0]"))
    return write_geoparquet(set_crs(positions, get_crs(layer)), folder)


def _scan(spark: SparkSession, *paths: str, **options) -> DataFrame:
    return spark.read.options(recursiveFileLookup=True, **options).parquet(*paths)


def _require_geo_metadata(
    spark: SparkSession, location: str, description: str
) -> set[GeoMetadata]:
    record = OutputFolder(spark, require_path(spark, location, description)).record()
    if "crs" in record:
        return {GeoMetadata("geometry", record["crs"])}
    if distinct_metadata := read_distinct_geo_metadata(spark, location):
        return distinct_metadata
    raise FileNotFoundError(f"Cannot find {description}: {location} holds no files.")


def read_geoparquet(spark: SparkSession, location: str) -> DataFrame:
    """Read GeoParquet files that share a CRS into a layer with a CRS-tagged WKB ``geometry`` column."""
    distinct_metadata = _require_geo_metadata(spark, location, "the stored layer")
    if not all(metadata.column for metadata in distinct_metadata):
        raise ValueError(f"{location} is not GeoParquet: a footer has no 'geo' entry.")
    if len(distinct_metadata) > 1:
        raise ValueError(
            f"The files of {location} differ in CRS or column; use read_in_degrees."
        )
    ((column, crs),) = distinct_metadata
    return set_crs(_scan(spark, location).withColumnRenamed(column, "geometry"), crs)


def _normalize_to_lonlat(
    df: DataFrame, metadata: GeoMetadata, crs_column: str | None
) -> DataFrame:
    if crs_column:
        df = df.withColumn(crs_column, lit(metadata.crs or LONLAT))
    if not metadata.column:
        return df
    layer = set_crs(df.withColumnRenamed(metadata.column, "geometry"), metadata.crs)
    if metadata.crs not in (None, LONLAT):
        layer = to_crs(layer.drop("bbox")).withColumn("geometry", as_wkb())
    return set_crs(layer, LONLAT)


def read_as_lonlat(
    spark: SparkSession,
    location: str,
    description: str = "the layer",
    crs_column: str | None = None,
) -> DataFrame:
    """Read Parquet files, normalizing each file's geometry column to lon/lat WKB ``geometry``.

    Files may differ in CRS and geometry column name. Plain Parquet is read unchanged, and an
    unknown CRS raises an error. If given, ``crs_column`` is added with each row's source CRS.
    """
    distinct_metadata = _require_geo_metadata(spark, location, description)
    if len(distinct_metadata) == 1:
        is_partitioned = OutputFolder(spark, location).record().get("divide_by")
        source_df = (
            _scan(spark, location) if is_partitioned else spark.read.parquet(location)
        )
        return _normalize_to_lonlat(source_df, *distinct_metadata, crs_column)

    source_df = _scan(spark, location, mergeSchema=True)
    source_df = source_df.selectExpr("*", "_metadata.file_path AS _file")
    size = F.sum(octet_length("file") + 64)
    files, metrics = checkpoint_with_metrics(
        read_geo_metadata_by_file(spark, location), size=size
    )
    geometry_columns = {metadata.column or "geometry" for metadata in distinct_metadata}

    def read_matching_files(metadata):
        matching_files = files.filter(
            files["column"].eqNullSafe(metadata.column)
            & files.crs.eqNullSafe(metadata.crs)
        )
        matching_files = with_join_hint(
            matching_files.selectExpr("file AS _file"), metrics["size"]
        )
        unused_columns = geometry_columns - {metadata.column or "geometry"}
        df = source_df.join(matching_files, "_file", "left_semi").drop(
            "_file", "bbox", *unused_columns
        )
        return _normalize_to_lonlat(df, metadata, crs_column)

    return set_crs(
        reduce(
            DataFrame.unionByName,
            map(read_matching_files, sorted(distinct_metadata, key=str)),
        ),
        LONLAT,
    )


def _scan_manifest_files(
    spark: SparkSession, folder: str, predicate: Column
) -> DataFrame:
    output = OutputFolder(spark, require_path(spark, folder, "the stored layer"))
    files = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{output.folder}/_files/list")
        .filter(predicate)
    )
    paths = [
        f"{output.folder}/{row.file}" for row in files.head(MAX_EXPLICIT_PATHS + 1)
    ]
    df = _scan(
        spark, *(paths if 0 < len(paths) <= MAX_EXPLICIT_PATHS else [output.folder])
    )
    return set_crs(df if paths else df.limit(0), output.record()["crs"])


def read_partition(spark: SparkSession, folder: str, value) -> DataFrame:
    """Read the rows whose partition column equals ``value``, pruning other partitions' files."""
    partition_column = OutputFolder(spark, folder).record().get("divide_by")
    if partition_column is None:
        raise ValueError(f"There is no divided layer at {folder}.")
    layer = _scan_manifest_files(
        spark, folder, col("file").startswith(_partition_folder_name(lit(value)))
    )
    return layer.filter(named(partition_column).eqNullSafe(value))


def read_window(
    spark: SparkSession, folder: str, window: tuple[float, ...]
) -> DataFrame:
    """Read the rows whose bbox intersects (xmin, ymin, xmax, ymax), pruning files outside it."""
    xmin, ymin, xmax, ymax = window

    def intersects_window(prefix):
        west, south, east, north = (col(prefix + name) for name in BOUNDS)
        return (west <= xmax) & (east >= xmin) & (south <= ymax) & (north >= ymin)

    return _scan_manifest_files(spark, folder, intersects_window("")).filter(
        intersects_window("bbox.")
    )
