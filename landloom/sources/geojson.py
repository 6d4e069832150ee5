"""Read and write GeoJSON FeatureCollections. Each input document is loaded as a single row.

A *delivery* is a row with ``file_id``, ``path``, ``landed_at`` and ``content``. A *feature* is a
row with ``file_id``, ``pos``, ``crs``, and its ``properties`` and ``geometry`` as JSON text.
"""

from collections.abc import Sequence
from itertools import chain, islice
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get_json_object,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from landloom.folders import resolve_output_dir
from landloom.functions.geojson import as_geojson
from landloom.functions.geometry import decode_geometry, expand_struct
from landloom.functions.projection import LONLAT, MERCATOR
from landloom.functions.text import named
from landloom.operators.batches import map_in_arrow
from landloom.operators.crs import to_crs
from landloom.operators.features import as_shapes, with_property_columns
from landloom.operators.ordering import rank_rows
from landloom.operators.sizing import checkpoint_with_join_hint
from landloom.sources.outputs import OutputFolder, require_path
from landloom.sources.tables import rebalance_small_scan
from landloom.sources.task_files import new_file, part_file_name

# Supported coordinate reference systems, keyed by the suffix of the declared CRS name.
CRS_BY_SUFFIX = {"CRS84": LONLAT, ":4326": LONLAT, ":3857": MERCATOR}
BYTE_ORDER_MARK = chr(0xFEFF)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def read_files(spark: SparkSession, location: str) -> DataFrame:
    """Read the relative ``path``, ``landed_at`` and ``content`` of each file under a folder."""
    folder = resolve_output_dir(spark, require_path(spark, location, "GeoJSON files"))
    relative_path = nullif(substr("path", lit(len(folder) + 2)), lit(""))
    return (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select(
            coalesce(relative_path, substring_index("path", "/", -1)).alias("path"),
            col("modificationTime").alias("landed_at"),
            col("content").cast("string"),
        )
    )


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Return one delivery per file in a folder, with ``file_id`` assigned in path order."""
    files = read_files(spark, location)
    folder = unquote(urlparse(quote(resolve_output_dir(spark, location), "/:@")).path)
    # The scan skips zero-byte files, but they still appear in its file listing.
    input_paths = (unquote(urlparse(uri).path) for uri in files.inputFiles())
    relative_paths = (
        path[len(folder) + 1 :] or path.rsplit("/")[-1] for path in input_paths
    )
    paths = pa.array(relative_paths, pa.string())
    file_ids = rank_rows(spark.createDataFrame(pa.table({"path": paths})), ["path"])
    file_ids = checkpoint_with_join_hint(
        file_ids.selectExpr("bigint(rank) AS file_id", "path")
    )
    empty_files = file_ids.join(files.select("path"), "path", "left_anti").withColumn(
        "content", lit("")
    )
    non_empty_files = files.join(file_ids, "path").select("file_id", *files.columns)
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True)


def extract_feature_json(content: Column | str = "content") -> Column:
    """Extract a document's ``features`` as an array of JSON strings."""
    return from_json(content, "features array<string>", _STRICT_JSON_OPTIONS)[
        "features"
    ]


def _parse_header(document: Column) -> Column:
    """Parse a document's ``struct<type, crs>``; null unless it is exactly one valid JSON value.

    Spark's parser stops after the first complete value and tolerates errors in the fields it
    reads. The document is therefore parsed inside a wrapper, whose final sentinel field is
    reached only if the document is not truncated and has no trailing content.
    """
    wrapped = concat(lit('{"values":['), document, lit('],"complete":true}'))
    wrapper_schema = "values array<struct<type: string, crs: string>>, complete boolean, _malformed string"

    def extract_single_value(parsed):
        is_well_formed = (
            parsed["complete"]
            & parsed["_malformed"].isNull()
            & (size(parsed["values"]) == 1)
        )
        return when(is_well_formed, parsed["values"][0])

    return transform(
        array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)),
        extract_single_value,
    )[0]


def _parse_features(document: Column, properties_schema: str) -> Column:
    """Parse a document's features, falling back to per-feature parsing if any is malformed."""
    feature_schema = f"struct<properties: {properties_schema}, geometry: string>"
    return coalesce(
        from_json(document, f"features array<{feature_schema}>", _STRICT_JSON_OPTIONS)[
            "features"
        ],
        transform(
            extract_feature_json(document),
            lambda feature: from_json(feature, feature_schema, _STRICT_JSON_OPTIONS),
        ),
    )


def parse_deliveries(
    deliveries: DataFrame, properties_schema: str = "string"
) -> DataFrame:
    """Add ``status`` ('ok', 'unknown_crs' or 'unreadable'), ``crs_name``, ``crs``, ``features``.

    ``properties_schema`` is the DDL type used to parse each feature's properties.
    """
    document = expr(
        f"if(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content)"
    )
    parsed = struct(
        _parse_header(document).alias("_header"),
        _parse_features(document, properties_schema).alias("features"),
    )
    is_readable = expr("_header.type = 'FeatureCollection' AND features IS NOT NULL")
    crs_name = get_json_object("_header.crs", "$.properties.name")
    crs = when(isnull("_header.crs"), LONLAT)
    for suffix, crs_code in CRS_BY_SUFFIX.items():
        crs = crs.when(crs_name.endswith(suffix), crs_code)
    status = when(is_readable & crs.isNotNull(), "ok").when(is_readable, "unknown_crs")
    output_columns = {
        "status": status.otherwise("unreadable"),
        "crs_name": when(is_readable, crs_name),
        "crs": when(is_readable, crs),
        "features": when(is_readable, col("features")),
    }
    return (
        deliveries.select("*", expand_struct(parsed))
        .withColumns(output_columns)
        .drop("_header")
    )


def explode_valid_features(
    deliveries: DataFrame,
    properties_schema: str = "string",
    keep_empty_files: bool = False,
) -> DataFrame:
    """Return one row per feature from the files that are well-formed and in a supported CRS.

    With ``keep_empty_files``, a valid file without features yields one row with a null ``pos``.
    """
    valid_files = parse_deliveries(
        rebalance_small_scan(deliveries), properties_schema
    ).filter(col("status") == "ok")
    exploded = (posexplode_outer if keep_empty_files else posexplode)("features")
    features = valid_files.select("file_id", "crs", exploded.alias("pos", "feature"))
    features = features.select("file_id", "pos", "crs", "feature.*")
    return rebalance_small_scan(features, "file_id", "pos", scan=deliveries)


def read_geojson(
    spark: SparkSession, location: str, property_types: dict | None = None
) -> DataFrame:
    """Read a file or folder of FeatureCollections as a lon/lat layer, one column per property.

    Any invalid file fails the read. Use a ``LandingZone`` to quarantine such files instead.
    """
    deliveries = read_deliveries(spark, location)
    rejected = parse_deliveries(deliveries).filter(col("status") != "ok")
    for row in rejected.select("path", "status").head(1):
        raise ValueError(f"Cannot read {row.path}: {row.status}.")
    return as_shapes(
        with_property_columns(explode_valid_features(deliveries), property_types)
    )


def _serialize_feature(property_names: Sequence[str], id_column: str | None) -> Column:
    fields = [
        lit("Feature").alias("type"),
        struct(*map(named, property_names)).alias("properties"),
    ]
    if id_column:
        fields.insert(1, named(id_column).alias("id"))
    fields_json = substr(
        to_json(struct(*fields), {"ignoreNullFields": "false"}), lit(2)
    )
    geometry_json = coalesce(as_geojson(), lit("null"))
    return concat(lit('{"geometry":'), geometry_json, lit(","), fields_json)


def write_geojson(
    layer: DataFrame,
    folder: str,
    properties: Sequence[str] | None = None,
    id_column: str | None = None,
    max_features: int = 1000,
) -> int:
    """Write a layer as FeatureCollection files in lon/lat, replacing any previous output.

    Each task splits its partition into files of at most ``max_features``, avoiding a shuffle.
    Returns the number of features written.
    """
    layer = decode_geometry(to_crs(layer, LONLAT))
    property_names = (
        layer.drop("geometry").columns if properties is None else properties
    )
    features = layer.select(_serialize_feature(property_names, id_column).alias("text"))
    # Sort so that task retries write the same features to the same files.
    features = features.sortWithinPartitions(F.hash("text"), "text")
    output = OutputFolder(layer.sparkSession, folder)
    staging_path = output.draft()

    def write_file(file_index, records):
        with new_file(
            f"{staging_path}/{part_file_name(file_index, '.geojson')}"
        ) as stream:
            stream.write(b'{"type":"FeatureCollection","features":[')
            count = 0
            for count, record in enumerate(records, 1):
                stream.write((b"\n" if count == 1 else b",\n") + record.encode())
            stream.write(b"\n]}\n")
        return count

    def write_partition(batches):
        records = (record for batch in batches for record in batch[0].to_pylist())
        for file_index, first_record in enumerate(records):
            count = write_file(
                file_index, chain([first_record], islice(records, max_features - 1))
            )
            yield pa.record_batch([[count]], ["n"])

    n_rows = (
        map_in_arrow(features, write_partition, "n long").agg(F.sum("n")).first()[0]
        or 0
    )
    if not n_rows:
        write_file(0, [])
    output.publish(staging_path, n_rows=n_rows)
    return n_rows
