"""Write a vector tile pyramid in the MVT 2.1 format, as ``zoom/x/y.mvt`` files."""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.kernels.ragged import list_lengths, counts_to_offsets, expand_ranges
from landloom.operators.batches import flat_map_batches
from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.sizing import with_join_hint, task_count
from landloom.operators.tile_features import EXTENT
from landloom.operators.tiles import TILE_KEY
from landloom.sources.outputs import OutputFolder
from landloom.sources.task_files import new_file

FEATURES_PER_PART = 50_000

# MVT command IDs, geometry types and protobuf field numbers.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POINT, _POLYGON = 1, 3
_TILE_LAYER_FIELD = 3
_LAYER_NAME, _LAYER_FEATURE, _LAYER_KEY, _LAYER_VALUE, _LAYER_EXTENT = 1, 2, 3, 4, 5
_LAYER_VERSION_FIELD = 15
_FEATURE_ID, _FEATURE_TAGS, _FEATURE_TYPE, _FEATURE_GEOMETRY = 1, 2, 3, 4
_VALUE_TEXT, _VALUE_INTEGER = 1, 4

_MANIFEST_SCHEMA = "zoom int, tile_x int, tile_y int, path string, n_features long, n_bytes long"


def _encode_varints(*numbers: int) -> bytes:
    encoded = bytearray()
    for number in numbers:
        number &= 2**64 - 1
        while number > 127:
            encoded.append(number & 127 | 128)
            number >>= 7
        encoded.append(number)
    return bytes(encoded)


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _encode_varints(field_number << 3, value)
    return _encode_varints(field_number << 3 | 2, len(value)) + value


def _encode_geometries(column: pa.Array) -> pa.Array:
    """Encode each feature's geometry type and commands, with zigzag-encoded coordinate deltas."""
    rings, ring_offsets = column.flatten(), counts_to_offsets(list_lengths(column))
    offsets = counts_to_offsets(list_lengths(rings))
    _, vertex_indices = expand_ranges(offsets[:-1], np.maximum(offsets[1:] - 1, offsets[:-1] + 1))
    xy = np.column_stack(rings.flatten().flatten())[vertex_indices]
    offsets = np.searchsorted(vertex_indices, offsets)
    deltas, feature_starts = np.diff(xy, axis=0, prepend=0), offsets[ring_offsets[:-1]]
    deltas[feature_starts] = xy[feature_starts]
    zigzag_deltas, offsets = (2 * np.abs(deltas) - (deltas < 0)).ravel().tolist(), (2 * offsets).tolist()

    def encode_geometry(ring_start, ring_stop):
        commands = []
        for start, end in zip(offsets[ring_start:ring_stop], offsets[ring_start + 1 : ring_stop + 1]):
            commands += _MOVE_TO | 1 << 3, *zigzag_deltas[start : start + 2]
            if line_deltas := zigzag_deltas[start + 2 : end]:
                commands += _LINE_TO | len(line_deltas) // 2 << 3, *line_deltas, _CLOSE_PATH | 1 << 3
        geom_type = _POLYGON if line_deltas else _POINT
        return _encode_field(_FEATURE_TYPE, geom_type) + _encode_field(_FEATURE_GEOMETRY, _encode_varints(*commands))

    return pa.array(map(encode_geometry, ring_offsets[:-1].tolist(), ring_offsets[1:].tolist()), pa.binary())


def _encode_layer_header(name: str, keys: list[str], body_size: int) -> bytes:
    """Encode the length prefix and header fields that precede a layer's encoded parts."""
    fields = [_encode_field(_LAYER_VERSION_FIELD, 2), _encode_field(_LAYER_NAME, name.encode())]
    fields += [_encode_field(_LAYER_EXTENT, EXTENT), *(_encode_field(_LAYER_KEY, key.encode()) for key in keys)]
    header = b"".join(fields)
    return _encode_varints(_TILE_LAYER_FIELD << 3 | 2, len(header) + body_size) + header


def _encode_part(features, first_value: int) -> bytes:
    """Encode (id, geometry, *attributes) rows and their value table, indexed from ``first_value``."""
    body, value_indices = [], {}
    for feature_id, geometry, *attributes in features:
        tags = []
        for key_index, value in enumerate(attributes):
            if value is not None:
                tags += key_index, first_value + value_indices.setdefault((key_index, value), len(value_indices))
        id_and_tags = _encode_field(_FEATURE_ID, feature_id) + _encode_field(_FEATURE_TAGS, _encode_varints(*tags))
        body.append(_encode_field(_LAYER_FEATURE, id_and_tags + geometry))
    for _, value in value_indices:
        is_string = isinstance(value, str)
        encoded = _encode_field(_VALUE_TEXT, value.encode()) if is_string else _encode_field(_VALUE_INTEGER, value)
        body.append(_encode_field(_LAYER_VALUE, encoded))
    return b"".join(body)


def _encode_tile_parts(df: DataFrame, keys: list[str], features_per_part: int, n_tasks: int) -> DataFrame:
    """Split each tile's features into bounded parts by salting, and encode each part as ``data``."""
    skewed_tiles = df.groupBy(*TILE_KEY).agg(F.ceil(F.count("*") / features_per_part).alias("parts"))
    skewed_tiles, metrics = checkpoint_with_metrics(skewed_tiles.filter("parts > 1"), size=96 * F.count("*"))
    salted = df.join(with_join_hint(skewed_tiles, metrics["size"]), TILE_KEY, "left")
    salted = salted.withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)))
    part_key = [*TILE_KEY, "layer", "part"]
    grouped = salted.repartition(n_tasks, *part_key).groupBy(*part_key)

    # A layer's parts share one value table, so offset each part's indices past those of earlier parts.
    n_values = sum((F.size(F.collect_set(key)) for key in keys), F.lit(0)).alias("n_values")
    running_total = F.sum("n_values").over(Window.partitionBy(*TILE_KEY, "layer").orderBy("part"))
    value_offsets = grouped.agg(n_values).withColumn("first_value", running_total - F.col("n_values"))
    sorted_features = F.sort_array(F.collect_list(F.struct("id", "rings", *keys))).alias("features")
    parts_df = grouped.agg(F.count("*").alias("n_features"), sorted_features).join(value_offsets, part_key)

    def encode_batch(batch):
        rows = (zip(*(c.to_pylist() for c in features.values.flatten())) for features in batch["features"])
        first_values = batch["first_value"].to_pylist()
        return np.arange(len(batch)), list(map(_encode_part, rows, first_values))

    return flat_map_batches(parts_df, encode_batch, "data binary", [*part_key, "n_features"])


def write_vector_tiles(
    features: DataFrame, folder: str, features_per_part: int = FEATURES_PER_PART
) -> DataFrame:
    """Write features as vector tiles, overwriting any previous pyramid, and return the manifest.

    Each feature has a ``layer`` and an ``id``; its other string and integer columns become
    attributes. Each tile is a single file with all its features. Skewed tiles are encoded in parts
    across multiple tasks, so the writing task only concatenates the encoded bytes.
    """
    spark, output = features.sparkSession, OutputFolder(features.sparkSession, folder)
    staging_path, keys = output.draft(), features.drop(*TILE_KEY, "layer", "id", "rings").columns

    def write_partition(batches):
        parts = (part for batch in batches for part in batch.to_pylist())
        for tile, tile_parts in groupby(parts, itemgetter(*TILE_KEY)):
            entry = {"path": "{}/{}/{}.mvt".format(*tile), "n_features": 0, "n_bytes": 0}
            with new_file(f"{staging_path}/{entry['path']}") as stream:
                for (name, size), layer_parts in groupby(tile_parts, itemgetter("layer", "layer_bytes")):
                    entry["n_bytes"] += stream.write(_encode_layer_header(name, keys, size))
                    for part in layer_parts:
                        entry["n_features"] += part["n_features"]
                        entry["n_bytes"] += stream.write(part["data"])
            yield pa.RecordBatch.from_pylist([dict(zip(TILE_KEY, map(np.int32, tile))) | entry])

    encoded_df = features.withColumn("rings", F.arrow_udf(_encode_geometries, "binary")("rings"))
    encoded_df, metrics = checkpoint_with_metrics(encoded_df, n=F.count("*"))
    n_tasks = task_count(spark, metrics["n"], FEATURES_PER_PART)
    manifest = (
        _encode_tile_parts(encoded_df, keys, features_per_part, n_tasks)
        .repartition(n_tasks, *TILE_KEY)
        .withColumn("layer_bytes", F.sum(F.length("data")).over(Window.partitionBy(*TILE_KEY, "layer")))
        .sortWithinPartitions(*TILE_KEY, "layer", "part")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{staging_path}/_files/list")
    output.publish(staging_path)
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output.folder}/_files/list")
