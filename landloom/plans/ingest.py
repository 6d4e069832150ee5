"""Ingestion of delivered GeoJSON files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, nullif, to_json

from landloom.folders import exists, resolve_output_dir
from landloom.functions.geometry import as_wkb
from landloom.functions.text import trim_whitespace
from landloom.operators.features import (
    PROPERTY_MAP_TYPE,
    as_shapes,
    profile_properties,
    with_property_map,
)
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import get_latest_per_key
from landloom.operators.selection import drop_empty_shapes
from landloom.plans.inputs import union_layers
from landloom.session import run_concurrently
from landloom.sources.geojson import read_deliveries, explode_valid_features
from landloom.sources.landing import LandingZone
from landloom.sources.stored import KeyedTable
from landloom.sources.tables import read_table

DELIVERY_TABLES = {"admin1": "admin1_files", "cities": "city_files"}


def _has_delivery_table(spark: SparkSession, data_dir: str, layer: str) -> bool:
    return exists(spark, f"{data_dir}/{DELIVERY_TABLES[layer]}")


def deliveries(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """Read the delivered files for the 'admin1' or 'cities' layer.

    The source is either a table of files or a directory of GeoJSON files named after that table.
    """
    table_name = DELIVERY_TABLES[layer]
    if _has_delivery_table(spark, data_dir, layer):
        return read_deliveries(spark, f"{data_dir}/{table_name}")
    return read_table(spark, data_dir, table_name)


def land_layer(
    spark: SparkSession, data_dir: str, out_dir: str, layer: str
) -> LandingZone:
    """Sync a layer's landing zone with its delivered files."""
    zone = LandingZone(spark, f"{out_dir}/{layer}_raw")
    ingest = zone.mirror if _has_delivery_table(spark, data_dir, layer) else zone.land
    ingest(deliveries(spark, data_dir, layer))
    return zone


def ingest_feature_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered files of both layers into raw feature tables and return the manifest.

    Files that are truncated or have an unknown CRS are quarantined. A rerun with the same
    ``out_dir`` skips files that were already ingested.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tasks = (
        partial(land_layer, spark, data_dir, out_dir, layer)
        for layer in DELIVERY_TABLES
    )
    zones = run_concurrently(spark, *tasks)
    return union_layers(
        {layer: zone.manifest() for layer, zone in zip(DELIVERY_TABLES, zones)}
    )


def property_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in property names and types across deliveries, with each property's target column."""
    layers = {
        name: explode_valid_features(
            deliveries(spark, data_dir, name), PROPERTY_MAP_TYPE
        )
        for name in DELIVERY_TABLES
    }
    return profile_properties(union_layers(layers), ["layer"])


def merge_deliveries(
    features: DataFrame, out_dir: str, afresh: bool = False
) -> KeyedTable:
    """Upsert raw region features into a table that holds the latest feature per ``adm1_code``.

    Features with an empty geometry are dropped, and those without a code go to a separate table.
    A ledger of feature counts per code and file prevents double counting when a file is merged
    again. Each step is idempotent, so an interrupted merge can be rerun. ``afresh`` overwrites
    earlier merges, which is required when the source files may have been corrected.
    """
    spark = features.sparkSession
    key_col = "adm1_code"
    write = KeyedTable.reset if afresh else KeyedTable.upsert
    attribute_cols = {
        name: col("properties")[name].cast("string")
        for name in (key_col, "name", "admin")
    }
    attribute_cols[key_col] = nullif(trim_whitespace(attribute_cols[key_col]), lit(""))
    shapes = drop_empty_shapes(as_shapes(with_property_map(features)))
    serialized_cols = {"properties": to_json("properties"), "geometry": as_wkb()}
    features = checkpoint(shapes.withColumns({**attribute_cols, **serialized_cols}))
    rejected = features.filter(isnull(key_col)).withColumn(
        "reason", lit(f"no {key_col}")
    )
    write(KeyedTable(spark, f"{out_dir}/admin1_keyless", ["file_id", "pos"]), rejected)

    candidates = features.filter(isnotnull(key_col))
    batch_keys = candidates.select(key_col).distinct()
    ledger = KeyedTable(spark, f"{out_dir}/admin1_by_code_ledger", [key_col, "file_id"])
    write(ledger, candidates.groupBy(key_col, "file_id").count())
    counts = ledger.rows().join(batch_keys, key_col, "left_semi")
    counts = counts.groupBy(key_col).agg(F.sum("count").alias("n_features"))

    table = KeyedTable(spark, f"{out_dir}/admin1_by_code", [key_col])
    if table.version and not afresh:
        candidates = (
            table.rows(among=batch_keys).drop("n_features").unionByName(candidates)
        )
    write(
        table,
        get_latest_per_key(candidates, [key_col], ["landed_at", "file_id", "pos"]).join(
            counts, key_col
        ),
    )
    return table


def upsert_region_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered region files by region code, keeping the latest feature per code."""
    out_dir = resolve_output_dir(spark, out_dir)
    zone = land_layer(spark, data_dir, out_dir, "admin1")
    table = merge_deliveries(zone.features(), out_dir, afresh=zone.is_mirror)
    return table.rows().select(
        "adm1_code", "file_id", "pos", "name", "admin", "n_features"
    )
