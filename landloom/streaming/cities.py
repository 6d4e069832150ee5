"""Streaming jobs that incrementally update the city layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, isnull, to_json

from landloom.folders import resolve_output_dir
from landloom.functions.points import with_lonlat
from landloom.operators.crs import points_from_columns
from landloom.operators.features import (
    parse_point_coordinates,
    cast_variant_sql,
    with_property_map,
)
from landloom.operators.profile import point_extent_aggs
from landloom.plans.inputs import city_aggregates
from landloom.plans.standardize import CITY_TYPES
from landloom.plans.updates import CITY_VALUE_COLUMNS, merge_changes
from landloom.sources.landing import LandingZone
from landloom.sources.stored import KeyedTable, StoredTable
from landloom.sources.tables import rebalance_small_scan
from landloom.streaming.feeds import REPLAY_BATCHES, backfill, read_feed


class CityFileHandler:
    """Micro-batch handler that appends the points from delivered city files to ``layer``.

    The layer has a fixed schema: core attributes are typed columns, and all properties are also
    stored as JSON under their normalized names. Invalid files are quarantined in the landing zone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.zone = LandingZone(spark, f"{folder}/raw")
        self.layer = StoredTable(spark, f"{folder}/layer")

    def __call__(self, files: DataFrame, batch: int) -> None:
        self.zone.land_batch(rebalance_small_scan(files), batch)
        points = parse_point_coordinates(self.zone.features(batch)).filter(
            isnull("_fault")
        )
        layer = points_from_columns(with_property_map(points), "_lon", "_lat")
        core_columns = (
            expr(cast_variant_sql(f"properties['{name}']", data_type)).alias(name)
            for name, data_type in CITY_TYPES.items()
        )
        properties = to_json("properties").alias("properties")
        self.layer.append(
            layer.select("file_id", "pos", *core_columns, properties, "geometry"), batch
        )


def stream_city_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Standardize incoming city files, append each point exactly once, and aggregate by country."""
    folder = f"{resolve_output_dir(spark, out_dir)}/city_file_stream"
    handler = CityFileHandler(spark, folder)
    backfill(
        read_feed(spark, data_dir, "city_files"), "landed_at", handler, folder, batches
    )
    aggs = (
        count_distinct("file_id").alias("n_files"),
        *city_aggregates(),
        *point_extent_aggs(),
    )
    return with_lonlat(handler.layer.read()).groupBy("adm0_a3").agg(*aggs)


class CityChangeHandler:
    """Micro-batch handler that upserts each changed city's latest state into ``table``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, f"{folder}/states", ["city_id"])

    def __call__(self, changes: DataFrame, batch: int) -> None:
        merge_changes(self.table, changes, CITY_VALUE_COLUMNS)


def stream_city_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Upsert each city's latest state from the change feed, handling late and duplicate events."""
    folder = f"{resolve_output_dir(spark, out_dir)}/city_change_stream"
    handler = CityChangeHandler(spark, folder)
    backfill(
        read_feed(spark, data_dir, "city_changes"),
        "received_at",
        handler,
        folder,
        batches,
    )
    return with_lonlat(handler.table.rows()).select(
        "city_id",
        "change_id",
        "changed_at",
        "deleted",
        "name",
        "adm0_a3",
        "pop_max",
        "lon",
        "lat",
    )
