"""Maintenance jobs that audit, reload and harmonise stored layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, struct

from landloom.folders import resolve_output_dir
from landloom.functions.geometry import BOUNDS, bounds, decode_geometry, position_count
from landloom.functions.points import with_lonlat
from landloom.operators.columns import column_or_null
from landloom.operators.cover import CoverIndex
from landloom.operators.lineage import checkpoint
from landloom.operators.profile import box_extent_aggs
from landloom.operators.validity import with_quality_flags
from landloom.plans import standardize
from landloom.plans.ingest import DELIVERY_TABLES, deliveries
from landloom.plans.inputs import union_layers, city_aggregates
from landloom.plans.standardize import REGION_TYPES, SOURCE_ORDER
from landloom.session import default_settings, run_concurrently
from landloom.sources.geojson import read_deliveries, explode_valid_features
from landloom.sources.geoparquet import (
    read_geoparquet,
    read_as_lonlat,
    write_geoparquet,
)
from landloom.sources.landing import INBOX_SPLIT_CONF, LandingZone
from landloom.sources.reports import write_report
from landloom.sources.tables import rebalance_small_scan

# Tolerances in degrees for a stored bounding box and a reprojected city's distance to its region.
DISPLACEMENT_TOLERANCE_DEG = 1e-7
REPROJECTION_TOLERANCE_DEG = 1e-9


def _build_audit_struct(layer: DataFrame, *extra_columns: str):
    labels = array(
        *(column_or_null(layer, name).cast("string") for name in REGION_TYPES)
    )
    has_coordinates = (position_count() > 0).eqNullSafe(True)
    return struct(
        labels.alias("labels"),
        has_coordinates.alias("drawn"),
        bounds().alias("box"),
        *extra_columns,
    )


def audit_layer(
    spark: SparkSession, data_dir: str, layer_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit a stored region layer against its deliveries, without modifying or rebuilding it.

    Each feature on either side gets the first ``status`` that applies: 'missing', 'unexpected',
    'repeated', 'altered' (a label differs), 'displaced', 'invalid' or 'ok'. The QA report is
    written to ``layer_audit``.
    """
    stored = rebalance_small_scan(read_geoparquet(spark, layer_dir), *SOURCE_ORDER)
    features = checkpoint(explode_valid_features(deliveries(spark, data_dir, "admin1")))
    report_dir = f"{resolve_output_dir(spark, out_dir)}/layer_audit"
    expected, flagged, _ = run_concurrently(
        spark,
        lambda: standardize.standardize_region_features(features),
        lambda: with_quality_flags(stored.withColumn("_given", isnotnull("geometry"))),
        lambda: standardize.write_qa_report(features, stored, report_dir),
    )
    audit_agg = F.min(_build_audit_struct(flagged, "_given", "is_invalid")).alias(
        "found"
    )
    actual = flagged.groupBy(*SOURCE_ORDER).agg(count("*").alias("n_stored"), audit_agg)
    expected = expected.select(
        *SOURCE_ORDER, _build_audit_struct(expected).alias("due")
    )
    bbox_diffs = ", ".join(f"abs(found.box.{name} - due.box.{name})" for name in BOUNDS)
    bbox_matches = f"if(found.drawn, (greatest({bbox_diffs}) <= {DISPLACEMENT_TOLERANCE_DEG}) IS TRUE, NOT due.drawn)"
    status = f"""CASE WHEN found IS NULL THEN 'missing' WHEN due IS NULL THEN 'unexpected'
        WHEN n_stored > 1 THEN 'repeated' WHEN found.labels != due.labels THEN 'altered'
        WHEN NOT {bbox_matches} THEN 'displaced' WHEN found._given AND found.is_invalid THEN 'invalid'
        ELSE 'ok' END AS status"""
    joined = actual.join(expected, SOURCE_ORDER, "full")
    return joined.selectExpr(*SOURCE_ORDER, "coalesce(n_stored, 0) AS n_stored", status)


def reload_inboxes(spark: SparkSession, inbox_dir: str, out_dir: str) -> DataFrame:
    """Sync both standardized layers with inbox folders whose files may have been corrected.

    Returns one row per file with its ``change`` since the last run, whether it is valid
    (``sound``), and the count and bounds of its rows in the stored layer.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    writers = {"admin1": standardize.store_regions, "cities": standardize.store_cities}
    zones = {layer: LandingZone(spark, f"{out_dir}/{layer}_raw") for layer in writers}

    def sync_inbox(layer):
        return zones[layer].mirror(
            read_deliveries(spark, f"{inbox_dir}/{DELIVERY_TABLES[layer]}")
        )

    def reload_layer(layer, changes):
        zone = zones[layer]
        folder = f"{out_dir}/{layer}_standardized"
        writers[layer](zone.features(), folder)
        file_stats = read_geoparquet(spark, folder).groupBy("file_id")
        file_stats = file_stats.agg(count("*").alias("n_rows"), *box_extent_aggs())
        files = (
            zone.manifest().join(changes, "path").join(file_stats, "file_id", "left")
        )
        report = files.withColumn("sound", col("status") == "ok").fillna(0, ["n_rows"])
        return report.select("path", "change", "sound", "n_rows", *BOUNDS)

    with default_settings(spark, INBOX_SPLIT_CONF):
        file_changes = run_concurrently(
            spark, *(partial(sync_inbox, layer) for layer in writers)
        )
    reports = run_concurrently(
        spark, *(partial(reload_layer, *args) for args in zip(writers, file_changes))
    )
    return union_layers(dict(zip(writers, reports)))


def harmonise_layers(
    spark: SparkSession, regions_dir: str, cities_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject mixed-CRS GeoParquet layers to lon/lat, store them and aggregate cities by region.

    The spatial join uses a small tolerance so that reprojection error doesn't drop border cities.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    regions = read_as_lonlat(
        spark, regions_dir, "the region layer", crs_column="_source_crs"
    )
    cities = read_as_lonlat(spark, cities_dir, "the city layer")
    regions = checkpoint(decode_geometry(regions))
    index, *_ = run_concurrently(
        spark,
        lambda: CoverIndex.of(regions.select("region_id", "geometry")),
        lambda: write_geoparquet(
            regions.drop("_source_crs"), f"{out_dir}/admin1_degrees"
        ),
        lambda: write_geoparquet(cities, f"{out_dir}/cities_degrees"),
    )
    points = with_lonlat(read_geoparquet(spark, f"{out_dir}/cities_degrees"))
    pairs = index.join_within(
        points.select("city_id", "pop_max", "lon", "lat"), REPROJECTION_TOLERANCE_DEG
    )
    region_metadata = regions.withColumns(
        {"source_crs": col("_source_crs"), "box": bounds()}
    )
    region_metadata = region_metadata.select("region_id", "source_crs", "box")
    totals = region_metadata.join(
        pairs.groupBy("region_id").agg(*city_aggregates()), "region_id", "left"
    )
    totals = checkpoint(
        totals.fillna(0).selectExpr(
            "region_id",
            "source_crs",
            "box.*",
            "city_count",
            "double(sum_pop_max) AS sum_pop_max",
        )
    )
    write_report(totals, f"{out_dir}/region_city_totals", ["region_id"])
    return totals
