"""Standardize raw features into clean longitude/latitude layers, and report on data quality."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    flatten,
    isnotnull,
    isnull,
    json_object_keys,
    json_tuple,
    lit,
    sort_array,
    struct,
    when,
)

from landloom.folders import resolve_output_dir
from landloom.functions.geometry import from_wkb, is_empty, eval_once, planar_area
from landloom.functions.projection import LONLAT
from landloom.operators.columns import column_or_null
from landloom.operators.crs import points_from_columns, set_crs
from landloom.operators.features import (
    RESERVED_NAMES,
    parse_point_coordinates,
    as_shapes,
    with_property_columns,
)
from landloom.operators.lineage import checkpoint
from landloom.operators.profile import compare_layers
from landloom.operators.selection import SampleRule
from landloom.operators.validity import make_valid
from landloom.plans.ingest import deliveries, land_layer
from landloom.plans.inputs import DEFAULT_COUNTRY, Country
from landloom.sources.geojson import explode_valid_features
from landloom.sources.geoparquet import (
    read_geoparquet,
    write_geoparquet,
    write_point_layer,
)
from landloom.sources.outputs import OutputFolder
from landloom.sources.reports import write_report

log = logging.getLogger(__name__)

SOURCE_ORDER = ["file_id", "pos"]
REGION_TYPES = dict.fromkeys(
    ("adm1_code", "name", "admin", "adm0_a3", "iso_3166_2"), "string"
)
CITY_TYPES = {
    **dict.fromkeys(("name", "adm0name", "adm0_a3", "sov_a3"), "string"),
    "pop_max": "bigint",
}

# Candidate keys of the region layer in priority order, and the fields checked for nulls.
REGION_KEYS = (
    ("adm1_code",),
    ("iso_3166_2",),
    ("gn_id",),
    ("adm0_a3", "name"),
    ("admin", "name"),
)
AUDITED_FIELDS = (
    "admin",
    "adm0_a3",
    "name",
    "name_en",
    "iso_3166_2",
    "adm1_code",
    "gn_id",
    "type",
    "region",
    "geonunit",
)


def _repair_aggregates(row_filter: Column) -> list[Column]:
    """Build count aggregates over the ``make_valid`` output rows that match ``row_filter``."""
    conditions = {
        "rows_in": lit(True),
        "null_geom": isnull("geometry"),
        "invalid_before": col("is_invalid") | col("repaired"),
        "invalid_after": col("is_invalid"),
        "empty_dropped": is_empty(),
        "rows_out": ~is_empty(),
    }
    return [
        count_if(row_filter & condition).alias(name)
        for name, condition in conditions.items()
    ]


def standardize_region_features(
    features: DataFrame, findings: Observation | None = None
) -> DataFrame:
    """Convert raw region features to a repaired lon/lat layer. ``findings`` collects repair metrics.

    Empty geometries are dropped. Features with an unparseable or non-finite geometry are kept
    with a null geometry.
    """
    layer = make_valid(as_shapes(with_property_columns(features, REGION_TYPES)))
    if findings:
        layer = layer.observe(findings, *_repair_aggregates(lit(True)))
    valid_geometry = when(col("repaired") | ~col("is_invalid"), col("geometry"))
    non_empty = layer.filter(~is_empty()).withColumn("geometry", valid_geometry)
    return set_crs(non_empty.drop("is_invalid"), LONLAT)


def store_regions(features: DataFrame, folder: str) -> dict[str, int]:
    """Write the output of ``standardize_region_features``, and return the repair metrics."""
    observation = Observation()
    write_geoparquet(standardize_region_features(features, observation), folder)
    log.info("Standardized regions: %s", observation.get)
    return observation.get


def store_cities(features: DataFrame, folder: str) -> dict[str, int]:
    """Write the raw city features that are finite points, and return written and rejected counts."""
    observation = Observation()
    reject_reason = col("_fault")
    points = parse_point_coordinates(
        with_property_columns(features, CITY_TYPES)
    ).observe(
        observation,
        count_if(reject_reason == "null").alias("null_geom"),
        count_if(reject_reason == "empty").alias("empty_geom"),
        count_if(reject_reason.isin("null", "not finite")).alias("invalid_geom"),
        count_if(reject_reason == "not a point").alias("other_geom"),
        count_if(reject_reason.isNull()).alias("rows_out"),
    )
    layer = points_from_columns(points.filter(reject_reason.isNull()), "_lon", "_lat")
    write_point_layer(layer.drop("_lon", "_lat", "_fault"), folder)
    log.info("Standardized cities: %s", observation.get)
    return observation.get


def store_sample(rule: SampleRule, layer: DataFrame, folder: str) -> int:
    """Write the single-country sample of a standardized layer."""
    return write_geoparquet(rule.apply(layer, SOURCE_ORDER), folder)


def _with_sample_flag(
    spark: SparkSession, stem: str, rule: SampleRule, types: dict
) -> DataFrame:
    """Write a sample of a stored layer, and return the layer's main columns with ``in_sample``."""
    layer = read_geoparquet(spark, f"{stem}_standardized")
    observation = Observation()
    sort_key = struct(*SOURCE_ORDER)
    sample = rule.apply(layer, SOURCE_ORDER).observe(
        observation, F.max(sort_key).alias("last")
    )
    write_geoparquet(sample, f"{stem}_sample")
    # The sample is a prefix of the sorted matching rows, so its max sort key determines membership.
    max_key = struct(*map(lit, observation.get["last"] or (None, None)))
    max_key = max_key.cast("struct<file_id long, pos int>")
    in_sample = (
        (rule.matches(layer) & (sort_key <= max_key))
        .eqNullSafe(True)
        .alias("in_sample")
    )
    attribute_cols = (
        column_or_null(layer, name, data_type) for name, data_type in types.items()
    )
    return layer.select(*SOURCE_ORDER, *attribute_cols, "geometry", "bbox", in_sample)


def standardize_polygons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Convert region files to a repaired GeoParquet layer with normalized names, plus a sample."""
    out_dir = resolve_output_dir(spark, out_dir)
    features = land_layer(spark, data_dir, out_dir, "admin1").features()
    store_regions(features, f"{out_dir}/admin1_standardized")
    types = {**REGION_TYPES, "repaired": "boolean"}
    layer = _with_sample_flag(spark, f"{out_dir}/admin1", country.region_sample, types)
    layer = layer.withColumn("shape", eval_once(from_wkb("geometry")))
    area = planar_area("shape").alias("area_deg2")
    return layer.select(*SOURCE_ORDER, *types, area, "in_sample", "geometry")


def standardize_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Convert city files to a clean GeoParquet point layer with normalized names, plus a sample."""
    out_dir = resolve_output_dir(spark, out_dir)
    features = land_layer(spark, data_dir, out_dir, "cities").features()
    store_cities(features, f"{out_dir}/cities_standardized")
    layer = _with_sample_flag(
        spark, f"{out_dir}/cities", country.city_sample, CITY_TYPES
    )
    lonlat_cols = col("bbox.xmin").alias("lon"), col("bbox.ymin").alias("lat")
    return layer.select(*SOURCE_ORDER, *CITY_TYPES, *lonlat_cols, "in_sample")


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, invalid and dropped geometry counts for each valid region file."""
    features = explode_valid_features(
        deliveries(spark, data_dir, "admin1"), keep_empty_files=True
    )
    shapes = make_valid(as_shapes(features.drop("properties")))
    return shapes.groupBy("file_id").agg(*_repair_aggregates(isnotnull("pos")))


def _profile_raw_features(features: DataFrame) -> tuple[int, str, list[str]]:
    """Return the column count, CRS names and audited fields present in the raw features."""
    property_names = features.select(
        "crs", explode_outer(json_object_keys("properties")).alias("name")
    )
    distinct_crs = array_distinct(flatten(collect_set("systems")))
    return (
        property_names.groupBy("name")
        .agg(collect_set("crs").alias("systems"))
        .agg(
            count("name") + 1,
            array_join(sort_array(distinct_crs), " / "),
            collect_set(when(col("name").isin(*AUDITED_FIELDS), col("name"))),
        )
        .first()
    )


def write_qa_report(
    features: DataFrame,
    standardized: DataFrame,
    folder: str,
    repair: dict[str, int] | None = None,
) -> DataFrame:
    """Compare raw region features with their standardized layer, and write the report as CSV.

    ``repair`` must be the metrics that ``store_regions`` returned for these same features. Passing
    it avoids parsing and validating the raw geometries again. The standardized layer is always
    validated.
    """
    column_count, crs, audited_fields = _profile_raw_features(features)
    property_cols = json_tuple("properties", *AUDITED_FIELDS).alias(*AUDITED_FIELDS)
    raw_layer = features.select(property_cols, "crs", "geometry").select(
        *audited_fields, "crs", "geometry"
    )
    raw_metrics = {"cols": column_count, "crs": crs}
    if repair:
        raw_metrics["null_geom"], raw_metrics["empty_geom"] = (
            repair["null_geom"],
            repair["empty_dropped"],
        )
        raw_metrics["invalid_geom"] = repair["invalid_before"]
    else:
        raw_layer = as_shapes(raw_layer)
    clean_layer = standardized.drop(
        *(name for name in RESERVED_NAMES if name != "geometry")
    )
    report = compare_layers(
        raw_layer, clean_layer, AUDITED_FIELDS, REGION_KEYS, **raw_metrics
    )
    report = checkpoint(report.orderBy("position"))
    write_report(report, folder, columns=["check", "raw", "standardized"])
    return report


def qa_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare raw and standardized regions on size, CRS, geometry errors, duplicate keys and nulls.

    If ``out_dir`` already contains a standardized layer, it is audited without being rebuilt.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    features = land_layer(spark, data_dir, out_dir, "admin1").features()
    output = OutputFolder(spark, f"{out_dir}/admin1_standardized")
    repair_metrics = None if output.exists() else store_regions(features, output.folder)
    standardized = read_geoparquet(spark, output.folder)
    return write_qa_report(
        features, standardized, f"{out_dir}/qa_report", repair_metrics
    )
