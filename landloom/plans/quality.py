"""Data quality checks on the stored layers: geometry errors, duplicate keys and misplaced cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, min_by, struct

from landloom.functions.points import is_valid_lonlat, with_lonlat
from landloom.operators.cover import cover_join
from landloom.operators.profile import audit_keys, geometry_error_aggs, null_count_aggs
from landloom.operators.validity import with_quality_flags
from landloom.plans.inputs import (
    union_layers,
    read_cities,
    read_located_cities,
    read_regions,
    urban_areas,
    read_input_layer,
)
from landloom.plans.standardize import REGION_KEYS
from landloom.sources.tables import read_table

PROFILED_CITY_FIELDS = ("name", "adm0name", "sov_a3", "pop_max")


def flag_geometry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag null, empty or invalid geometries in regions and urban areas, with the reason."""
    layers = {
        "admin1": read_regions(spark, data_dir),
        "urban_areas": urban_areas(spark, data_dir),
    }
    features = union_layers(layers).withColumnRenamed("region_id", "feature_id")
    return with_quality_flags(features).drop("geometry")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every candidate key of the region layer for duplicates and nulls."""
    return audit_keys(read_table(spark, data_dir, "admin1"), REGION_KEYS)


def city_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cities by country: geometry errors, out-of-range coordinates and null attributes.

    Finite points are always valid, so only the remaining geometries need full validation.
    """
    cities = with_lonlat(read_input_layer(spark, data_dir, "cities"))
    cities = cities.withColumn("country", struct("adm0_a3"))
    counts = cities.groupBy("country").agg(
        count("*").alias("n_rows"),
        count_if(~is_valid_lonlat()).alias("out_of_range"),
        *null_count_aggs(cities, PROFILED_CITY_FIELDS),
    )
    to_validate = cities.filter(isnull("lon")).select("country", "geometry")
    error_counts = (
        with_quality_flags(to_validate).groupBy("country").agg(*geometry_error_aggs())
    )
    profile = counts.join(error_counts, "country", "left").fillna(0)
    return profile.select(
        "country.*", "n_rows", *error_counts.columns[1:], *counts.columns[2:]
    )


def country_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities whose declared country matches none of the regions that cover them."""
    regions = read_regions(spark, data_dir, "adm0_a3").withColumnRenamed(
        "adm0_a3", "found_a3"
    )
    points = read_located_cities(spark, data_dir).withColumnRenamed(
        "adm0_a3", "declared_a3"
    )
    pairs = cover_join(points, regions.dropna(subset="found_a3"))
    country_checks = pairs.groupBy("city_id", "declared_a3").agg(
        min_by("found_a3", "region_id").alias("found_a3"),
        F.min("region_id").alias("region_id"),
        bool_or(col("declared_a3").eqNullSafe(col("found_a3"))).alias("agrees"),
    )
    return country_checks.filter(~col("agrees")).drop("agrees")


def fix_swapped_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that fall in their declared country only when longitude and latitude are swapped."""
    axis_orders_expr = (
        "stack(2, false, lon, lat, true, lat, lon) AS (swapped, lon, lat)"
    )
    points = read_cities(spark, data_dir).selectExpr(
        "city_id", "adm0_a3", axis_orders_expr
    )
    country_matches = cover_join(
        points, read_regions(spark, data_dir, "adm0_a3"), on=["adm0_a3"]
    )
    min_aggs = (
        F.min(name).alias(name) for name in ("lon", "lat", "region_id", "swapped")
    )
    return (
        country_matches.groupBy("city_id")
        .agg(*min_aggs)
        .filter("swapped")
        .drop("swapped")
    )
