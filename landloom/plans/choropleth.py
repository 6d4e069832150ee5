"""Data for choropleth maps: per-region metrics, quantile classes, colours and labels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, format_number, get, struct

from landloom.functions.geometry import bounds, decode_geometry
from landloom.functions.text import format_thousands, name_or_default
from landloom.operators.classify import (
    join_latest_metrics,
    filter_matching_metrics,
    legend_label,
    with_classes,
)
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.profile import box_extent_aggs
from landloom.operators.selection import filter_equal
from landloom.plans.inputs import (
    DEFAULT_COUNTRY,
    Country,
    reported_population,
    aggregate_cities_by_region,
)
from landloom.sources.tables import read_table

log = logging.getLogger(__name__)

METRIC_COLUMNS = ("city_count", "sum_pop_max")


def with_region_metrics(
    spark: SparkSession, data_dir: str, regions: DataFrame
) -> DataFrame:
    """Join the latest external metrics to the given regions on ``adm1_code``."""
    metrics_df = read_table(spark, data_dir, "region_metrics")
    return join_latest_metrics(
        regions, metrics_df, "adm1_code", METRIC_COLUMNS, "line_id"
    )


def attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned external metrics to every region by code, with zeros for unmatched regions."""
    joined_df = with_region_metrics(
        spark, data_dir, read_table(spark, data_dir, "admin1")
    )
    return joined_df.select("region_id", "code", "line_id", *METRIC_COLUMNS)


def build_choropleth_table(regions: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Return the given regions with metrics, classes, colours and labels, and log their extent."""
    bbox_df = decode_geometry(regions).select(
        "region_id", "name", "adm1_code", bounds().alias("bbox")
    )
    bbox_df, observed = checkpoint_with_metrics(
        bbox_df, extent=struct(*box_extent_aggs())
    )
    log.info("The mapped regions span %s", observed["extent"].asDict())
    metrics_df = filter_matching_metrics(bbox_df, metrics_df, "adm1_code")
    joined_df = checkpoint(
        join_latest_metrics(bbox_df, metrics_df, "adm1_code", METRIC_COLUMNS, "line_id")
    )
    return with_classes(joined_df, "city_count").select(
        "region_id",
        name_or_default("name", "Unknown").alias("display_name"),
        *METRIC_COLUMNS,
        "class_index",
        "color",
        legend_label().alias("legend"),
        format_thousands(col("sum_pop_max")).alias("pop_label"),
    )


def choropleth_table(
    spark: SparkSession, data_dir: str, country: Country = DEFAULT_COUNTRY
) -> DataFrame:
    """Build one country's choropleth table: regions with metrics, classes, colours and labels."""
    regions = filter_equal(read_table(spark, data_dir, "admin1"), "admin", country.name)
    return build_choropleth_table(
        regions, read_table(spark, data_dir, "region_metrics")
    )


def classify_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every city by exact population quantile breaks, and add its colour and labels."""
    cities = read_table(spark, data_dir, "cities").withColumn(
        "value", reported_population()
    )
    return with_classes(cities, "value").select(
        "city_id",
        name_or_default("name", "City").alias("display_name"),
        format_number("value", 0).alias("pop_label"),
        "class_index",
        get("breaks", col("class_index") - 1).alias("class_floor"),
        "color",
    )


def choropleth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all regions by city count, using separate breaks for each country."""
    regions = read_table(spark, data_dir, "admin1").select("region_id", "admin")
    city_counts = aggregate_cities_by_region(spark, data_dir).drop("sum_pop_max")
    joined_df = checkpoint(
        regions.join(city_counts, "region_id", "left").fillna(0, ["city_count"])
    )
    classified_df = with_classes(joined_df, "city_count", ["admin"])
    return classified_df.withColumn(
        "breaks", array_join(col("breaks").cast("array<string>"), ",")
    )
