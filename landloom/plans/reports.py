"""The three main reports: region areas, top regions by city count and a country breakdown."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from landloom.folders import resolve_output_dir
from landloom.functions.points import with_lonlat
from landloom.operators.geodesic import with_geodesic_measures
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import rank_rows
from landloom.operators.selection import filter_equal
from landloom.plans.inputs import (
    DEFAULT_COUNTRY,
    ID_COLUMNS,
    Country,
    totals_per_shape,
    read_input_layer,
)
from landloom.session import run_concurrently
from landloom.sources.catalog import load_layer
from landloom.sources.reports import write_report

TOP_REGIONS_LIMIT = 50


def table_to_layer(table: DataFrame) -> DataFrame:
    """Rename a loaded table's ``geom`` column to ``geometry``, as the operators expect."""
    return table.withColumnRenamed("geom", "geometry")


def load_layers(
    spark: SparkSession, data_dir: str, out_dir: str, *names: str
) -> list[DataFrame]:
    """Load input layers into their named tables, and return the tables as layers."""

    def load_table(name):
        layer = read_input_layer(spark, data_dir, name)
        folder = f"{out_dir}/tables/{name}"
        return table_to_layer(load_layer(layer, folder, mostly_points=name == "cities"))

    return run_concurrently(spark, *(partial(load_table, name) for name in names))


def rank_regions_by_area(regions: DataFrame, country: Country) -> DataFrame:
    """Rank one country's regions by geodesic area in square kilometres, largest first."""
    country_regions = filter_equal(regions, "admin", country.name)
    measures = with_geodesic_measures(
        country_regions.select("region_id", "name", "adm1_code", "geometry")
    )
    areas = measures.withColumn("area_km2", F.round("area_km2", 2)).drop("perimeter_km")
    sort_keys = [desc_nulls_last("area_km2"), asc_nulls_last("adm1_code"), "region_id"]
    return rank_rows(areas, sort_keys)


def count_cities_per_region(regions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the labels, ``city_count`` and ``sum_pop_max`` of each region that covers a city.

    To reuse the spatial join across rankings, pass the result as ``regions`` and None as ``cities``.
    """
    region_shapes = regions.select("admin", "name", "adm1_code", "geometry")
    return totals_per_shape(with_lonlat(cities), region_shapes)


def _rank_by_city_count(
    regions: DataFrame, cities: DataFrame | None, labels: dict, limit=None
) -> DataFrame:
    """Group regions by ``labels`` and ``adm1_code``, and rank by city count, then population."""
    region_counts = (
        regions if cities is None else count_cities_per_region(regions, cities)
    )
    label_cols = (col(name).alias(label) for label, name in labels.items())
    sum_aggs = (F.sum(name).alias(name) for name in ("city_count", "sum_pop_max"))
    totals = region_counts.groupBy(*label_cols, "adm1_code").agg(*sum_aggs)
    tiebreakers = map(asc_nulls_last, ("adm1_code", *labels))
    ranking = rank_rows(
        totals, [desc("city_count"), desc("sum_pop_max"), *tiebreakers], limit
    )
    return ranking.withColumn("sum_pop_max", col("sum_pop_max").cast("double"))


def rank_top_regions(
    regions: DataFrame, cities: DataFrame | None, limit: int = TOP_REGIONS_LIMIT
) -> DataFrame:
    """Return the top regions worldwide, ranked by the number of cities they cover."""
    labels = {"admin_country": "admin", "admin1_name": "name"}
    return _rank_by_city_count(regions, cities, labels, limit)


def rank_country_regions(
    regions: DataFrame, cities: DataFrame | None, country: Country
) -> DataFrame:
    """Rank one country's regions that cover a city, ignoring the city's own country attribute."""
    country_regions = filter_equal(regions, "admin", country.name)
    return _rank_by_city_count(country_regions, cities, {"province": "name"})


def publish_ranking(ranking: DataFrame, folder: str) -> DataFrame:
    """Write a ranking as CSV in rank order, omitting ``rank`` and ``region_id``, and return it."""
    ranking = checkpoint(ranking)
    write_report(ranking, folder, columns=ranking.drop("rank", "region_id").columns)
    return ranking


def region_area_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Load the region table and rank one country's regions by area on the WGS84 ellipsoid."""
    out_dir = resolve_output_dir(spark, out_dir)
    (regions,) = load_layers(spark, data_dir, out_dir, "admin1")
    return publish_ranking(
        rank_regions_by_area(regions, country), f"{out_dir}/area_ranking"
    )


def top_regions_by_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = TOP_REGIONS_LIMIT,
) -> DataFrame:
    """Load both tables, spatially join cities to regions and report the top regions by city count.

    A city on a border counts in each region, and a duplicated region counts its cities twice.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    regions, cities = load_layers(spark, data_dir, out_dir, *ID_COLUMNS)
    return publish_ranking(
        rank_top_regions(regions, cities, limit), f"{out_dir}/top_regions"
    )


def country_breakdown(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Count the cities and sum their population for every region of one country."""
    regions, cities = (read_input_layer(spark, data_dir, name) for name in ID_COLUMNS)
    folder = f"{resolve_output_dir(spark, out_dir)}/country_breakdown"
    return publish_ranking(rank_country_regions(regions, cities, country), folder)
