"""Input layer readers and settings shared across jobs."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from landloom.functions.points import is_valid_lonlat, with_lonlat
from landloom.operators.columns import existing_columns
from landloom.operators.cover import sum_points_by_shape
from landloom.operators.crs import to_crs
from landloom.operators.selection import SampleRule
from landloom.sources.tables import read_table, rebalance_small_scan


@dataclass(frozen=True)
class Country:
    """Target country for the samples, single-country reports and web map."""

    name: str
    code: str

    @property
    def region_sample(self) -> SampleRule:
        return SampleRule({"admin": self.name, "adm0_a3": self.code}, fallback_rows=25)

    @property
    def city_sample(self) -> SampleRule:
        return SampleRule(
            {"adm0_a3": self.code, "sov_a3": self.code}, fallback_rows=200, cap=200
        )


DEFAULT_COUNTRY = Country("Canada", "CAN")
# Initial map extent, as (xmin, ymin, xmax, ymax).
DEFAULT_COUNTRY_BBOX = (-141.0, 41.0, -52.0, 84.0)
# Overlaps up to this area, in square degrees, are treated as digitizing noise.
MIN_OVERLAP_AREA_DEG2 = 1e-7

ID_COLUMNS = {"admin1": "region_id", "cities": "city_id"}
CITY_ATTRIBUTES = (
    "name",
    "adm0name",
    "adm0_a3",
    "sov_a3",
    "featurecla",
    "scalerank",
    "pop_max",
)


def read_input_layer(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input layer with all its attributes and a longitude/latitude CRS."""
    return to_crs(rebalance_small_scan(read_table(spark, data_dir, name)))


def read_regions(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Read ``region_id``, the requested attributes and the geometry of every region."""
    return read_input_layer(spark, data_dir, "admin1").select(
        "region_id", *attributes, "geometry"
    )


def urban_areas(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Read ``urban_id``, the requested attributes and the geometry of every urban area."""
    return read_input_layer(spark, data_dir, "urban_areas").select(
        "urban_id", *attributes, "geometry"
    )


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main city attributes, with ``lon`` and ``lat`` set for finite point geometries."""
    cities = with_lonlat(rebalance_small_scan(read_table(spark, data_dir, "cities")))
    return cities.selectExpr(
        "city_id", *existing_columns(cities, CITY_ATTRIBUTES), "lon", "lat"
    )


def read_located_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cities that have valid coordinates."""
    return read_cities(spark, data_dir).filter(is_valid_lonlat())


def read_city_points(
    spark: SparkSession, data_dir: str, weight: Column, *attributes
) -> DataFrame:
    """Read cities with valid coordinates in the point operators' (id, lon, lat, weight) schema."""
    columns = (
        col("city_id").alias("id"),
        "lon",
        "lat",
        weight.alias("weight"),
        *attributes,
    )
    return read_located_cities(spark, data_dir).select(*columns)


def read_located_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the device location fixes that have valid coordinates, including duplicates."""
    return rebalance_small_scan(read_table(spark, data_dir, "survey_points")).filter(
        is_valid_lonlat()
    )


def union_layers(dfs_by_layer: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column position, tagging each row with its ``layer`` name."""
    tagged_dfs = (
        df.select(lit(name).alias("layer"), "*") for name, df in dfs_by_layer.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def reported_population() -> Column:
    """Return ``pop_max`` as summed in reports: nulls become 0 and negative values are kept."""
    return coalesce("pop_max", lit(0))


def non_negative_population(column: str = "pop_max") -> Column:
    """Return a population column with nulls and negative placeholders replaced by 0."""
    return greatest(column, lit(0))


def city_aggregates() -> list[Column]:
    """Return the ``city_count`` and ``sum_pop_max`` aggregate expressions."""
    return [
        count("*").alias("city_count"),
        F.sum(reported_population()).alias("sum_pop_max"),
    ]


def totals_per_shape(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute ``city_aggregates`` per shape that covers a city. Border cities count in each shape."""
    return sum_points_by_shape(
        points, shapes, city_count=lit(1), sum_pop_max=reported_population()
    )


def aggregate_cities_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``totals_per_shape`` by ``region_id``."""
    return totals_per_shape(read_cities(spark, data_dir), read_regions(spark, data_dir))
