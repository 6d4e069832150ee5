"""Jobs built on the join of points to the regions that cover them.

A region covers the points in its even-odd fill and on its boundary, so invalid shapes count and
a point on a shared border belongs to every region that it touches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    least,
    lit,
    min_by,
    try_divide,
    when,
)

from landloom.functions.geometry import as_wkb, planar_area, planar_length
from landloom.functions.points import is_valid_lonlat
from landloom.operators.cover import cover_join
from landloom.operators.geodesic import with_geodesic_measures
from landloom.operators.hulls import convex_hulls
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import top_per_group
from landloom.operators.selection import filter_usable_shapes
from landloom.plans.inputs import (
    read_cities,
    read_city_points,
    read_located_cities,
    reported_population,
    read_regions,
    non_negative_population,
    aggregate_cities_by_region,
    urban_areas,
)


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach to every city the attributes of each region that covers it."""
    of_city = {"name": "city_name", "adm0name": "country", "adm0_a3": "country_a3"}
    of_region = {
        "admin": "admin_country",
        "name": "admin1_name",
        "adm1_code": "adm1_code",
    }
    shapes = read_regions(spark, data_dir, *of_region).withColumnsRenamed(of_region)
    pairs = cover_join(read_cities(spark, data_dir).withColumnsRenamed(of_city), shapes)
    return pairs.select(
        "city_id", "region_id", *of_city.values(), "pop_max", *of_region.values()
    )


def assign_city_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each city at most one region, and show which ones the join drops or counts twice."""
    points = read_cities(spark, data_dir).withColumn(
        "lon", when(is_valid_lonlat(), col("lon"))
    )
    pairs = cover_join(
        points, read_regions(spark, data_dir, "adm1_code"), keep_uncovered=True
    )
    found = pairs.groupBy("city_id", isnull("lon").alias("unlocated")).agg(
        count("region_id").alias("n_regions"),
        F.min("region_id").alias("region_id"),
        min_by("adm1_code", "region_id").alias("adm1_code"),
    )
    by_count = lit(["outside", "single", "shared"])[least("n_regions", lit(2))]
    status = when(col("unlocated"), "unlocated").otherwise(by_count)
    return found.select(
        "city_id", status.alias("status"), "n_regions", "region_id", "adm1_code"
    )


def region_population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every usable region its cities, population, ellipsoid area and density."""
    areas = with_geodesic_measures(filter_usable_shapes(read_regions(spark, data_dir)))
    totals = areas.join(
        aggregate_cities_by_region(spark, data_dir), "region_id", "left"
    )
    density = when(col("area_km2") > 0, col("sum_pop_max") / col("area_km2"))
    return totals.fillna(0, ["city_count", "sum_pop_max"]).select(
        "region_id",
        "city_count",
        "sum_pop_max",
        "area_km2",
        density.alias("pop_per_km2"),
    )


def admin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cities and people by group of regions, country and world, each city once per row."""
    points = read_city_points(spark, data_dir, reported_population())
    pairs = cover_join(
        points, read_regions(spark, data_dir, "admin", "region")
    ).repartition("id")
    levels = """stack(3, 'group', admin, region, 'country', admin, NULL, 'world', NULL, NULL)
        AS (level, admin, region)"""
    keys = ["level", "admin", "region"]
    once = (
        pairs.selectExpr("id", "weight", levels).groupBy(*keys, "id", "weight").count()
    )
    no_cities = spark.sql("SELECT 'world' AS level, 0L AS weight, 0L AS count")
    return (
        once.unionByName(no_cities, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_pairs"),
            count("id").alias("city_count"),
            F.sum("weight").alias("sum_pop_max"),
        )
    )


def top_cities_per_region(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """List the largest cities of every region with their share of its population."""
    points = read_located_cities(spark, data_dir).filter(col("pop_max") > 0)
    city = ["city_id", "name", "pop_max"]
    pairs = checkpoint(
        cover_join(points, read_regions(spark, data_dir)).select("region_id", *city)
    )
    totals = pairs.groupBy("region_id").agg(F.sum("pop_max").alias("total"))
    top = top_per_group(pairs, ["region_id"], [desc("pop_max"), "city_id"], limit)
    share = (col("pop_max") / col("total")).alias("pop_share")
    return top.join(totals, "region_id").select("region_id", "rank", *city, share)


def urban_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how much of each region's population lives in built-up areas.

    Both polygon layers share one index, in which built-up areas have no region.
    """
    built_up = urban_areas(spark, data_dir).select(lit(None), "geometry").distinct()
    shapes = read_regions(spark, data_dir).union(built_up)
    pairs = cover_join(
        read_city_points(spark, data_dir, non_negative_population()), shapes
    )
    urban = bool_or(isnull("region_id")).over(Window.partitionBy("id"))
    marked = pairs.withColumn("urban", urban).dropna(subset="region_id")
    totals = marked.groupBy("region_id").agg(
        count("*").alias("city_count"),
        count_if("urban").alias("urban_cities"),
        F.sum("weight").alias("population"),
        F.sum(when(col("urban"), col("weight")).otherwise(0)).alias("urban_population"),
    )
    return totals.withColumn(
        "urban_share", try_divide("urban_population", "population")
    )


def settlement_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline the settled area of every region as the convex hull of its cities."""
    pairs = cover_join(
        read_located_cities(spark, data_dir), read_regions(spark, data_dir)
    )
    hulls = convex_hulls(pairs, "region_id").withColumn("area", planar_area())
    sides = when(col("geometry.kind") == "LineString", 2).otherwise(1)
    return hulls.select(
        "region_id",
        col("n_points").alias("city_count"),
        when(col("area") < 1e-9, 0.0).otherwise(col("area")).alias("area_deg2"),
        (sides * planar_length()).alias("perimeter_deg"),
        as_wkb().alias("geometry"),
    )
