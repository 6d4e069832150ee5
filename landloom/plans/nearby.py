"""Proximity jobs: nearest-neighbour search, radius queries and spatial clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from landloom.functions.geometry import as_wkb, planar_area
from landloom.functions.text import name_match_key
from landloom.operators.clusters import dbscan_clusters, prune_isolated_points
from landloom.operators.cover import cover_join, cover_anti_join
from landloom.operators.distances import with_boundary_distance, find_nearest_shapes
from landloom.operators.lineage import checkpoint
from landloom.operators.nearest import knn_join
from landloom.operators.totals import aggregate_within_radius
from landloom.operators.voronoi import voronoi_cells
from landloom.plans.inputs import (
    read_city_points,
    read_located_fixes,
    read_regions,
    non_negative_population,
)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_city_points(spark, data_dir, non_negative_population())


def snap_offshore_cities(
    spark: SparkSession, data_dir: str, reach_deg: float = 0.25
) -> DataFrame:
    """Match cities that fall outside all regions to the nearest region within ``reach_deg``."""
    regions = read_regions(spark, data_dir)
    points = _points(spark, data_dir).drop("weight")
    unmatched = checkpoint(
        cover_anti_join(points, regions.dropna(subset="region_id")).distinct()
    )
    nearest = find_nearest_shapes(unmatched, regions.toDF("id", "geometry"), reach_deg)
    snapped = unmatched.join(nearest, "id", "left").select("id", "match", "distance")
    return snapped.toDF("city_id", "region_id", "distance_deg")


def nearest_cities(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Reverse-geocode every device fix to its ``k`` nearest cities, with no distance limit."""
    fixes = (
        read_located_fixes(spark, data_dir)
        .selectExpr("point_id AS id", "lon", "lat")
        .distinct()
    )
    nearest = knn_join(fixes, _points(spark, data_dir), k)
    return nearest.selectExpr(
        "id AS point_id", "rank", "match AS city_id", "distance_m"
    )


def population_within_radius(
    spark: SparkSession, data_dir: str, metres: float = 2000.0
) -> DataFrame:
    """For each city, count the other cities within ``metres`` and sum their population."""
    return aggregate_within_radius(_points(spark, data_dir), metres).select(
        col("id").alias("city_id"),
        (col("near_count") - 1).alias("n_neighbours"),
        (col("near_total") - col("weight")).alias("neighbour_pop"),
    )


def distance_to_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each city to the boundary of every region that covers it."""
    regions = read_regions(spark, data_dir)
    pairs = cover_join(_points(spark, data_dir).drop("weight"), regions)
    distances = with_boundary_distance(pairs, regions, "region_id")
    distance_deg = when(col("distance") < 1e-8, 0.0).otherwise(col("distance"))
    return distances.select("id", "region_id", distance_deg).toDF(
        "city_id", "region_id", "distance_deg"
    )


def duplicate_cities(
    spark: SparkSession, data_dir: str, metres: float = 1000.0
) -> DataFrame:
    """Group nearby cities with matching names as duplicates and flag the most populous to keep."""
    cities = read_city_points(
        spark, data_dir, col("pop_max"), name_match_key("name").alias("name")
    )
    cities = checkpoint(cities).dropna(subset="name")
    candidates = checkpoint(prune_isolated_points(cities, "name", metres))
    name_groups = candidates.groupBy("name").agg(
        F.min("id").alias("kind"), lit(True).alias("core")
    )
    members = checkpoint(dbscan_clusters(candidates.join(name_groups, "name"), metres))
    canonical_id = min_by("id", struct(isnull("weight"), bitwise_not("weight"), "id"))
    groups = members.groupBy("cluster").agg(
        count("*").alias("size"), canonical_id.alias("keeper")
    )
    return members.join(groups.filter(col("size") > 1), "cluster").selectExpr(
        "id AS city_id",
        "cluster AS group_id",
        "size AS group_size",
        "id = keeper AS keep",
    )


def city_density_clusters(
    spark: SparkSession, data_dir: str, metres: float = 500.0, min_cities: int = 5
) -> DataFrame:
    """Cluster cities into agglomerations using DBSCAN, ignoring borders."""
    neighbour_counts = aggregate_within_radius(_points(spark, data_dir), metres)
    flagged = checkpoint(
        neighbour_counts.withColumn("core", col("near_count") >= min_cities)
    )
    members = dbscan_clusters(flagged, metres)
    role = (
        when(col("core"), "core").when(isnotnull("cluster"), "edge").otherwise("noise")
    )
    result = members.select("id", "near_count", role, "cluster")
    return result.toDF("city_id", "n_near", "role", "cluster_id")


def city_service_areas(
    spark: SparkSession, data_dir: str, min_population: int = 100_000
) -> DataFrame:
    """Compute Voronoi service areas for cities with at least ``min_population`` residents."""
    large_cities = _points(spark, data_dir).filter(col("weight") >= min_population)
    cells = voronoi_cells(large_cities).select("id", planar_area(), as_wkb())
    return cells.toDF("city_id", "area_deg2", "geometry")
