"""Jobs on the region adjacency graph. Regions must share an edge, not just a vertex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from landloom.operators.adjacency import AdjacencyGraph
from landloom.operators.cover import cover_join
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.plans.inputs import read_cities, read_regions, aggregate_cities_by_region
from landloom.session import run_concurrently

# Critical z-score for a two-tailed test at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96


def _build_region_adjacency(
    spark: SparkSession, data_dir: str, *attributes: str
) -> AdjacencyGraph:
    return AdjacencyGraph(read_regions(spark, data_dir, *attributes), "region_id")


def region_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent regions with the length of their shared border."""
    pairs = _build_region_adjacency(spark, data_dir, "admin").pairs()
    return pairs.select(
        col("a.region_id").alias("region_a"),
        col("b.region_id").alias("region_b"),
        "n_edges",
        (col("border_m") / 1000).alias("border_km"),
        (col("a.admin") == col("b.admin")).eqNullSafe(True).alias("same_country"),
    )


def landmass_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regions into landmasses, the connected components of the adjacency graph."""
    members = _build_region_adjacency(spark, data_dir, "admin").components()
    members = checkpoint(members.withColumnRenamed("component", "landmass_id"))
    sizes = members.groupBy("landmass_id").agg(
        count("*").alias("n_regions"), count_distinct("admin").alias("n_countries")
    )
    return members.join(sizes, "landmass_id").select("region_id", *sizes.columns)


def hops_to_major_city(
    spark: SparkSession, data_dir: str, min_population: int = 1_000_000
) -> DataFrame:
    """Count hops from each region to the nearest one with a city of at least ``min_population``."""
    major_cities = read_cities(spark, data_dir).filter(col("pop_max") >= min_population)
    regions = read_regions(spark, data_dir)
    hubs, graph = run_concurrently(
        spark,
        lambda: checkpoint(
            cover_join(major_cities, regions).select("region_id").distinct()
        ),
        lambda: AdjacencyGraph(regions, "region_id"),
    )
    hop_counts = graph.hops_from(hubs)
    return hop_counts.select("region_id", "hops", col("origin").alias("hub_region_id"))


def map_colouring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour the adjacency graph with few colours so that adjacent regions never share one."""
    colours = _build_region_adjacency(spark, data_dir).colours()
    return colours.select(
        "region_id", "n_neighbours", col("colour").alias("color_index")
    )


def region_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot and cold spots in city counts per region using the Getis-Ord Gi* statistic."""
    counts = aggregate_cities_by_region(spark, data_dir).select(
        "region_id", "city_count"
    )
    local_sums, global_stats = checkpoint_with_metrics(
        _build_region_adjacency(spark, data_dir).neighbourhood_sums(
            counts, "city_count"
        ),
        n=count("*"),
        mean=avg("city_count"),
        spread=stddev_pop("city_count"),
    )
    n = global_stats["n"]
    k = col("k").cast("double")
    expected_stddev = lit(global_stats["spread"]) * sqrt(k * (n - k) / max(n - 1, 1))
    z = try_divide(col("local_sum") - k * lit(global_stats["mean"]), expected_stddev)
    spot_type = (
        when(z >= Z_SCORE_THRESHOLD, "hot")
        .when(z <= -Z_SCORE_THRESHOLD, "cold")
        .otherwise("none")
    )
    score_cols = (
        col("local_sum").alias("local_count"),
        z.alias("z_score"),
        spot_type.alias("spot"),
    )
    return local_sums.select("region_id", "city_count", "k", *score_cols)
