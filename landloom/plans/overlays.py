"""Jobs that cut, merge and compare the ground that polygons cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from landloom.functions.geometry import as_wkb, position_count
from landloom.operators.borders import simplify_borders
from landloom.operators.combine import LayerIntersection, dissolve, find_overlaps
from landloom.operators.coverage import Coverage
from landloom.operators.grid import clip_to_sheets
from landloom.operators.raster import rasterize
from landloom.plans.inputs import (
    MIN_OVERLAP_AREA_DEG2,
    read_regions,
    non_negative_population,
    urban_areas,
)


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the regions that claim the same ground, which makes the join count cities twice."""
    return find_overlaps(
        read_regions(spark, data_dir), "region_id", MIN_OVERLAP_AREA_DEG2
    ).selectExpr(
        "id_a AS region_a",
        "id_b AS region_b",
        "area AS overlap_deg2",
        "least(area / least(fill_a, fill_b), 1) AS share_of_smaller",
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the holes in the region layer as a whole: slivers, lakes and lost regions."""
    return Coverage(read_regions(spark, data_dir), "region_id").gaps(
        MIN_OVERLAP_AREA_DEG2
    )


def heal_coverage(
    spark: SparkSession, data_dir: str, sliver_deg: float = 0.002
) -> DataFrame:
    """Close slivers and resolve overlaps, so that the regions become a clean tiling.

    Each usable region comes back with the ground it gained and lost. Its ``status`` is
    'unchanged', 'reshaped' or, if it has no ground left, as with a second entry, 'emptied'.
    """
    healed = Coverage(read_regions(spark, data_dir), "region_id").healed(sliver_deg)
    moved = col("gained_deg2") + col("lost_deg2") > 0
    status = (
        when(isnull("geometry"), "emptied")
        .when(moved, "reshaped")
        .otherwise("unchanged")
    )
    return healed.select("region_id", status.alias("status"), *healed.columns[1:])


def dissolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each country's regions into one shape without inner borders."""
    merged = dissolve(read_regions(spark, data_dir, "admin"), "admin")
    return merged.withColumnRenamed("n_shapes", "n_regions")


def _intersect_urban_with_regions(
    spark: SparkSession, data_dir: str, **options
) -> LayerIntersection:
    built_up = urban_areas(spark, data_dir, "pop_est")
    shapes = read_regions(spark, data_dir)
    return LayerIntersection(
        built_up, "urban_id", shapes, "region_id", MIN_OVERLAP_AREA_DEG2, **options
    )


def urban_region_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the built-up areas along region borders."""
    pieces = _intersect_urban_with_regions(spark, data_dir, with_geometry=True).pairs()
    return pieces.selectExpr(
        "urban_id",
        "region_id",
        "area AS overlap_deg2",
        "least(area / left_fill, 1) AS urban_share",
        "least(area / right_fill, 1) AS region_share",
        "geometry",
    )


def apportion_urban_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread each built-up area's residents over the regions by area, and measure built-up land."""
    common = _intersect_urban_with_regions(spark, data_dir)
    people = F.sum(
        non_negative_population("pop_est") * col("area") / col("left_fill")
    ).alias("urban_pop")
    shares = (
        common.pairs().groupBy("region_id").agg(count("*").alias("n_urban"), people)
    )
    totals = common.covered_right().join(shares, "region_id", "left").fillna(0)
    return totals.selectExpr(
        "region_id", "n_urban", "urban_pop", "covered AS built_up_deg2"
    )


def split_regions_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip all regions to one-degree map sheets, so that huge shapes become small pieces."""
    pieces = clip_to_sheets(read_regions(spark, data_dir)).filter(
        col("area_deg2") > MIN_OVERLAP_AREA_DEG2
    )
    sheet = col("cell_x").cast("int"), col("cell_y").cast("int")
    return pieces.select("region_id", *sheet, "area_deg2", "geometry")


def rasterize_regions(
    spark: SparkSession, data_dir: str, per_degree: int = 16
) -> DataFrame:
    """Burn the regions into a world lookup grid, stored as runs of cells."""
    return rasterize(read_regions(spark, data_dir), "region_id", per_degree)


def simplify_shared_borders(
    spark: SparkSession, data_dir: str, degrees: float = 0.005
) -> DataFrame:
    """Simplify all valid regions together, so that neighbours still meet exactly."""
    simple = simplify_borders(read_regions(spark, data_dir), "region_id", degrees)
    left = position_count().alias("positions_out")
    return simple.select("region_id", "positions_in", left, as_wkb().alias("geometry"))
