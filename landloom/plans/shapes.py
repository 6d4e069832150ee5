"""Jobs that measure or transform each polygon independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, struct

from landloom.functions import geometry as G
from landloom.functions.projection import MERCATOR
from landloom.functions.text import name_or_default
from landloom.operators.buffer import buffer_shapes
from landloom.operators.crs import set_crs, to_crs
from landloom.operators.geodesic import with_geodesic_measures
from landloom.operators.labels import compute_centroids, compute_label_points
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.profile import box_extent_aggs
from landloom.operators.selection import filter_within_envelope
from landloom.operators.simplify import simplify_shapes
from landloom.operators.validity import make_valid
from landloom.plans.inputs import DEFAULT_COUNTRY_BBOX, read_regions, urban_areas

# Polygons with at most this area, in square degrees, are too small to place an interior point in.
MIN_FILL_AREA_DEG2 = 1e-9


def regions_within_envelope(
    spark: SparkSession, data_dir: str, envelope=DEFAULT_COUNTRY_BBOX
) -> DataFrame:
    """Select the regions within a bounding box, adding the total match count as ``n_within``."""
    matches = filter_within_envelope(
        read_regions(spark, data_dir, "adm1_code", "name", "admin"), envelope
    )
    matches, metrics = checkpoint_with_metrics(matches.drop("geometry"), n=count("*"))
    return matches.withColumn("n_within", lit(metrics["n"]).cast("long"))


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of the usable regions, per country and for the whole layer."""
    bboxes = G.decode_geometry(read_regions(spark, data_dir, "admin")).select(
        "admin", G.bounds().alias("bbox")
    )
    country_extents = bboxes.groupBy("admin").agg(
        count("bbox").alias("n_shapes"), struct(*box_extent_aggs()).alias("bbox")
    )
    country_extents = checkpoint(country_extents.filter(col("n_shapes") > 0))
    total_shapes = coalesce(F.sum("n_shapes"), lit(0))
    overall_extent = country_extents.agg(
        lit("layer"), lit(None), total_shapes, *box_extent_aggs()
    )
    return country_extents.selectExpr(
        "'country' AS level", "admin", "n_shapes", "bbox.*"
    ).union(overall_extent)


def flip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the axes of every region, for tools that expect latitude first."""
    layer = G.with_geometry(
        G.decode_geometry(read_regions(spark, data_dir)), G.swap_xy()
    )
    return layer.select(
        "region_id", G.expand_struct(G.bounds()), G.as_wkb().alias("geometry")
    )


def reproject_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the regions to Web Mercator, with bounds and lengths in metres."""
    regions = G.with_geometry(
        G.decode_geometry(read_regions(spark, data_dir)), G.finite_or_null()
    )
    projected = to_crs(regions, MERCATOR).select(
        "region_id",
        G.position_count().alias("n_positions"),
        G.expand_struct(G.bounds()),
        G.planar_length().alias("length_m"),
        G.as_wkb().alias("geometry"),
    )
    return set_crs(projected, MERCATOR)


def repair_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid regions, preserving their even-odd fill. Valid regions are unchanged."""
    valid_regions = make_valid(read_regions(spark, data_dir)).filter(G.is_usable())
    return valid_regions.select(
        "region_id",
        "repaired",
        size(G.parts_of_dimension(2)).alias("n_polygons"),
        G.planar_area().alias("area_deg2"),
        (size(G.parts_of_dimension(1)) > 0).alias("has_lines"),
        G.as_wkb().alias("geometry"),
    )


def geodesic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the area and perimeter of every region on the WGS84 ellipsoid."""
    return with_geodesic_measures(read_regions(spark, data_dir))


def simplify_layer(
    spark: SparkSession, data_dir: str, metres: float = 5000.0
) -> DataFrame:
    """Simplify every valid region for small-scale maps while preserving validity."""
    usable_regions = G.decode_geometry(read_regions(spark, data_dir)).filter(
        G.is_usable()
    )
    count_cols = {"n_rings": G.ring_count(), "positions_in": G.position_count()}
    return simplify_shapes(usable_regions.withColumns(count_cols), metres).select(
        "region_id",
        *count_cols,
        G.position_count().alias("positions_out"),
        G.as_wkb().alias("geometry")
    )


def region_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's centroid and flag whether the region covers it."""
    return compute_centroids(
        read_regions(spark, data_dir), "region_id", MIN_FILL_AREA_DEG2
    )


def region_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an interior point for each region's map label, away from its boundary."""
    regions = read_regions(spark, data_dir, "name")
    labelled = regions.select(
        "region_id", name_or_default("name", "Unknown").alias("label"), "geometry"
    )
    return compute_label_points(labelled, MIN_FILL_AREA_DEG2)


def buffer_urban_areas(
    spark: SparkSession, data_dir: str, degrees: float = 0.01
) -> DataFrame:
    """Buffer every urban area by a fixed distance to create its planning zone."""
    return buffer_shapes(urban_areas(spark, data_dir), "urban_id", degrees)
