"""Approximate aggregations, statistical estimates and model-based predictions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log10,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from landloom.functions.sphere import (
    VECTOR,
    vector_to_lonlat,
    great_circle_m,
    with_unit_vector,
)
from landloom.operators.classify import BREAK_QUANTILES
from landloom.operators.cover import cover_join
from landloom.operators.lineage import checkpoint_with_metrics
from landloom.operators.natural_breaks import classify_natural_breaks
from landloom.operators.prediction import predict_naive_bayes, predict_smoothed_means
from landloom.operators.selection import filter_usable_shapes
from landloom.operators.sizing import checkpoint_with_join_hint
from landloom.operators.zones import kmeans_zones
from landloom.plans.inputs import (
    read_located_cities,
    read_located_fixes,
    read_regions,
    non_negative_population,
    read_input_layer,
)
from landloom.sources.tables import read_table

log = logging.getLogger(__name__)

# HyperLogLog sketches with 2**14 registers have a standard error under 1%.
SKETCH_BITS = 14


def population_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's population-weighted centre and its weighted mean distance to cities."""
    pop = col("pop_max")
    cities = read_located_cities(spark, data_dir).filter(pop > 0)
    cities = with_unit_vector(cities).withColumn("country", struct("adm0_a3"))
    x, y, z = (expr(f"sum(pop_max * {axis}) / sum(pop_max)") for axis in VECTOR)
    lon, lat = vector_to_lonlat(x, y, z)
    centre = struct(lon.alias("lon"), lat.alias("lat"))
    has_centre = sqrt(x * x + y * y + z * z) >= 1e-9
    centres = cities.groupBy("country").agg(when(has_centre, centre).alias("centre"))
    distance_km = (
        great_circle_m(*map(col, ("lon", "lat", "centre.lon", "centre.lat"))) / 1000
    )
    cities_with_centre = cities.join(checkpoint_with_join_hint(centres), "country")
    country_stats = cities_with_centre.groupBy("country", "centre").agg(
        count("*").alias("n_cities"),
        F.sum(pop).alias("population"),
        (F.sum(pop * distance_km) / F.sum(pop)).alias("km"),
    )
    return country_stats.select(
        "country.adm0_a3",
        "n_cities",
        "population",
        when(F.abs("centre.lat") >= 90 - 1e-6, 0.0)
        .otherwise(col("centre.lon"))
        .alias("lon"),
        "centre.lat",
        when(col("km") < 0.001, 0.0).otherwise(col("km")).alias("mean_distance_km"),
    )


def natural_breaks(spark: SparkSession, data_dir: str, classes: int = 6) -> DataFrame:
    """Classify city populations using natural breaks on a logarithmic scale."""
    cities = read_table(spark, data_dir, "cities").filter(col("pop_max") > 0)
    class_stats = classify_natural_breaks(cities, "pop_max", classes)
    return class_stats.toDF("class_index", "min_pop", "max_pop", "n_cities", "sse")


def approx_population_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five quantile breaks of city population for every country in one pass."""
    cities = read_table(spark, data_dir, "cities").dropna(subset="pop_max")
    quantiles = cities.groupBy("adm0_a3").agg(
        count("*").alias("n_cities"),
        lit([round(100 * q) for q in BREAK_QUANTILES]).alias("pct"),
        percentile_approx("pop_max", list(BREAK_QUANTILES), 1000).alias("break_value"),
    )
    exploded = quantiles.select(
        "adm0_a3", "n_cities", inline(arrays_zip("pct", "break_value"))
    )
    return exploded.select("adm0_a3", "pct", "n_cities", "break_value")


def approx_devices_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per region, and per country by merging the HLL sketches."""
    fixes = read_located_fixes(spark, data_dir).dropna(subset="device_id")
    pairs = cover_join(fixes, read_regions(spark, data_dir, "admin"))
    sketch = hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch")
    levels_expr = "stack(2, 'region', region_id, 'country', NULL) AS (level, region_id)"
    return (
        pairs.groupBy("admin", "region_id")
        .agg(sketch)
        .selectExpr("admin", "sketch", levels_expr)
        .groupBy("level", "admin", "region_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices"))
    )


def approx_region_counts(
    spark: SparkSession, data_dir: str, doubt_deg: float = 0.005
) -> DataFrame:
    """Approximate city totals per region. Only cities within ``doubt_deg`` of a border can be misassigned.

    Cities are pre-aggregated on a grid where every point is within ``doubt_deg`` of its cell
    centre, so the join processes occupied cells instead of individual cities.
    """
    cell_size = 1.4 * doubt_deg
    regions = read_regions(spark, data_dir)
    cell_centre = {
        axis: (floor(col(axis) / cell_size) + 0.5) * cell_size
        for axis in ("lon", "lat")
    }
    measures = {"approx_count": lit(1), "approx_pop": non_negative_population()}
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    points = read_located_cities(spark, data_dir).withColumns(
        {**cell_centre, **measures}
    )
    totals = (
        cover_join(points.groupBy(*cell_centre).agg(*sum_aggs), regions)
        .groupBy("region_id")
        .agg(*sum_aggs)
    )
    return (
        filter_usable_shapes(regions)
        .select("region_id")
        .join(totals, "region_id", "left")
        .fillna(0)
    )


def city_kmeans(spark: SparkSession, data_dir: str, zones: int = 20) -> DataFrame:
    """Cluster cities into zones by location using k-means, ignoring country borders."""
    points = read_located_cities(spark, data_dir).withColumnRenamed("city_id", "id")
    return kmeans_zones(points, zones).withColumnRenamed("id", "city_id")


def impute_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing city populations from feature class, scale rank and country.

    Each prediction uses only data from other cities. The held-out RMSE is logged.
    """
    has_population = (col("pop_max") > 0).eqNullSafe(True)
    model_cols = {
        "id": col("city_id"),
        "magnitude": when(has_population, log10("pop_max")),
    }
    cities = read_input_layer(spark, data_dir, "cities").withColumns(model_cols)
    features = ["featurecla", "scalerank", "adm0_a3"]
    predictions = predict_smoothed_means(
        cities, features, "magnitude", prior_rows=[0.1, 3, 100]
    )
    predictions, metrics = checkpoint_with_metrics(
        predictions.select("city_id", "pop_max", "magnitude", "predicted"),
        rmse=sqrt(avg((col("predicted") - col("magnitude")) ** 2)),
    )
    log.info(
        "Held-out root mean squared error of log10(population): %s", metrics["rmse"]
    )
    predicted_pop = F.pow(10.0, "predicted")
    filled_pop = when(has_population, col("pop_max")).otherwise(
        floor(predicted_pop + 0.5)
    )
    result = predictions.select("city_id", has_population, predicted_pop, filled_pop)
    return result.toDF("city_id", "known", "predicted_pop", "filled_pop")


def predict_city_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's class from population and rank, to fill in or check its label.

    Each naive Bayes prediction uses only data from other cities. The held-out accuracy is logged.
    """
    model_cols = {"id": col("city_id"), "size": floor(8 * log10("pop_max"))}
    cities = read_input_layer(spark, data_dir, "cities").withColumns(model_cols)
    predictions = predict_naive_bayes(cities, ["size", "scalerank"], "featurecla")
    predictions, metrics = checkpoint_with_metrics(
        predictions.selectExpr(
            "city_id", "featurecla", "predicted AS predicted_class", "confidence"
        ),
        accuracy=avg((col("predicted_class") == col("featurecla")).cast("int")),
    )
    log.info("Held-out accuracy of the city classes: %s", metrics["accuracy"])
    return predictions
