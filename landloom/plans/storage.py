"""Jobs that write layers as tables, GeoParquet and GeoJSON, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, from_json, lit

from landloom.folders import resolve_output_dir
from landloom.functions.geojson import from_geojson
from landloom.functions.geometry import (
    bounds,
    expand_struct,
    position_count,
    ring_count,
    with_geometry,
)
from landloom.functions.points import with_lonlat
from landloom.operators.columns import existing_columns, select_attributes
from landloom.operators.crs import get_crs, points_from_columns, to_crs
from landloom.operators.layout import sort_spatially
from landloom.operators.profile import point_extent_aggs
from landloom.operators.selection import drop_empty_shapes
from landloom.operators.simplify import simplify_shapes
from landloom.plans.inputs import (
    DEFAULT_COUNTRY,
    DEFAULT_COUNTRY_BBOX,
    ID_COLUMNS,
    Country,
    union_layers,
    reported_population,
    read_input_layer,
)
from landloom.plans.reports import load_layers
from landloom.session import run_concurrently
from landloom.sources.catalog import create_temp_view
from landloom.sources.geojson import extract_feature_json, read_files, write_geojson
from landloom.sources.geoparquet import (
    read_geoparquet,
    read_window,
    write_geoparquet,
    write_point_layer,
)
from landloom.sources.tables import read_table, rebalance_small_scan

# Attributes displayed on the web map, and its simplification tolerance in metres.
WEB_REGION_ATTRIBUTES = ("name", "adm1_code", "admin")
WEB_CITY_ATTRIBUTES = ("name", "pop_max", "adm0_a3", "adm0name")
WEB_TOLERANCE_M = 7000

_REGION_PROPERTIES = "name string, adm1_code string, admin string"


def load_wkb_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load both layers into SQL tables with decoded geometry, and summarize each geometry."""
    tables = load_layers(
        spark, data_dir, resolve_output_dir(spark, out_dir), *ID_COLUMNS
    )
    summaries = {
        name: table.select(
            col(id_col).alias("feature_id"),
            "geometry.kind",
            ring_count().alias("n_rings"),
            position_count().alias("n_positions"),
            expand_struct(bounds()),
        )
        for (name, id_col), table in zip(ID_COLUMNS.items(), tables)
    }
    return union_layers(summaries)


def point_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the device GPS fixes as a point layer, and query its counts and bounds with SQL."""
    folder = f"{resolve_output_dir(spark, out_dir)}/fix_layer"
    survey_points = rebalance_small_scan(read_table(spark, data_dir, "survey_points"))
    write_point_layer(points_from_columns(survey_points), folder)
    view = create_temp_view(with_lonlat(read_geoparquet(spark, folder)), "fix_layer")
    return spark.sql(f"""SELECT count(*) AS n_rows, count(geometry) AS n_points,
                   min(lon) AS min_lon, min(lat) AS min_lat,
                   max(lon) AS max_lon, max(lat) AS max_lat
            FROM {view}""")


def geoparquet_by_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write cities as GeoParquet partitioned by country, then read back and aggregate per country."""
    folder = f"{resolve_output_dir(spark, out_dir)}/cities_by_country"
    write_geoparquet(
        to_crs(read_table(spark, data_dir, "cities")), folder, divide_by="adm0_a3"
    )
    stored_cities = with_lonlat(read_geoparquet(spark, folder))
    return stored_cities.groupBy("adm0_a3").agg(
        count("*").alias("n_rows"),
        count_distinct("name").alias("n_names"),
        F.sum(reported_population()).alias("sum_pop_max"),
        count("lon").alias("n_points"),
        *point_extent_aggs(),
        lit(get_crs(stored_cities)).alias("crs"),
    )


def cluster_by_space(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    envelope=DEFAULT_COUNTRY_BBOX,
) -> DataFrame:
    """Write cities sorted by a space-filling curve, and return those strictly inside an envelope.

    Nearby cities share files and row groups, so the query skips any that do not intersect the envelope.
    """
    folder = f"{resolve_output_dir(spark, out_dir)}/cities_by_space"
    write_geoparquet(
        sort_spatially(read_input_layer(spark, data_dir, "cities"), "city_id"), folder
    )
    (west, south, east, north), lon, lat = envelope, col("lon"), col("lat")
    is_inside = (lon > west) & (lon < east) & (lat > south) & (lat < north)
    matches = with_lonlat(read_window(spark, folder, envelope)).filter(is_inside)
    return matches.select("city_id", "name", "pop_max", "lon", "lat")


def _read_published_features(
    spark: SparkSession, folder: str, properties: str
) -> DataFrame:
    """Read exported GeoJSON as ``feature`` JSON, ``id``, typed properties and ``geometry`` JSON."""
    raw_features = read_files(spark, folder).select(
        explode(extract_feature_json()).alias("feature")
    )
    feature_struct = from_json(
        "feature", f"id long, properties struct<{properties}>, geometry string"
    )
    parsed = raw_features.select("feature", expand_struct(feature_struct))
    return parsed.select("feature", "id", "properties.*", "geometry")


def export_geojson_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all regions as GeoJSON files of at most 1000 features, and read them back."""
    folder = f"{resolve_output_dir(spark, out_dir)}/admin1_geojson"
    write_geojson(read_input_layer(spark, data_dir, "admin1"), folder)
    features = _read_published_features(
        spark, folder, f"region_id long, {_REGION_PROPERTIES}"
    )
    shapes = with_geometry(features, from_geojson("geometry"))
    summary_cols = "geometry.kind", position_count().alias("n_positions")
    return shapes.select(
        "region_id", "name", "adm1_code", "admin", *summary_cols, "feature"
    )


def write_web_regions(regions: DataFrame, country: Country, folder: str) -> None:
    """Publish one country's regions, repaired and simplified, with only the web map attributes."""
    attributes = existing_columns(regions, WEB_REGION_ATTRIBUTES)
    sample = country.region_sample.apply(regions, ["region_id"])
    layer = drop_empty_shapes(select_attributes(sample, ["region_id", *attributes]))
    write_geojson(
        simplify_shapes(layer, WEB_TOLERANCE_M, repair=True),
        folder,
        attributes,
        "region_id",
    )


def write_web_cities(cities: DataFrame, country: Country, folder: str) -> None:
    """Publish one country's city sample with only the web map attributes."""
    sample = country.city_sample.apply(
        with_lonlat(cities).dropna(subset="lon"), ["city_id"]
    )
    write_geojson(
        sample, folder, existing_columns(cities, WEB_CITY_ATTRIBUTES), "city_id"
    )


def export_web_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Publish one country's regions, repaired and simplified, and its city sample as GeoJSON."""
    regions, cities = (read_input_layer(spark, data_dir, name) for name in ID_COLUMNS)
    folder = f"{resolve_output_dir(spark, out_dir)}/web"
    run_concurrently(
        spark,
        lambda: write_web_regions(regions, country, f"{folder}/admin1"),
        lambda: write_web_cities(cities, country, f"{folder}/cities"),
    )
    property_schema = (
        f"{_REGION_PROPERTIES}, pop_max long, adm0_a3 string, adm0name string"
    )
    layers = {
        name: _read_published_features(spark, f"{folder}/{name}", property_schema)
        for name in ID_COLUMNS
    }
    return union_layers(layers).drop("feature").withColumnRenamed("id", "feature_id")
