"""Individual steps of the larger jobs, exposed as standalone jobs for ad hoc use."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
)

from landloom.folders import resolve_output_dir
from landloom.functions.geometry import as_wkb, bounds, expand_struct, position_count
from landloom.functions.points import with_lonlat
from landloom.functions.projection import MERCATOR
from landloom.functions.text import format_thousands, name_or_default
from landloom.operators import classify, columns, profile, selection
from landloom.operators.cover import cover_join
from landloom.operators.crs import get_crs, points_from_columns, to_crs
from landloom.operators.features import as_shapes, with_property_columns
from landloom.operators.geodesic import with_geodesic_measures
from landloom.operators.layout import sort_spatially
from landloom.operators.ordering import top_n_rows, rank_rows
from landloom.operators.validity import make_valid
from landloom.plans import inputs
from landloom.plans.choropleth import METRIC_COLUMNS, with_region_metrics
from landloom.plans.ingest import deliveries
from landloom.plans.inputs import (
    DEFAULT_COUNTRY,
    DEFAULT_COUNTRY_BBOX,
    Country,
    union_layers,
    read_input_layer,
)
from landloom.plans.standardize import (
    AUDITED_FIELDS,
    CITY_TYPES,
    REGION_KEYS,
    REGION_TYPES,
)
from landloom.plans.storage import WEB_CITY_ATTRIBUTES, WEB_REGION_ATTRIBUTES
from landloom.session import run_concurrently
from landloom.sources import catalog, geojson, geoparquet, reports
from landloom.sources.tables import read_table


def delivered_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid region files as one row per feature, with every property as a column."""
    features = geojson.explode_valid_features(deliveries(spark, data_dir, "admin1"))
    return as_shapes(with_property_columns(features, REGION_TYPES)).withColumn(
        "geometry", as_wkb()
    )


def delivered_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the properties of the valid city files with normalized column names."""
    features = geojson.explode_valid_features(deliveries(spark, data_dir, "cities"))
    return with_property_columns(features, CITY_TYPES).drop("_crs", "geometry")


def delivered_bounds_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each delivered region from its source CRS to degrees and return its bounding box."""
    features = geojson.explode_valid_features(deliveries(spark, data_dir, "admin1"))
    layer = as_shapes(features.withColumn("source_crs", col("crs")))
    return layer.select("file_id", "pos", "source_crs", expand_struct(bounds()))


def _write_and_reload(layer: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = f"{resolve_output_dir(layer.sparkSession, out_dir)}/{name}"
    geoparquet.write_geoparquet(layer, path)
    return geoparquet.read_geoparquet(layer.sparkSession, path)


def regions_as_geoparquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the regions as GeoParquet and read them back with their bounding boxes."""
    reloaded_df = _write_and_reload(
        read_input_layer(spark, data_dir, "admin1"), out_dir, "admin1_geoparquet"
    )
    return reloaded_df.select("*", "bbox.*").drop("bbox")


def urban_areas_in_mercator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the urban areas in Web Mercator and read them back with the CRS stored in the files."""
    projected_df = to_crs(read_input_layer(spark, data_dir, "urban_areas"), MERCATOR)
    reloaded_df = _write_and_reload(projected_df, out_dir, "urban_geoparquet")
    return reloaded_df.drop("bbox").withColumn("crs", lit(get_crs(reloaded_df)))


def count_stored_regions_within(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    envelope=DEFAULT_COUNTRY_BBOX,
) -> DataFrame:
    """Write the regions spatially sorted and count those within an envelope, using data skipping."""
    sorted_df = sort_spatially(
        read_input_layer(spark, data_dir, "admin1"), "region_id", points=False
    )
    within_df = selection.filter_within_envelope(
        _write_and_reload(sorted_df, out_dir, "admin1_by_space"), envelope
    )
    return within_df.agg(count("*").alias("n_within"))


def export_urban_areas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the urban areas as GeoJSON files and read them back."""
    path = f"{resolve_output_dir(spark, out_dir)}/urban_geojson"
    geojson.write_geojson(read_input_layer(spark, data_dir, "urban_areas"), path)
    column_types = {"urban_id": "bigint", "name": "string", "pop_est": "bigint"}
    reloaded_df = columns.with_missing_columns(
        geojson.read_geojson(spark, path, column_types), column_types
    )
    return reloaded_df.select(*column_types, as_wkb().alias("geometry"))


def fixes_as_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point layer from the coordinate columns of the device location fixes."""
    layer = points_from_columns(read_table(spark, data_dir, "survey_points"))
    return layer.select("point_id", "name", "device_id", as_wkb().alias("geometry"))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city count and total population by the cities' declared country."""
    cities = read_table(spark, data_dir, "cities")
    return cities.groupBy("adm0name", "adm0_a3").agg(*inputs.city_aggregates())


def ranked_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all declared countries by city count, then by population."""
    tie_breakers = map(asc_nulls_last, ("adm0_a3", "adm0name"))
    sort_order = [desc("city_count"), desc("sum_pop_max"), *tie_breakers]
    return rank_rows(country_totals(spark, data_dir), sort_order)


def country_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country ranking as a CSV report and read it back."""
    path = f"{resolve_output_dir(spark, out_dir)}/country_report"
    ranking = ranked_countries(spark, data_dir)
    reports.write_report(ranking, path)
    return reports.read_report(spark, path, ranking.schema)


def country_totals_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create or replace a SQL table of the country totals, and return it."""
    path = f"{resolve_output_dir(spark, out_dir)}/tables/country_totals"
    return catalog.save_table(country_totals(spark, data_dir), path)


def city_classes_through_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cities as the temp view ``city_points`` and count them by feature class in SQL."""
    view = catalog.create_temp_view(inputs.read_cities(spark, data_dir), "city_points")
    counts_sql = "count(*) AS n_rows, count(lon) AS n_points"
    return spark.sql(f"SELECT featurecla, {counts_sql} FROM {view} GROUP BY featurecla")


def largest_cities(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Rank the most populous cities."""
    cities = read_table(spark, data_dir, "cities").select("city_id", "name", "pop_max")
    return rank_rows(cities, [desc_nulls_last("pop_max"), "city_id"], limit)


def first_cities(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """Preview the first cities in source order."""
    return top_n_rows(read_table(spark, data_dir, "cities"), ["city_id"], limit)


def city_sample(
    spark: SparkSession, data_dir: str, country: Country = DEFAULT_COUNTRY
) -> DataFrame:
    """Sample one country's cities using the best available country column."""
    return country.city_sample.apply(read_table(spark, data_dir, "cities"), ["city_id"])


def regions_of_country(
    spark: SparkSession, data_dir: str, country: Country = DEFAULT_COUNTRY
) -> DataFrame:
    """Filter the regions by an exact match on the country name."""
    return selection.filter_equal(
        read_table(spark, data_dir, "admin1"), "admin", country.name
    )


def web_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the web map attributes that are present in the region layer."""
    attribute_names = list(
        dict.fromkeys(["region_id", *WEB_REGION_ATTRIBUTES, *WEB_CITY_ATTRIBUTES])
    )
    regions = columns.normalize_column_names(read_table(spark, data_dir, "admin1"))
    return columns.select_attributes(regions, attribute_names)


def regions_with_geom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the regions' geometry to ``geom`` and move it last to match the SQL table schema."""
    return columns.rename_and_move_last(
        read_table(spark, data_dir, "admin1"), "geometry", "geom"
    )


def non_empty_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the regions with an empty geometry, keeping those with a null one."""
    non_empty_df = selection.drop_empty_shapes(
        inputs.read_regions(spark, data_dir, "adm1_code")
    )
    return non_empty_df.select(
        "region_id", "adm1_code", position_count().alias("n_positions")
    )


def sound_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the cities whose geometry is missing, empty or invalid."""
    layer = read_input_layer(spark, data_dir, "cities").select(
        "city_id", "name", "geometry"
    )
    return with_lonlat(selection.filter_valid_shapes(layer, mostly_points=True)).drop(
        "geometry"
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the regions, the cities and their spatial join."""
    tables = {name: read_table(spark, data_dir, name) for name in inputs.ID_COLUMNS}
    tables["pairs"] = cover_join(
        inputs.read_cities(spark, data_dir), inputs.read_regions(spark, data_dir)
    )
    return union_layers(
        {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    )


def city_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of the cities with finite coordinates."""
    return inputs.read_cities(spark, data_dir).agg(*profile.point_extent_aggs())


def urban_area_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geodesic area of each urban area, in square metres."""
    measured_df = with_geodesic_measures(inputs.urban_areas(spark, data_dir))
    return measured_df.select("urban_id", (col("area_km2") * 1e6).alias("area_m2"))


def rounded_urban_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each urban area's population (zero if null) and rounded area for reporting."""
    measured_df = with_geodesic_measures(inputs.urban_areas(spark, data_dir, "pop_est"))
    population = coalesce("pop_est", lit(0)).cast("double").alias("pop_est")
    return measured_df.select(
        "urban_id", population, F.round("area_km2", 2).alias("area_km2")
    )


def geometry_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, CRS and geometry errors of each stored layer."""
    layer_names = ("admin1", "cities", "urban_areas")

    def profile_input_layer(name):
        layer = read_input_layer(spark, data_dir, name)
        return profile.profile_layer(layer, mostly_points=name == "cities")

    return union_layers(
        dict(
            zip(
                layer_names,
                run_concurrently(
                    spark, *(partial(profile_input_layer, n) for n in layer_names)
                ),
            )
        )
    )


def region_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the audited region columns."""
    regions = read_table(spark, data_dir, "admin1")
    return regions.agg(*profile.null_count_aggs(regions, AUDITED_FIELDS))


def duplicates_on_best_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions with duplicate values of the best available key."""
    regions = read_table(spark, data_dir, "admin1")
    audit = profile.audit_keys(regions, [profile.select_key(regions, REGION_KEYS)])
    return audit.select("key_name", "duplicate_rows")


def checks_before_and_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regions' data quality checks before and after geometry repair."""
    original_df = read_input_layer(spark, data_dir, "admin1")
    repaired_df = selection.drop_empty_shapes(
        make_valid(original_df).select(*original_df.columns)
    )
    return profile.compare_layers(original_df, repaired_df, AUDITED_FIELDS, REGION_KEYS)


def cleaned_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each row of the external metrics into a trimmed code and two finite numbers."""
    metrics_df = read_table(spark, data_dir, "region_metrics")
    return classify.clean_metrics(metrics_df, "adm1_code", METRIC_COLUMNS, "line_id")


def population_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five exact quantile breaks of the non-null city populations."""
    breaks = classify.lower_quantiles(read_table(spark, data_dir, "cities"), "pop_max")
    return breaks.select(posexplode("breaks").alias("break_index", "pop_max"))


def _classify_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = with_region_metrics(
        spark, data_dir, read_table(spark, data_dir, "admin1")
    )
    return classify.with_classes(regions, "city_count")


def world_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and colour all regions by the external city count metric, using global breaks."""
    classified_df = _classify_regions(spark, data_dir)
    return classified_df.select("region_id", "city_count", "class_index", "color")


def world_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's display name, population label and class range for map popups."""
    return _classify_regions(spark, data_dir).select(
        "region_id",
        name_or_default("name", "Unknown").alias("display_name"),
        format_thousands(col("sum_pop_max")).alias("pop_label"),
        classify.legend_label().alias("legend"),
    )
