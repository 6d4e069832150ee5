"""Publish refresh outputs as a web map and as input layers for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id, struct

from landloom.folders import resolve_output_dir
from landloom.operators.columns import with_missing_columns
from landloom.operators.ordering import with_window_columns, row_number
from landloom.operators.profile import box_extent_aggs
from landloom.plans.choropleth import build_choropleth_table
from landloom.plans.inputs import DEFAULT_COUNTRY, ID_COLUMNS, Country, union_layers
from landloom.plans.refresh import LAYER_TYPES, Refresh
from landloom.plans.standardize import SOURCE_ORDER
from landloom.plans.storage import write_web_cities, write_web_regions
from landloom.session import run_concurrently
from landloom.sources.geoparquet import write_geoparquet
from landloom.sources.reports import read_report, write_report
from landloom.sources.tables import read_table


def _with_sequential_id(refresh: Refresh, layer: str, output_name: str) -> DataFrame:
    """Read one of a layer's outputs and assign sequential IDs in source order."""
    id_column = ID_COLUMNS[layer]
    df = refresh.read(f"{layer}_{output_name}").withColumnRenamed(
        id_column, f"property_{id_column}"
    )
    ids = with_window_columns(
        df.select(*SOURCE_ORDER), SOURCE_ORDER, **{id_column: row_number()}
    )
    return ids.join(df, SOURCE_ORDER).selectExpr(id_column, f"* EXCEPT ({id_column})")


def publish_web_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: Country = DEFAULT_COUNTRY,
) -> DataFrame:
    """Build one country's web map from the delivered files and return its choropleth classes.

    Runs a refresh, then writes both samples to ``web/`` as GeoJSON, along with a CSV of each
    region's class, colour and labels derived from the country breakdown.
    """
    refresh = Refresh(
        spark, data_dir, resolve_output_dir(spark, out_dir), country
    ).run()
    regions, cities = (
        _with_sequential_id(refresh, layer, "sample") for layer in ID_COLUMNS
    )
    line_id = struct("_metadata.file_name", monotonically_increasing_id())
    breakdown = read_report(spark, refresh.folder("country_breakdown")).withColumn(
        "line_id", line_id
    )
    classes = build_choropleth_table(
        with_missing_columns(regions, LAYER_TYPES["admin1"]), breakdown
    )
    run_concurrently(
        spark,
        lambda: write_web_regions(regions, country, refresh.folder("web/admin1")),
        lambda: write_web_cities(cities, country, refresh.folder("web/cities")),
        lambda: write_report(classes, refresh.folder("web/classes"), ["region_id"]),
    )
    return classes


def publish_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the standardized deliveries as the ``admin1`` and ``cities`` tables for downstream jobs.

    The tables are written to ``layers/``, which those jobs can use as their input directory.
    Returns the row count and extent of each layer.
    """
    refresh = Refresh(spark, data_dir, resolve_output_dir(spark, out_dir))
    layers_dir = refresh.run(stop_after="cities_standardized").folder("layers")

    def publish_layer(layer):
        write_geoparquet(
            _with_sequential_id(refresh, layer, "standardized"),
            f"{layers_dir}/{layer}.parquet",
        )
        return read_table(spark, layers_dir, layer).agg(
            count("*").alias("n_rows"), *box_extent_aggs()
        )

    layer_stats = run_concurrently(
        spark, *(partial(publish_layer, layer) for layer in ID_COLUMNS)
    )
    return union_layers(dict(zip(ID_COLUMNS, layer_stats)))
