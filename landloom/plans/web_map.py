"""Data for a zoomable web map: tiles, viewport queries, a heatmap and download shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, forall, lit, struct, when

from landloom.folders import resolve_output_dir
from landloom.functions.geometry import BOUNDS
from landloom.functions.points import is_finite, is_valid_lonlat, with_lonlat
from landloom.functions.projection import tile_coordinates
from landloom.operators import tiles
from landloom.operators.changes import get_latest_states
from landloom.operators.lineage import checkpoint
from landloom.operators.tile_features import (
    build_point_features,
    build_polygon_features,
)
from landloom.operators.totals import aggregate_within_boxes
from landloom.plans.inputs import (
    read_city_points,
    reported_population,
    read_regions,
    non_negative_population,
)
from landloom.sources.tables import read_table
from landloom.sources.vector_tiles import write_vector_tiles

MAX_CITIES_PER_TILE = 200

_AGGREGATE_ALIASES = {
    "count": "city_count",
    "total": "sum_pop_max",
    "top_id": "top_city_id",
}


def _read_city_markers(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return read_city_points(spark, data_dir, reported_population(), *attributes)


def tile_pyramid_counts(
    spark: SparkSession, data_dir: str, max_zoom: int = 12
) -> DataFrame:
    """Aggregate cities per tile at every zoom level, for cluster markers."""
    return tiles.build_tile_pyramid(
        _read_city_markers(spark, data_dir), max_zoom
    ).withColumnsRenamed(_AGGREGATE_ALIASES)


def thin_cities_by_zoom(
    spark: SparkSession, data_dir: str, max_zoom: int = 14
) -> DataFrame:
    """Assign each city a minimum zoom level so that no tile shows more than 200 cities."""
    markers = _read_city_markers(spark, data_dir)
    visible_cities = tiles.assign_min_zoom(markers, max_zoom, MAX_CITIES_PER_TILE)
    all_cities = markers.select("id").join(visible_cities, "id", "left")
    return all_cities.selectExpr("id AS city_id", "min_zoom", "tile_x", "tile_y")


def expired_tiles(spark: SparkSession, data_dir: str, max_zoom: int = 12) -> DataFrame:
    """List the tiles that must be re-rendered after the city changes are applied."""

    def select_render_state(df, alias):
        state = struct("lon", "lat", "name", "pop_max", "tile_x", "tile_y")
        tiled = with_lonlat(df).withColumns(tile_coordinates(max_zoom))
        return tiled.select("city_id", when(is_valid_lonlat(), state).alias(alias))

    def tile_sql(state_column):
        x, y = (
            f"shiftright({state_column}.tile_{axis}, {max_zoom} - zoom)"
            for axis in "xy"
        )
        return f"struct(zoom, {x} AS tile_x, {y} AS tile_y)"

    changes = read_table(spark, data_dir, "city_changes")
    changed_ids = changes.select("city_id").distinct()
    old_states = select_render_state(
        read_table(spark, data_dir, "cities").join(changed_ids, "city_id", "left_semi"),
        "old",
    )
    new_states = select_render_state(
        get_latest_states(changes, "city_id", ["name", "pop_max", "geometry"]), "new"
    )
    return (
        new_states.join(old_states, "city_id", "left")
        .filter(~col("old").eqNullSafe(col("new")))
        .withColumn("zoom", explode(lit(list(range(max_zoom + 1)))))
        .selectExpr(
            f"inline(array_distinct(array({tile_sql('old')}, {tile_sql('new')})))"
        )
        .dropna()
        .groupBy(*tiles.TILE_KEY)
        .agg(count("*").alias("n_cities"))
    )


def vector_tile_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_zoom: int = 6
) -> DataFrame:
    """Export clipped, simplified regions and thinned cities as vector tiles.

    Returns one row for each file written.
    """
    regions = read_regions(spark, data_dir, "name").withColumnRenamed("region_id", "id")
    visible_cities = tiles.assign_min_zoom(
        _read_city_markers(spark, data_dir, "name"), max_zoom, MAX_CITIES_PER_TILE
    )
    polygons = build_polygon_features(regions, max_zoom).withColumn(
        "layer", lit("admin1")
    )
    markers = build_point_features(visible_cities, max_zoom).withColumn(
        "layer", lit("cities")
    )
    markers = markers.withColumnRenamed("weight", "pop_max")
    features = polygons.unionByName(markers, allowMissingColumns=True)
    return write_vector_tiles(features, f"{resolve_output_dir(spark, out_dir)}/tiles")


def viewport_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city count, total population and largest city for each logged map viewport.

    Identical viewports are computed once, and those crossing the antimeridian are split in two.
    """
    views = read_table(spark, data_dir, "map_views").withColumn("box", struct(*BOUNDS))
    valid_views = views.filter(
        forall(array(*BOUNDS), is_finite) & (col("ymin") <= col("ymax"))
    )
    distinct_boxes = checkpoint(
        valid_views.groupBy("box").agg(F.min("view_id").alias("id"))
    )
    antimeridian_split = """inline(if(xmin <= xmax, array(struct(xmin, xmax)), array(
        struct(xmin, greatest(xmin, 181d) AS xmax), struct(least(xmax, -181d) AS xmin, xmax))))"""
    query_boxes = distinct_boxes.select("id", "box.*").selectExpr(
        "id", "ymin", "ymax", antimeridian_split
    )
    aggregates = aggregate_within_boxes(
        query_boxes, _read_city_markers(spark, data_dir)
    )
    box_totals = distinct_boxes.join(aggregates, "id", "left").fillna(
        0, ["count", "total"]
    )
    view_totals = views.join(box_totals, "box", "left")
    return view_totals.select("view_id", *_AGGREGATE_ALIASES).withColumnsRenamed(
        _AGGREGATE_ALIASES
    )


def city_heatmap(
    spark: SparkSession, data_dir: str, per_degree: int = 32, radius: float = 0.1
) -> DataFrame:
    """Compute the kernel density of all cities, both unweighted and weighted by population."""
    density = tiles.kernel_density(
        read_city_points(spark, data_dir, non_negative_population()), per_degree, radius
    )
    return density.filter(col("heat") >= 0.001).withColumnRenamed(
        "weighted_heat", "pop_heat"
    )


def balanced_map_shards(spark: SparkSession, data_dir: str, ways: int = 8) -> DataFrame:
    """Partition the world into rectangles (64 by default) of similar city count, for downloads."""
    return tiles.build_balanced_partitions(
        _read_city_markers(spark, data_dir), ways
    ).withColumnsRenamed(_AGGREGATE_ALIASES)
