"""Aggregate points over web map tiles and regular grids."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    row_number,
    sequence,
    shiftleft,
    when,
)

from landloom.functions.projection import WORLD_BOUNDS, tile_coordinates
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import top_per_group

TILE_KEY = ["zoom", "tile_x", "tile_y"]

_ZOOMS_PER_PASS = 5


def _parent_tile(levels: int | str) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the ancestor tile ``levels`` zoom levels above a row's tile."""
    return {name: expr(f"shiftright({name}, {levels})") for name in TILE_KEY[1:]}


def _parent_tile_id(levels: int) -> Column:
    x, y = _parent_tile(levels).values()
    return shiftleft(x.cast("long"), 32) + y


def explode_zoom_levels(df: DataFrame, max_zoom: int) -> DataFrame:
    """Explode rows tiled at ``max_zoom`` into one row per zoom level from 0, with that level's tile."""
    exploded = df.selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
    return exploded.withColumns(_parent_tile(f"{max_zoom} - zoom"))


def build_tile_pyramid(points: DataFrame, max_zoom: int) -> DataFrame:
    """Aggregate (id, lon, lat, weight) into ``count``, ``total`` weight and ``top_id`` per tile and zoom.

    The top point has the highest weight, with ties broken by lowest id. Coarser zoom levels are
    rolled up from the finest tiles, not from the points.
    """
    aggs = (
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.min("top").alias("top"),
    )
    sort_key = expr("struct(~weight AS lightness, id)")
    measures = {"count": lit(1), "total": col("weight"), "top": sort_key}
    finest = (
        points.withColumns({**tile_coordinates(max_zoom), **measures})
        .groupBy(*TILE_KEY[1:])
        .agg(*aggs)
    )
    pyramid = explode_zoom_levels(finest, max_zoom).groupBy(*TILE_KEY).agg(*aggs)
    return pyramid.select(*TILE_KEY, "count", "total", col("top.id").alias("top_id"))


def assign_min_zoom(points: DataFrame, max_zoom: int, max_per_tile: int) -> DataFrame:
    """Return points in any tile's top ``max_per_tile`` by weight, with ``min_zoom`` and its tile.

    Points are rows of (id, lon, lat, weight). A point excluded at one zoom level is excluded at all
    coarser ones. Each pass therefore processes only the points retained by the previous pass, which
    bounds the number in a tile five levels up. It shuffles them once by that tile and ranks them at
    the five levels in between.
    """
    order = [desc("weight"), "id"]
    finest = top_per_group(
        points.withColumns(tile_coordinates(max_zoom)),
        TILE_KEY[1:],
        order,
        max_per_tile,
    )
    df = finest.drop("rank").withColumn("min_zoom", lit(max_zoom))
    finalized_dfs = []
    for start_zoom in range(max_zoom, 0, -_ZOOMS_PER_PASS):
        end_zoom = max(start_zoom - _ZOOMS_PER_PASS, 0)
        df = df.withColumn("_area", _parent_tile_id(max_zoom - end_zoom)).repartition(
            "_area"
        )
        for zoom in range(start_zoom - 1, end_zoom - 1, -1):
            tile_window = Window.partitionBy(
                _parent_tile_id(max_zoom - zoom), "_area"
            ).orderBy(*order)
            visible_zoom = when(row_number().over(tile_window) <= max_per_tile, zoom)
            df = df.withColumn("min_zoom", coalesce(visible_zoom, "min_zoom"))
        if end_zoom:
            df = checkpoint(df)
            finalized_dfs.append(df.filter(col("min_zoom") > end_zoom))
            df = df.filter(col("min_zoom") == end_zoom)
    combined = reduce(DataFrame.union, finalized_dfs, df).drop("_area")
    return combined.withColumns(_parent_tile(f"{max_zoom} - min_zoom"))


def kernel_density(
    points: DataFrame, cells_per_degree: int, radius: float
) -> DataFrame:
    """Compute the quartic kernel density of (lon, lat, weight) as ``heat`` and ``weighted_heat``.

    Density is evaluated at grid cell centres. Nearby points are co-located first, so the many
    contributions of each point are aggregated map-side instead of being shuffled.
    """
    cell_radius = math.ceil(radius * cells_per_degree - 0.5)
    partition_key = F.hash(
        *(floor(col(axis) / (10 * radius)) for axis in ("lon", "lat"))
    )
    df = points.withColumn("patch", partition_key).hint("rebalance", "patch")
    squared_distance = lit(0.0)
    for cell, axis in (("cell_x", "lon"), ("cell_y", "lat")):
        point_cell = floor(col(axis) * cells_per_degree).cast("int")
        df = df.withColumn(
            cell, explode(sequence(point_cell - cell_radius, point_cell + cell_radius))
        )
        delta = ((col(cell) + 0.5) / cells_per_degree - col(axis)) / radius
        squared_distance = squared_distance + delta * delta
    within_radius = df.withColumn("slack", 1 - squared_distance).filter("slack > 0")
    return within_radius.groupBy("cell_x", "cell_y").agg(
        expr("sum(slack * slack) AS heat"),
        expr("sum(slack * slack * weight) AS weighted_heat"),
    )


def _split_boundaries(
    quantiles: Sequence[float] | None, low: float, high: float, n_bins: int
) -> list[float]:
    """Return ``n_bins`` + 1 ascending boundaries, bisecting the widest bin if quantiles coincide."""
    bounds = sorted(
        {low, high, *(min(value, high - 1e-9) for value in quantiles or ())}
    )
    while len(bounds) <= n_bins:
        widest = max(range(len(bounds) - 1), key=lambda i: bounds[i + 1] - bounds[i])
        bounds.insert(widest + 1, (bounds[widest] + bounds[widest + 1]) / 2)
    return bounds


def build_balanced_partitions(points: DataFrame, n_bins: int) -> DataFrame:
    """Partition the globe into ``n_bins`` by ``n_bins`` rectangles with roughly equal point counts.

    Approximate quantiles split it into strips by longitude, and each strip by latitude. The
    ``count`` of each ``shard`` is exact.
    """
    points = checkpoint(points.select("lon", "lat"))
    fractions = [i / n_bins for i in range(1, n_bins)]
    west, south, east, north = WORLD_BOUNDS

    def bin_index(column, bounds):
        return sum((col(column) >= bounds[i]).cast("int") for i in range(1, n_bins))

    lon_bounds = _split_boundaries(
        points.agg(percentile_approx("lon", fractions)).first()[0], west, east, n_bins
    )
    in_strips = points.withColumn("strip", bin_index("lon", lon_bounds))
    lat_quantiles = dict(
        in_strips.groupBy("strip").agg(percentile_approx("lat", fractions)).head(n_bins)
    )
    lat_bounds = lit(
        [
            _split_boundaries(lat_quantiles.get(strip), south, north, n_bins)
            for strip in range(n_bins)
        ]
    )
    shard = col("strip") * n_bins + bin_index("lat", lat_bounds[col("strip")])
    counts = in_strips.groupBy(shard.alias("shard")).count()

    shards = points.sparkSession.range(n_bins**2, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    strip = (col("shard") / n_bins).cast("int")
    row = col("shard") % n_bins
    return shards.join(counts, "shard", "left").select(
        "shard",
        lit(lon_bounds)[strip].alias("xmin"),
        lat_bounds[strip][row].alias("ymin"),
        lit(lon_bounds)[strip + 1].alias("xmax"),
        lat_bounds[strip][row + 1].alias("ymax"),
        coalesce("count", lit(0)).alias("count"),
    )
