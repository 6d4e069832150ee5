"""Sessionize GPS fixes from field devices into a line layer of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from landloom.functions.geometry import as_wkb, make_part, make_geometry
from landloom.functions.sphere import great_circle_m
from landloom.operators.cover import cover_join
from landloom.operators.lineage import checkpoint
from landloom.operators.ordering import with_window_columns, previous_non_null
from landloom.operators.shortcuts import collect_ordered
from landloom.plans.inputs import read_located_fixes, read_regions

_FIX_ORDER = ["observed_at", "point_id"]


def split_into_trips(
    fixes: DataFrame, pause_minutes: float, jump_m: float
) -> DataFrame:
    """Add ``trip_id`` (the trip's first ``point_id``) and ``step_m`` (distance from its previous fix)."""
    fix = struct("lon", "lat", unix_micros("observed_at").alias("moment"))
    with_previous = with_window_columns(
        fixes, _FIX_ORDER, ["device_id"], previous=previous_non_null(fix)
    )
    distance_m = great_circle_m(
        *map(col, ("previous.lon", "previous.lat", "lon", "lat"))
    )
    time_gap_us = fix["moment"] - col("previous.moment")
    is_same_trip = (time_gap_us <= pause_minutes * 60e6) & (distance_m <= jump_m)
    steps = with_previous.withColumn("step_m", when(is_same_trip, distance_m)).drop(
        "previous"
    )
    trip_start_id = when(isnull("step_m"), col("point_id"))
    with_trip_id = with_window_columns(
        steps, _FIX_ORDER, ["device_id"], trip_id=previous_non_null(trip_start_id)
    )
    return with_trip_id.withColumn("trip_id", coalesce(trip_start_id, "trip_id"))


def device_trips(
    spark: SparkSession,
    data_dir: str,
    pause_minutes: float = 30.0,
    jump_m: float = 50_000.0,
) -> DataFrame:
    """Group device fixes into trips, each with a LineString, a length and start and end regions.

    A new trip starts when the gap between consecutive fixes exceeds ``pause_minutes`` or
    ``jump_m``. Stationary trips have a null geometry.
    """
    fixes = read_located_fixes(spark, data_dir).dropna(subset="device_id")
    fixes = fixes.select("device_id", *_FIX_ORDER, "lon", "lat").distinct()
    trips = (
        split_into_trips(fixes, pause_minutes, jump_m)
        .groupBy("trip_id", "device_id")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("n_points"),
            coalesce(F.sum("step_m"), lit(0.0)).alias("length_m"),
            collect_ordered(expr("struct(lon AS x, lat AS y)"), *_FIX_ORDER).alias(
                "path"
            ),
        )
    )
    trips = checkpoint(trips)
    endpoints_expr = "posexplode(array(path[0], element_at(path, -1))) AS (end, at)"
    endpoints = trips.selectExpr("trip_id", endpoints_expr)
    endpoints = endpoints.selectExpr("trip_id", "end", "at.x AS lon", "at.y AS lat")
    endpoint_regions = (
        cover_join(endpoints, read_regions(spark, data_dir))
        .groupBy("trip_id")
        .agg(
            expr("min(region_id) FILTER (WHERE end = 0) AS from_region_id"),
            expr("min(region_id) FILTER (WHERE end = 1) AS to_region_id"),
        )
    )
    line = make_geometry(lit("LineString"), array(make_part(1, array("path"))))
    has_movement = expr("exists(path, at -> at != path[0])")
    trips_with_regions = trips.join(endpoint_regions, "trip_id", "left")
    return trips_with_regions.withColumn(
        "geometry", as_wkb(when(has_movement, line))
    ).drop("path")
