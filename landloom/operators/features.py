"""Convert raw GeoJSON features to layers: flatten properties and reproject geometry to lon/lat."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    from_json,
    isnotnull,
    lit,
    map_keys,
    replace,
    transform,
    when,
)

from landloom.functions.geojson import from_geojson
from landloom.functions.geometry import map_positions, eval_once, with_geometry
from landloom.functions.projection import LONLAT, MERCATOR, from_mercator
from landloom.functions.text import as_column_name, column_name, quoted, text_literal
from landloom.operators.crs import set_crs

PROPERTY_MAP_TYPE = "map<string, variant>"
# Maximum number of raw property names promoted to columns, most frequent first.
MAX_PROPERTY_NAMES = 2000
OTHER_PROPERTIES = "other_properties"

# Column names reserved by layers. Properties that collide with them are prefixed with 'property_'.
RESERVED_NAMES = ("", "file_id", "pos", "geometry", "bbox", "repaired", "is_invalid")

# Maps a variant's Spark type to its JSON type, or to null for JSON null.
_JSON_TYPE_SQL = """CASE spark_type WHEN 'VOID' THEN NULL WHEN 'ARRAY' THEN 'array'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'STRING' THEN 'string'
    ELSE 'number' END"""


def cast_variant_sql(variant: str, data_type: str) -> str:
    """Build SQL to cast a variant. A 'bigint' cast is null unless it gets a whole JSON number."""
    if data_type != "bigint":
        return f"try_variant_get({variant}, '$', '{data_type}')"
    as_double = "try_cast(text AS double)"
    bigint_casts = f"try_cast(text AS bigint), if({as_double} % 1 = 0, try_cast({as_double} AS bigint), NULL)"
    return f"transform(array(to_json({variant})), text -> coalesce({bigint_casts}))[0]"


def with_property_map(features: DataFrame) -> DataFrame:
    """Parse properties into a map keyed by normalized name, keeping the first of any duplicates."""
    entry_sql = (
        "name -> struct(name, map_values(properties)[array_position(_names, name) - 1])"
    )
    normalized_map_sql = (
        f"map_from_entries(transform(array_distinct(_names), {entry_sql}))"
    )
    return (
        features.withColumn(
            "properties", eval_once(from_json("properties", PROPERTY_MAP_TYPE))
        )
        .withColumn(
            "_names", eval_once(transform(map_keys("properties"), as_column_name))
        )
        .withColumn("properties", expr(normalized_map_sql))
        .drop("_names")
    )


def _entries(features: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count features (``n``) by group, raw property name and value type."""
    # With a plain explode, Spark would parse each map two more times to check it is non-empty.
    entries = features.selectExpr(
        *group_by, "explode_outer(properties) AS (raw_name, value)"
    )
    entries = entries.filter(isnotnull("raw_name"))
    spark_type = expr("substring_index(schema_of_variant(value), '<', 1) AS spark_type")
    return entries.groupBy(*group_by, "raw_name", spark_type).agg(count("*").alias("n"))


def profile_properties(features: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the column name, counts and JSON types of each key in a ``PROPERTY_MAP_TYPE`` map."""
    column_name = as_column_name("raw_name").alias("column_name")
    return (
        _entries(features, [*group_by, "file_id"])
        .groupBy(*group_by, "raw_name", column_name)
        .agg(
            count_distinct("file_id").alias("n_files"),
            F.sum("n").alias("n_features"),
            expr("sum(if(spark_type = 'VOID', n, 0)) AS n_null"),
            expr(
                f"array_join(sort_array(collect_set({_JSON_TYPE_SQL})), ',') AS json_types"
            ),
        )
    )


def _infer_column_type(spark_type: str) -> str:
    """Map a variant's type to a column type. Arrays and objects become JSON strings."""
    if re.fullmatch(r"BIGINT|DECIMAL\((\d|1[0-8]),0\)", spark_type):
        return "bigint"
    if spark_type.startswith(("DOUBLE", "DECIMAL")):
        return "double"
    return "boolean" if spark_type == "BOOLEAN" else "string"


def _common_type(types: set[str]) -> str:
    if types == {"bigint", "double"}:
        return "double"
    return next(iter(types)) if len(types) == 1 else "string"


def _unique_column_name(name: str, existing_names: Collection[str]) -> str:
    candidate = name
    while (
        candidate in RESERVED_NAMES
        or candidate.startswith("_")
        or (candidate != name and candidate in existing_names)
    ):
        candidate = f"property_{candidate}"
    return candidate


def with_property_columns(
    features: DataFrame, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Flatten the properties into one column per normalized name.

    Raw names that normalize to the same name, such as 'POP_MAX' and ' Pop-Max ', share a column.
    Its type comes from ``types`` or is inferred as the narrowest that fits all values, with JSON
    strings for arrays, objects and mixed types. The source CRS is renamed to ``_crs`` so that it
    cannot collide with a property.

    If there are more than ``MAX_PROPERTY_NAMES`` raw names, the least frequent are stored together
    as a JSON string in ``other_properties``.
    """
    # Spark quotes bare NaN values in the properties JSON. Unquote them to infer a numeric type.
    unquoted_json = replace("properties", lit('":"NaN"'), lit('":NaN'))
    property_maps = features.select(
        from_json(unquoted_json, PROPERTY_MAP_TYPE).alias("properties")
    )
    name_stats = _entries(property_maps, []).groupBy("raw_name")
    name_stats = name_stats.agg(collect_set("spark_type"), F.sum("n").alias("n"))
    top_names = name_stats.orderBy(desc("n"), "raw_name").head(MAX_PROPERTY_NAMES + 1)
    raw_names = defaultdict(set)
    seen_types = defaultdict(set)
    for raw_name, spark_types, _ in top_names[:MAX_PROPERTY_NAMES]:
        raw_names[column_name(raw_name)].add(raw_name)
        seen_types[column_name(raw_name)].update(
            map(_infer_column_type, set(spark_types) - {"VOID"})
        )

    def build_column_sql(name):
        data_type = (types or {}).get(name) or _common_type(seen_types[name])
        lookups = (
            f"properties[{text_literal(raw_name)}]"
            for raw_name in sorted(raw_names[name])
        )
        value = cast_variant_sql(f"coalesce({', '.join(lookups)})", data_type)
        return f"{value} AS {quoted(_unique_column_name(name, raw_names))}"

    parsed = features.withColumn(
        "properties", from_json("properties", PROPERTY_MAP_TYPE)
    )
    columns = list(map(build_column_sql, sorted(raw_names)))
    if len(top_names) > MAX_PROPERTY_NAMES:
        promoted_names = ", ".join(
            text_literal(row.raw_name) for row in top_names[:MAX_PROPERTY_NAMES]
        )
        overflow_sql = f"to_json(map_filter(properties, (name, value) -> name NOT IN ({promoted_names})))"
        name = OTHER_PROPERTIES + "_" * sum(
            column.startswith(OTHER_PROPERTIES) for column in raw_names
        )
        columns.append(f"nullif({overflow_sql}, '{{}}') AS {name}")
    return parsed.selectExpr("file_id", "pos", *columns, "crs AS _crs", "geometry")


def _source_crs_column(features: DataFrame) -> str:
    return "_crs" if "_crs" in features.columns else "crs"


def as_shapes(features: DataFrame) -> DataFrame:
    """Decode the GeoJSON geometry and reproject it to lon/lat degrees."""
    crs_column = _source_crs_column(features)
    shapes = with_geometry(features, from_geojson("geometry"))
    reprojected = when(col(crs_column) == MERCATOR, map_positions(from_mercator))
    return set_crs(
        with_geometry(shapes, reprojected.otherwise(col("geometry"))).drop(crs_column),
        LONLAT,
    )


def parse_point_coordinates(features: DataFrame) -> DataFrame:
    """Replace the geometry JSON with ``_lon``, ``_lat`` and ``_fault``, entirely in the JVM.

    ``_fault`` is null for a finite point, otherwise 'null', 'empty', 'not finite' or 'not a point'.
    """
    crs_column = _source_crs_column(features)
    point = eval_once(from_json("geometry", "type string, coordinates array<double>"))
    x = "get(_point.coordinates, 0)"
    y = "get(_point.coordinates, 1)"
    error_sql = f"""CASE WHEN _point.type != 'Point' THEN 'not a point'
        WHEN _point.type = 'Point' AND size(_point.coordinates) = 0 THEN 'empty'
        WHEN _point.type IS NULL OR {x} IS NULL OR {y} IS NULL THEN 'null'
        WHEN NOT greatest(abs({x}), abs({y})) < double('Infinity') THEN 'not finite' END"""
    lon, lat = from_mercator(expr(x), expr(y))
    columns = {
        "_lon": when(col(crs_column) == MERCATOR, lon).otherwise(expr(x)),
        "_lat": when(col(crs_column) == MERCATOR, lat).otherwise(expr(y)),
        "_fault": expr(error_sql),
    }
    return (
        features.withColumn("_point", point)
        .withColumns(columns)
        .drop("_point", "geometry", crs_column)
    )
