"""Point layer helpers. WKB points have a fixed 21-byte layout, so decoding needs no Python UDF."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, isnull, lit, struct, when

from landloom.functions.geometry import has_wkb_geometry, make_part, make_geometry

# The 5-byte WKB point header in each byte order. Two doubles follow, at bytes 6 and 14 (1-based).
_LITTLE_ENDIAN_POINT = "X'0101000000'"
_BIG_ENDIAN_POINT = "X'0000000001'"
_WKB_COORDINATE_OFFSETS = {"_x": 6, "_y": 14}


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def is_valid_lonlat(lon: str = "lon", lat: str = "lat") -> Column:
    """Return true if lon and lat are within range (inclusive), and false or null otherwise."""
    return expr(f"abs({lon}) <= 180 AND abs({lat}) <= 90")


def _reversed_bytes_sql(word: str) -> str:
    terms = (
        f"shiftleft(shiftright({word}, {bit}) & 255, {56 - bit})"
        for bit in range(0, 64, 8)
    )
    return " | ".join(terms)


def _finite_double_sql(bits: str) -> str:
    """Build SQL that reinterprets 64 bits as an IEEE 754 double, or null if NaN or infinite."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {2**52 - 1})"
    return f"""if({bits} < 0, -1d, 1d) * CASE {exponent}
        WHEN 2047 THEN NULL
        WHEN 0 THEN {fraction} * pow(2d, -1074d)
        ELSE ({fraction} + {2**52}) * pow(2d, {exponent} - 1075) END"""


def _with_wkb_coordinates(layer: DataFrame) -> DataFrame:
    header = "substring(geometry, 1, 5)"
    point_headers = f"{_LITTLE_ENDIAN_POINT}, {_BIG_ENDIAN_POINT}"
    is_point = f"length(geometry) = 21 AND {header} IN ({point_headers})"
    words, bits, values = {}, {}, {}
    for axis, offset in _WKB_COORDINATE_OFFSETS.items():
        word = f"bigint(conv(hex(substring(geometry, {offset}, 8)), 16, -10))"
        swapped = _reversed_bytes_sql(axis)
        words[axis] = expr(f"if({is_point}, {word}, NULL)")
        bits[axis] = expr(f"if({header} = {_LITTLE_ENDIAN_POINT}, {swapped}, {axis})")
        values[axis] = expr(_finite_double_sql(axis))
    return layer.withColumns(words).withColumns(bits).withColumns(values)


def _with_decoded_coordinates(layer: DataFrame) -> DataFrame:
    position = "if(geometry.kind = 'Point', get(get(get(geometry.parts, 0).rings, 0), 0), NULL)"
    return layer.selectExpr("*", f"{position}.x AS _x", f"{position}.y AS _y")


def with_lonlat(layer: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat``, both null unless the geometry is a point with finite coordinates.

    The geometry may be WKB or decoded. The columns are produced by a generator so that predicate
    pushdown does not inline the decoding expression into downstream filters.
    """
    with_coordinates = (
        _with_wkb_coordinates if has_wkb_geometry(layer) else _with_decoded_coordinates
    )
    both_finite = "abs(_x) < double('Infinity') AND abs(_y) < double('Infinity')"
    position = f"struct(if({both_finite}, _x, NULL) AS lon, if({both_finite}, _y, NULL) AS lat)"
    coordinates_df = with_coordinates(layer.drop("lon", "lat"))
    return coordinates_df.selectExpr("* EXCEPT (_x, _y)", f"inline(array({position}))")


def point_geometry(x: str, y: str) -> Column:
    """Build a decoded point from two columns, or null if either is null or not finite."""
    position = struct(
        col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    )
    point = make_geometry(lit("Point"), array(make_part(0, array(array(position)))))
    return when(is_finite(x) & is_finite(y), point)


def split_points(layer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a layer into finite points (decoded) and all other rows (unchanged)."""
    df = with_lonlat(layer.select(struct("*").alias("row"), "geometry"))
    point_row = col("row").withField("geometry", point_geometry("lon", "lat"))
    points_df = (
        df.filter(isnotnull("lon")).select(point_row.alias("row")).select("row.*")
    )
    other_df = df.filter(isnull("lon")).select("row.*")
    metadata = layer.schema["geometry"].metadata
    return points_df.withMetadata("geometry", metadata), other_df.withMetadata(
        "geometry", metadata
    )
