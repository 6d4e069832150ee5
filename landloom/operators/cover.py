"""Point-in-polygon join, implemented as an equi-join on grid cells.

Shapes are split into cells of several sizes, and points look up their cell on every level in use.
A point falls in at most one cell of each shape, so pairs are unique and need no ``distinct``. The
exact test is part of the join condition, and points never pass through Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from landloom.functions.geometry import geometry_hash
from landloom.functions.orientation import orientation_sql
from landloom.functions.text import named
from landloom.operators.cover_cells import (
    CELL_COLUMNS,
    MIN_CELL_WIDTH,
    cell_key_sql,
    build_cover_cells,
    coarse_cell_sql,
)
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.sizing import broadcast_limit, with_join_hint, max_task_count

# In a shuffle join, cells are salted so that no task tests more point-shape pairs per cell than this.
PAIRS_PER_TASK = 500_000

_CELL_BYTES_SQL = "128 + 48 * size(_edges) + 8 * size(_steps)"


def _covers_sql() -> str:
    """Build the SQL predicate that tests whether a cell's shape covers (lon, lat).

    The state aggregated over the edges is 0 for outside, 1 for inside and 2 for on the boundary.
    """
    orientation = orientation_sql(("e.x1", "e.y1"), ("e.x2", "e.y2"), ("lon", "lat"))
    toggled_state = "if(lat < e.y2, 1 - state, state)"
    state = f"""aggregate(_edges, size(filter(_steps, step -> step <= lat)) % 2, (state, e) -> CASE
        WHEN lat < e.y1 OR lat > e.y2 OR state = 2 OR lon > greatest(e.x1, e.x2) THEN state
        WHEN lon < least(e.x1, e.x2) THEN {toggled_state}
        WHEN lat = e.y2 AND lon = e.x2 THEN 2
        ELSE array(state, 2, {toggled_state})[{orientation} + 1] END)"""
    in_bbox = "lon >= _xmin AND lon <= _xmax AND lat >= _ymin AND lat <= _ymax"
    return f"{in_bbox} AND (size(_edges) = 0 OR {state} > 0)"


def _build_cell_prefilter(cells: DataFrame) -> DataFrame | None:
    """Return the occupied coarse cells of each level, or None if they are too large to broadcast."""
    occupied = cells.selectExpr(
        f"{coarse_cell_sql('_level', '_xmin', '_ymin')} AS _vicinity"
    )
    occupied, metrics = checkpoint_with_metrics(
        occupied.distinct(), size=48 * count("*")
    )
    return (
        broadcast(occupied)
        if metrics["size"] <= broadcast_limit(cells.sparkSession)
        else None
    )


def _salt_skewed_cells(probes: DataFrame, cells: DataFrame, join_keys: dict[str, str]):
    """Return both sides and their join keys, salted if any cell has too many pairs for one task.

    Adaptive query execution would miss this skew because it measures bytes. A skewed cell's points
    are salted by position and by their first column, which should be an id, and its shapes are
    replicated for every salt.
    """
    point_counts = probes.groupBy(*join_keys).agg(count("*").alias("_points"))
    shape_counts = (
        cells.groupBy(*join_keys.values()).count().toDF(*join_keys, "_shapes")
    )
    n_pairs = col("_points").cast("double") * col("_shapes")
    skewed = point_counts.join(shape_counts, list(join_keys)).filter(
        n_pairs > PAIRS_PER_TASK
    )
    n_salts = least(ceil(n_pairs / PAIRS_PER_TASK), "_points").alias("_salts")
    skewed, metrics = checkpoint_with_metrics(
        skewed.select(*join_keys, n_salts), n=count("*")
    )
    if not metrics["n"]:
        return probes, cells, join_keys
    skewed, n_salts = with_join_hint(skewed, 128 * metrics["n"]), coalesce(
        "_salts", lit(1)
    )
    probe_salt = pmod(xxhash64(named(probes.columns[0]), "lon", "lat"), n_salts).alias(
        "_salt"
    )
    cell_salt = explode(sequence(lit(0), n_salts - 1)).alias("_cell_salt")

    def with_salt(df, key_cols, salt_col):
        joined = df.join(skewed.toDF(*key_cols, "_salts"), key_cols, "left")
        salted = joined.select(*map(named, df.columns), salt_col)
        # An explicit partition count stops AQE from coalescing the small partitions.
        return salted.repartition(
            max_task_count(df.sparkSession), *key_cols, salted.columns[-1]
        )

    cells = with_salt(cells, list(join_keys.values()), cell_salt).hint("merge")
    return (
        with_salt(probes, list(join_keys), probe_salt),
        cells,
        join_keys | {"_salt": "_cell_salt"},
    )


@dataclass(frozen=True)
class CoverIndex:
    """A spatial index over a shape layer, reusable across joins with point tables.

    If its measured size is small, the index is broadcast and the points are not shuffled.
    Otherwise both sides are shuffled by cell, and skewed cells are salted according to their pair
    count. In that case ``vicinities`` is a prefilter of the coarse cells occupied on each level, so
    that a point is shuffled only for the levels that it might match.
    """

    cells: DataFrame
    levels: list[int]
    extent: tuple[float, ...]
    is_broadcast: bool
    vicinities: DataFrame | None

    @classmethod
    def of(cls, layer: DataFrame) -> "CoverIndex":
        """Index the usable shapes of a layer. Its other columns appear in the joined rows."""
        attributes = [name for name in layer.columns if name != "geometry"]
        row_bytes = expr(_CELL_BYTES_SQL)
        row_bytes += octet_length(to_json(struct(*attributes)))
        cells, metrics = checkpoint_with_metrics(
            build_cover_cells(layer),
            levels=collect_set("_level"),
            extent=expr("array(min(_xmin), min(_ymin), max(_xmax), max(_ymax))"),
            size=F.sum(row_bytes),
        )
        size_bytes = metrics["size"] or 0
        is_broadcast = size_bytes <= broadcast_limit(layer.sparkSession)
        prefilter = None if is_broadcast else _build_cell_prefilter(cells)
        levels = sorted(metrics["levels"]) or [0]
        extent = tuple(metrics["extent"])
        return cls(
            with_join_hint(cells, size_bytes), levels, extent, is_broadcast, prefilter
        )

    def join(
        self, points: DataFrame, on: Sequence[str] = (), keep_uncovered=False
    ) -> DataFrame:
        """Return one row for each point (``lon``, ``lat``) and each shape that covers it.

        ``on`` lists additional equi-join keys present on both sides. ``keep_uncovered`` is meant
        for per-point aggregation: every point then has at least one row, and even a covered point
        may have a row with null shape columns.
        """
        return self._join(
            self._probes(points, keep_uncovered), _covers_sql(), on, keep_uncovered
        )

    def join_within(self, points: DataFrame, margin: float) -> DataFrame:
        """Like ``join``, but also match shapes whose boundary is within ``margin``, and deduplicate.

        The margin is meant for rounding errors and must be less than half the finest cell width. A
        point within the margin of a cell boundary also probes the adjacent cells.
        """
        if not 0 <= margin < MIN_CELL_WIDTH / 2:
            raise ValueError(
                f"The margin must be less than {MIN_CELL_WIDTH / 2} degrees."
            )
        expanded = points.withColumn("_at", struct("lon", "lat"))
        for axis in ("lon", "lat"):
            own_cell, shifted_cell = (
                f"floor({coord} / {MIN_CELL_WIDTH!r}d)"
                for coord in (f"_at.{axis}", "v")
            )
            should_probe = f"v = _at.{axis} OR {shifted_cell} != {own_cell}"
            probe_coords = f"array({axis}, {axis} - {margin!r}d, {axis} + {margin!r}d)"
            expanded = expanded.withColumn(
                axis, expr(f"explode(filter({probe_coords}, v -> {should_probe}))")
            )
        dx = "(e.x2 - e.x1)"
        dy = "(e.y2 - e.y1)"
        px = "(_at.lon - e.x1)"
        py = "(_at.lat - e.y1)"
        projection = f"({px} * {dx} + {py} * {dy}) / greatest({dx} * {dx} + {dy} * {dy}, 1e-300d)"
        projection = f"least(greatest({projection}, 0d), 1d)"
        distance = f"hypot({px} - {projection} * {dx}, {py} - {projection} * {dy})"
        near_boundary = f"exists(_edges, e -> {distance} <= {margin!r}d)"
        predicate = f"((lon = _at.lon AND lat = _at.lat AND {_covers_sql()}) OR {near_boundary})"
        pairs = self._join(
            self._probes(expanded, keep_first=True), predicate, (), False
        )
        return pairs.selectExpr("* EXCEPT (lon, lat, _at)", "_at.*").distinct()

    def _join(
        self, probes: DataFrame, predicate: str, on: Sequence[str], keep_uncovered
    ) -> DataFrame:
        key_aliases = {name: f"_{name}" for name in on}
        cells, join_keys = self.cells.withColumnsRenamed(key_aliases), {
            "_probe": "_cell",
            **key_aliases,
        }
        if not self.is_broadcast:
            probes, cells, join_keys = _salt_skewed_cells(probes, cells, join_keys)
        key_conditions = [
            f"`{probe_key}` = `{cell_key}`" for probe_key, cell_key in join_keys.items()
        ]
        join_condition = expr(" AND ".join([*key_conditions, predicate]))
        if keep_uncovered:
            pairs = probes.join(cells, join_condition, "left").filter(
                "_cell IS NOT NULL OR _try = 0"
            )
        else:
            pairs = probes.join(cells, join_condition)
        return pairs.drop("_try", "_probe", "_salt", *join_keys.values(), *CELL_COLUMNS)

    def _probes(self, points: DataFrame, keep_first: bool) -> DataFrame:
        """Explode points by candidate level, adding the level index ``_try`` and cell key ``_probe``."""
        if not keep_first:
            west, south, east, north = self.extent
            in_extent = col("lon").between(west, east) & col("lat").between(
                south, north
            )
            points = points.filter(in_extent)
        cell_keys = ", ".join(map(cell_key_sql, self.levels))
        probes = points.selectExpr(
            "*", f"posexplode(array({cell_keys})) AS (_try, _probe)"
        )
        if self.vicinities is None:
            return probes
        level = f"array({', '.join(map(str, self.levels))})[_try]"
        join_condition = expr(f"_vicinity = {coarse_cell_sql(level, 'lon', 'lat')}")
        should_probe = f"_vicinity IS NOT NULL OR ({keep_first} AND _try = 0)"
        return (
            probes.join(self.vicinities, join_condition, "left")
            .filter(should_probe)
            .drop("_vicinity")
        )


def cover_join(points: DataFrame, layer: DataFrame, **options) -> DataFrame:
    """Join points to each usable shape that covers them (even-odd rule, boundary included)."""
    return CoverIndex.of(layer).join(points, **options)


def cover_anti_join(points: DataFrame, layer: DataFrame) -> DataFrame:
    """Return the points that have no match in ``cover_join``.

    Runs one anti-join per level, so covered points are dropped early. The smallest levels that
    together fit the broadcast limit go first. The rest shuffle the remaining points, coarsest first.
    """
    cells = checkpoint(build_cover_cells(layer.select("geometry")))
    level_sizes = (
        cells.groupBy("_level")
        .agg(F.sum(expr(_CELL_BYTES_SQL)).alias("size"))
        .collect()
    )
    broadcast_levels = []
    shuffle_levels = []
    remaining_bytes = broadcast_limit(layer.sparkSession)
    for level, size in sorted(level_sizes, key=lambda row: row.size):
        remaining_bytes -= size
        (broadcast_levels if remaining_bytes >= 0 else shuffle_levels).append(level)

    def build_join_inputs(df, level):
        probes = df.withColumn("_probe", expr(cell_key_sql(level)))
        return probes, cells.filter(col("_level") == level), {"_probe": "_cell"}

    def anti_join(probes, level_cells, join_keys, hint):
        key_conditions = [
            f"{probe_key} = {cell_key}" for probe_key, cell_key in join_keys.items()
        ]
        join_condition = expr(" AND ".join([*key_conditions, _covers_sql()]))
        return probes.join(level_cells.hint(hint), join_condition, "left_anti").drop(
            *join_keys
        )

    for level in broadcast_levels:
        points = anti_join(*build_join_inputs(points, level), "broadcast")
    for level in sorted(shuffle_levels, reverse=True):
        points = checkpoint(
            anti_join(*_salt_skewed_cells(*build_join_inputs(points, level)), "merge")
        )
    return points


def sum_points_by_shape(
    points: DataFrame, layer: DataFrame, **measures: Column
) -> DataFrame:
    """Return the attributes of each shape that covers a point, with its points' summed ``measures``.

    Identical geometries are deduplicated for the join, and each duplicate then gets the result.
    Before a shuffle join, the points are also pre-aggregated by position.
    """
    shapes = layer.withColumn("_shape", geometry_hash(layer))
    index = CoverIndex.of(
        shapes.select("_shape", "geometry").dropDuplicates(["_shape"])
    )
    sums = [F.sum(name).alias(name) for name in measures]
    points = points.select(
        "lon", "lat", *(value.alias(name) for name, value in measures.items())
    )
    if not index.is_broadcast:
        west, south, east, north = index.extent
        in_extent = col("lon").between(west, east) & col("lat").between(south, north)
        # Checkpoint because a shuffle join scans the points twice, first to detect skewed cells.
        points = checkpoint(points.filter(in_extent).groupBy("lon", "lat").agg(*sums))
    totals = index.join(points).groupBy("_shape").agg(*sums)
    return shapes.drop("geometry").join(totals, "_shape").drop("_shape")
