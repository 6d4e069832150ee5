"""Apply change feeds to stored tables and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from landloom.folders import resolve_output_dir
from landloom.functions.points import is_valid_lonlat, with_lonlat
from landloom.operators import changes as C
from landloom.operators.combine import compute_area_changes
from landloom.operators.cover import CoverIndex, cover_join
from landloom.operators.lineage import checkpoint
from landloom.plans.inputs import (
    ID_COLUMNS,
    MIN_OVERLAP_AREA_DEG2,
    read_located_cities,
    read_located_fixes,
    reported_population,
    read_regions,
    read_input_layer,
)
from landloom.session import run_concurrently
from landloom.sources.stored import KeyedTable
from landloom.sources.tables import read_table

CITY_VALUE_COLUMNS = ("name", "adm0_a3", "pop_max", "geometry")
REGION_LABEL_COLUMNS = ("adm1_code", "name", "admin")
REGION_VALUE_COLUMNS = (*REGION_LABEL_COLUMNS, "geometry")
CHANGE_FEEDS = {
    "cities": ("city_changes", CITY_VALUE_COLUMNS),
    "admin1": ("admin1_changes", REGION_VALUE_COLUMNS),
}


def merge_changes(
    table: KeyedTable, changes: DataFrame, value_columns: tuple[str, ...]
) -> None:
    """Upsert a batch of changes. Deletes leave tombstones, so late changes can't restore rows."""
    (key,) = table.key
    states = C.get_latest_states(changes, key, value_columns)
    if table.version:
        states = C.get_superseding_states(
            table.rows(among=changes.select(key).distinct()), states, key
        )
    table.upsert(states)


def merge_layer_feed(
    spark: SparkSession, data_dir: str, out_dir: str, layer: str
) -> KeyedTable:
    """Merge a layer's change feed into its latest-state table, whose version 1 is the input layer.

    Changes with an unknown op are quarantined in a separate table.
    """
    feed_name, value_columns = CHANGE_FEEDS[layer]
    changes = read_table(spark, data_dir, feed_name)
    table = KeyedTable(spark, f"{out_dir}/{layer}_merged", [ID_COLUMNS[layer]])

    def merge_feed():
        if not table.version:
            table.upsert(C.to_initial_states(read_input_layer(spark, data_dir, layer)))
        merge_changes(table, changes, value_columns)

    def quarantine_unknown_ops():
        unknown_ops = changes.filter(~C.has_known_op()).dropDuplicates(["change_id"])
        KeyedTable(spark, f"{out_dir}/{feed_name}_unknown", ["change_id"]).upsert(
            unknown_ops
        )

    run_concurrently(spark, merge_feed, quarantine_unknown_ops)
    return table


def _filter_active(states: DataFrame) -> DataFrame:
    return states.filter(~col("deleted"))


def merge_city_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored cities: insert, update and delete by id."""
    table = merge_layer_feed(
        spark, data_dir, resolve_output_dir(spark, out_dir), "cities"
    )
    return with_lonlat(_filter_active(table.rows())).selectExpr(
        "city_id",
        "name",
        "adm0_a3",
        "pop_max",
        "lon",
        "lat",
        "change_id AS last_change_id",
    )


class RegionTotals:
    """A stored ``table`` of per-region ``count`` and ``pop`` for cities with valid coordinates.

    It records the last processed version of the city table. A refresh subtracts the old state of
    each city changed since then and adds the new state, so no city is counted twice.
    """

    def __init__(self, regions: DataFrame, folder: str):
        self.table = KeyedTable(regions.sparkSession, folder, ["region_id"])
        self._shapes = regions
        self._index = CoverIndex.of(regions)

    def refresh(self, cities: KeyedTable) -> None:
        """Update the totals incrementally. The first run aggregates all of city table version 1."""
        if not self.table.version:
            zero_totals = self._shapes.selectExpr("region_id", "0 AS count", "0 AS pop")
            entries = self._entries(cities.rows(version=1).withColumn("count", lit(1)))
            self.table.upsert(
                self._summed(entries.union(zero_totals)), cities_version=1
            )
        last_version = self.table.record()["cities_version"]
        changed_keys = cities.keys_changed_since(last_version)
        retractions = cities.rows(last_version, among=changed_keys).withColumn(
            "count", lit(-1)
        )
        additions = cities.rows(among=changed_keys).withColumn("count", lit(1))
        deltas = checkpoint(self._summed(self._entries(retractions.union(additions))))
        updated_totals = self._summed(self.table.rows(among=deltas).union(deltas))
        self.table.upsert(updated_totals, cities_version=cities.version)

    def _entries(self, states: DataFrame) -> DataFrame:
        pairs = self._index.join(
            with_lonlat(_filter_active(states)).filter(is_valid_lonlat())
        )
        signed_pop = col("count") * reported_population()
        return pairs.select("region_id", "count", signed_pop.alias("pop"))

    @staticmethod
    def _summed(entries: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("count", "pop"))
        return entries.groupBy("region_id").agg(*sums)


def refresh_region_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh each region's stored city totals, using only the changed cities."""
    out_dir = resolve_output_dir(spark, out_dir)
    totals, cities = run_concurrently(
        spark,
        lambda: RegionTotals(read_regions(spark, data_dir), f"{out_dir}/region_totals"),
        lambda: merge_layer_feed(spark, data_dir, out_dir, "cities"),
    )
    totals.refresh(cities)
    old_totals = totals.table.rows(version=1).toDF("region_id", "old_count", "old_pop")
    return old_totals.join(
        totals.table.rows().toDF("region_id", "new_count", "new_pop"), "region_id"
    )


def _read_region_states(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the stored regions and all their changes, both converted to state rows."""
    regions = read_table(spark, data_dir, "admin1").select(
        "region_id", *REGION_VALUE_COLUMNS
    )
    changes = read_table(spark, data_dir, "admin1_changes")
    return C.to_initial_states(regions), C.changes_to_states(
        changes, "region_id", REGION_VALUE_COLUMNS
    )


def update_history(history: KeyedTable, states: DataFrame) -> None:
    """Upsert states into a history table, recomputing the affected regions' validity periods."""
    if history.version:
        existing = history.rows().join(
            states.select("region_id").distinct(), "region_id", "left_semi"
        )
        states = states.union(existing.select(*states.columns))
    history.upsert(C.with_validity_periods(states, "region_id"))


def boundary_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every version of every region with its validity period (SCD Type 2)."""
    folder = f"{resolve_output_dir(spark, out_dir)}/admin1_history"
    history = KeyedTable(spark, folder, ["region_id", "moment"])
    initial_states, change_states = _read_region_states(spark, data_dir)
    update_history(
        history,
        change_states if history.version else initial_states.union(change_states),
    )
    period_columns = "valid_from", "valid_to", isnull("valid_to").alias("is_current")
    versions = C.periods_to_versions(history.rows())
    return versions.select(
        "region_id", "version", "change_id", *period_columns, *REGION_VALUE_COLUMNS
    )


def boundary_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each region in the feed as added, removed, reshaped, relabelled or unchanged."""
    key = "region_id"
    state = struct(struct(*REGION_LABEL_COLUMNS).alias("labels"), "geometry")
    old_states = read_table(spark, data_dir, "admin1").select(key, state.alias("old"))
    latest = C.get_latest_states(
        read_table(spark, data_dir, "admin1_changes"), key, REGION_VALUE_COLUMNS
    )
    new_states = latest.select(key, when(~col("deleted"), state).alias("new"))
    joined = checkpoint(
        new_states.join(old_states, key, "left").dropna("all", subset=["old", "new"])
    )
    area_changes = compute_area_changes(
        joined.select(key, "old.geometry"), joined.select(key, "new.geometry"), key
    )
    gained_area, lost_area = (
        when(col(name) > MIN_OVERLAP_AREA_DEG2, col(name)).otherwise(0.0)
        for name in ("gained", "lost")
    )
    status = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(gained_area + lost_area > 0, "reshaped")
        .when(col("old.labels") != col("new.labels"), "relabelled")
        .otherwise("unchanged")
    )
    report = joined.join(area_changes, key, "left").select(
        key, status, gained_area, lost_area
    )
    return report.toDF(key, "status", "gained_deg2", "lost_deg2")


def points_in_region_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device fix to the region that covered it as of its observation time."""
    initial_states, change_states = _read_region_states(spark, data_dir)
    versions = C.periods_to_versions(
        C.with_validity_periods(
            initial_states.union(change_states).drop("admin"), "region_id"
        )
    )
    fixes = read_located_fixes(spark, data_dir)
    fixes = fixes.select("point_id", "observed_at", "lon", "lat").distinct()
    pairs = C.cover_join_as_of(fixes, versions, "region_id", "observed_at")
    state = struct("region_id", "adm1_code", "name", "change_id").alias("state")
    candidates = pairs.select("point_id", state).union(
        fixes.select("point_id", lit(None))
    )
    assignments = candidates.groupBy("point_id").agg(F.min("state").alias("state"))
    return assignments.select("point_id", "state.*")


def reassigned_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the boundary changes to the region table and list the cities that change region.

    Unchanged regions carry both the old and the new id, so the cities are joined only once.
    """
    table = merge_layer_feed(
        spark, data_dir, resolve_output_dir(spark, out_dir), "admin1"
    )
    region_id = col("region_id")
    old_column = "old_region_id"
    new_column = "new_region_id"
    current = _filter_active(table.rows()).select(
        when(isnull("change_id"), region_id), region_id, "geometry"
    )
    superseded = table.rows(1, table.keys_changed_since(1)).select(
        region_id, lit(None), "geometry"
    )
    regions = current.union(superseded).toDF(old_column, new_column, "geometry")
    pairs = cover_join(read_located_cities(spark, data_dir), regions)
    assignments = pairs.groupBy("city_id").agg(
        F.min(old_column).alias(old_column), F.min(new_column).alias(new_column)
    )
    return assignments.filter(~col(old_column).eqNullSafe(col(new_column)))
