"""Streaming jobs for the feed of position fixes from field devices.

A watermark would drop very late rows, and without one the streaming state outgrows memory. Each
handler therefore stores its state in keyed tables, looks up only the keys in the current batch, and
upserts only changed rows. Results are exact regardless of arrival order. Outputs are written before
the state they were derived from, so reprocessing a batch after a restart is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from landloom.folders import resolve_output_dir
from landloom.functions.points import is_finite, is_valid_lonlat
from landloom.operators.cover import CoverIndex
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.ordering import (
    with_window_columns,
    previous_non_null,
    get_latest_per_key,
)
from landloom.plans.inputs import read_regions
from landloom.session import run_concurrently
from landloom.sources.stored import KeyedTable
from landloom.streaming.feeds import REPLAY_BATCHES, backfill, read_feed

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US
_TRIP_ORDER = ["moment", "point_id"]


def _utc_period(time_col: str, period_us: int = _DAY_US) -> Column:
    """Return whole periods (UTC days by default) since the epoch, ignoring the session time zone."""
    return expr(
        f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {period_us})) div {period_us}"
    )


def is_late_arrival() -> Column:
    """Return true for fixes received more than an hour after they were observed."""
    return unix_micros("received_at") - unix_micros("observed_at") > _HOUR_US


def _filter_new_keys(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet in the table."""
    if table.version:
        rows = rows.join(
            table.rows(among=rows.select(*table.key)), table.key, "left_anti"
        )
    return checkpoint(rows)


def _merge_counts(table: KeyedTable, counts: DataFrame, batch: int) -> None:
    """Add a batch's counts to the stored totals by key, unless the batch was already applied."""
    if table.record().get("counted_batch") == batch:
        return
    if table.version:
        counts = checkpoint(counts)
        counts = counts.unionByName(table.rows(among=counts.select(*table.key)))
    sums = (F.sum(name).alias(name) for name in counts.drop(*table.key).columns)
    table.upsert(counts.groupBy(*table.key).agg(*sums), counted_batch=batch)


class FeedQualityHandler:
    """Micro-batch handler that maintains ``report``: data quality counts per arrival hour."""

    def __init__(self, spark: SparkSession, folder: str):
        self._points = KeyedTable(spark, f"{folder}/points", ["point_id"])
        self._report = KeyedTable(spark, f"{folder}/report", ["hour"])

    def __call__(self, fixes: DataFrame, batch: int) -> None:
        error_type = (
            when(isnull("lon") | isnull("lat"), "null")
            .when(~(is_finite("lon") & is_finite("lat")), "invalid")
            .when(~is_valid_lonlat(), "out_of_range")
            .when((col("lon") == 0) & (col("lat") == 0), "zero")
        )
        hour = _utc_period("received_at", _HOUR_US).alias("hour")
        checked = fixes.select(
            "point_id", hour, error_type.alias("fault"), is_late_arrival().alias("late")
        )
        new_points = _filter_new_keys(self._points, checked.distinct())
        error_types = ("null", "invalid", "out_of_range", "zero")
        # One row per input row (null point_id), plus one per new point with its check results.
        arrivals = checked.select("hour").unionByName(
            new_points, allowMissingColumns=True
        )
        n_rows = count_if(isnull("point_id"))
        counts = arrivals.groupBy("hour").agg(
            n_rows.alias("n_rows"),
            (n_rows - count("point_id")).alias("n_repeats"),
            *(
                count_if(col("fault") == name).alias(f"n_{name}")
                for name in error_types
            ),
            count_if("late").alias("n_late"),
        )
        _merge_counts(self._report, counts, batch)
        self._points.upsert(new_points.select("point_id"))

    def report(self) -> DataFrame:
        hour_start = timestamp_micros(col("hour") * _HOUR_US).alias("hour_start")
        return self._report.rows().select(hour_start, "*").drop("hour")


class DailyCountsHandler:
    """Micro-batch handler that maintains ``counts`` per region and day, and a ``late`` fixes table."""

    def __init__(self, regions: DataFrame, folder: str):
        spark = regions.sparkSession
        self._index = CoverIndex.of(regions)
        self._points = KeyedTable(spark, f"{folder}/points", ["point_id"])
        self._visits = KeyedTable(
            spark, f"{folder}/visits", ["day", "device_id", "region_id"]
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", ["day", "region_id"])
        self.late = KeyedTable(spark, f"{folder}/late", ["point_id"])

    def __call__(self, fixes: DataFrame, batch: int) -> None:
        run_concurrently(
            fixes.sparkSession,
            lambda: self.late.upsert(fixes.filter(is_late_arrival()).distinct()),
            lambda: self._count(
                fixes.filter(~is_late_arrival() & is_valid_lonlat()), batch
            ),
        )

    def counts(self) -> DataFrame:
        return self._counts.rows().select("region_id", "day", "n_points", "n_devices")

    def _count(self, fixes: DataFrame, batch: int) -> None:
        day = date_from_unix_date(_utc_period("observed_at").cast("int")).alias("day")
        fixes_with_day = fixes.select("point_id", "device_id", day, "lon", "lat")
        new_points = _filter_new_keys(self._points, fixes_with_day.distinct())
        visits = checkpoint(
            self._index.join(new_points).groupBy(*self._visits.key).count()
        )
        new_visits = _filter_new_keys(self._visits, visits.drop("count").dropna())
        point_counts = visits.selectExpr(
            "day", "region_id", "count AS n_points", "0L AS n_devices"
        )
        device_counts = new_visits.selectExpr("day", "region_id", "0L", "1L")
        _merge_counts(self._counts, point_counts.union(device_counts), batch)
        self._visits.upsert(new_visits)
        self._points.upsert(new_points.select("point_id"))


class BorderCrossingHandler:
    """Micro-batch handler that maintains ``crossings``: the fixes where a device changed region.

    Each fix is stored with the device's previous region in ``before``. An out-of-order fix can
    change that value for the next fix, so each batch is merged with its devices' stored fixes from
    the batch's earliest timestamp onward. A device's initial region is the ``before`` value of the
    first of those stored fixes or, if there are none, the region of its latest fix.
    """

    def __init__(self, regions: DataFrame, folder: str):
        spark = regions.sparkSession
        self._index = CoverIndex.of(regions)
        self._fixes = KeyedTable(spark, f"{folder}/fixes", _TRIP_ORDER)
        self._last_fixes = KeyedTable(spark, f"{folder}/last_fixes", ["device_id"])
        self._crossings = KeyedTable(spark, f"{folder}/crossings", _TRIP_ORDER)

    def __call__(self, fixes: DataFrame, batch: int) -> None:
        valid_fixes = fixes.filter(
            ~is_late_arrival() & is_valid_lonlat() & isnotnull("device_id")
        )
        region_matches = self._index.join(valid_fixes, keep_uncovered=True)
        event_time = unix_micros("observed_at").alias("moment")
        located = region_matches.groupBy(event_time, "point_id", "device_id")
        located = located.agg(struct(F.min("region_id").alias("id")).alias("region"))
        located, metrics = checkpoint_with_metrics(located, since=F.min("moment"))
        transitions = checkpoint(self._with_regions_before(located, metrics["since"]))
        is_or_was_crossing = expr("before != region OR stored_before != region")
        self._crossings.upsert(
            transitions.filter(is_or_was_crossing).drop("stored_before")
        )
        self._fixes.upsert(transitions.drop("stored_before"))
        latest_fixes = get_latest_per_key(transitions, ["device_id"], _TRIP_ORDER)
        self._last_fixes.upsert(latest_fixes.select("device_id", "region"))

    def crossings(self) -> DataFrame:
        return (
            self._crossings.rows()
            .filter("before != region")
            .selectExpr(
                "point_id",
                "device_id",
                "timestamp_micros(moment) AS observed_at",
                "before.id AS from_region_id",
                "region.id AS to_region_id",
            )
        )

    def _with_regions_before(self, located: DataFrame, since: int | None) -> DataFrame:
        devices = located.select("device_id").distinct()
        stored_fixes = located.limit(0).withColumn("before", col("region"))
        if self._fixes.version:
            stored_fixes = self._fixes.rows().filter(col("moment") >= since)
            stored_fixes = checkpoint(
                stored_fixes.join(devices, "device_id", "left_semi")
            )
        initial_regions = stored_fixes.select("device_id", "before", *_TRIP_ORDER)
        if self._last_fixes.version:
            latest_fixes = self._last_fixes.rows(among=devices).withColumnRenamed(
                "region", "before"
            )
            initial_regions = initial_regions.unionByName(
                latest_fixes, allowMissingColumns=True
            )
        sort_key = struct(isnull("moment"), *_TRIP_ORDER)
        initial_regions = initial_regions.groupBy("device_id").agg(
            min_by("before", sort_key).alias("origin")
        )

        merged = located.unionByName(stored_fixes, allowMissingColumns=True).groupBy(
            *located.columns
        )
        merged = merged.agg(F.max("before").alias("stored_before"))
        transitions = with_window_columns(
            merged, _TRIP_ORDER, ["device_id"], before=previous_non_null(col("region"))
        )
        transitions = transitions.join(initial_regions, "device_id", "left")
        return transitions.withColumn("before", coalesce("before", "origin")).drop(
            "origin"
        )


def _backfill_fixes(
    spark: SparkSession, data_dir: str, handler, folder: str, batches: int
) -> None:
    backfill(
        read_feed(spark, data_dir, "survey_points"),
        "received_at",
        handler,
        folder,
        batches,
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Run the point quality checks on the stream of fixes and return counts per arrival hour."""
    folder = f"{resolve_output_dir(spark, out_dir)}/feed_quality"
    handler = FeedQualityHandler(spark, folder)
    _backfill_fixes(spark, data_dir, handler, folder, batches)
    return handler.report()


def stream_region_daily_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Join the stream of fixes to the regions and count points and devices per region and day."""
    folder = f"{resolve_output_dir(spark, out_dir)}/daily_counts"
    handler = DailyCountsHandler(read_regions(spark, data_dir), folder)
    _backfill_fixes(spark, data_dir, handler, folder, batches)
    return handler.counts()


def stream_border_crossings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Report each time a field device moves from one region into another."""
    folder = f"{resolve_output_dir(spark, out_dir)}/border_crossings"
    handler = BorderCrossingHandler(read_regions(spark, data_dir), folder)
    _backfill_fixes(spark, data_dir, handler, folder, batches)
    return handler.crossings()
