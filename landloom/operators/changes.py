"""Change data capture (CDC) feeds: ``change_id``, a key, ``op``, ``changed_at`` and new values.

Changes apply in ``changed_at`` and then ``change_id`` order, whenever they arrive. Results are
therefore unaffected by duplicates, out-of-order delivery and batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from landloom.functions.geometry import bounds, decode_geometry, make_bbox_polygon
from landloom.operators.cover import cover_join
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.operators.ordering import (
    group_sum,
    with_window_columns,
    previous_non_null,
    get_latest_per_key,
    running_sum,
)
from landloom.operators.profile import box_extent_aggs

UPSERT, DELETE = "upsert", "delete"
CHANGE_ORDER = ["changed_at", "change_id"]

_INITIAL_SEQUENCE = -(2**63)


def has_known_op() -> Column:
    return col("op").isin(UPSERT, DELETE).eqNullSafe(True)


def changes_to_states(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Convert changes with a known op to row states. Deletes become ``deleted`` with null values."""
    is_delete = col("op") == DELETE
    value_exprs = (when(~is_delete, col(name)).alias(name) for name in value_columns)
    valid_changes = changes.filter(has_known_op())
    return valid_changes.select(
        key, *value_exprs, *CHANGE_ORDER, is_delete.alias("deleted")
    )


def to_initial_states(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to initial states that precede all changes."""
    return snapshot.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS deleted",
    )


def get_latest_states(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the state of each key after its latest change."""
    return get_latest_per_key(
        changes_to_states(changes, key, value_columns), [key], CHANGE_ORDER
    )


def get_superseding_states(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return incoming states newer than the stored ones, filling missing columns from ``stored``.

    Tombstones retain those columns too, so a later upsert recovers them whichever batch it is in.
    """
    existing = stored.select(key, struct(*stored.drop(key).columns).alias("_old"))
    stored_order = struct(*(col(f"_old.{name}") for name in CHANGE_ORDER))
    newer = incoming.join(existing, key, "left").filter(
        struct(*CHANGE_ORDER) > stored_order
    )
    return newer.select(
        *(c if c in incoming.columns else f"_old.{c}" for c in stored.columns)
    )


def with_validity_periods(states: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and ``moment``, adding ``valid_to`` and a ``version`` skipping deletes."""
    effective_micros = coalesce(unix_micros("changed_at"), lit(_INITIAL_SEQUENCE))
    deduplicated = get_latest_per_key(
        states.withColumn("moment", effective_micros), [key, "moment"], ["change_id"]
    )
    active_flag = (~col("deleted")).cast("int")
    windowed = with_window_columns(
        deduplicated,
        [desc("moment")],
        [key],
        valid_to=previous_non_null(col("changed_at")),
        version=running_sum(active_flag),
        _versions=group_sum(active_flag),
    )
    version = col("_versions") - col("version") + active_flag
    return windowed.withColumn("version", version.cast("int")).drop("_versions")


def periods_to_versions(periods: DataFrame) -> DataFrame:
    """Convert ``with_validity_periods`` output to SCD Type 2 versions. Deletes leave gaps."""
    versions = periods.filter(~col("deleted")).drop("deleted")
    return versions.withColumnRenamed("changed_at", "valid_from")


def _join_latest_version(
    points: DataFrame, versions: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Test each point near a shape against only the latest version as of the point's timestamp."""
    extents = (
        decode_geometry(versions)
        .select(key, bounds().alias("bbox"))
        .groupBy(key)
        .agg(*box_extent_aggs())
    )
    candidates = cover_join(
        points, extents.dropna().select(key, make_bbox_polygon().alias("geometry"))
    )
    version_starts = versions.select(
        key, col("moment").alias("_at"), col("moment").alias("_starts")
    )
    point_events = candidates.withColumn("_at", unix_micros(time_column))
    timeline = checkpoint(
        point_events.unionByName(version_starts, allowMissingColumns=True)
    )
    sort_keys = ["_at", asc_nulls_last("_starts"), xxhash64(*points.columns)]
    versioned_points = with_window_columns(
        timeline, sort_keys, [key], moment=previous_non_null(col("_starts"))
    )
    versioned_points = versioned_points.filter(isnull("_starts")).drop("_at", "_starts")
    return cover_join(versioned_points, versions, on=[key, "moment"])


def cover_join_as_of(
    points: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    hot_key_threshold: int = 32,
) -> DataFrame:
    """Join each point to the shape versions that cover it and were valid at its ``time_column``.

    For shapes with at most ``hot_key_threshold`` versions, points are tested against every version.
    For shapes with more, a sort by time first selects the one version to test per nearby point.
    """
    versions, metrics = checkpoint_with_metrics(versions, most=F.max("version"))
    is_expired = (col("valid_to") <= col(time_column)).eqNullSafe(True)
    is_effective = (col("moment") <= unix_micros(time_column)) & ~is_expired
    if (metrics["most"] or 0) <= hot_key_threshold:
        return cover_join(points, versions).filter(is_effective)
    hot_keys = versions.filter(col("version") == hot_key_threshold + 1).select(key)
    regular_matches = cover_join(points, versions.join(hot_keys, key, "left_anti"))
    hot_key_matches = _join_latest_version(
        points, checkpoint(versions.join(hot_keys, key, "left_semi")), key, time_column
    )
    return regular_matches.unionByName(hot_key_matches).filter(is_effective)
