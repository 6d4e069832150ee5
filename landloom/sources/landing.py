"""Landing zone that ingests delivered GeoJSON files into raw feature, manifest and quarantine tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count_if,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    when,
)

from landloom.folders import get_size_bytes
from landloom.operators.lineage import checkpoint, checkpoint_with_metrics
from landloom.sources.geojson import parse_deliveries
from landloom.sources.stored import StoredTable
from landloom.sources.tables import rebalance_small_scan

# By default Spark counts every file as at least 4 MB, so each task reads only a few small deliveries
# and writes tiny output files. These settings pack up to 512 files or 16 MB into a task.
INBOX_SPLIT_CONF = {
    "spark.sql.files.openCostInBytes": "32k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def _with_identity(deliveries: DataFrame) -> DataFrame:
    if "identity" in deliveries.columns:
        return deliveries
    return deliveries.withColumn("identity", col("file_id").cast("string"))


def _is_scan_balanced(scan: DataFrame) -> bool:
    """Check whether a scan has more partitions than cores, or no file over twice the bytes per core."""
    spark = scan.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() > cores:
        return True
    sizes = [get_size_bytes(spark, unquote(file)) for file in scan.inputFiles()]
    return max(sizes, default=0) <= 2 * sum(sizes) / cores


class LandingZone:
    """Raw storage for the ingested files of one layer.

    The features, manifest and quarantine are partitions of one stored table. A single pass parses
    each file once and commits all three atomically, so they stay consistent if a job fails.

    Files are keyed by ``identity``. For a table source, this is the ``file_id``. For a mirrored
    folder, it is a hash of the file's relative path and content.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder)

    @property
    def is_mirror(self) -> bool:
        return "inbox" in self.table.parts()

    def land(self, deliveries: DataFrame, is_spread: bool = False) -> int:
        """Ingest the files that are not yet in the manifest and return their batch ID.

        Small scans are first rebalanced across cores, unless ``is_spread`` marks them as balanced.
        """
        deliveries = _with_identity(deliveries)
        if not is_spread:
            deliveries = rebalance_small_scan(deliveries)
        batch_id = self.table.version + 1
        if self.table.version:
            deliveries = deliveries.join(
                self.table.read(["manifest"]), "identity", "left_anti"
            )
            # This check needs only the IDs, so a restart with no new files reads no content.
            if deliveries.isEmpty():
                return batch_id
        self.land_batch(deliveries, batch_id)
        return batch_id

    def mirror(self, deliveries: DataFrame) -> DataFrame:
        """Sync the landing zone with a folder's current files, parsing only those that changed.

        Returns each ``path`` with its ``change``: 'added', 'corrected', 'removed' or 'unchanged'.
        Each file is read only once, because the file listing comes from the ingestion pass.
        """
        identity = sha2(concat("path", lit("\0"), "content"), 256)
        deliveries = deliveries.withColumn("identity", identity)
        if self.table.version:
            files = self._land_changed(deliveries)
        else:
            self.land(deliveries, is_spread=True)
            files = self.table.read(["manifest"])
        previous_inbox = self.table.read(["inbox"])
        previous_files = previous_inbox.select(
            "path", struct("file_id", "identity").alias("before")
        )
        joined = files.select("path", "file_id", "identity").join(
            previous_files, "path", "full"
        )
        is_changed = ~col("before").eqNullSafe(struct("file_id", "identity"))
        joined, metrics = checkpoint_with_metrics(
            joined, differences=count_if(is_changed)
        )
        if metrics["differences"]:
            # Keep removed files as tombstones (null identity) so the inbox is never empty.
            inbox = previous_inbox.limit(0).unionByName(
                joined.drop("before"), allowMissingColumns=True
            )
            self.table.replace(inbox, lit("inbox"), ["inbox"])
        change_expr = """CASE WHEN identity IS NULL THEN 'removed'
            WHEN before.identity IS NULL THEN 'added'
            WHEN identity != before.identity THEN 'corrected' ELSE 'unchanged' END AS change"""
        tracked_files = joined.filter("coalesce(identity, before.identity) IS NOT NULL")
        return tracked_files.selectExpr("path", change_expr)

    def land_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch idempotently: a replayed batch overwrites its earlier output."""
        is_valid = col("status") == "ok"
        null_geometries = F.filter("features.geometry", isnull)
        files = parse_deliveries(_with_identity(deliveries)).withColumns(
            {
                "n_features": array_size("features").cast("long"),
                "n_null_geometry": array_size(null_geometries).cast("long"),
                "content": when(~is_valid, col("content")),
            }
        )
        # Explode each file into one manifest row, plus either its feature rows or one quarantine row.
        placeholder = array(
            lit(None).cast(files.schema["features"].dataType.elementType)
        )
        padded_features = concat(
            placeholder, when(is_valid, col("features")).otherwise(placeholder)
        )
        df = files.select("*", posexplode(padded_features).alias("pos", "feature"))
        df = df.select("*", "feature.*").drop("features", "feature")
        partition = (
            when(col("pos") < 0, "manifest")
            .when(is_valid, "features")
            .otherwise("quarantine")
        )
        self.table.append(df.withColumn("pos", col("pos") - 1), batch_id, partition)

    def features(self, batch_id: int | None = None) -> DataFrame:
        """Return the features of all valid files, each with its file ID and position in the file."""
        df = self.table.read(["features"], batch_id)
        df = self._current(
            df if _is_scan_balanced(df) else rebalance_small_scan(df, "file_id", "pos")
        )
        return df.select("file_id", "pos", "landed_at", "crs", "properties", "geometry")

    def manifest(self) -> DataFrame:
        """Return one row per file with its status, declared CRS and feature counts."""
        df = self._current(self.table.read(["manifest"]))
        crs = col("crs_name").alias("crs")
        return df.select(
            "file_id", "path", "status", crs, "n_features", "n_null_geometry"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid files with their full content and rejection reason."""
        df = self._current(self.table.read(["quarantine"]))
        return df.selectExpr(
            "file_id", "path", "landed_at", "status AS reason", "content"
        )

    def _land_changed(self, deliveries: DataFrame) -> DataFrame:
        """Ingest new or modified files and return all files, with null content for known ones."""
        known_files = (
            self.table.read(["manifest"])
            .selectExpr("identity", "true AS known")
            .distinct()
        )
        files = deliveries.join(known_files, "identity", "left")
        is_new = isnull("known")
        files = checkpoint(files.withColumn("content", when(is_new, col("content"))))
        self.land_batch(
            rebalance_small_scan(files.filter(is_new).drop("known")),
            self.table.version + 1,
        )
        return files

    def _current(self, df: DataFrame) -> DataFrame:
        """For a mirror, keep only rows from files still in the folder, with their current file IDs."""
        if not self.is_mirror:
            return df
        inbox = self.table.read(["inbox"]).select("identity", "file_id")
        return df.drop("file_id").join(inbox, "identity")
