"""Versioned Parquet tables with atomic appends, overwrites and upserts."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_set,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from landloom.folders import list_dir, get_size_bytes
from landloom.operators.ordering import get_latest_per_key
from landloom.sources.versions import VersionStore

# Up to this many keys are pushed down as equality predicates; more use a min/max range filter.
MAX_PUSHDOWN_KEYS = 128
ROWS_PER_PAGE = 2000


def _pushdown_isin(column: Column, values: list) -> Column:
    """Build ``isin`` as an OR tree of equalities, which Parquet can check against page statistics."""
    if len(values) < 2:
        return column == values[0] if values else lit(False)
    return _pushdown_isin(column, values[::2]) | _pushdown_isin(column, values[1::2])


class StoredTable(VersionStore):
    """A table of segments: Parquet folders, each tagged with a batch ID and a partition label.

    Partition labels are short plain strings or numbers, such as a date. They let a job read or
    overwrite selected partitions without touching the rest of the table.
    """

    def read(
        self, partitions: Collection | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read the given partitions or batch, or the whole table by default."""
        labels = None if partitions is None else set(map(str, partitions))
        return self._scan(
            segment
            for segment in self._segments()
            if (labels is None or segment["part"] in labels)
            and batch_id in (None, segment["batch"])
        )

    def parts(self) -> set[str]:
        return {segment["part"] for segment in self._segments()}

    def append(
        self, df: DataFrame, batch_id: int, partition: Column | None = None
    ) -> set[str]:
        """Append a batch and return the partitions written. A replay overwrites the earlier batch."""
        retained_segments = [
            segment for segment in self._segments() if segment["batch"] != batch_id
        ]
        return self._write(df, retained_segments, batch_id, partition, {})

    def replace(
        self,
        df: DataFrame,
        partition: Column | None = None,
        partitions: Collection | None = None,
        **metadata,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default."""
        labels = self.parts() if partitions is None else set(map(str, partitions))
        retained_segments = [
            segment for segment in self._segments() if segment["part"] not in labels
        ]
        self._write(df, retained_segments, None, partition, metadata)

    def _segments(self, version: int | None = None) -> list[dict]:
        return self.record(version).get("segments", [])

    def _scan(self, segments) -> DataFrame:
        if not self.version:
            raise FileNotFoundError(f"Cannot find a stored table at {self.folder}.")
        reader = self.spark.read.schema(StructType.fromJson(self.record()["schema"]))
        return reader.parquet(
            *(f"{self.folder}/{segment['path']}" for segment in segments)
        )

    def _write(self, df, retained_segments, batch_id, partition, metadata) -> set[str]:
        name, path = self.draft()
        if partition is None:
            df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(path)
            paths_by_label = {"": name}
        else:
            df.withColumn("part", partition).write.partitionBy("part").parquet(path)
            paths_by_label = {
                folder.removeprefix("part="): f"{name}/{folder}"
                for folder in list_dir(self.spark, path)
                if folder.startswith("part=")
            }
        new_segments = [
            {"path": subpath, "batch": batch_id, "part": label}
            for label, subpath in paths_by_label.items()
        ]
        if not self._known or retained_segments + new_segments != self._segments(
            self._known
        ):
            self.publish(
                segments=retained_segments + new_segments,
                schema=df.schema.jsonValue(),
                **metadata,
            )
        return set(paths_by_label)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads merge the upserts into the base rows. Rows are sorted by key, so a lookup reads only the
    pages that may contain its keys. Beyond ``max_upserts`` segments, the newest are compacted; an
    older segment is included only once the newer ones together are at least as large.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_upserts: int = 16,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self.max_upserts = max_upserts

    def rows(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally only the keys in ``among``."""
        segments = self._segments(version)
        base, upserts = self._scan(segments[:1]), self._scan(segments[1:])
        if among is not None:
            pushdown_filter = self._near(among)
            base, upserts = (
                df.filter(pushdown_filter).join(among, self.key, "left_semi")
                for df in (base, upserts)
            )
        if len(segments) > 1:
            latest_upserts = get_latest_per_key(upserts, self.key, ["_version"])
            base = base.join(upserts, self.key, "left_anti").unionByName(latest_upserts)
        return base.drop("_version")

    def upsert(self, df: DataFrame, **metadata) -> None:
        """Insert or replace whole rows. Keys must be unique and non-null."""
        if len(self._segments()) > self.max_upserts:
            self._fold_newest()
        self._add(df, self._segments(), metadata)

    def reset(self, df: DataFrame, **metadata) -> None:
        """Overwrite the whole table with ``df``."""
        self._add(df, [], metadata)

    def keys_changed_since(self, version: int) -> DataFrame:
        """Return the keys upserted after ``version``. The result may contain duplicates."""
        later_versions = range(version + 1, self.version + 1)
        upserts = (
            segment
            for v in later_versions
            for segment in self._segments(v)
            if segment["batch"] == v
        )
        return self._scan(upserts).select(*self.key)

    def _add(
        self, df: DataFrame, retained_segments: list[dict], metadata: dict
    ) -> None:
        version = self.version + 1
        versioned_df = df.withColumn("_version", lit(version)).sortWithinPartitions(
            *self.key
        )
        self._write(versioned_df, retained_segments, version, None, metadata)

    def _fold_newest(self) -> None:
        segments = self._segments()
        sizes = [
            get_size_bytes(self.spark, f"{self.folder}/{segment['path']}")
            for segment in segments
        ]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = get_latest_per_key(
            self._scan(segments[start:]), self.key, ["_version"]
        )
        metadata = {
            k: v for k, v in self.record().items() if k not in ("segments", "schema")
        }
        self._write(
            compacted_df.orderBy(*self.key), segments[:start], None, None, metadata
        )

    def _near(self, keys: DataFrame) -> Column:
        """Build a pushdown filter for page skipping that matches all ``keys``, and possibly others."""
        ranges = [array(F.min(name), F.max(name)) for name in self.key]
        n_keys, *ranges = keys.agg(
            approx_count_distinct(xxhash64(*self.key)), *ranges
        ).first()
        if n_keys > MAX_PUSHDOWN_KEYS:
            predicates = [
                col(name).between(*bounds) for name, bounds in zip(self.key, ranges)
            ]
        else:
            distinct_values = keys.agg(*map(collect_set, self.key)).first()
            predicates = [
                _pushdown_isin(col(name), values)
                for name, values in zip(self.key, distinct_values)
            ]
        return reduce(and_, predicates)
