"""Versioned state that persists between job runs, with atomic commits.

A job writes to a new subfolder and then commits it by adding one small record to ``_log``. Readers
follow the latest commit record, so a job that fails midway leaves the previous state intact.
Nothing is deleted. For results that external tools read, use ``OutputFolder`` instead.
"""

import json
import uuid

from pyspark.sql import SparkSession

from landloom.folders import (
    create_text_file,
    exists,
    list_dir,
    resolve_output_dir,
    read_text,
)


class VersionStore:
    """A commit log that tracks the published versions of the state in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = resolve_output_dir(spark, folder)
        log_files = list_dir(spark, f"{self.folder}/_log")
        self._known = max(
            (int(name[:-5]) for name in log_files if name.endswith(".json")), default=0
        )

    @property
    def version(self) -> int:
        """The latest version number, or 0 if nothing has been committed."""
        while exists(self.spark, self._record_path(self._known + 1)):
            self._known += 1
        return self._known

    def record(self, version: int | None = None) -> dict:
        """Return the commit record for ``version`` (default: latest)."""
        version = self.version if version is None else version
        return (
            json.loads(read_text(self.spark, self._record_path(version)))
            if version
            else {}
        )

    def draft(self) -> tuple[str, str]:
        """Return the name and full path of a new subfolder for uncommitted data."""
        name = f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        return name, f"{self.folder}/{name}"

    def publish(self, **record) -> None:
        """Commit ``record`` as the next version. Fails if a concurrent writer committed it first."""
        create_text_file(
            self.spark, self._record_path(self._known + 1), json.dumps(record)
        )
        self._known += 1

    def _record_path(self, version: int) -> str:
        return f"{self.folder}/_log/{version:010d}.json"
