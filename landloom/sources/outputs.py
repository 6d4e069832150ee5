"""Fixed-path outputs that each run overwrites in full.

A job writes to a staging folder under the hidden ``.history`` folder next to the output. On commit,
the previous output is moved into ``.history`` and the staging folder is renamed to the output path.
Readers therefore never see a mix of runs, and a job that fails midway leaves the previous output
intact. Nothing is deleted, and a folder that this library did not write is never overwritten.
Concurrent writers to the same output are not supported.
"""

import json
import uuid

from pyspark.sql import SparkSession

from landloom.folders import (
    create_text_file,
    exists,
    has_entry_with_prefix,
    resolve_output_dir,
    read_text,
    rename,
)

_COMMIT_RECORD_FILE = "_PUBLISHED"


class OutputFolder:
    """An output folder that is overwritten by staging and committing a new version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = resolve_output_dir(spark, folder)
        parent, name = self.folder.rsplit("/", 1)
        self._history = f"{parent}/.history/{name}"

    @property
    def version(self) -> int:
        """The number of times the output has been published."""
        return self.record().get("version", 0)

    def exists(self) -> bool:
        """Check whether the path exists, completing any interrupted commit if it is missing."""
        return exists(self.spark, self.folder) or self._put_in_place()

    def record(self) -> dict:
        """Return the commit record, or an empty dict if the output has not been published."""
        path = f"{self.folder}/{_COMMIT_RECORD_FILE}"
        is_published = self.exists() and exists(self.spark, path)
        return json.loads(read_text(self.spark, path)) if is_published else {}

    def draft(self) -> str:
        """Return the path of a new staging folder."""
        if not self.version and has_entry_with_prefix(self.spark, self.folder, ""):
            raise FileExistsError(
                f"{self.folder} holds other files than an earlier output."
            )
        self._put_in_place()
        return f"{self._history}/draft-{uuid.uuid4().hex}"

    def publish(self, staging_path: str, **record) -> None:
        """Commit a fully written staging folder, replacing the current output."""
        record["version"] = self.version + 1
        create_text_file(
            self.spark, f"{staging_path}/{_COMMIT_RECORD_FILE}", json.dumps(record)
        )
        rename(self.spark, staging_path, f"{self._history}/finished")
        self._put_in_place()

    def _put_in_place(self) -> bool:
        pending_path = f"{self._history}/finished"
        if not exists(self.spark, pending_path):
            return False
        if exists(self.spark, self.folder):
            archive_path = f"{self._history}/v{self.version:06d}-{uuid.uuid4().hex[:8]}"
            rename(self.spark, self.folder, archive_path)
        rename(self.spark, pending_path, self.folder)
        return True


def require_path(spark: SparkSession, location: str, what: str) -> str:
    """Return ``location``, or raise ``FileNotFoundError`` mentioning ``what`` if it does not exist."""
    if not OutputFolder(spark, location).exists():
        raise FileNotFoundError(f"Cannot find {what} at {location}.")
    return location
