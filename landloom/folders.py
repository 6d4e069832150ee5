"""File and directory helpers for the cluster's file system, using the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is accessible to every executor.

    If not yet set, it is read from ``spark.checkpoint.dir``. That setting is optional only in
    local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="landloom-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` as a qualified URI, defaulting to a new checkpoint subdirectory."""
    fs, path = _get_fs_and_path(
        spark, out_dir or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    )
    return fs.makeQualified(path).toString()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it on exit."""
    temp_dir = f"{get_checkpoint_dir(spark)}/temporary-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def has_entry_with_prefix(spark: SparkSession, directory: str, prefix: str) -> bool:
    fs, pattern = _get_fs_and_path(spark, f"{directory}/{prefix}*")
    return bool(fs.globStatus(pattern))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def iter_data_files(spark: SparkSession, location: str) -> Iterator[str]:
    """Recursively yield the files at a location, skipping hidden entries as Spark does."""
    fs, path = _get_fs_and_path(spark, location)
    for status in fs.listStatus(path):
        if not status.getPath().getName().startswith(("_", ".")):
            entry_path = status.getPath().toString()
            yield from (
                iter_data_files(spark, entry_path)
                if status.isDirectory()
                else [entry_path]
            )


def read_tail(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the end of a file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        stream.seek(max(fs.getFileStatus(path).getLen() - num_bytes, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    parent_dir, _ = location.rsplit("/", 1)
    temp_file = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_file, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, path = _get_fs_and_path(spark, target)
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, source)[1], path):
        raise FileExistsError(
            f"Cannot rename {source}: another job has just written {target}."
        )


def set_modification_time(
    spark: SparkSession, location: str, epoch_seconds: float
) -> None:
    """Set a file's modification time, if the file system supports it."""
    fs, path = _get_fs_and_path(spark, location)
    fs.setTimes(path, int(epoch_seconds * 1000), -1)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
