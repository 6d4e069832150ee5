"""Write files directly from tasks, for formats that Spark's built-in writers cannot produce."""

import uuid
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext


def resolve_arrow_path(uri: str, quoted: bool = False) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    scheme, rest = (uri if quoted else quote(uri, "/:@")).split(":", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name based on the partition ID, so it is stable across task attempts."""
    context = TaskContext.get()
    return (
        f"part-{context.partitionId() if context else 0:06d}-{file_index:05d}{suffix}"
    )


@contextmanager
def new_file(uri: str):
    """Open a hidden temporary file for writing, and rename it to ``uri`` on success.

    Retried or speculative task attempts therefore leave exactly one complete file.
    """
    filesystem, path = resolve_arrow_path(uri)
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
