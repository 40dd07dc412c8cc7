"""File writes and range reads from Spark tasks, on storage shared by all executors.

Each task attempt writes to a unique file name, and a file is valid only once a committed table
references it. A failed or speculative attempt can leave an orphan file but cannot corrupt output.
"""

import uuid
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from wardstar.sources.files import HadoopFolder


@lru_cache(maxsize=16)
def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_unique_filename(suffix: str) -> str:
    """Return a file name that is unique across task attempts and sorts by partition id."""
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:16]}{suffix}"


class SharedFolder:
    """A serializable folder handle for use in tasks, on any file system PyArrow supports."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = HadoopFolder(spark, path).uri()

    def create(self, name: str) -> pa.NativeFile:
        """Create a file and open it for writing."""
        filesystem, path = _resolve_filesystem(self._uri)
        filesystem.create_dir(path)
        return filesystem.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = _resolve_filesystem(self._uri)
        return filesystem.open_input_file(f"{path}/{name}")

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range from a file, or the whole file by default."""
        with self.open(name) as file:
            file.seek(offset)
            return file.read(length)
