"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary directory created by this run. No other directory can be deleted via this module."""

    path: str
    remove: Callable[[], None]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


class FileSystem:
    """Hadoop FileSystem wrapper for listing files and managing marker files next to the data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under `directory` that match a glob pattern."""
        statuses = self._hadoop.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def total_bytes(self, directory: str) -> int:
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._hadoop.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create a uniquely named directory that is deleted on application exit, unless removed earlier."""
        temp_dir = self._path(f"{parent}/reelmood-{uuid.uuid4().hex}")
        self._hadoop.mkdirs(temp_dir)
        self._hadoop.deleteOnExit(temp_dir)

        def remove() -> None:
            self._hadoop.delete(temp_dir, True)
            self._hadoop.cancelDeleteOnExit(temp_dir)

        return TemporaryFolder(temp_dir.toString(), remove)
