"""File metadata operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class HadoopPath:
    """A path or glob pattern, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path, without glob expansion."""
        return self._fs.exists(self._path)

    def is_vacant(self) -> bool:
        """Return whether the path is missing or an empty directory."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def matches(self) -> list[str]:
        """List the files and directories that match the glob, sorted by path."""
        return sorted(status.getPath().toString() for status in self._statuses())

    def last_match(self) -> str | None:
        """Return the last match in path order, if any, without fetching the rest from the JVM."""
        statuses = self._statuses()
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self._path.toString()} was written by another job")

    def _statuses(self):
        return self._fs.globStatus(self._path) or []


class TemporaryFolder(HadoopPath):
    """A new, randomly named directory that is deleted on Spark shutdown unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/entityforge-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def new_child(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Return a unique child path and a cleanup callback that deletes it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return f"{self.path}/{name}", lambda: self._fs.delete(
            self._path.suffix(f"/{name}"), True
        )

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise if the output path is not empty, so jobs never overwrite or mix results."""
    if not HadoopPath(spark, path).is_vacant():
        raise FileExistsError(f"Output folder {path} is not empty; choose a new one")
