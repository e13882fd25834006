"""Minimal file operations for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that `path` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._path_class(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob, in path order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def usage(self, name: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of `name`."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read the content of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._at(name)
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
