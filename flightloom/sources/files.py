"""File system operations that PySpark does not expose.

They use the session's Hadoop configuration, so they work in any location Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TEMP_PREFIX = "pending-"
"""Name prefix for temporary subfolders, which are only left behind if a job is killed."""


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def find(self, pattern: str) -> list[str]:
        """Return the names that match a glob pattern, in sorted order."""
        return [
            self._name(match)
            for match in self._system.globStatus(self._at(pattern)) or ()
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last name that ``find`` would return, without fetching the others."""
        matches = self._system.globStatus(self._at(pattern))
        return self._name(matches[-1]) if matches else None

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file. An existing file is never overwritten."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subfolder, failing if the destination already exists."""
        self._system.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")
        # If the destination was created after the check above, Hadoop moves the folder *into* it.
        nested_name = f"{new_name}/{name.rpartition('/')[2]}"
        if self.exists(nested_name):
            self._system.rename(self._at(nested_name), self._at(name))
            raise FileExistsError(f"{self.path}/{new_name}")

    @contextmanager
    def new_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a unique subfolder name, and delete the subfolder only if the block raises."""
        name = f"{prefix}{uuid.uuid4().hex}"
        try:
            yield name
        except BaseException:
            self._system.delete(self._at(name), True)
            raise

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Yield a ``new_subfolder`` that is also deleted on normal exit, unless it was renamed."""
        with self.new_subfolder(TEMP_PREFIX) as name:
            yield name
            self._system.delete(self._at(name), True)
