"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import re
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARS_PATTERN = r"[\\*?\[\]{}]"
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"


class StorageUsage(NamedTuple):
    files: int
    size: int


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def url(self) -> str:
        """Return the fully qualified path, which resolves to the same location in any application."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def make(self) -> HadoopPath:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._system.mkdirs(self._handle)
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """List the relative paths matching a glob pattern, excluding those Spark treats as hidden."""
        escaped_path = re.sub(_GLOB_CHARS_PATTERN, r"\\\g<0>", self.path)
        statuses = self._system.globStatus(
            HadoopPath(self.spark, f"{escaped_path}/{pattern}")._handle
        )
        if not statuses:
            return []
        # Fetch all paths as a single "{a,b}" string; one JVM call per path would take seconds on a large table.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        _, *names = f",{listing[1:-1]}".split(f",{self.url()}/")
        return sorted(
            name for name in names if not re.search(_HIDDEN_PATH_PATTERN, name)
        )

    def usage(self) -> StorageUsage:
        summary = self._system.getContentSummary(self._handle)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = HadoopPath(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_path._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._handle)

    def rename(self, target: HadoopPath) -> None:
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedDirectory(HadoopPath):
    """A uniquely named directory, created on instantiation.

    These are the only paths the library ever deletes.
    """

    def __init__(self, parent: HadoopPath, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")
        self.make()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)

    def remove_on_exit(self) -> ManagedDirectory:
        self._system.deleteOnExit(self._handle)
        return self
