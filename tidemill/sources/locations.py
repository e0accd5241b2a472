"""Path utilities for Hadoop-compatible file systems, used to manage files around Spark writes."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from tidemill.functions.times import EPOCH, MILLISECOND


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str
    _parent: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The path as a Hadoop ``Path`` object."""
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, which resolves identically in every process."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        return self.glob("*")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a Hadoop glob, relative to this directory."""
        if not self.exists():
            return []
        glob_path = Location(self.spark, escape_glob(self.path)) / pattern
        if not (statuses := self.file_system.globStatus(glob_path.hadoop_path)):
            return []
        # Join the paths in the JVM to avoid several Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        base_dir = (
            self.file_system.makeQualified(self.hadoop_path).toString().rstrip("/")
        )
        return sorted(f",{joined_paths}".split(f",{base_dir}/")[1:])

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def entries_before(self, cutoff: datetime) -> list[Location]:
        """Return the direct children of this directory last modified before ``cutoff``."""
        if not self.exists():
            return []
        cutoff_ms = (cutoff - EPOCH) // MILLISECOND
        statuses = self.file_system.listStatus(self.hadoop_path)
        return [
            self / s.getPath().getName()
            for s in statuses
            if s.getModificationTime() < cutoff_ms
        ]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self.file_system.createNewFile(self.hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file, so that readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, marker: str, description: str) -> None:
        """Write a job's ownership marker to this directory, or validate the existing marker.

        Jobs overwrite parts of their output, so a directory with unrelated content is rejected.
        """
        if (self / marker).exists():
            is_owner = (self / marker).read_text() == description
        elif is_owner := all(name.startswith(marker) for name in self.names()):
            (self / marker).write_text(description)
        if not is_owner:
            raise ValueError(f"{self.path} already holds something else")

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark.sparkContext._gateway._gateway_client)
