"""A minimal Hadoop FileSystem wrapper for table storage on any file system that Spark supports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder whose entries are staged under a hidden name and then committed atomically by renaming.

    Methods with an optional entry ``name`` operate on the folder itself when it is omitted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._at())

    def create(self, name: str = "") -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.isDirectory(self._at(name)):
            return []
        # Transfer the paths over Py4J as one string, since a busy stream adds tens of thousands of entries a day.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at(name))
        )
        joined_paths = (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\n")
        )
        return sorted(line.rpartition("/")[2] for line in joined_paths.splitlines())

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_lines(self, name: str) -> list[str]:
        """Return the lines of a small text file, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        with closing(self._files.open(self._at(name))) as file:
            return bytes(file.readAllBytes()).decode().splitlines()

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as file:
            file.write("".join(f"{line}\n" for line in lines).encode())

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique staging name that readers ignore. Unpublished staging data is deleted on exit."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_name
        finally:
            self._files.delete(self._at(staging_name), True)

    def temporary(self, prefix: str) -> str:
        """Create a temporary subfolder and return its path. It is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._at(name))
        return self / name

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged entry by setting its modification time to now and renaming it to ``name``."""
        self._files.setTimes(self._at(staging_name), time.time_ns() // 10**6, -1)
        if self.exists(name) or not self._files.rename(
            self._at(staging_name), self._at(name)
        ):
            raise OSError(
                f"Could not publish {self / name}: has another job written it meanwhile?"
            )
        self._published.add(name)

    def published_at(self, name: str) -> datetime:
        """Return the time at which an entry was committed, based on its modification time."""
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._at(name)).getModificationTime() / 1000, UTC
        )

    def remove_own(self, names: Iterable[str]) -> None:
        """Delete the given entries, skipping any that were not published by this instance."""
        for name in self._published.intersection(names):
            self._files.delete(self._at(name), True)
            self._published.remove(name)

    def _at(self, name: str = "") -> JavaObject:
        return self._hadoop_path(self / name)

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)
