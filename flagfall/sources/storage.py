"""File system utilities for listing, moving and small JSON file I/O on any file system that Spark supports.

Table data is read and written by Spark jobs, never by this module. PySpark has no file system API, so this is the
only module that calls Hadoop's through the JVM gateway.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark ignores files and directories whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory identified by a Hadoop-compatible path or URI."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.qualified().path.rpartition("/")[0])

    def qualified(self) -> Location:
        """Return the fully qualified location, with its scheme and absolute path."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def overlaps(self, other: Location) -> bool:
        """Return whether the two locations are the same or one is nested in the other."""
        shorter, longer = sorted(
            (f"{self.qualified()}/", f"{other.qualified()}/"), key=len
        )
        return longer.startswith(shorter)

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path) and fs.getFileStatus(path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """List the directory's non-hidden entries, sorted by name."""
        fs, path = self._resolve()
        return self._below(fs.listStatus(path), depth=1) if fs.exists(path) else []

    def glob(self, pattern: str) -> list[Location]:
        """List the non-hidden paths matching a relative pattern such as ``year=*/month=*``, sorted by name."""
        fs, path = (self / pattern)._resolve()
        return self._below(fs.globStatus(path), depth=pattern.count("/") + 1)

    def count_children(self) -> int:
        """Count the :meth:`children` without fetching each one from the JVM."""
        return len(self._visible())

    def any_child(self) -> Location | None:
        """Return one of the :meth:`children`, if any, without fetching the others from the JVM."""
        return next(
            (self / status.getPath().getName() for status in self._visible()), None
        )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def try_move(self, target: Location) -> bool:
        """Rename to ``target``, creating its parent directories, and return whether the rename succeeded."""
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        return fs.rename(path, destination)

    def move(self, target: Location) -> None:
        if not self.try_move(target):
            raise OSError(f"could not move {self} to {target}")

    def move_files(self, target: Location, depth: int) -> None:
        """Move files nested ``depth`` directories deep to the same relative paths under ``target``. Safe to retry."""
        for file in self.glob("*/" * depth + "*"):
            destination = target / file.path.removeprefix(f"{self}/")
            if not destination.exists():
                file.move(destination)

    def read_json(self) -> Any:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Create a small JSON file atomically."""
        temp_file = self.parent / f".draft-{uuid4().hex}"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move(self)

    def _resolve(self) -> tuple[Any, Any]:
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path

    def _visible(self) -> Any:
        fs, path = (self / f"[!{''.join(_HIDDEN_PREFIXES)}]*")._resolve()
        return fs.globStatus(path) or ()

    def _below(self, statuses: Any, depth: int) -> list[Location]:
        relative_parts = sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses or ()
        )
        return [
            self / "/".join(parts)
            for parts in relative_parts
            if not any(part.startswith(_HIDDEN_PREFIXES) for part in parts)
        ]


PathLike = str | os.PathLike[str] | Location


class OwnedFolder(Location):
    """A new directory with a random name. This process creates it, so it is the only location that supports deletion."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, parent / f"{label}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return Hadoop's ``Path`` class and configuration. Cached because every lookup is a round trip to the JVM."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
