"""Paths on any file system that Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A small ``pathlib``-like wrapper around Hadoop's FileSystem API, for listings and renames."""

    text: str
    _jvm: Any = field(repr=False, compare=False)
    _path_class: Any = field(repr=False, compare=False)
    _filesystem: Any = field(repr=False, compare=False)

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> StoragePath:
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(location))
        filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(
            filesystem.makeQualified(path).toString(),
            spark._jvm,
            path_class,
            filesystem,
        )

    def __str__(self) -> str:
        return self.text

    def __truediv__(self, child: str) -> StoragePath:
        return replace(self, text=f"{self.text.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return replace(self, text=self._path.getParent().toString())

    def as_glob(self) -> str:
        """Return this path with glob metacharacters escaped."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.text)

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def total_bytes(self) -> int:
        return self._filesystem.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        matches = self._filesystem.globStatus(
            self._path_class(f"{self.as_glob()}/{pattern}")
        )
        if not matches:
            return []
        # Fetch the whole listing in one Py4J call instead of three calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def make_folder(self) -> None:
        if not self._filesystem.mkdirs(self._path):
            raise OSError(f"cannot create {self}")

    def rename(self, target: StoragePath) -> None:
        """Move this file or directory to ``target``, whose parent directory must exist."""
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def set_modified(self, epoch_millis: int) -> None:
        self._filesystem.setTimes(self._path, epoch_millis, -1)

    def read_text(self) -> str:
        with closing(self._filesystem.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f"_{self.name}.draft"
        with closing(self._filesystem.create(temp_path._path, True)) as stream:
            stream.write(text.encode())
        temp_path.rename(self)

    def delete(self) -> None:
        """Delete this path recursively. Use only for paths created by the current run."""
        self._filesystem.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Mark a directory created by the current run for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._path)

    @property
    def _path(self):
        return self._path_class(self.text)
