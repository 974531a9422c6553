"""Lightweight metadata operations on the Hadoop file system that Spark is configured for."""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, posixpath.join(self.uri, name))

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names matching a glob pattern, or ``[]`` if the directory is missing."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def holds_only(self, pattern: str) -> bool:
        """Return whether this is a directory whose entries all match a glob pattern."""
        is_dir = self._file_system.getFileStatus(self._path).isDirectory()
        return is_dir and len(self._entries("*")) == len(self._entries(pattern))

    def _entries(self, pattern: str) -> Sequence[JavaObject]:
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return (
            self._file_system.listStatus(self._path, glob_filter)
            if self.exists()
            else ()
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_file = type(self)(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)

    def new_temporary_folder(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._path)
        self._file_system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Self]:
        """Yield a temporary subdirectory and delete it when the context exits."""
        temp_dir = self.new_temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._path, True)
