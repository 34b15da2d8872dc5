"""Basic file operations on any Hadoop-compatible file system configured for Spark."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or a hidden directory."""

    uri: str
    name: str
    size: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's file readers ignore this entry."""
        name = self.name
        return (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
        )


def walk(spark: SparkSession, pattern: str) -> Iterator[FileEntry]:
    """Recursively yield entries for a path or glob, which must exist. Hidden directories are not traversed."""
    path, fs = _resolve_hadoop_path(spark, pattern)
    stack = list(fs.globStatus(path) or ())
    if not stack:
        raise FileNotFoundError(f"{pattern} does not exist")
    while stack:
        status = stack.pop()
        entry_path = status.getPath()
        entry = FileEntry(
            entry_path.toUri().toString(), entry_path.getName(), status.getLen()
        )
        if entry.is_hidden or not status.isDirectory():
            yield entry
        else:
            stack += fs.listStatus(entry_path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path, self._files = _resolve_hadoop_path(spark, path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(
            self._to_path(self._path, name)
        ).getLength()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(f"{name} already exists in {self._path.toString()}")
