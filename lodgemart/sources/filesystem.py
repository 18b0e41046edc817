"""File operations that the DataFrame API doesn't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(str(path))).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._path(
            posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.tmp")
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"{path} could not be created")
            )

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` and delete it when the context exits."""
        temp_dir = f"{parent}/temporary-{uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
