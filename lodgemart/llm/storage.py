"""File I/O from Spark tasks to shared storage: a mounted disk, HDFS or an object store."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from lodgemart.sources.filesystem import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_new_folder(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path of a task output directory. Raise if it exists, to prevent overwrites."""
    filesystem = FileSystem(spark, directory)
    if filesystem.exists(directory):
        raise FileExistsError(directory)
    return filesystem.qualified(directory)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    uri = re.fullmatch(r"(\w+):(/.*)", location)
    if not uri:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(uri[1], uri[1])}:{quote(uri[2], safe='/:@')}"
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def read_parquet(directory: str) -> pa.Table:
    """Read a small Parquet directory into an in-memory Arrow table."""
    filesystem, path = _resolve(directory)
    return pq.read_table(
        path, filesystem=filesystem, partitioning=None, use_threads=False
    )


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts are safe.

    A failed attempt leaves only a hidden temporary file, which readers skip.
    """
    filesystem, path = _resolve(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.tmp"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
