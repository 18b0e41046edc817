"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lodgemart.session import is_local
from lodgemart.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder that the cluster names in `spark.checkpoint.dir`."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgemart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lodgemart"


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage like `checkpoint()`, and also gives downstream steps column pruning and accurate
    size statistics for broadcast join planning. Inside a `scratch_scope`, the table is deleted when the scope exits.
    """
    return _store(rows, _scope.get(), rows.sparkSession, rows_per_file)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit. Yields a function that materializes a result in the outer scope."""
    outer_scope = _scope.get()
    root = _scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as folder:
        token = _scope.set(folder)
        try:
            yield lambda df: _store(df, outer_scope, spark)
        finally:
            _scope.reset(token)


@contextmanager
def temporarily_stored(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but read the table back in the given session and delete it on exit."""
    root = _scratch_root(spark)
    with FileSystem(spark, root).temporary_folder(root) as folder:
        yield _store(rows, folder, spark)


def _store(
    rows: DataFrame, parent: str | None, spark: SparkSession, rows_per_file: int = 0
) -> DataFrame:
    folder = f"{parent or _scratch_root(spark)}/rows-{uuid4().hex}"
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
