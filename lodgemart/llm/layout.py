"""Helpers for inspecting physical file layout, which determines whether an operator can avoid a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgemart.llm import ragged
from lodgemart.llm.tasks import Columns, map_batches
from lodgemart.operators.joins import estimate_size_bytes

# Smaller tasks don't justify the cost of starting a Python worker.
FEWEST_BYTES_PER_TASK = 3 * 1024**2 // 2
# Maximum table size to repartition. Larger tables have enough row groups for Spark to split the scan.
MOST_DEALT_BYTES = 256 * 1024**2

_NARROW_PLAN_NODES = ("Project", "Filter", "SubqueryAlias")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table whose few files would leave most cores idle. Return other tables unchanged."""
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // FEWEST_BYTES_PER_TASK,
    )
    return (
        df.repartition(n_tasks)
        if size_bytes <= MOST_DEALT_BYTES and 2 * len(df.inputFiles()) < n_tasks
        else df
    )


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan followed only by filters and projections."""
    node = plan = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _NARROW_PLAN_NODES:
        node = node.child()
    is_parquet = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return is_parquet and not plan.metadataOutput().isEmpty()


def file_split_id(df: DataFrame) -> Column:
    """Return an ID for the file split each row was read from. A task may read several splits, in any order."""
    metadata = df.metadataColumn("_metadata")
    return F.xxhash64(metadata["file_path"], metadata["file_block_start"])


def is_sorted_by(rows: DataFrame, key: str) -> bool:
    """Return whether `rows` is a Parquet scan sorted by the long column `key`.

    Keys must be strictly increasing within each file, and file key ranges must not overlap. Null or duplicate
    keys return False. Only the key column is read, and only per-batch summaries are shuffled.
    """
    if not is_parquet_scan(rows):
        return False
    metadata = rows.metadataColumn("_metadata")
    file_id = F.xxhash64(metadata["file_path"]).alias("file")
    row_index = metadata["row_index"].alias("row")
    keys_df = rows.select(F.col(key).alias("key"), file_id, row_index)
    ranges_df = map_batches(
        keys_df,
        _scan_key_ranges,
        "file long, row long, first long, last long, rises boolean",
    )
    files_df = (
        ranges_df.withColumn(
            "rises", _is_strictly_increasing(Window.partitionBy("file").orderBy("row"))
        )
        .groupBy("file")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_and("rises").alias("rises"),
        )
    )
    return (
        files_df.withColumn("rises", _is_strictly_increasing(Window.orderBy("first")))
        .filter("NOT rises")
        .isEmpty()
    )


def _scan_key_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        keys, file_ids, row_indices = (
            column.fill_null(0).to_numpy() for column in batch.columns
        )
        is_start = ragged.run_start_mask(file_ids)
        is_increasing = (is_start | (keys > np.roll(keys, 1))) & batch[
            "key"
        ].is_valid().to_numpy(zero_copy_only=False)
        is_sorted = np.logical_and.reduceat(is_increasing, np.flatnonzero(is_start))
        yield file_ids[is_start], row_indices[is_start], keys[is_start], keys[
            np.roll(is_start, -1)
        ], is_sorted


def _is_strictly_increasing(window: WindowSpec) -> Column:
    return F.col("rises") & F.coalesce(
        F.lag("last").over(window) < F.col("first"), F.lit(True)
    )
