"""Attach small per-row results (decisions) to large rows without shuffling the rows.

Corpus-wide decisions are too large to broadcast, and a sort-merge join would shuffle and sort every text to add a
few bytes. Instead, each row is addressed by its position in its Parquet file, and the decisions are written to
shared storage with one sidecar partition per row range (`stretch`). A task reads only the partitions it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import unique_column_name
from lodgemart.llm import ragged, storage
from lodgemart.llm.layout import is_parquet_scan
from lodgemart.llm.tasks import Columns, with_computed_columns
from lodgemart.operators.joins import fits_broadcast, lookup_join
from lodgemart.sources.scratch import materialize, new_scratch_path, temporarily_stored

# A task holds the decisions for one row range in memory at a time.
ROWS_PER_STRETCH = 2**16


def with_row_address(rows: DataFrame, address_col: str) -> DataFrame:
    """Add `address_col`, a row ID that is unique even for duplicate rows and stable across scans and retries.

    The input is materialized first unless it is a Parquet scan with only filters and projections applied.
    """
    parquet_df = rows if is_parquet_scan(rows) else materialize(rows)
    metadata = parquet_df.metadataColumn("_metadata")
    range_id = F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / ROWS_PER_STRETCH)
    )
    return parquet_df.withColumn(address_col, F.array(range_id, metadata["row_index"]))


def _lookup_decisions(sidecar_dir: str, row_indices: np.ndarray) -> pa.StructArray:
    sidecar = storage.read_parquet(sidecar_dir)
    positions = pc.index_in(row_indices, sidecar["number"])
    if positions.null_count or len(sidecar["number"].unique()) < len(sidecar):
        raise ValueError(
            f"{sidecar_dir} doesn't hold one decision per row; were the rows' files changed or read twice?"
        )
    return sidecar["decision"].take(positions).combine_chunks()


def attach_decisions(
    rows: DataFrame, decisions_df: DataFrame, address_col: str
) -> DataFrame:
    """Replace `address_col`, added by `with_row_address`, with the other columns of `decisions_df`.

    Only the decisions are shuffled. Each row must have exactly one decision, even if all null, or reading it fails.
    """
    sidecar_root = storage.resolve_new_folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "sidecars")
    )
    values_df = decisions_df.drop(address_col)
    range_id = F.col(address_col)[0].alias("stretch")
    row_index = F.col(address_col)[1].alias("number")
    sidecar_df = decisions_df.select(
        range_id, row_index, F.struct(*values_df.columns).alias("decision")
    )
    sorted_df = sidecar_df.repartitionByRange("stretch", "number").sortWithinPartitions(
        "stretch", "number"
    )
    sorted_df.write.partitionBy("stretch").parquet(sidecar_root)

    def read_decisions(addresses: pa.Array) -> Columns:
        range_ids, row_indices = ragged.from_lists(addresses)[0].reshape(-1, 2).T
        starts = np.flatnonzero(ragged.run_start_mask(range_ids))
        sidecar_dirs = (
            f"{sidecar_root}/stretch={range_id}" for range_id in range_ids[starts]
        )
        return pa.concat_arrays(
            map(_lookup_decisions, sidecar_dirs, np.split(row_indices, starts[1:]))
        ).flatten()

    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in values_df.dtypes)
    return with_computed_columns(
        rows, F.col(address_col), read_decisions, schema_ddl
    ).drop(address_col)


def left_join_without_shuffle(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join large `rows` to a lookup `table` with at most one row per join key, without shuffling `rows`.

    The table is broadcast if small enough. Otherwise it is joined to just the keys, and matches are attached as sidecars.
    """
    if fits_broadcast(table):
        return lookup_join(rows, table, join_keys)
    address_col = unique_column_name(rows, "address")
    df = with_row_address(rows, address_col)
    with temporarily_stored(
        df.select(address_col, *join_keys), rows.sparkSession
    ) as keys_df:
        return attach_decisions(
            df,
            lookup_join(keys_df, table, join_keys, spread_by=[address_col]).drop(
                *join_keys
            ),
            address_col,
        )
