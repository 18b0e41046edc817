"""Incremental upserts and deletes on large tables without a full rebuild or rewrite."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import interval_literal, instant
from lodgemart.operators.joins import (
    fits_broadcast,
    lookup_join,
    build_pushdown_filter,
    materialize_for_broadcast,
)
from lodgemart.operators.sieve import split_by_bloom_filter
from lodgemart.sources.warehouse import TableVersion, Table, Warehouse

LOOKBACK = timedelta(days=3)

_MERGE, _IS_REMOVAL = "merge_number", "is_removal"


def get_high_water_mark(target: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the latest change timestamp loaded into the target."""
    return target.agg(F.max(timestamp_col)).first()[0]


def lookback(
    source: DataFrame,
    target: DataFrame,
    timestamp_col: str,
    window: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the source rows with a timestamp at or after the target's high-water mark minus `window`.

    The overlap picks up late-arriving changes; anything outside it waits for a full refresh. The threshold
    is a literal, so it is pushed down to the scan. If the target has no timestamps, all rows are returned.
    """
    watermark = get_high_water_mark(target, timestamp_col)
    return (
        source
        if watermark is None
        else source.filter(
            F.col(timestamp_col) >= instant(watermark) - interval_literal(window)
        )
    )


def delete_insert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    *,
    replacing: DataFrame | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Delete the target rows whose key occurs in `updates`, then insert all of `updates`.

    With one row per key this is an upsert. To delete as well, list every affected key in `replacing`.
    Null keys match nothing unless `nulls_match` enables null-safe equality. If there are too many keys to
    broadcast, the target is read twice and only the rows that pass a Bloom filter on those keys are shuffled.
    """
    affected_keys = (updates if replacing is None else replacing).select(*keys)
    delete_keys = affected_keys.distinct()
    if fits_broadcast(delete_keys) or fits_broadcast(target):
        return lookup_join(
            target, delete_keys, keys, "left_anti", nulls_match=nulls_match
        ).unionByName(updates)
    candidates, unaffected = split_by_bloom_filter(target, affected_keys, keys)
    false_positives = lookup_join(
        candidates,
        delete_keys,
        keys,
        "left_anti",
        nulls_match=nulls_match,
        keys_from=target,
    )
    return unaffected.unionByName(false_positives).unionByName(updates)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as two ordinary tables: a `base` and a log of subsequent `changes`.

    A merge only appends to the change log, so it neither reads nor writes the base. Reads combine the two
    with `delete_insert` until `fold` compacts them into a new base.
    """

    base: Table
    keys: tuple[str, ...]
    nulls_match: bool = False

    @property
    def changes(self) -> Table:
        """The change log: the upserts and deletes since the last compaction, numbered in merge order."""
        return replace(
            self.base,
            name=f"{self.base.name}_changes",
            partition_by=f"{_MERGE} div 256",
            rebalance=False,
        )

    def read(
        self,
        warehouse: Warehouse,
        *drafts: TableVersion,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the published rows with any `drafts` applied, optionally restricted to `partitions`."""
        return self._combined(warehouse, drafts, partitions, lambda df: df)

    def rows_for(self, warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
        """Read the published rows whose key is in the materialized `keys_df`. Only those are joined or shuffled."""
        distinct_keys = keys_df.select(*self.keys).distinct()
        leading_key = self.keys[0]
        pushdown_filter = build_pushdown_filter(keys_df, leading_key) | (
            F.col(leading_key).isNull() & self.nulls_match
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            candidates = df.filter(pushdown_filter)
            if not fits_broadcast(distinct_keys):
                candidates, _ = split_by_bloom_filter(candidates, keys_df, self.keys)
            return materialize_for_broadcast(
                lookup_join(
                    candidates,
                    distinct_keys,
                    self.keys,
                    "left_semi",
                    nulls_match=self.nulls_match,
                )
            )

        return self._combined(warehouse, (), None, filter_by_keys)

    def _combined(
        self,
        warehouse: Warehouse,
        drafts: Sequence[TableVersion],
        partitions: Collection[str] | None,
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        drafts_by_table = {draft.table: draft for draft in drafts}
        base = filter_rows(
            warehouse.read(drafts_by_table.get(self.base, self.base), partitions)
        )
        change_log = drafts_by_table.get(self.changes) or warehouse.published(
            self.changes
        )
        if not change_log or not change_log.folders:
            return base
        changes = filter_rows(warehouse.read(change_log))
        latest_merges = changes.groupBy(*self.keys).agg(F.max(_MERGE).alias("_last"))
        upserts = lookup_join(
            changes.filter(~F.col(_IS_REMOVAL)),
            latest_merges,
            self.keys,
            nulls_match=self.nulls_match,
        )
        upserts = upserts.filter(F.col(_MERGE) == F.coalesce("_last", _MERGE)).select(
            *base.columns
        )
        if partitions is not None:
            upserts = upserts.filter(self.base.partition_label().isin(*partitions))
        return delete_insert(
            base, upserts, self.keys, replacing=changes, nulls_match=self.nulls_match
        )

    def write(self, warehouse: Warehouse, df: DataFrame) -> list[TableVersion]:
        """Create draft versions that overwrite the table with `df`."""
        change_log = warehouse.published(self.changes)
        return [
            warehouse.write(self.base, df),
            *([replace(change_log, folders={})] if change_log else []),
        ]

    def merge(
        self,
        warehouse: Warehouse,
        updates: DataFrame,
        removing: DataFrame | None = None,
    ) -> list[TableVersion]:
        """Create draft versions that delete the keys in `updates` or `removing`, then insert all of `updates`."""
        if self.base not in warehouse:
            return self.write(warehouse, updates)
        entries = updates.select(
            *warehouse.published(self.base).schema.names
        ).withColumn(_IS_REMOVAL, F.lit(False))
        if removing is not None:
            tombstones = (
                removing.select(*self.keys)
                .distinct()
                .withColumn(_IS_REMOVAL, F.lit(True))
            )
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        merge_number = F.lit(self._last_merge(warehouse) + 1).cast("long")
        change_log = warehouse.append(
            self.changes, entries.withColumn(_MERGE, merge_number)
        )
        # Include the base version so that publishing fails if a concurrent job has replaced it.
        return [warehouse.published(self.base), change_log]

    def _last_merge(self, warehouse: Warehouse) -> int:
        change_log = warehouse.published(self.changes)
        return (
            warehouse.read(change_log).agg(F.max(_MERGE)).first()[0]
            if change_log and change_log.folders
            else 0
        )

    def fold(self, warehouse: Warehouse) -> None:
        """Compact the change log into the base table, so that reads no longer need a join."""
        if (change_log := warehouse.published(self.changes)) and change_log.folders:
            warehouse.publish(*self.write(warehouse, self.read(warehouse)))
