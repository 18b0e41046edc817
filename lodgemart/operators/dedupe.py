"""Deduplication for sources that don't enforce key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import all_of
from lodgemart.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_for_broadcast,
)
from lodgemart.sources.scratch import materialize

CONFLICT_COLUMN = "is_disputed"
REASON_COLUMN = "reason"
NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
# A small source is a single input split. Writing it to several files parallelizes later steps without a shuffle.
SMALL_SOURCE_FILE_ROWS = 20_000


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key. `is_disputed` flags keys whose rows conflict and so can't be trusted.

    A key's rows are identical if and only if its minimum row equals its maximum. Both are aggregated
    map-side, so each task shuffles two rows per key regardless of the number of duplicates.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    keyed_df = df.filter(_has_key(keys))
    bounds = keyed_df.groupBy(*keys).agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest")
    )
    deduped_df = bounds.select(
        *keys,
        "_least.*",
        (F.col("_least") != F.col("_greatest")).alias(CONFLICT_COLUMN),
    )
    return deduped_df.select(*df.columns, CONFLICT_COLUMN)


def _has_key(keys: Sequence[str]) -> Column:
    return all_of(F.col(key).isNotNull() for key in keys)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur in multiple rows, identical or not. Only the key columns are shuffled."""
    return (
        df.filter(_has_key(keys))
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .select(*keys)
    )


def filter_unique_key_rows(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is neither null nor in `duplicate_keys`, the table's `find_duplicate_keys` result.

    Apply other filters first: predicates can't be pushed down through a salted join.
    """
    return lookup_join(
        df.filter(_has_key(duplicate_keys.columns)),
        duplicate_keys,
        duplicate_keys.columns,
        "left_anti",
    )


@dataclass(frozen=True)
class KeyedRows:
    """A source split into accepted and rejected rows by key validation."""

    source: DataFrame
    keys: Sequence[str]
    collapsed: DataFrame

    @classmethod
    def of(cls, source: DataFrame, keys: Sequence[str]) -> KeyedRows:
        """Deduplicate the source once, for use by both `accepted` and `rejected`.

        Keys are counted first so that only rows with duplicate keys are shuffled. If there are too many duplicate
        keys to broadcast, isolating the unique rows would shuffle them anyway, so the whole source is shuffled.
        Otherwise a large source isn't fully materialized either: its unique rows are re-read from the source.
        """
        is_small = fits_broadcast(source)
        duplicate_keys = find_duplicate_keys(source, keys)
        duplicate_keys = (
            materialize_for_broadcast(duplicate_keys)
            if is_small
            else materialize(duplicate_keys)
        )
        if not fits_broadcast(duplicate_keys):
            return cls(source, keys, materialize(deduplicate_by_key(source, keys)))
        deduped_df = deduplicate_by_key(
            lookup_join(source, duplicate_keys, keys, "left_semi"), keys
        )
        unique_df = filter_unique_key_rows(source, duplicate_keys).withColumn(
            CONFLICT_COLUMN, F.lit(False)
        )
        if is_small:
            return cls(
                source,
                keys,
                materialize(deduped_df.unionByName(unique_df), SMALL_SOURCE_FILE_ROWS),
            )
        return cls(source, keys, materialize(deduped_df).unionByName(unique_df))

    def accepted(self) -> DataFrame:
        """Return one row for each key whose rows are all identical."""
        return self.collapsed.filter(~F.col(CONFLICT_COLUMN)).drop(CONFLICT_COLUMN)

    def rejected(self) -> DataFrame:
        """Return the distinct rows whose key is null or has conflicting rows, with a `reason` column."""
        has_key = _has_key(self.keys)
        conflict_keys = materialize_for_broadcast(
            self.collapsed.filter(CONFLICT_COLUMN).select(*self.keys)
        )
        conflicts = lookup_join(
            self.source, conflict_keys, self.keys, "left_semi"
        ).withColumn(REASON_COLUMN, F.lit(REPEATED_KEY))
        return conflicts.unionByName(
            self.source.filter(~has_key).withColumn(REASON_COLUMN, F.lit(NULL_KEY))
        ).distinct()
