"""Operators for diffing two DataFrames. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import concat_matching_names
from lodgemart.operators.joins import fits_broadcast
from lodgemart.operators.sieve import split_by_bloom_filter
from lodgemart.sources.scratch import materialize


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two DataFrames with unique keys.

    The `old` and `new` structs hold each side's non-key columns, and are null if the key is missing on that side.
    """
    values = F.struct(*(name for name in old.columns if name not in keys))
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys).alias("_key")
    joined = old.select(join_key, values.alias("old")).join(
        new.select(join_key, values.alias("new")), "_key", "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "_key.*", "old", "new"
    )


def prune_unchanged_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop most rows with unchanged `compare_cols` from two large DataFrames before they are joined on `keys`.

    Both inputs are read twice, but only the key and a 128-bit checksum are shuffled for unchanged rows.
    """
    if (
        fits_broadcast(old)
        or old.select(*keys, *compare_cols).dtypes
        != new.select(*keys, *compare_cols).dtypes
    ):
        return old, new
    # xxhash64 skips nulls, so include null flags to detect a value that has moved to an adjacent column.
    hash_inputs = [
        expr for name in compare_cols for expr in (F.col(name).isNull(), F.col(name))
    ]
    checksum = [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"_hash{seed}") for seed in (1, 2)
    ]
    changed_keys = diff_by_key(
        old.select(*keys, *checksum), new.select(*keys, *checksum), keys
    )
    changed_keys = materialize(changed_keys.select(*keys))
    return (
        split_by_bloom_filter(old, changed_keys, keys)[0],
        split_by_bloom_filter(new, changed_keys, keys)[0],
    )


def differing_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the `fields` that differ between two struct columns."""
    return concat_matching_names(
        {
            name: ~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
            for name in fields
        }
    )


def compare_to_expected(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare actual and expected rows as multisets, using only the expected columns.

    Expected values are cast to the actual schema, so strings such as "45.00" compare exactly. Each result row
    is a mismatch: `side` names the input with extra occurrences and `surplus` gives their count.
    """
    columns = expected.columns
    typed_expected = expected.select(
        *(F.col(name).cast(actual.schema[name].dataType) for name in columns)
    )
    signed = actual.select(*columns, F.lit(1).alias("_sign")).unionByName(
        typed_expected.withColumn("_sign", F.lit(-1))
    )
    count_diff = F.col("_balance")
    mismatches = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(count_diff != 0)
    )
    side = F.when(count_diff > 0, "actual").otherwise("expected")
    return mismatches.select(
        side.alias("side"), *columns, F.abs(count_diff).alias("surplus")
    )
