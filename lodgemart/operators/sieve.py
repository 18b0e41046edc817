"""A Bloom filter for pre-filtering a large table against a large key set without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This is a blocked Bloom filter: each key sets four bits in one word. The false positive rate is about 1%.
KEYS_PER_WORD = 5
# Caps the broadcast size. More keys raise the false positive rate but never cause false negatives.
MAX_BLOOM_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in the materialized `keys_df` and rows whose key definitely isn't.

    Nulls are treated as ordinary key values, and the split is deterministic for a given `keys_df`.
    """
    keys_df = keys_df.select(*keys)
    # Equal keys may hash differently if their types differ or they are compared under a collation.
    if keys_df.dtypes != df.select(*keys).dtypes or any(
        "collate" in dtype for _, dtype in keys_df.dtypes
    ):
        return df, df.limit(0)
    word_index = F.pmod(
        F.xxhash64(*keys),
        F.lit(min(keys_df.count() // KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)),
    )
    bit_positions = (
        F.shiftright(F.xxhash64(*keys), shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        _bitwise_or,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)
