"""Data skew utilities: balancing partitions and detecting keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is frequent if its rows would fill this fraction of an average task, so more tasks lower the threshold.
FREQUENT_TASK_SHARE = 0.25
# The maximum number of counters in Spark's frequent-items sketch.
MAX_FREQUENT_KEYS = 10_000
# The minimum row count for a frequent key to be hot. Below it, splitting the key costs more than it saves.
HOT_ROWS_SETTING = "spark.lodgemart.hotKeyRows"
DEFAULT_HOT_ROWS = 25_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_explode(
    df: DataFrame, key: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition by a non-skewed key before a step that multiplies the row count.

    Adaptive query execution sizes partitions by their input, so it would otherwise give that step too few tasks.
    """
    return df.repartition(max(get_shuffle_partitions(df), min_partitions), key)


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce input splits, without a shuffle, before a sketch-based aggregation.

    A single task merges all of a group's partial sketches. A very large scan can have a million splits,
    whose sketches would overload that task.
    """
    return df.coalesce(get_shuffle_partitions(df))


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of any number of key columns of any type, including nulls.

    It is used only to choose a row's execution path, so a hash collision can't affect results.
    """
    return F.expr(_fingerprint_sql(keys))


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], max_keys: int = MAX_FREQUENT_KEYS
) -> list[int]:
    """Return the fingerprints of all frequent keys that account for more than 1 / `max_keys` of the rows.

    The result may include false positives. The key columns are scanned once into a fixed-size sketch per task,
    without shuffling rows.
    """
    support = max(FREQUENT_TASK_SHARE / get_shuffle_partitions(df), 1 / max_keys)
    return (
        coalesce_for_sketch(df.select(fingerprint(keys).alias("key")))
        .freqItems(["key"], support)
        .first()[0]
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the fingerprints of the hot keys, using a second scan to count the frequent keys exactly."""
    min_rows = int(df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    counts = (
        df.filter(matches_fingerprints(keys, find_frequent_keys(df, keys)))
        .groupBy(fingerprint(keys))
        .count()
    )
    return [row[0] for row in counts.filter(F.col("count") >= min_rows).collect()]


def matches_fingerprints(keys: Sequence[str], fingerprints: Sequence[int]) -> Column:
    """Return a predicate that matches rows whose key has one of the given fingerprints."""
    if not fingerprints:
        return F.lit(False)
    # A SQL string sends the list to the JVM in one call instead of one per value.
    return F.expr(f"{_fingerprint_sql(keys)} IN ({', '.join(map(str, fingerprints))})")


def _fingerprint_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
