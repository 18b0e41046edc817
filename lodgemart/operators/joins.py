"""Skew-resistant joins between a large fact table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    unique_column_name,
)
from lodgemart.operators.skew import (
    find_frequent_keys,
    matches_fingerprints,
    get_shuffle_partitions,
)
from lodgemart.sources.scratch import materialize

# Lookup tables up to this size are broadcast even if the session has disabled automatic broadcast joins.
TINY_TABLE_BYTES = 64 * 1024
# Salts are hash-partitioned, so too few buckets would be distributed unevenly across tasks.
MIN_SALT_BUCKETS = 128
# A salted key's lookup rows are replicated once per salt. Less frequent keys are left to Spark's adaptive skew join.
MAX_SALTED_KEYS = 500
# Pushdown filters use an IN list for up to this many values, and a min/max range beyond that.
MAX_IN_LIST_VALUES = 200


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which is based on its input files."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is within the session's broadcast threshold, or `TINY_TABLE_BYTES` if that is larger."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= max(threshold, TINY_TABLE_BYTES)


def materialize_for_broadcast(table: DataFrame) -> DataFrame:
    """Materialize a table that is likely far smaller than its input files, unless it can already be broadcast."""
    return table if fits_broadcast(table) else materialize(table)


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches at least the rows whose non-null `key` is in the small, materialized `keys_df`.

    Unlike a join, it is pushed down to the scan, which can then skip most of a table sorted by that key.
    """
    non_null_keys = keys_df.select(key).dropna()
    values = [
        row[0]
        for row in non_null_keys.distinct().orderBy(key).take(MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= MAX_IN_LIST_VALUES:
        return F.col(key).isin(values)
    return F.col(key).between(values[0], non_null_keys.agg(F.max(key)).first()[0])


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    nulls_match: bool = False,
    spread_by: Sequence[ColumnOrName] = (),
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `facts` with the lookup `table` on `keys` and an optional extra `condition`.

    A small enough table is broadcast, so the facts aren't shuffled. If the fact keys can be broadcast and are
    smaller than the table, as in a small batch, a semi-join first prunes the table to them. A table too large to
    broadcast is shuffle-joined with the frequent fact keys salted: their rows are distributed across tasks by
    input partition and any `spread_by` columns, and only their lookup rows are replicated to each task.

    This requires an extra scan of the facts' key columns. If the facts are expensive to compute, pass a cheaper
    upstream DataFrame as `keys_from`; it must contain all of their keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the table's unmatched rows")
    fact_keys = (facts if keys_from is None else keys_from).select(*keys)
    can_broadcast = fits_broadcast(table)
    is_small_batch = keys_from is not None and estimate_size_bytes(table) > max(
        estimate_size_bytes(fact_keys), TINY_TABLE_BYTES
    )
    if (is_small_batch or not can_broadcast) and fits_broadcast(fact_keys):
        table = _join(
            table,
            F.broadcast(fact_keys.distinct()),
            keys,
            "left_semi",
            None,
            nulls_match,
        )
    if can_broadcast:
        return _join(facts, F.broadcast(table), keys, how, condition, nulls_match)

    is_frequent = matches_fingerprints(
        keys, find_frequent_keys(fact_keys, keys, MAX_SALTED_KEYS)
    )
    salt_col = unique_column_name(facts, "salt")
    salted_facts, replicated_table = _salt(
        facts, table, salt_col, is_frequent, [*keys, *spread_by]
    )
    return _join(
        salted_facts, replicated_table, [*keys, salt_col], how, condition, nulls_match
    ).drop(salt_col)


def _salt(
    facts: DataFrame,
    table: DataFrame,
    name: str,
    is_frequent: Column,
    spread_by: Sequence[ColumnOrName],
) -> tuple[DataFrame, DataFrame]:
    """Salt the facts that have a frequent key, and replicate the matching lookup rows once per salt bucket."""
    num_buckets = max(get_shuffle_partitions(facts), MIN_SALT_BUCKETS)
    # The input partition ID separates even identical rows and, unlike a random number, is stable across retries.
    salt = F.pmod(
        F.spark_partition_id() + F.hash(*spread_by).cast("bigint"), F.lit(num_buckets)
    ).cast("int")
    all_salts = F.sequence(F.lit(0), F.when(is_frequent, num_buckets - 1).otherwise(0))
    salted_facts = facts.withColumn(name, F.when(is_frequent, salt).otherwise(0))
    return salted_facts, table.withColumn(name, F.explode(all_salts))


def _join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    nulls_match: bool,
) -> DataFrame:
    key_aliases = {key: unique_column_name(facts, f"table_{key}") for key in keys}
    key_pairs = [
        (F.col(key), F.col(table_key)) for key, table_key in key_aliases.items()
    ]
    keys_match = all_of(
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    )
    joined = facts.join(
        table.withColumnsRenamed(key_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(*key_aliases.values())


def flag_known(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    name: str,
    *,
    spread_by: Sequence[ColumnOrName],
    keys_from: DataFrame,
) -> DataFrame:
    """Add a boolean column `name` for whether each fact's `key` is in `table`. See `lookup_join` for other arguments.

    A table too large to broadcast is usually missing only a few of the fact keys. These unmatched keys are
    found by shuffling just the key column and are broadcast instead, so the facts aren't shuffled.
    """
    table_keys = table.select(key).distinct()
    fact_keys = keys_from.select(key)
    if not fits_broadcast(table_keys) and not fits_broadcast(fact_keys):
        unmatched_keys = materialize(
            fact_keys.dropna().distinct().join(table_keys, key, "left_anti")
        )
        if fits_broadcast(unmatched_keys):
            joined = _join(
                facts,
                F.broadcast(unmatched_keys.withColumn(name, F.lit(False))),
                [key],
                "left",
                None,
                False,
            )
            return joined.withColumn(name, F.coalesce(name, F.col(key).isNotNull()))
    joined = lookup_join(
        facts,
        table_keys.withColumn(name, F.lit(True)),
        [key],
        spread_by=spread_by,
        keys_from=keys_from,
    )
    return joined.withColumn(name, F.col(name).isNotNull())


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: ColumnOrName,
    columns: Sequence[ColumnOrName],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `columns` from the version of `key` that was valid at each fact's `event_time`.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), or indefinitely if that is null.
    A date is treated as the start of that day. Versions of a key must not overlap. Each fact is compared only
    with the versions of its own key, of which there is at most one per capture of the source.
    """
    table = versions.select(
        key,
        *columns,
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    event_ts = as_column(event_time).cast("timestamp_ntz")
    is_valid = (event_ts >= F.col("_from")) & (
        F.col("_to").isNull() | (event_ts < F.col("_to"))
    )
    joined = lookup_join(
        facts,
        table,
        [key],
        how,
        condition=is_valid,
        spread_by=[event_time],
        keys_from=keys_from,
    )
    return joined.drop("_from", "_to")
