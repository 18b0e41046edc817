"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Placeholder for nulls in a hashed key; concat_ws skips nulls, which would make distinct keys collide.
NULL_TOKEN = "<null>"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name, prefixed with enough underscores to avoid colliding with any column of `df`."""
    return (
        unique_column_name(df, f"_{name}")
        if f"_{name}".lower() in map(str.lower, df.columns)
        else f"_{name}"
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules. Plain `lower` follows the JVM locale, which may turn I into a dotless i."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: ColumnOrName) -> Column:
    """Uppercase using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns, cast to strings and joined by dashes.

    Hashing needs no sequence or lookup, so keys are deterministic across runs and executors.
    """
    key_parts = (
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_TOKEN))
        for column in columns
    )
    return F.md5(F.concat_ws("-", *key_parts))
