"""Source diagnostics: freshness, duplicate keys, column profiles and unmatched lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodgemart.functions.columns import ColumnOrName, as_column
from lodgemart.functions.dates import interval_literal, instant
from lodgemart.functions.money import sum_money
from lodgemart.models.dimensions import date_dimension
from lodgemart.models.staging import stage_bookings, stage_channels
from lodgemart.sources.tables import Sources

# Freshness thresholds, measured from a source's latest update.
WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)


def freshness_status(
    age: Column,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> Column:
    """Classify the time since the latest update as 'pass', 'warn' or 'error'. A null age is an error."""
    return (
        F.when(age <= interval_literal(warn_after), "pass")
        .when(age <= interval_literal(error_after), "warn")
        .otherwise("error")
    )


def check_freshness(
    source: DataFrame,
    timestamp_col: str,
    as_of_times: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the latest update's age and freshness status at each as-of time. Never reads the system clock."""
    latest_update = source.agg(F.max(timestamp_col).alias("newest"))
    age = F.col("as_of") - F.col("newest")
    return latest_update.select(
        F.explode(F.array(*map(instant, as_of_times))).alias("as_of"), "newest"
    ).withColumns(
        {
            "age_seconds": age.cast("decimal(20,6)").cast("double"),
            "status": freshness_status(age, warn_after, error_after),
        }
    )


def summarize_duplicate_keys(
    source: DataFrame, key: ColumnOrName, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return row counts for each duplicated non-null `key_value`. `distinct_rows` is 1 for exact duplicates."""
    keyed = source.withColumn("key_value", as_column(key)).filter(
        "key_value IS NOT NULL"
    )
    distinct_row_counts = keyed.groupBy(*keyed.columns).count()
    key_counts = distinct_row_counts.groupBy(*group_cols, "key_value").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter("row_count > 1")


def profile_columns(source: DataFrame) -> DataFrame:
    """Return exact null and distinct counts per column, plus empty and padded counts and max length for strings."""
    value, row_count = F.col("value"), F.col("count")
    unpivoted = source.select(
        F.posexplode(F.array(*(F.col(name).cast("string") for name in source.columns)))
    )
    value_counts = (
        unpivoted.toDF("position", "value").groupBy("position", "value").count()
    )
    # Add a zero-count null row per column so that an empty table's columns still appear in the result.
    placeholders = source.sparkSession.range(
        len(source.columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0L")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    position = F.col("position")
    is_string = F.lit(
        [isinstance(field.dataType, StringType) for field in source.schema]
    )[position]
    metrics = {
        "column_name": F.lit(source.columns)[position],
        "row_count": F.sum(row_count),
        "null_count": count_rows_where(value.isNull()),
        "distinct_count": F.count(value),
        "empty_count": F.when(is_string, count_rows_where(value == "")),
        "padded_count": F.when(
            is_string, count_rows_where(value.startswith(" ") | value.endswith(" "))
        ),
        "max_length": F.when(is_string, F.max(F.length(value))),
    }
    profile = (
        value_counts.union(placeholders)
        .groupBy(position)
        .agg(*(m.alias(name) for name, m in metrics.items()))
    )
    return profile.drop("position")


def find_unmatched_lookups(sources: Sources) -> DataFrame:
    """Return booking lookup keys with no matching listing, guest, channel, fee rate or calendar date.

    A failed lookup produces a null key or a zero channel fee, which passes every declared check, so this
    reports the affected booking count and gross amount. Bookings are aggregated per key before any join.
    """
    calendar = date_dimension(sources.bookings.sparkSession)
    lookups = {
        "property": ("property_id", sources.captures.select("property_id")),
        "guest": ("guest_id", sources.guests.select("guest_id")),
        "channel": (
            "channel_code",
            stage_channels(sources.channels).select("channel_code"),
        ),
        "fee": ("channel_code", sources.fee_rates.select("channel_code")),
        "date": (
            "check_in_date",
            calendar.select(F.col("calendar_date").alias("check_in_date")),
        ),
    }

    def tag_value(name: str, column: str) -> list[Column]:
        return [
            F.lit(name).alias("lookup_name"),
            F.col(column).cast("string").alias("missing_value"),
        ]

    lookup_keys = F.array(
        *(F.struct(*tag_value(name, column)) for name, (column, _) in lookups.items())
    )
    known_keys = reduce(
        DataFrame.union,
        (df.select(*tag_value(name, column)) for name, (column, df) in lookups.items()),
    )
    join_keys = ["lookup_name", "missing_value"]
    unpivoted = stage_bookings(sources.bookings).select(
        F.inline(lookup_keys), "gross_amount"
    )
    totals = unpivoted.groupBy(*join_keys).agg(
        F.count("*").alias("bookings"), sum_money("gross_amount").alias("gross_amount")
    )
    return totals.join(known_keys.distinct(), join_keys, "left_anti")
