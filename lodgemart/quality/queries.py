"""Standalone data quality and diagnostic queries over a directory of source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.columns import lower_case
from lodgemart.models.bookings import OCCUPANCY_WINDOW, enrich_bookings
from lodgemart.models.facts import Dimensions, build_booking_fact
from lodgemart.models.on_demand import LazyModels
from lodgemart.models.staging import stage_bookings
from lodgemart.quality import suite
from lodgemart.quality.diagnostics import (
    check_freshness,
    find_unmatched_lookups,
    profile_columns,
    summarize_duplicate_keys,
)
from lodgemart.quality.inspection import validate_sources
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import Sources, read_source

# As-of times: the morning of the build, and both sides of the warn and error thresholds for a midnight load.
FRESHNESS_INSTANTS = (
    datetime(2026, 7, 1, 6),
    datetime(2026, 7, 1, 12),
    datetime(2026, 7, 1, 12, 0, 1),
    datetime(2026, 7, 2),
    datetime(2026, 7, 2, 0, 0, 1),
)


def _union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each one's name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def dq_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the failure count of every declared check on the unmodified sources."""
    return validate_sources(Sources.today(spark, source_dir), OCCUPANCY_WINDOW).report


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the booking source's freshness status at each of `FRESHNESS_INSTANTS`."""
    return check_freshness(
        read_source(spark, source_dir, "raw_bookings"), "updated_at", FRESHNESS_INSTANTS
    )


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged bookings with a null booking ID, property ID or channel code, one row per violation."""
    relations = {"stg_bookings": LazyModels(spark, source_dir).bookings}
    checks = (suite.HAS_BOOKING_ID, suite.HAS_PROPERTY, suite.HAS_CHANNEL)
    return _union_with_label(
        "column_name", {check.column: check.violations(relations) for check in checks}
    )


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's duplicate natural keys, distinguishing exact duplicates from conflicting rows."""
    models = LazyModels(spark, source_dir)
    keys = {
        "raw_bookings": "booking_id",
        "raw_guests": "guest_id",
        "raw_channels": lower_case("channel_code"),
    }
    null_captured_at = F.lit(None).cast("timestamp_ntz").alias("captured_at")
    duplicates = {
        name: summarize_duplicate_keys(models.source(name), key).select(
            null_captured_at, "*"
        )
        for name, key in keys.items()
    }
    duplicates["property_captures"] = summarize_duplicate_keys(
        models.source("property_captures"), "property_id", ["captured_at"]
    )
    return _union_with_label("relation", duplicates)


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unknown booking statuses and their row counts."""
    return suite.KNOWN_STATUS.violations(
        {"stg_bookings": LazyModels(spark, source_dir).bookings}
    )


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return foreign keys in the previous build's booking fact that are missing from the current dimensions."""
    previous = Sources.previous(spark, source_dir)
    current_dimensions = Dimensions.derived_from(Sources.today(spark, source_dir))
    enriched = enrich_bookings(stage_bookings(previous.bookings), previous.fee_rates)
    fact = build_booking_fact(enriched, Dimensions.derived_from(previous))
    checks = {check.column: check for check in suite.BOOKING_FOREIGN_KEYS}
    relations = {
        "fct_bookings": materialize(fact.select("booking_id", *checks)),
        **current_dimensions.by_name(),
    }
    orphans = {
        column: check.violations(relations).select(
            "booking_id", F.col(column).cast("string").alias("key_value")
        )
        for column, check in checks.items()
    }
    return _union_with_label("column_name", orphans).select(
        "booking_id", "column_name", "key_value"
    )


def dq_stay_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bookings whose check-out date is on or before their check-in date."""
    invalid_stays = suite.STAY_ORDER.violations(
        {"stg_bookings": LazyModels(spark, source_dir).bookings}
    )
    return invalid_stays.select("booking_id", "check_in_date", "check_out_date")


def dq_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bookings that would be loaded into the fact table with negative net revenue."""
    violations = suite.NON_NEGATIVE_NET.violations(
        {"fct_bookings": LazyModels(spark, source_dir).priced_bookings}
    )
    return violations.select("booking_id", "net_revenue")


def unresolved_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lookup keys with no matching dimension row or fee rate, with their booking count and gross amount."""
    return find_unmatched_lookups(Sources.today(spark, source_dir))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the booking, guest and listing sources."""
    tables = ("raw_bookings", "raw_guests", "property_captures")
    return _union_with_label(
        "relation",
        {
            table: profile_columns(read_source(spark, source_dir, table))
            for table in tables
        },
    )
