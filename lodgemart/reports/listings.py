"""Listing history reports: point-in-time snapshots, change logs and stays at unavailable listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.models.bookings import stays
from lodgemart.models.listings import LISTING_SCD_CONFIG
from lodgemart.operators.compare import differing_fields
from lodgemart.operators.history import versions_as_of, with_previous_version
from lodgemart.operators.joins import point_in_time_join


def as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return a snapshot of the listings that existed in the source at each timestamp."""
    versions = versions_as_of(history, timestamps, LISTING_SCD_CONFIG)
    return versions.select(
        "as_of",
        "property_id",
        *LISTING_SCD_CONFIG.checked,
        LISTING_SCD_CONFIG.is_open().alias("is_current"),
    )


def change_log(history: DataFrame) -> DataFrame:
    """Return one event per version (listed, changed, delisted or relisted), with the columns that changed."""
    is_first_version = F.col("previous").isNull()
    change_kind = (
        F.when(is_first_version, "listed")
        .when(F.col("is_deleted"), "delisted")
        .when(F.col("previous.is_deleted"), "relisted")
        .otherwise("changed")
    )
    changed_columns = F.when(is_first_version, "").otherwise(
        differing_fields("previous", "present", LISTING_SCD_CONFIG.checked)
    )
    version_pairs = with_previous_version(history, LISTING_SCD_CONFIG).withColumn(
        "present", F.struct(*LISTING_SCD_CONFIG.checked)
    )
    return version_pairs.select(
        "property_id",
        F.col("valid_from").alias("changed_at"),
        change_kind.alias("change_kind"),
        changed_columns.alias("changed_columns"),
        F.col("previous.nightly_rate").alias("old_rate"),
        F.col("nightly_rate").alias("new_rate"),
    )


def rate_changes(history: DataFrame) -> DataFrame:
    """Return changes between non-null nightly rates, excluding delisting and relisting events."""
    changes = change_log(history).filter(
        "change_kind = 'changed' AND old_rate <> new_rate"
    )
    return changes.select("property_id", "changed_at", "old_rate", "new_rate")


def stays_while_unlisted(bookings: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Return stays that may not be honoured because their listing is delisted or inactive at check-in."""
    unlisted_versions = dim_property.filter("is_deleted OR status = 'inactive'")
    reason = (
        F.when(F.col("is_deleted"), "delisted").otherwise("inactive").alias("reason")
    )
    dim_cols = ["property_key", reason]
    unlisted_stays = point_in_time_join(
        stays(bookings),
        unlisted_versions,
        "property_id",
        "check_in_date",
        dim_cols,
        "inner",
    )
    return unlisted_stays.selectExpr(
        "booking_id",
        "property_id",
        "check_in_date AS check_in",
        "gross_amount",
        "property_key",
        "reason",
    )
