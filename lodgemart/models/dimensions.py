"""The four dimension tables. Each is fully rebuilt on every run, with stable hashed surrogate keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.columns import surrogate_key
from lodgemart.functions.dates import DateRange, date_key, day_of_week, is_weekend
from lodgemart.functions.money import rate_or_zero
from lodgemart.models.listings import LISTING_SCD_CONFIG
from lodgemart.operators.history import backdate_first_version, parse_deleted_flag
from lodgemart.operators.intervals import date_spine
from lodgemart.operators.joins import lookup_join

CALENDAR = DateRange(date(2020, 1, 1), date(2029, 12, 31))


def property_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 property dimension: one row per listing version, including tombstones.

    The surrogate key hashes the id and the backdated `valid_from`, so later captures never change it. An open
    tombstone is flagged as both current and deleted.
    """
    return backdate_first_version(history, LISTING_SCD_CONFIG).select(
        surrogate_key("property_id", "valid_from").alias("property_key"),
        "property_id",
        *LISTING_SCD_CONFIG.checked,
        "valid_from",
        "valid_to",
        LISTING_SCD_CONFIG.is_open().alias("is_current"),
        parse_deleted_flag("is_deleted").alias("is_deleted"),
    )


def get_current_listings(dim_property: DataFrame) -> DataFrame:
    """Return the current version of each non-deleted listing, including inactive ones."""
    return dim_property.filter("is_current AND NOT is_deleted")


def channel_dimension(channels: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Build the channel dimension: one row per staged channel, with missing fee rates defaulting to 0."""
    return lookup_join(channels, fee_rates, ["channel_code"]).select(
        surrogate_key("channel_code").alias("channel_key"),
        "channel_code",
        "channel_name",
        rate_or_zero("fee_rate").alias("fee_rate"),
    )


def guest_dimension(guests: DataFrame) -> DataFrame:
    """Build the guest dimension: one row per staged guest.

    No history is kept, so a guest erased from the source is also removed from the warehouse.
    """
    return guests.select(
        surrogate_key("guest_id").alias("guest_key"),
        "guest_id",
        "full_name",
        "email",
        "country",
    )


def date_dimension(spark: SparkSession, days: DateRange = CALENDAR) -> DataFrame:
    """Build the date dimension: one row per date in `days`."""
    date_col = "calendar_date"
    return date_spine(spark, days, date_col).select(
        date_key(date_col).alias("date_key"),
        date_col,
        F.year(date_col).alias("year"),
        F.month(date_col).alias("month"),
        F.dayofmonth(date_col).alias("day_of_month"),
        day_of_week(date_col).alias("day_of_week"),
        is_weekend(day_of_week(date_col)).alias("is_weekend"),
    )
