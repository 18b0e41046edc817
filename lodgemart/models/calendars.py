"""Occupancy at listing-month grain, with days encoded as bitmasks.

This holds the same information as the daily fact in about 1/30 of the rows, at the grain most reports need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange
from lodgemart.functions.day_masks import count_days, mask_between
from lodgemart.models.bookings import OCCUPANCY_WINDOW, build_stay_spans
from lodgemart.models.dimensions import get_current_listings
from lodgemart.operators.intervals import build_monthly_spans, split_by_month

LISTING_MONTH_KEYS = ["property_id", "month"]


def covered_days_mask(condition: Column | None = None) -> Column:
    """Aggregate one month's spans into a bitmask of covered days, optionally filtered by `condition`."""
    span_mask = mask_between("first_day", "last_day")
    return F.bit_or(
        span_mask if condition is None else F.when(condition, span_mask).otherwise(0)
    )


def build_monthly_occupancy_masks(
    bookings: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Build the `occupied` bitmask for each property and month with a stay.

    As in the daily fact, stays with a null booking id are ignored.
    """
    monthly_spans = split_by_month(
        build_stay_spans(bookings.filter("booking_id IS NOT NULL"), window)
    )
    return monthly_spans.groupBy(*LISTING_MONTH_KEYS).agg(
        covered_days_mask().alias("occupied")
    )


def count_nights_per_month(
    bookings: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Count occupied `nights` per non-null property id and month, including stays with a null booking id."""
    monthly_spans = split_by_month(
        build_stay_spans(bookings.filter("property_id IS NOT NULL"), window)
    )
    return monthly_spans.groupBy(*LISTING_MONTH_KEYS).agg(
        count_days(covered_days_mask()).alias("nights")
    )


def with_occupancy(listing_months: DataFrame, occupancy_masks: DataFrame) -> DataFrame:
    """Left join the output of `build_monthly_occupancy_masks` on property and month, filling missing masks with 0."""
    # Spark's size estimates ignore generated rows, so without the hint it might broadcast the larger side.
    return listing_months.join(
        occupancy_masks.hint("merge"), LISTING_MONTH_KEYS, "left"
    ).fillna({"occupied": 0})


def build_listing_months(
    dim_property: DataFrame, occupancy_masks: DataFrame, days: DateRange
) -> DataFrame:
    """Build one span per current listing and month in `days`, with `available` and `occupied` bitmasks."""
    listing_months = build_monthly_spans(get_current_listings(dim_property), days)
    return with_occupancy(listing_months, occupancy_masks).withColumn(
        "available", mask_between("first_day", "last_day")
    )
