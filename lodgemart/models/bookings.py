"""Revenue measures and occupied nights for bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange, in_date_range
from lodgemart.functions.money import (
    channel_fee,
    net_revenue,
    price_per_night,
    rate_or_zero,
)
from lodgemart.operators.intervals import expand_days, split_by_month, to_spans
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.skew import (
    find_frequent_keys,
    matches_fingerprints,
    repartition_for_explode,
)

# All valid booking statuses, and the subset that counts toward occupancy and revenue.
BOOKING_STATUSES = ("confirmed", "cancelled", "pending", "completed")
STAY_STATUSES = ("confirmed", "completed")

# Occupancy reporting window for the standard queries. Builds and streams take their window as an argument.
OCCUPANCY_WINDOW = DateRange(date(2024, 1, 1), date(2026, 12, 31))


def with_measures(bookings: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Add `nights`, `fee_rate`, `channel_fee` and `net_revenue` to staged bookings.

    A missing fee rate defaults to 0. No currency conversion is applied.
    """
    rate = rate_or_zero("fee_rate")
    return lookup_join(
        bookings, fee_rates.select("channel_code", "fee_rate"), ["channel_code"]
    ).withColumns(
        {
            "nights": F.datediff("check_out_date", "check_in_date"),
            "fee_rate": rate,
            "channel_fee": channel_fee("gross_amount", rate),
            "net_revenue": net_revenue("gross_amount", rate),
        }
    )


def enrich_bookings(bookings: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Return staged bookings of every status with their measures, as input to the booking fact."""
    return with_measures(bookings, fee_rates).select(
        "booking_id",
        "property_id",
        "guest_id",
        "channel_code",
        "booking_status",
        "check_in_date",
        "check_out_date",
        "nights",
        "gross_amount",
        "fee_rate",
        "channel_fee",
        "net_revenue",
        "updated_at",
    )


def stays(bookings: DataFrame) -> DataFrame:
    """Filter to confirmed or completed bookings."""
    return bookings.filter(F.col("booking_status").isin(*STAY_STATUSES))


def get_paid_stays(bookings: DataFrame) -> DataFrame:
    """Return stays with at least one night and a positive amount, adding `nights` and `nightly_price`."""
    nights = F.datediff("check_out_date", "check_in_date")
    paid_stays = stays(bookings).filter(
        "check_out_date > check_in_date AND gross_amount > 0"
    )
    return paid_stays.withColumns(
        {"nights": nights, "nightly_price": price_per_night("gross_amount", nights)}
    )


def build_stay_spans(
    bookings: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Return stays with at least one night in the window, adding `first_day` and `last_day` clipped to it.

    The check-out date is exclusive.
    """
    return to_spans(stays(bookings), "check_in_date", "check_out_date", window)


def clipped_stays(bookings: DataFrame, window: DateRange) -> DataFrame:
    """Return stays with at least one night outside the window."""
    is_within_window = in_date_range("check_in_date", window) & in_date_range(
        F.date_sub("check_out_date", 1), window
    )
    return (
        stays(bookings)
        .filter("check_out_date > check_in_date")
        .filter(~is_within_window)
    )


def find_occupied_nights(
    bookings: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Return one row per property and occupied night. Overlapping stays resolve to the lowest booking id."""
    return explode_nights(build_occupied_spans(bookings, window))


def build_occupied_spans(bookings: DataFrame, window: DateRange) -> DataFrame:
    """Split stays at month boundaries and deduplicate the spans, keeping the lowest booking id.

    This leaves at most 496 spans per property and month.
    """
    spans = split_by_month(build_stay_spans(bookings, window))
    return spans.groupBy("property_id", "first_day", "last_day").agg(
        F.min("booking_id").alias("booking_id")
    )


def build_skew_balanced_spans(bookings: DataFrame, window: DateRange) -> DataFrame:
    """Build spans covering the same nights as `build_occupied_spans`, but shuffle and deduplicate only hot keys."""
    is_hot_key = matches_fingerprints(
        ["property_id"], find_frequent_keys(stays(bookings), ["property_id"])
    )
    hot_spans = build_occupied_spans(bookings.filter(is_hot_key), window)
    return hot_spans.union(
        split_by_month(build_stay_spans(bookings.filter(~is_hot_key), window)).select(
            hot_spans.columns
        )
    )


def explode_nights(spans: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Explode occupied spans to one row per property and night, repartitioning first so each property is in one task."""
    nights = expand_days(
        repartition_for_explode(spans, "property_id", min_tasks), "occupied_date"
    )
    return nights.groupBy("property_id", "occupied_date").agg(
        F.min("booking_id").alias("booking_id")
    )
