"""The data quality checks that define the warehouse's guarantees to its consumers."""

from __future__ import annotations

from pyspark.sql import Column

from lodgemart.functions.columns import concat_matching_names
from lodgemart.models.bookings import BOOKING_STATUSES
from lodgemart.quality.checks import (
    AcceptedValues,
    Check,
    Relationship,
    RowRule,
    Unique,
    not_null,
)


def primary_key_checks(
    relation: str, column: str, is_long: bool = False
) -> tuple[Check, Check]:
    """Return the not-null and uniqueness checks for a primary key column."""
    return not_null(relation, column), Unique(relation, column, is_long)


HAS_BOOKING_ID = not_null("stg_bookings", "booking_id")
HAS_PROPERTY = not_null("stg_bookings", "property_id")
HAS_CHANNEL = not_null("stg_bookings", "channel_code")
KNOWN_STATUS = AcceptedValues("stg_bookings", "booking_status", BOOKING_STATUSES)
STAY_ORDER = RowRule(
    "stg_bookings", "check_out_date", "stay_order", "check_out_date <= check_in_date"
)
NON_NEGATIVE_NET = RowRule(
    "fct_bookings", "net_revenue", "non_negative", "net_revenue < 0"
)

BOOKING_FACT_KEY = primary_key_checks("fct_bookings", "booking_id")
BOOKING_FOREIGN_KEYS = (
    Relationship("fct_bookings", "property_key", "dim_property", "property_key"),
    Relationship("fct_bookings", "channel_key", "dim_channel", "channel_key"),
    Relationship("fct_bookings", "guest_key", "dim_guest", "guest_key"),
    Relationship("fct_bookings", "check_in_date_key", "dim_date", "date_key"),
)

SUITE = (
    # Sources. Only the latest listing capture is checked.
    *primary_key_checks("raw_bookings", "booking_id"),
    *primary_key_checks("property_captures", "property_id"),
    *primary_key_checks("raw_guests", "guest_id"),
    *primary_key_checks("raw_channels", "channel_code"),
    # Staging and business logic
    HAS_BOOKING_ID,
    Unique("stg_bookings", "booking_id"),
    HAS_PROPERTY,
    HAS_CHANNEL,
    KNOWN_STATUS,
    STAY_ORDER,
    *primary_key_checks("stg_properties", "property_id"),
    *primary_key_checks("stg_guests", "guest_id"),
    *primary_key_checks("stg_channels", "channel_code"),
    *primary_key_checks("bookings_enriched", "booking_id"),
    # Dimensions
    *primary_key_checks("dim_property", "property_key"),
    not_null("dim_property", "property_id"),
    *primary_key_checks("dim_channel", "channel_key"),
    *primary_key_checks("dim_channel", "channel_code"),
    *primary_key_checks("dim_guest", "guest_key"),
    *primary_key_checks("dim_date", "date_key"),
    # Facts
    *primary_key_checks("fct_bookings", "booking_key", is_long=True),
    *BOOKING_FACT_KEY,
    *BOOKING_FOREIGN_KEYS,
    AcceptedValues("fct_bookings", "booking_status", BOOKING_STATUSES),
    NON_NEGATIVE_NET,
    *primary_key_checks("fct_occupancy_daily", "occupancy_key", is_long=True),
    Relationship("fct_occupancy_daily", "property_key", "dim_property", "property_key"),
    Relationship("fct_occupancy_daily", "date_key", "dim_date", "date_key"),
)

# Row-level booking checks, keyed by the rule name reported for quarantined rows.
BOOKING_RULES = {
    "null_booking_id": HAS_BOOKING_ID,
    "null_property_id": HAS_PROPERTY,
    "null_channel": HAS_CHANNEL,
    "bad_status": KNOWN_STATUS,
    "stay_order": STAY_ORDER,
    "negative_net": NON_NEGATIVE_NET,
}


def booking_rule_violations() -> Column:
    """Return the comma-separated names of violated rules, empty if none. Expects staged bookings with measures."""
    return concat_matching_names(
        {name: check.suspect().isNotNull() for name, check in BOOKING_RULES.items()}
    )
