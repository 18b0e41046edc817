"""Staging models: cast types, standardize column names and normalize case, with one row per source row.

Nothing is trimmed, filtered or deduplicated, so data quality checks still see what the source sent. Columns
outside the declared schema, such as a message id or a capture time, pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgemart.functions.columns import lower_case, upper_case
from lodgemart.sources import schemas
from lodgemart.sources.tables import cast_to_schema


def stage_bookings(raw: DataFrame) -> DataFrame:
    """Stage bookings, lowercasing channel and status and uppercasing currency."""
    normalized = {
        "channel": lower_case("channel"),
        "status": lower_case("status"),
        "currency": upper_case("currency"),
    }
    renames = {
        "channel": "channel_code",
        "status": "booking_status",
        "check_in": "check_in_date",
        "check_out": "check_out_date",
    }
    return (
        cast_to_schema(raw, schemas.BOOKINGS)
        .withColumns(normalized)
        .withColumnsRenamed(renames)
    )


def stage_properties(raw: DataFrame) -> DataFrame:
    """Stage listings, lowercasing status. City keeps its original case."""
    typed = cast_to_schema(raw, schemas.PROPERTIES)
    return typed.withColumn("status", lower_case("status")).withColumnRenamed(
        "name", "property_name"
    )


def stage_guests(raw: DataFrame) -> DataFrame:
    """Stage guests, lowercasing email and uppercasing country."""
    return cast_to_schema(raw, schemas.GUESTS).withColumns(
        {"email": lower_case("email"), "country": upper_case("country")}
    )


def stage_channels(raw: DataFrame) -> DataFrame:
    """Stage channels, lowercasing the channel code."""
    return cast_to_schema(raw, schemas.CHANNELS).withColumn(
        "channel_code", lower_case("channel_code")
    )
