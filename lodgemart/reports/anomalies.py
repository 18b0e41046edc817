"""Anomalies that data quality checks don't catch: double bookings and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.models.bookings import get_paid_stays, stays
from lodgemart.operators.allocation import allocate_intervals
from lodgemart.operators.intervals import count_overlaps
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.ordered import lower_median

_STAY_COLUMNS = ["booking_id", "property_id", "check_in", "check_out"]


def _get_occupying_stays(bookings: DataFrame) -> DataFrame:
    """Return stays that occupy a property for at least one night. A stay may have multiple rows."""
    renamed = stays(bookings).withColumnsRenamed(
        {"check_in_date": "check_in", "check_out_date": "check_out"}
    )
    return renamed.filter(
        "booking_id IS NOT NULL AND property_id IS NOT NULL AND check_out > check_in"
    )


def find_overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Return stays that overlap others at the same property, with their overlap counts."""
    stays_df = _get_occupying_stays(bookings)
    overlap_counts = count_overlaps(
        stays_df.select(*_STAY_COLUMNS).distinct(),
        "property_id",
        "check_in",
        "check_out",
        keys_from=stays_df,
    )
    return overlap_counts.withColumnRenamed("overlaps", "overlapping_stays")


def resolve_overlaps(bookings: DataFrame) -> DataFrame:
    """Allocate nights first come, first served and return every stay with a `kept` flag.

    Rejected stays don't block other stays. Stays with a null `created_at` have the lowest priority.
    """
    stays_df = _get_occupying_stays(bookings).select(*_STAY_COLUMNS, "created_at")
    # If a stay has duplicate rows, the earliest sets its priority and the rest are rejected.
    priority_order = [
        F.col("created_at").isNull(),
        "created_at",
        "booking_id",
        "check_in",
        "check_out",
    ]
    allocated = allocate_intervals(
        stays_df, "property_id", "check_in", "check_out", priority_order
    )
    flagged = allocated.withColumn("kept", F.lit(True)).unionByName(
        stays_df.withColumn("kept", F.lit(False))
    )
    return flagged.groupBy(*_STAY_COLUMNS).agg(F.bool_or("kept").alias("kept"))


def find_price_outliers(bookings: DataFrame, factor: int = 3) -> DataFrame:
    """Return stays whose nightly price is more than `factor` times above or below their property's median."""
    prices = (
        get_paid_stays(bookings)
        .filter("property_id IS NOT NULL")
        .select("booking_id", "property_id", "nightly_price")
    )
    medians = lower_median(prices, ["property_id"], "nightly_price").withColumnRenamed(
        "median", "median_price"
    )
    price = F.col("nightly_price")
    median = F.col("median_price")
    is_outlier = (price > median * factor) | (price * factor < median)
    return lookup_join(
        prices,
        medians,
        ["property_id"],
        "inner",
        condition=is_outlier,
        spread_by=["booking_id"],
    )
