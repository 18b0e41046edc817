"""Quarantine source rows that would fail a data quality check, so that a build can continue with the valid rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import lower_case
from lodgemart.functions.money import amount_or_zero
from lodgemart.models.bookings import with_measures
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.dedupe import REASON_COLUMN, KeyedRows
from lodgemart.quality.suite import booking_rule_violations


class QuarantineSplit(NamedTuple):
    """Raw rows split into those to load and those to quarantine. Each rejected row has a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def sift_by_key(raw: DataFrame, key: str) -> QuarantineSplit:
    """Drop exact duplicates, then reject rows whose key is null or still not unique."""
    keyed_rows = KeyedRows.of(raw, [key])
    return QuarantineSplit(keyed_rows.accepted(), keyed_rows.rejected())


def sift_channels(raw: DataFrame) -> QuarantineSplit:
    """Deduplicate and validate channels by lowercase channel code, the join key used by bookings."""
    split = sift_by_key(raw.withColumn("_code", lower_case("channel_code")), "_code")
    return QuarantineSplit(*(df.drop("_code") for df in split))


def with_rule_violations(raw: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Add a `reason` column to raw bookings or messages, listing the booking rules each row violates."""
    enriched = with_measures(
        stage_bookings(raw.withColumn("_raw", F.struct("*"))), fee_rates
    )
    return enriched.select("_raw.*", booking_rule_violations().alias(REASON_COLUMN))


def sift_bookings(raw: DataFrame, fee_rates: DataFrame) -> QuarantineSplit:
    """Deduplicate and validate bookings by id, then reject those that violate a booking rule."""
    key_split = sift_by_key(raw, "booking_id")
    flagged = with_rule_violations(key_split.accepted, fee_rates)
    is_valid = F.col(REASON_COLUMN) == ""
    return QuarantineSplit(
        flagged.filter(is_valid).drop(REASON_COLUMN),
        key_split.rejected.unionByName(flagged.filter(~is_valid)),
    )


def reconcile_bookings(raw: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Return row counts and gross amounts by disposition: 'loaded', a quarantine reason, or 'copy' (duplicate).

    The results sum to the source totals, accounting for every difference between the source and the booking fact.
    """
    split = sift_bookings(raw, fee_rates)
    classified = split.rejected.unionByName(
        split.accepted.withColumn(REASON_COLUMN, F.lit("loaded"))
    )
    # Derive the duplicate totals by subtracting the accepted and rejected rows from the source.
    entries = classified.selectExpr(
        f"stack(2, {REASON_COLUMN}, 1, 'copy', -1) AS (disposition, sign)",
        "gross_amount",
    )
    all_entries = entries.union(raw.selectExpr("'copy'", "1", "gross_amount"))
    amount = amount_or_zero(F.sum(F.col("gross_amount") * F.col("sign")))
    totals = all_entries.groupBy("disposition").agg(
        F.sum("sign").alias("row_count"), amount.alias("gross_amount")
    )
    return totals.filter("row_count > 0")
