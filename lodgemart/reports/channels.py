"""Revenue, fee and cancellation reports by distribution channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import as_date, month_label, month_of
from lodgemart.functions.money import (
    MONEY_TOTAL_TYPE,
    amount_or_zero,
    safe_divide,
    sum_money,
)
from lodgemart.models.bookings import STAY_STATUSES, stays, with_measures
from lodgemart.operators.joins import lookup_join

# Lower bounds of the lead time bands, in days between booking and check-in.
LEAD_TIME_BANDS = (0, 7, 30, 90, 180)


def revenue_per_channel(priced_bookings: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate stays and net revenue by channel name (not code), highest revenue first. Drops unknown codes."""
    per_code = (
        stays(priced_bookings)
        .groupBy("channel_code")
        .agg(F.count("*").alias("stays"), F.sum("net_revenue").alias("net"))
    )
    joined = lookup_join(
        per_code,
        channels.select("channel_code", "channel_name").distinct(),
        ["channel_code"],
        "inner",
    )
    per_name = joined.groupBy("channel_name").agg(
        F.sum("stays").alias("bookings"), sum_money("net").alias("net_revenue")
    )
    return per_name.orderBy(F.desc_nulls_first("net_revenue"))


def monthly_mix(priced_bookings: DataFrame) -> DataFrame:
    """Return stay counts and net revenue per channel and check-in month, with their shares of the monthly totals."""
    dated_stays = stays(priced_bookings).filter("check_in_date IS NOT NULL")
    channel_totals = dated_stays.groupBy(
        month_of("check_in_date").alias("month"), "channel_code"
    ).agg(F.count("*").alias("bookings"), sum_money("net_revenue").alias("net_revenue"))
    month_window = Window.partitionBy("month")
    return channel_totals.withColumns(
        {
            "booking_share": safe_divide(
                "bookings", F.sum("bookings").over(month_window)
            ),
            "revenue_share": safe_divide(
                "net_revenue", F.sum("net_revenue").over(month_window)
            ),
        }
    ).withColumn("month", month_label("month"))


def fee_statement(priced_bookings: DataFrame) -> DataFrame:
    """Return gross, fee and net totals per channel, currency and check-out month for payout reconciliation.

    Fee and net are rounded separately for each stay; `rounding_gap` is their sum minus the gross amount.
    """
    sums = (
        sum_money(name).alias(name)
        for name in ("gross_amount", "channel_fee", "net_revenue")
    )
    return (
        stays(priced_bookings)
        .groupBy("channel_code", "currency", month_of("check_out_date").alias("month"))
        .agg(F.count("*").alias("bookings"), *sums)
        .withColumn("month", month_label("month"))
        .withColumn(
            "rounding_gap",
            F.expr("channel_fee + net_revenue - gross_amount").cast(MONEY_TOTAL_TYPE),
        )
    )


def repricing_effect(priced_bookings: DataFrame, new_fee_rates: DataFrame) -> DataFrame:
    """Compare the net revenue of stays under the current and new fee rates, per channel and check-in year."""
    baseline = (
        stays(priced_bookings).drop("fee_rate").withColumnRenamed("net_revenue", "old")
    )
    repriced = with_measures(baseline, new_fee_rates).withColumnRenamed(
        "net_revenue", "new"
    )
    return repriced.groupBy("channel_code", F.year("check_in_date").alias("year")).agg(
        F.count("*").alias("bookings"),
        F.count_if(F.col("old") != F.col("new")).alias("repriced_bookings"),
        sum_money("old").alias("old_net_revenue"),
        sum_money("new").alias("new_net_revenue"),
    )


def cancellations_by_lead_time(
    bookings: DataFrame, bands: Sequence[int] = LEAD_TIME_BANDS
) -> DataFrame:
    """Summarize cancellations by channel and lead time band. Excludes pending bookings, which have no outcome yet."""
    lead_days = F.datediff("check_in_date", as_date("created_at"))
    band = F.coalesce(
        *(F.when(lead_days >= start, start) for start in sorted(bands, reverse=True))
    )
    eligible = bookings.filter(
        F.col("booking_status").isin(*STAY_STATUSES, "cancelled")
        & (lead_days >= min(bands))
    )
    is_cancelled = F.col("booking_status") == "cancelled"
    return eligible.groupBy("channel_code", band.alias("lead_from")).agg(
        F.count("*").alias("bookings"),
        F.count_if(is_cancelled).alias("cancelled"),
        safe_divide(F.count_if(is_cancelled), F.count("*")).alias("cancellation_rate"),
        amount_or_zero(F.sum(F.when(is_cancelled, F.col("gross_amount")))).alias(
            "cancelled_gross"
        ),
    )
