"""Booking status history and late-arrival reports from the channel message archive.

`messages` are staged like bookings. Delivery is at-least-once, and duplicates share a `message_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import as_date, interval_literal
from lodgemart.operators.ordered import OrderedGroups
from lodgemart.operators.skew import find_hot_keys

# The lookback lengths to compare, in days.
LOOKBACK_CANDIDATES = (0, 1, 2, 3, 7, 14)


def status_periods(messages: DataFrame) -> DataFrame:
    """Return one row per booking and contiguous status period, based on event time rather than arrival time."""
    order_cols = ["updated_at", "message_id"]
    events = messages.select("booking_id", *order_cols, "booking_status").dropna(
        subset=["booking_id", "updated_at"]
    )
    by_booking = OrderedGroups(
        ["booking_id"], order_cols, find_hot_keys(events, ["booking_id"])
    )

    numbered = by_booking.scan(
        events.distinct().withColumn("one", F.lit(1)), ["booking_status"], weight="one"
    )
    period_starts = numbered.filter(
        "previous IS NULL OR NOT previous.booking_status <=> booking_status"
    )
    period_starts = period_starts.select(
        *events.columns,
        "one",
        F.expr("total - running + 1").alias("messages_from_here"),
    )
    return by_booking.scan(
        period_starts, ["updated_at", "messages_from_here"], weight="one"
    ).selectExpr(
        "booking_id",
        "int(running) AS period_no",
        "booking_status",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "messages_from_here - coalesce(next.messages_from_here, 0) AS messages",
    )


def count_lookback_misses(
    messages: DataFrame, lookback_days: Sequence[int] = LOOKBACK_CANDIDATES
) -> DataFrame:
    """Count the messages and bookings that a daily incremental load would miss for each lookback length."""
    arrivals = messages.select(
        "message_id",
        "booking_id",
        "updated_at",
        as_date("received_at").alias("load_day"),
    )
    # One row per calendar day regardless of volume, so an unpartitioned window and a broadcast are safe.
    prior_days_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_max = arrivals.groupBy("load_day").agg(F.max("updated_at").alias("newest"))
    watermarks = daily_max.select(
        "load_day", F.max("newest").over(prior_days_window).alias("mark")
    )

    def is_missed(days: int) -> Column:
        updated_at = F.col("updated_at")
        watermark = F.col("mark")
        return watermark.isNotNull() & (
            updated_at.isNull()
            | (updated_at < watermark - interval_literal(timedelta(days=days)))
        )

    def summarize_lookback(days: int) -> Column:
        missed = F.col(f"missed_{days}")
        return F.struct(
            F.lit(days).alias("lookback_days"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
            F.coalesce(F.sum(missed), F.lit(0)).alias("missed_messages"),
            F.count(F.when(missed > 0, F.col("booking_id"))).alias("missed_bookings"),
        )

    per_booking = (
        arrivals.distinct()
        .join(F.broadcast(watermarks), "load_day")
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(is_missed(days)).alias(f"missed_{days}")
                for days in lookback_days
            ),
        )
    )
    return per_booking.agg(
        F.array(*map(summarize_lookback, lookback_days)).alias("outcomes")
    ).select(F.inline("outcomes"))
