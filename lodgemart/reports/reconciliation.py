"""Reconciliation reports: booked versus occupied nights, and daily movements in on-the-books revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import (
    DateRange,
    date_literal,
    as_date,
    month_label,
    month_of,
)
from lodgemart.functions.day_masks import count_days
from lodgemart.functions.money import amount_or_zero
from lodgemart.models.bookings import (
    STAY_STATUSES,
    build_stay_spans,
    stays,
    with_measures,
)
from lodgemart.models.calendars import LISTING_MONTH_KEYS, covered_days_mask
from lodgemart.models.dimensions import get_current_listings
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.dedupe import KeyedRows
from lodgemart.operators.intervals import split_by_month
from lodgemart.operators.joins import lookup_join


def reconcile_nights(
    bookings: DataFrame,
    dim_property: DataFrame,
    daily_fact: DataFrame,
    window: DateRange,
) -> DataFrame:
    """Reconcile `booked_nights` against a daily fact table built for `window`, per property with stays.

    Each night is classified as outside the window, overlapping another stay, lacking a current listing, covered only
    by stays without an ID, or occupied. The occupied count comes from the fact table, so the total validates it.
    """
    nights = F.datediff("check_out_date", "check_in_date")
    last_night = F.least(F.date_sub("check_out_date", 1), date_literal(window.last))
    nights_in_window = F.greatest(
        F.datediff(last_night, F.greatest("check_in_date", date_literal(window.first)))
        + 1,
        F.lit(0),
    )
    booked_nights = (
        stays(bookings)
        .filter(nights > 0)
        .select("property_id", nights.alias("nights"), nights_in_window.alias("inside"))
    )
    covered_nights = (
        split_by_month(build_stay_spans(bookings, window))
        .groupBy(*LISTING_MONTH_KEYS)
        .agg(
            count_days(covered_days_mask()).alias("covered"),
            count_days(covered_days_mask(F.col("booking_id").isNotNull())).alias(
                "named"
            ),
        )
    )
    occupied_nights = (
        daily_fact.filter("is_occupied")
        .groupBy("property_key")
        .agg(F.count("*").alias("occupied"))
    )
    listing_occupancy = (
        get_current_listings(dim_property)
        .join(occupied_nights, "property_key", "left")
        .select("property_id", "occupied")
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    combined = booked_nights.unionByName(covered_nights, allowMissingColumns=True)
    combined = combined.unionByName(
        listing_occupancy.withColumn("is_listed", F.lit(True)), allowMissingColumns=True
    )
    is_listed = F.count("is_listed") > 0
    property_totals = combined.groupBy("property_id").agg(
        sum_or_zero("nights").alias("booked_nights"),
        F.count_if(F.col("inside") < F.col("nights")).alias("clipped_stays"),
        (sum_or_zero("nights") - sum_or_zero("inside")).alias("clipped_nights"),
        (sum_or_zero("inside") - sum_or_zero("covered")).alias("overlap_nights"),
        F.when(is_listed, 0).otherwise(sum_or_zero("covered")).alias("unlisted_nights"),
        F.when(is_listed, sum_or_zero("covered") - sum_or_zero("named"))
        .otherwise(0)
        .alias("no_id_nights"),
        sum_or_zero("occupied").alias("occupied_nights"),
    )
    return property_totals.filter("booked_nights > 0")


def revenue_movements(
    raw_bookings: DataFrame, messages: DataFrame, fee_rates: DataFrame
) -> DataFrame:
    """Summarize gained stays, lost stays and revenue adjustments per received date and check-in month.

    Opening balances come from raw bookings with one non-conflicting row. The staged `messages` are applied as updates;
    a booking's state is the one with the latest timestamp so far. `closing_revenue` is the end-of-day net balance.
    """
    opening_states = _build_booking_states(
        stage_bookings(KeyedRows.of(raw_bookings, ["booking_id"]).accepted()), fee_rates
    )
    updates = _build_booking_states(
        messages.filter("booking_id IS NOT NULL"), fee_rates
    )
    affected_states = lookup_join(
        opening_states,
        messages.select("booking_id").distinct(),
        ["booking_id"],
        "left_semi",
    )
    # Keep only the latest state per day, so each window partition is bounded by the number of days.
    daily_states = (
        updates.unionByName(affected_states)
        .groupBy("booking_id", "received_date")
        .agg(F.max("state").alias("state"))
    )
    booking_window = Window.partitionBy("booking_id").orderBy("received_date")
    old_state, new_state = (
        F.max("state").over(
            booking_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (-1, 0)
    )
    transitions = daily_states.select(
        "received_date", old_state.alias("old"), new_state.alias("new")
    )

    movements = transitions.filter("received_date IS NOT NULL").selectExpr(
        "received_date",
        """stack(3,
            'gained', IF(new.month <=> old.month, NULL, new.month), new.worth,
            'lost', IF(new.month <=> old.month, NULL, old.month), old.worth,
            'adjusted', IF(new.month = old.month AND new.worth <> old.worth, new.month, NULL),
            CAST(new.worth - old.worth AS DECIMAL(22, 2))
        ) AS (kind, month, worth)""",
    )
    entries = movements.unionByName(
        opening_states.selectExpr(
            "received_date", "'gained' AS kind", "state.month", "state.worth"
        )
    )
    kind = F.col("kind")
    daily_totals = (
        entries.filter("month IS NOT NULL")
        .groupBy("received_date", "month")
        .agg(
            *(
                F.count_if(kind == name).alias(f"{name}_stays")
                for name in ("gained", "lost")
            ),
            *(
                amount_or_zero(F.sum(F.when(kind == name, F.col("worth")))).alias(
                    f"{name}_revenue"
                )
                for name in ("gained", "lost", "adjusted")
            ),
        )
    )
    # The opening balance has a null received_date, so it sorts first.
    net_change = F.expr("gained_revenue - lost_revenue + adjusted_revenue")
    closing_revenue = amount_or_zero(
        F.sum(net_change).over(Window.partitionBy("month").orderBy("received_date"))
    )
    return daily_totals.withColumns(
        {"closing_revenue": closing_revenue, "month": month_label("month")}
    ).dropna(subset="received_date")


def _build_booking_states(staged: DataFrame, fee_rates: DataFrame) -> DataFrame:
    """Build a `state` struct that sorts by precedence, with check-in `month` (stays only) and net revenue (`worth`)."""
    if "message_id" not in staged.columns:
        staged = staged.selectExpr(
            "*", "bigint(NULL) AS message_id", "date(NULL) AS received_at"
        )
    month = F.when(
        F.col("booking_status").isin(*STAY_STATUSES), month_of("check_in_date")
    )
    state = F.struct(
        "updated_at",
        "message_id",
        month.alias("month"),
        amount_or_zero("net_revenue").alias("worth"),
    )
    priced_bookings = with_measures(staged, fee_rates)
    return priced_bookings.select(
        "booking_id",
        as_date("received_at").alias("received_date"),
        state.alias("state"),
    )
