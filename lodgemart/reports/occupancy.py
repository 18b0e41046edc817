"""Listing occupancy reports.

Results match the daily fact table, but are computed from monthly day bitmasks and date spans to avoid
shuffling one row per listing and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import (
    DateRange,
    date_literal,
    as_date,
    ceil_to_date,
    is_weekend,
    month_label,
)
from lodgemart.functions.day_masks import (
    count_days,
    count_trailing_days,
    mask_between,
    max_months_spanned,
    weekday_mask,
)
from lodgemart.functions.money import from_cents, amount_or_zero, percent, safe_divide
from lodgemart.models.bookings import OCCUPANCY_WINDOW, build_stay_spans
from lodgemart.models.calendars import (
    LISTING_MONTH_KEYS,
    covered_days_mask,
    build_listing_months,
    build_monthly_occupancy_masks,
    with_occupancy,
)
from lodgemart.models.dimensions import get_current_listings
from lodgemart.models.facts import get_operating_days
from lodgemart.operators.intervals import (
    expand_days,
    split_by_month,
    to_spans,
    find_gaps,
)
from lodgemart.operators.skew import repartition_for_explode
from lodgemart.reports.listings import rate_changes
from lodgemart.reports.revenue import cents_earned, revenue_spans

# Lead times, in days before the stay date, at which booking pace is measured.
PACE_HORIZONS = (0, 7, 14, 30, 60, 90)


def _build_occupancy_calendar(
    bookings: DataFrame, dim_property: DataFrame, window: DateRange
) -> DataFrame:
    return build_listing_months(
        dim_property,
        build_monthly_occupancy_masks(bookings, window),
        get_operating_days(bookings, window),
    )


def occupancy_by_month(
    bookings: DataFrame, dim_property: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Return the percentage of operating days occupied per current listing and month."""
    occupancy_pct = percent(
        count_days("occupied", among="available"), count_days("available")
    )
    listing_months = _build_occupancy_calendar(bookings, dim_property, window)
    return listing_months.select(
        "property_id",
        month_label("month").alias("month"),
        occupancy_pct.alias("occupancy_pct"),
    )


def top_occupancy_months(monthly_occupancy: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top rows of `occupancy_by_month`. Ties at 100% are common and are broken by ID and month."""
    return monthly_occupancy.orderBy(
        F.desc("occupancy_pct"), "property_id", "month"
    ).limit(top_n)


def city_kpis(
    priced_bookings: DataFrame,
    dim_property: DataFrame,
    window: DateRange = OCCUPANCY_WINDOW,
) -> DataFrame:
    """Compute occupancy rate, average daily rate and revenue per available night by current city and month.

    Revenue is attributed to the month of each night. Overlapping stays all add revenue, but a night counts once.
    """
    monthly_sales = (
        split_by_month(revenue_spans(priced_bookings, window))
        .groupBy(*LISTING_MONTH_KEYS)
        .agg(
            covered_days_mask(F.col("booking_id").isNotNull()).alias("occupied"),
            F.sum(cents_earned("first_day", "last_day")).alias("cents"),
        )
    )
    city_totals = (
        build_listing_months(
            dim_property, monthly_sales, get_operating_days(priced_bookings, window)
        )
        .groupBy("city", "month")
        .agg(
            F.sum(count_days("available")).alias("available_nights"),
            F.sum(count_days("occupied", among="available")).alias("occupied_nights"),
            amount_or_zero(F.sum(from_cents("cents"))).alias("net_revenue"),
        )
    )
    return city_totals.withColumns(
        {
            "month": month_label("month"),
            "occupancy_rate": safe_divide("occupied_nights", "available_nights"),
            "average_daily_rate": safe_divide("net_revenue", "occupied_nights"),
            "revenue_per_available_night": safe_divide(
                "net_revenue", "available_nights"
            ),
        }
    )


def occupancy_by_weekday(
    bookings: DataFrame, dim_property: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Compute occupancy by current city, bedroom count and day of the week."""
    weekdays = _build_occupancy_calendar(bookings, dim_property, window).withColumn(
        "day_of_week", F.explode(F.lit(list(range(7))))
    )
    available_mask = weekday_mask("month", "day_of_week").bitwiseAND(F.col("available"))
    totals = (
        weekdays.filter(available_mask != 0)
        .groupBy("city", "bedrooms", "day_of_week")
        .agg(
            is_weekend("day_of_week").alias("is_weekend"),
            F.sum(count_days(available_mask)).alias("available_nights"),
            F.sum(count_days("occupied", among=available_mask)).alias(
                "occupied_nights"
            ),
        )
    )
    return totals.withColumn(
        "occupancy_pct", percent("occupied_nights", "available_nights")
    )


def trailing_occupancy(
    bookings: DataFrame,
    dim_property: DataFrame,
    lengths: Sequence[int] = (7, 28),
    window: DateRange = OCCUPANCY_WINDOW,
) -> DataFrame:
    """Compute occupied nights and occupancy rate over trailing windows, per current listing and operating day.

    Windows are truncated at the first operating day.
    """
    operating_days = get_operating_days(bookings, window)
    listing_window = Window.partitionBy("property_id").orderBy("month")
    masks = {
        f"mask_{offset}": F.lag("occupied", offset, 0).over(listing_window)
        for offset in range(max_months_spanned(max(lengths)))
    }
    listing_months = build_listing_months(
        dim_property, build_monthly_occupancy_masks(bookings, window), operating_days
    )
    listing_months = repartition_for_explode(listing_months, "property_id").withColumns(
        masks
    )
    date_col = "calendar_date"
    counts = {
        f"occupied_{n}": count_trailing_days(list(masks), date_col, n) for n in lengths
    }
    elapsed_days = F.datediff(date_col, date_literal(operating_days.first)) + 1
    rates = {
        f"rate_{n}": safe_divide(f"occupied_{n}", F.least(elapsed_days, F.lit(n)))
        for n in lengths
    }
    return (
        expand_days(listing_months, date_col)
        .withColumns(counts)
        .select("property_id", date_col, *counts)
        .withColumns(rates)
    )


def find_vacancy_gaps(
    bookings: DataFrame, dim_property: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Find runs of consecutive vacant operating days per current listing. Gaps `between_stays` are hard to sell."""
    operating_days = get_operating_days(bookings, window)
    listings = get_current_listings(dim_property).select("property_id")
    gaps = find_gaps(
        listings,
        build_stay_spans(bookings.filter("booking_id IS NOT NULL"), operating_days),
        "property_id",
        operating_days,
    )
    gap_start = F.col("first_day")
    gap_end = F.col("last_day")
    return gaps.select(
        "property_id",
        gap_start.alias("first_night"),
        gap_end.alias("last_night"),
        (F.datediff(gap_end, gap_start) + 1).alias("nights"),
        (
            (gap_start > date_literal(operating_days.first))
            & (gap_end < date_literal(operating_days.last))
        ).alias("between_stays"),
    )


def occupancy_over_listed_days(
    bookings: DataFrame, history: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Compute monthly occupancy over days that began with the listing active, including since-deleted listings."""
    active_versions = history.filter("status = 'active' AND NOT is_deleted")
    spans = to_spans(
        active_versions, ceil_to_date("valid_from"), ceil_to_date("valid_to"), window
    )
    listed_masks = (
        split_by_month(spans)
        .groupBy(*LISTING_MONTH_KEYS)
        .agg(covered_days_mask().alias("listed"))
    )
    counts = with_occupancy(
        listed_masks, build_monthly_occupancy_masks(bookings, window)
    ).select(
        "property_id",
        month_label("month").alias("month"),
        count_days("listed").alias("listed_days"),
        count_days("occupied", among="listed").alias("occupied_days"),
    )
    return counts.withColumn("occupancy_pct", percent("occupied_days", "listed_days"))


def occupancy_around_rate_changes(
    bookings: DataFrame,
    history: DataFrame,
    period_days: int = 28,
    window: DateRange = OCCUPANCY_WINDOW,
) -> DataFrame:
    """Count a listing's occupied nights in the `period_days` before and after each rate change took effect."""
    changes = rate_changes(history)
    is_after = F.col("is_after")
    period_start = F.date_sub(
        ceil_to_date("changed_at"), F.when(is_after, 0).otherwise(period_days)
    )
    periods = changes.withColumn("is_after", F.explode(F.lit([False, True])))
    monthly_spans = split_by_month(
        periods.withColumns(
            {
                "first_day": period_start,
                "last_day": F.date_add(period_start, period_days - 1),
            }
        )
    )
    occupied_nights = count_days(
        "occupied", among=mask_between("first_day", "last_day")
    )
    return (
        with_occupancy(monthly_spans, build_monthly_occupancy_masks(bookings, window))
        .groupBy(*changes.columns)
        .agg(
            F.sum(F.when(~is_after, occupied_nights)).alias("nights_before"),
            F.sum(F.when(is_after, occupied_nights)).alias("nights_after"),
        )
    )


def pace(
    bookings: DataFrame,
    horizons: Sequence[int] = PACE_HORIZONS,
    window: DateRange = OCCUPANCY_WINDOW,
) -> DataFrame:
    """For each stay date and horizon, count the stays booked at least `days_ahead` days before that date."""

    def aggregate_horizon(days_ahead: int) -> Column:
        was_booked = F.datediff("stay_date", "booked_on") >= days_ahead
        return F.struct(
            F.lit(days_ahead).alias("days_ahead"),
            F.count_if(was_booked).alias("booked_stays"),
        )

    spans = build_stay_spans(
        bookings.filter("created_at IS NOT NULL"), window
    ).withColumn("booked_on", as_date("created_at"))
    return (
        expand_days(spans, "stay_date")
        .groupBy("stay_date")
        .agg(
            F.array(*map(aggregate_horizon, horizons)).alias("readings"),
            F.count("*").alias("final_stays"),
        )
        .select("stay_date", F.inline("readings"), "final_stays")
        .withColumn("booked_share", safe_divide("booked_stays", "final_stays"))
    )
