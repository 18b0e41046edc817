"""Forecast a month's occupancy as of its first day: nights already booked plus the expected late pickup."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange, date_literal, start_of_day
from lodgemart.functions.day_masks import count_days
from lodgemart.learning.shrinkage import shrunk_mean
from lodgemart.models.bookings import OCCUPANCY_WINDOW, STAY_STATUSES
from lodgemart.models.calendars import (
    LISTING_MONTH_KEYS,
    covered_days_mask,
    count_nights_per_month,
)
from lodgemart.operators.intervals import split_by_month, to_spans
from lodgemart.sources.scratch import materialize, scratch_scope

# Features cover both a property's full history and its recent months; the regression weights the two.
LOOKBACK_MONTHS = {"lifetime": Window.unboundedPreceding, "recent": -12}
# `booked` accounts for nights lost to cancellations. The other features estimate how many available nights will
# sell, based on the month's current occupancy and the property's historical pickup and occupancy rates.
_FEATURES = [
    "booked",
    "pickup_by_books",
    *(
        f"{period}_{metric}"
        for period in LOOKBACK_MONTHS
        for metric in ("pickup", "level")
    ),
]


def forecast_month(
    bookings: DataFrame, month: date, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Return `booked_nights` and `forecast_nights` for the month starting on `month`, per property with any stay.

    `bookings` is the source as of the start of the month. Its timestamps are used to reconstruct the nights booked
    at the start of each earlier month, and a regression on those months predicts the net nights gained or lost.
    Stays are clipped to `window`, which is extended to include the target month.
    """
    window = DateRange(
        min(window.first, month), max(window.last, DateRange.month_of(month).last)
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    with scratch_scope(bookings.sparkSession) as materialize_result:
        panel = assembler.transform(
            materialize_result(_build_feature_panel(bookings, month, window))
        )
    is_target = F.col("month") == date_literal(month)
    training_df = panel.filter(~is_target & F.col("has_history"))
    target_df = panel.filter(is_target)
    if training_df.isEmpty():
        predictions = target_df.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(
            labelCol="pickup", fitIntercept=False, regParam=1e-3, solver="normal"
        )
        predictions = regression.fit(training_df).transform(target_df)
    nights = F.least(
        F.greatest(F.round(F.col("booked") + F.col("prediction"), 2), F.lit(0.0)),
        F.col("days"),
    )
    return predictions.select(
        "property_id",
        F.col("booked").alias("booked_nights"),
        nights.alias("forecast_nights"),
    )


def with_actual_nights(
    forecast: DataFrame, later_bookings: DataFrame, month: date
) -> DataFrame:
    """Join a forecast to the month's actual nights, taken from a later snapshot of the source."""
    actual = count_nights_per_month(later_bookings, DateRange.month_of(month))
    return forecast.join(actual, "property_id", "left").selectExpr(
        "property_id",
        "booked_nights",
        "coalesce(nights, 0) AS actual_nights",
        "forecast_nights",
    )


def _aggregate_monthly_nights(
    bookings: DataFrame, month: date, window: DateRange
) -> DataFrame:
    """Count the nights `booked` at month start and the nights ultimately `occupied`, per property and month."""
    with_property_id = bookings.filter("property_id IS NOT NULL")
    monthly_spans = split_by_month(
        to_spans(with_property_id, "check_in_date", "check_out_date", window)
    )
    month_start = start_of_day("month")
    status = F.col("booking_status")
    is_stay = status.isin(*STAY_STATUSES)
    was_active = (F.col("created_at") < month_start) & (
        is_stay | ((status == "cancelled") & (F.col("updated_at") >= month_start))
    )
    is_booked = F.when(F.col("month") >= date_literal(month), is_stay).otherwise(
        was_active
    )
    return monthly_spans.groupBy(*LISTING_MONTH_KEYS).agg(
        count_days(covered_days_mask(is_booked)).alias("booked"),
        count_days(covered_days_mask(is_stay)).alias("occupied"),
    )


def _build_feature_panel(
    bookings: DataFrame, month: date, window: DateRange
) -> DataFrame:
    """Build one row per property and month, from its first stay through `month`, with features from prior months."""
    monthly_nights = materialize(_aggregate_monthly_nights(bookings, month, window))
    property_spans = (
        monthly_nights.filter("occupied > 0")
        .groupBy("property_id")
        .agg(
            F.least(F.min("month"), date_literal(month)).alias("first_day"),
            date_literal(month).alias("last_day"),
        )
    )
    property_months = (
        split_by_month(property_spans)
        .join(monthly_nights, LISTING_MONTH_KEYS, "left")
        .fillna(0)
    )

    booked = F.col("booked")
    days = F.dayofmonth(F.last_day("month"))
    pickup = F.col("occupied") - booked
    available = days - booked
    property_window = Window.partitionBy("property_id").orderBy("month")

    def trailing_ratio(
        numerator: Column | str, denominator: Column, frame_start: int
    ) -> Column:
        prior_months = property_window.rowsBetween(frame_start, -1)
        return shrunk_mean(
            F.sum(numerator).over(prior_months),
            F.sum(denominator).over(prior_months),
            0.0,
            1,
        )

    return property_months.withColumns(
        {
            "days": days,
            "pickup": pickup,
            "has_history": F.row_number().over(property_window) > 1,
            "pickup_by_books": available * booked / days,
            **{
                f"{period}_pickup": available
                * trailing_ratio(pickup, available, frame_start)
                for period, frame_start in LOOKBACK_MONTHS.items()
            },
            **{
                f"{period}_level": available
                * trailing_ratio("occupied", days, frame_start)
                for period, frame_start in LOOKBACK_MONTHS.items()
            },
        }
    )
