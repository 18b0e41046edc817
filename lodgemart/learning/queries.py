"""Query entry points that run each model on a directory of source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.dates import date_literal, instant
from lodgemart.learning.cancellations import CancellationModel, get_labelled_bookings
from lodgemart.learning.forecast import forecast_month, with_actual_nights
from lodgemart.learning.prices import PriceModel, get_stays_with_list_rate
from lodgemart.learning.rates import recommend_rates
from lodgemart.learning.recommendations import recommend_listings
from lodgemart.learning.segments import segment_listings
from lodgemart.models.on_demand import LazyModels
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.dedupe import find_duplicate_keys
from lodgemart.operators.history import CAPTURED_AT, START_OF_TIME
from lodgemart.operators.incremental import get_high_water_mark
from lodgemart.sources.scratch import materialize

# Time-based split: models are trained on data before this timestamp and scored on the held-out remainder.
HOLDOUT_START = datetime(2026, 1, 1)
# The `prior_bookings` snapshot was taken at the start of this month; the current bookings hold its full actuals.
FORECAST_MONTH = date(2026, 6, 1)
LAST_FULL_YEAR = 2025


def cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted cancellation risk and actual outcome of each holdout booking."""
    bookings = LazyModels(spark, source_dir).bookings
    duplicate_ids = materialize(find_duplicate_keys(bookings, ["booking_id"]))
    is_held_out = F.col("created_at") >= instant(HOLDOUT_START)
    model = CancellationModel.fit(
        get_labelled_bookings(bookings.filter(~is_held_out), duplicate_ids)
    )
    scored = model.score(
        get_labelled_bookings(bookings.filter(is_held_out), duplicate_ids)
    )
    return scored.select("booking_id", "cancelled", "risk")


def stay_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the predicted nightly price, list rate and actual price of each holdout stay."""
    models = LazyModels(spark, source_dir)
    shared_inputs = [
        materialize(models.dim_property),
        materialize(find_duplicate_keys(models.bookings, ["booking_id"])),
    ]
    is_held_out = F.col("check_in_date") >= date_literal(HOLDOUT_START.date())
    training_df, holdout_df = (
        get_stays_with_list_rate(models.bookings.filter(condition), *shared_inputs)
        for condition in (~is_held_out, is_held_out)
    )
    return (
        PriceModel.fit(training_df)
        .predict(holdout_df)
        .select("booking_id", "list_rate", "actual_price", "predicted_price")
    )


def occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each property's monthly nights from the prior snapshot, with actuals from the current bookings."""
    models = LazyModels(spark, source_dir)
    forecast = forecast_month(
        stage_bookings(models.source("prior_bookings")), FORECAST_MONTH
    )
    return with_actual_nights(forecast, models.bookings, FORECAST_MONTH)


def property_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group properties into four segments by their occupancy over the last full year."""
    return segment_listings(LazyModels(spark, source_dir).bookings, LAST_FULL_YEAR)


def property_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend five listings to each guest."""
    models = LazyModels(spark, source_dir)
    return recommend_listings(models.bookings, models.dim_property)


def rate_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend the optimal nightly rate per listing for the three months after the latest capture."""
    models = LazyModels(spark, source_dir)
    as_of = (
        get_high_water_mark(models.source("property_captures"), CAPTURED_AT)
        or START_OF_TIME
    )
    return recommend_rates(
        models.priced_bookings, materialize(models.history), as_of.date()
    )
