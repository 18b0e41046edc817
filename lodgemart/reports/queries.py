"""Entry points that run each report against a folder of source tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgemart.functions.dates import DateRange
from lodgemart.models.bookings import OCCUPANCY_WINDOW
from lodgemart.models.catalog import DIM_PROPERTY, FCT_OCCUPANCY_DAILY
from lodgemart.models.on_demand import LazyModels
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build, build_from
from lodgemart.plans.queries import FULL_REPAIR
from lodgemart.reports import (
    analyst,
    anomalies,
    channels,
    estimates,
    feed,
    guests,
    listings,
    occupancy,
    revenue,
)
from lodgemart.reports.reconciliation import reconcile_nights, revenue_movements
from lodgemart.sources.scratch import new_scratch_path
from lodgemart.sources.tables import Sources, read_source
from lodgemart.sources.warehouse import Warehouse

# The exact time of one snapshot, one second before another, and the morning of today's build.
LISTING_INSTANTS = (
    datetime(2025, 6, 1),
    datetime(2026, 3, 20, 11, 59, 59),
    datetime(2026, 7, 1, 6),
)


def revenue_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stays and net revenue per channel name, highest revenue first."""
    models = LazyModels(spark, source_dir)
    return channels.revenue_per_channel(models.priced_bookings, models.channels)


def channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each channel's share of monthly stays and net revenue."""
    return channels.monthly_mix(LazyModels(spark, source_dir).priced_bookings)


def channel_fee_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gross amount, fees and net revenue per channel, currency and check-out month."""
    return channels.fee_statement(LazyModels(spark, source_dir).priced_bookings)


def cancellation_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cancellation rates per channel and lead-time bucket."""
    return channels.cancellations_by_lead_time(LazyModels(spark, source_dir).bookings)


def revenue_by_rate_version(
    spark: SparkSession, source_dir: str, property_id: str | None = None
) -> DataFrame:
    """Return bookings and net revenue per listing version, optionally filtered to one listing."""
    models = LazyModels(spark, source_dir)
    return revenue.per_rate_version(
        models.priced_bookings, models.dim_property, property_id
    )


def attribution_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value each listing's nights at the check-in, booking-time and current rates."""
    models = LazyModels(spark, source_dir)
    return revenue.compare_attributions(models.bookings, models.dim_property)


def nightly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net revenue per property and night."""
    return revenue.revenue_by_night(LazyModels(spark, source_dir).priced_bookings)


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate stays, guests and net revenue by city, channel and year, with all subtotals."""
    models = LazyModels(spark, source_dir)
    return revenue.cube(models.priced_bookings, models.dim_property)


def revenue_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly net revenue per property, with year-to-date totals and year-over-year growth."""
    return revenue.year_over_year(LazyModels(spark, source_dir).priced_bookings)


def top_properties_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top three listings by net revenue for each city and year."""
    models = LazyModels(spark, source_dir)
    return revenue.top_listings_by_city(models.priced_bookings, models.dim_property)


def analyst_star_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the booking star schema and query revenue by guest country, city, year and weekend arrival in SQL."""
    warehouse = Warehouse.in_scratch(spark)
    build_from(
        Sources.today(spark, source_dir),
        warehouse,
        BuildOptions(DataQualityPolicy.AS_IS, only=("fct_bookings",)),
    )
    return analyst.query_marts(warehouse, analyst.REVENUE_BY_ORIGIN)


def stored_mart_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts with full repair, then report channel revenue, monthly occupancy and revenue by rate version."""
    warehouse_root = new_scratch_path(spark, "warehouse")
    build(spark, source_dir, warehouse_root, FULL_REPAIR)
    return analyst.run_standard_reports(spark, warehouse_root)


def night_reconciliation(
    spark: SparkSession, source_dir: str, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Build the daily fact table and reconcile each listing's booked nights against it."""
    warehouse = Warehouse.in_scratch(spark)
    options = BuildOptions(DataQualityPolicy.AS_IS, only=("fct_occupancy_daily",))
    build_from(
        Sources.today(spark, source_dir), warehouse, replace(options, calendar=window)
    )
    marts = map(warehouse.read, (DIM_PROPERTY, FCT_OCCUPANCY_DAILY))
    return reconcile_nights(LazyModels(spark, source_dir).bookings, *marts, window)


def daily_revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes in on-the-books net revenue from each day's messages, per check-in month."""
    models = LazyModels(spark, source_dir)
    return revenue_movements(
        models.source("raw_bookings"), models.messages, models.fee_rates
    )


def monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return occupancy per current listing and month."""
    models = LazyModels(spark, source_dir)
    return occupancy.occupancy_by_month(models.bookings, models.dim_property)


def top_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five listing-months with the highest occupancy."""
    return occupancy.top_occupancy_months(monthly_occupancy(spark, source_dir))


def city_month_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return occupancy, average daily rate and revenue per available night for each city and month."""
    models = LazyModels(spark, source_dir)
    return occupancy.city_kpis(models.priced_bookings, models.dim_property)


def weekday_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return occupancy by city, bedroom count and day of the week."""
    models = LazyModels(spark, source_dir)
    return occupancy.occupancy_by_weekday(models.bookings, models.dim_property)


def rolling_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day occupancy per listing and day."""
    models = LazyModels(spark, source_dir)
    return occupancy.trailing_occupancy(models.bookings, models.dim_property)


def empty_night_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return runs of consecutive vacant nights per listing."""
    models = LazyModels(spark, source_dir)
    return occupancy.find_vacancy_gaps(models.bookings, models.dim_property)


def listed_day_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly occupancy over the days on which each listing was active."""
    models = LazyModels(spark, source_dir)
    return occupancy.occupancy_over_listed_days(models.bookings, models.history)


def rate_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count occupied nights in the four weeks before and after each rate change."""
    models = LazyModels(spark, source_dir)
    return occupancy.occupancy_around_rate_changes(models.bookings, models.history)


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return booking pace per stay date and lead time."""
    return occupancy.pace(LazyModels(spark, source_dir).bookings)


def properties_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return listing snapshots at the three `LISTING_INSTANTS` timestamps."""
    return listings.as_of(LazyModels(spark, source_dir).history, LISTING_INSTANTS)


def property_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every change event in the listing history."""
    return listings.change_log(LazyModels(spark, source_dir).history)


def stays_on_unlisted_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stays whose listing is delisted or inactive at check-in."""
    models = LazyModels(spark, source_dir)
    return listings.stays_while_unlisted(models.bookings, models.dim_property)


def double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stays that overlap another stay by at least one night."""
    return anomalies.find_overlapping_stays(LazyModels(spark, source_dir).bookings)


def double_booking_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve overlapping stays, giving priority to the earliest booking."""
    return anomalies.resolve_overlaps(LazyModels(spark, source_dir).bookings)


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stays whose price is an outlier relative to their listing's median."""
    return anomalies.find_price_outliers(LazyModels(spark, source_dir).bookings)


def guest_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime totals per guest, ranked by net revenue."""
    return guests.lifetime_value(LazyModels(spark, source_dir).priced_bookings)


def guest_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return guest retention by monthly cohort."""
    return guests.cohort_retention(LazyModels(spark, source_dir).bookings)


def channel_switching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize channel transitions between guests' consecutive stays."""
    return guests.channel_transitions(LazyModels(spark, source_dir).bookings)


def guest_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster guest accounts that resolve to the same person."""
    return guests.identity_clusters(read_source(spark, source_dir, "raw_guests"))


def booking_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods that each booking spent in each status."""
    return feed.status_periods(LazyModels(spark, source_dir).messages)


def lookback_sizing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the late-arriving data a daily incremental load would miss under six lookback windows."""
    return feed.count_lookback_misses(LazyModels(spark, source_dir).messages)


def approx_distinct_guests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct guests per channel and month, and in total, from stored sketches."""
    sketches = estimates.sketch_guests(LazyModels(spark, source_dir).bookings)
    return estimates.roll_up_guests(
        Warehouse.in_scratch(spark).replace(estimates.GUEST_SKETCHES, sketches)
    )


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate nightly price percentiles per channel and year."""
    return estimates.price_percentiles(LazyModels(spark, source_dir).bookings)


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the listings and guests that each account for more than 1% of all bookings."""
    return estimates.find_heavy_hitters(
        read_source(spark, source_dir, "raw_bookings"), ["property_id", "guest_id"]
    )
