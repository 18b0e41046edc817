"""Single-call wrappers for the streaming jobs. Each processes a folder's files into a new scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgemart.models.bookings import OCCUPANCY_WINDOW
from lodgemart.models.catalog import FCT_BOOKINGS
from lodgemart.models.listings import cast_validity_to_string
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build_from
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT
from lodgemart.sources.tables import Sources, read_source, stream_feed, stream_source
from lodgemart.sources.warehouse import Warehouse
from lodgemart.streaming import intake, live_tables, monitors


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the booking fact table from today's source, upsert the feed's messages and return the result."""
    warehouse = Warehouse.in_scratch(spark)
    sources = Sources.today(spark, folder)
    build_from(
        sources,
        warehouse,
        BuildOptions(DataQualityPolicy.KEYED, only=("fct_bookings",)),
    )
    live_tables.upsert_booking_fact(
        stream_feed(spark, folder), warehouse, sources.fee_rates
    ).catch_up()
    return FCT_BOOKINGS.read(warehouse)


def stream_validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's validation result, including any rules it failed."""
    fee_rates_df = read_source(spark, folder, "channel_fee_rates")
    job = intake.validate_messages(
        stream_feed(spark, folder), Warehouse.in_scratch(spark), fee_rates_df
    )
    return intake.message_verdicts(job.catch_up())


def stream_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return stays and net revenue per channel, based on the latest state of each booking in the feed."""
    fee_rates_df = read_source(spark, folder, "channel_fee_rates")
    job = live_tables.track_channel_revenue(
        stream_feed(spark, folder), Warehouse.in_scratch(spark), fee_rates_df
    )
    return live_tables.live_channel_revenue(job.catch_up())


def stream_occupied_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Return occupied nights, based on the latest state of each booking in the feed."""
    job = live_tables.track_occupied_nights(
        stream_feed(spark, folder), Warehouse.in_scratch(spark), OCCUPANCY_WINDOW
    )
    return live_tables.live_occupied_nights(job.catch_up())


def stream_property_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing history, built incrementally from the stream of property captures."""
    job = intake.record_captures(
        stream_source(spark, folder, "property_captures"), Warehouse.in_scratch(spark)
    )
    return cast_validity_to_string(job.catch_up().read(PROPERTY_SNAPSHOT.table))


def stream_channel_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of messages, cancellations and late messages per channel and day."""
    job = monitors.count_channel_activity(
        stream_feed(spark, folder), Warehouse.in_scratch(spark)
    )
    return job.catch_up().read(monitors.CHANNEL_ACTIVITY)


def stream_cancellation_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of cancelled bookings per property and seven-day sliding window."""
    job = monitors.watch_cancellations(
        stream_feed(spark, folder), Warehouse.in_scratch(spark)
    )
    return monitors.CANCELLATION_WINDOWS.read(job.catch_up())


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's inactivity gaps that exceed the freshness threshold."""
    job = monitors.watch_silences(
        stream_feed(spark, folder), Warehouse.in_scratch(spark)
    )
    return job.catch_up().read(monitors.FEED_SILENCES)


def stream_pending_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each booking request."""
    job = monitors.watch_requests(
        stream_feed(spark, folder), Warehouse.in_scratch(spark)
    )
    return monitors.REQUESTS.read(job.catch_up())
