"""Entry points that build each model from a folder of source tables.

Views are registered as temporary views. Tables are written to a new warehouse in the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgemart.functions.dates import DateRange
from lodgemart.models import catalog
from lodgemart.models.bookings import (
    OCCUPANCY_WINDOW,
    enrich_bookings,
    find_occupied_nights,
)
from lodgemart.models.catalog import register_temp_view
from lodgemart.models.dimensions import (
    channel_dimension,
    get_current_listings,
    date_dimension,
    guest_dimension,
)
from lodgemart.models.facts import (
    Dimensions,
    build_booking_fact,
    build_occupancy_fact,
    get_operating_days,
)
from lodgemart.models.listings import cast_validity_to_string
from lodgemart.models.on_demand import LazyModels
from lodgemart.models.staging import stage_properties
from lodgemart.sources.scratch import temporarily_stored
from lodgemart.sources.tables import Sources, get_latest_capture, read_source
from lodgemart.sources.warehouse import Warehouse


def stg_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of staged bookings."""
    return register_temp_view(LazyModels(spark, folder).bookings, "stg_bookings")


def stg_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of staged listings from the latest capture."""
    return register_temp_view(
        stage_properties(
            get_latest_capture(read_source(spark, folder, "property_captures"))
        ),
        "stg_properties",
    )


def stg_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of staged guests."""
    return register_temp_view(LazyModels(spark, folder).guests, "stg_guests")


def stg_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of staged channels."""
    return register_temp_view(LazyModels(spark, folder).channels, "stg_channels")


def bookings_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Create a view of all bookings with their nights, fee and net revenue."""
    models = LazyModels(spark, folder)
    return register_temp_view(
        enrich_bookings(models.bookings, models.fee_rates), "bookings_enriched"
    )


def occupied_nights(
    spark: SparkSession, folder: str, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Create a view of each property's occupied nights within `window`."""
    return register_temp_view(
        find_occupied_nights(LazyModels(spark, folder).bookings, window),
        "occupied_nights",
    )


def dim_property(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the property dimension, with one row per listing version."""
    dimension = Warehouse.in_scratch(spark).replace(
        catalog.DIM_PROPERTY, LazyModels(spark, folder).dim_property
    )
    return cast_validity_to_string(dimension)


def current_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each non-deleted listing."""
    return get_current_listings(LazyModels(spark, folder).dim_property).drop(
        "valid_to", "is_current", "is_deleted"
    )


def calendar_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension from the first through the last occupied night."""
    return date_dimension(spark, get_operating_days(LazyModels(spark, folder).bookings))


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the channel dimension."""
    models = LazyModels(spark, folder)
    dimension = channel_dimension(models.channels, models.fee_rates)
    return Warehouse.in_scratch(spark).replace(catalog.DIM_CHANNEL, dimension)


def dim_guest(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the guest dimension."""
    return Warehouse.in_scratch(spark).replace(
        catalog.DIM_GUEST, guest_dimension(LazyModels(spark, folder).guests)
    )


def fct_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the booking fact from a full load of the current sources."""
    fact = build_booking_fact(
        LazyModels(spark, folder).priced_bookings,
        Dimensions.derived_from(Sources.today(spark, folder)),
    )
    return Warehouse.in_scratch(spark).replace(catalog.FCT_BOOKINGS.base, fact)


def fct_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the daily occupancy fact, with one row per current listing and operating day."""
    models = LazyModels(spark, folder)
    with temporarily_stored(
        get_current_listings(models.dim_property), spark
    ) as listings:
        fact = build_occupancy_fact(models.bookings, listings)
        return Warehouse.in_scratch(spark).replace(catalog.FCT_OCCUPANCY_DAILY, fact)
