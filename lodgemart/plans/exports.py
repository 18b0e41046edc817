"""Build the star schema from source system exports: booking CSV files and the listings table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build_from
from lodgemart.plans.results import BuildResult
from lodgemart.sources.landing import land_booking_files, read_stored_fee_rates
from lodgemart.sources.tables import Sources, with_captured_at, read_listings
from lodgemart.sources.warehouse import Warehouse


def build_from_exports(
    spark: SparkSession,
    csv_folder: str,
    source_folder: str,
    captured_at: datetime,
    warehouse_root: str,
    options: BuildOptions = BuildOptions(DataQualityPolicy.REPAIR, full_refresh=True),
    listings: DataFrame | None = None,
) -> BuildResult:
    """Ingest the CSV files as a full booking extract, snapshot the listings as of `captured_at`, and run the build.

    Guests and channels are read from `source_folder`, as are the listings unless `listings` is provided.
    Malformed lines are quarantined. The build is idempotent for the same inputs.
    """
    warehouse = Warehouse(spark, warehouse_root)
    capture = with_captured_at(
        read_listings(spark, source_folder) if listings is None else listings,
        captured_at,
    )
    bookings = land_booking_files(warehouse, csv_folder)
    sources = Sources.today(
        spark,
        source_folder,
        read_stored_fee_rates(warehouse),
        bookings=bookings,
        captures=capture,
    )
    return build_from(sources, warehouse, options)
