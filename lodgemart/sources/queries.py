"""Query entry points that run loads against a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgemart.sources.landing import land_bookings, get_rejected_lines
from lodgemart.sources.tables import read_source
from lodgemart.sources.warehouse import Warehouse


def land_raw_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV booking exports into a scratch warehouse and return the typed raw table."""
    return land_bookings(
        Warehouse.in_scratch(spark), read_source(spark, folder, "booking_export_lines")
    )


def export_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file, line and reason for each rejected export line, to report back to the data producer."""
    return get_rejected_lines(read_source(spark, folder, "booking_export_lines")).drop(
        "line_text"
    )
