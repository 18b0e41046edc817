"""Readers for source tables, each stored in a folder as a `<table>.parquet` file or directory."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.functions.dates import instant
from lodgemart.sources import schemas

FEED_BATCH_BYTES = 16 * 1024**3


def source_path(folder: str, table: str) -> str:
    """Return the path of a source table."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table with its declared schema. Nothing is inferred, and type drift fails the read."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
        source_path(folder, table)
    )


def stream_source(
    spark: SparkSession, folder: str, table: str, **options: str
) -> DataFrame:
    """Read a source table as a stream. `options` are passed to Spark's file source to control batch size."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = source_path(folder, f"{{{table}}}")
    return (
        spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[table])
        .options(**options)
        .parquet(pattern)
    )


def stream_feed(
    spark: SparkSession, folder: str, batch_bytes: int = FEED_BATCH_BYTES
) -> DataFrame:
    """Read the booking feed as a stream. A backlog is processed in micro-batches of about `batch_bytes`."""
    return stream_source(
        spark, folder, "booking_feed", maxBytesPerTrigger=str(batch_bytes)
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in `schema` to their declared types. Other columns pass through unchanged."""
    actual_schema = df.schema
    mismatched_fields = [
        field
        for field in schema
        if actual_schema[field.name].dataType != field.dataType
    ]
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current listings from `raw_properties`, for callers that don't maintain their own captures."""
    return spark.read.schema(schemas.PROPERTIES).parquet(
        source_path(folder, "raw_properties")
    )


def with_captured_at(df: DataFrame, captured_at: datetime) -> DataFrame:
    """Add a `captured_at` column that marks the rows as a capture taken at the given time."""
    return df.withColumn("captured_at", instant(captured_at))


def get_latest_capture(captures: DataFrame) -> DataFrame:
    """Return the latest capture, which represents the current state of the listing source."""
    return captures.filter(F.col("captured_at") == _latest_capture_time(captures)).drop(
        "captured_at"
    )


def get_earlier_captures(captures: DataFrame) -> DataFrame:
    """Return all captures of the listing source except the latest."""
    return captures.filter(F.col("captured_at") < _latest_capture_time(captures))


def _latest_capture_time(captures: DataFrame) -> Column:
    return captures.agg(F.max("captured_at")).scalar()


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one build. They may come from files, a catalog or a database."""

    bookings: DataFrame
    guests: DataFrame
    channels: DataFrame
    captures: DataFrame
    fee_rates: DataFrame

    @classmethod
    def today(
        cls,
        spark: SparkSession,
        folder: str,
        fee_rates: DataFrame | None = None,
        *,
        bookings: DataFrame | None = None,
        captures: DataFrame | None = None,
    ) -> Sources:
        """Read the current sources from a folder. Sources passed as overrides need not exist in the folder."""
        return cls(
            bookings=(
                read_source(spark, folder, "raw_bookings")
                if bookings is None
                else bookings
            ),
            guests=read_source(spark, folder, "raw_guests"),
            channels=read_source(spark, folder, "raw_channels"),
            captures=(
                read_source(spark, folder, "property_captures")
                if captures is None
                else captures
            ),
            fee_rates=(
                read_source(spark, folder, "channel_fee_rates")
                if fee_rates is None
                else fee_rates
            ),
        )

    @classmethod
    def previous(cls, spark: SparkSession, folder: str) -> Sources:
        """Read the sources from a folder as of the previous build."""
        return cls(
            bookings=read_source(spark, folder, "prior_bookings"),
            guests=read_source(spark, folder, "prior_guests"),
            channels=read_source(spark, folder, "raw_channels"),
            captures=get_earlier_captures(
                read_source(spark, folder, "property_captures")
            ),
            fee_rates=read_source(spark, folder, "channel_fee_rates"),
        )
