"""Models derived lazily from a source folder instead of being read from a built warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodgemart.models.bookings import with_measures
from lodgemart.models.dimensions import property_dimension
from lodgemart.models.listings import build_listing_history
from lodgemart.models.staging import stage_bookings, stage_channels, stage_guests
from lodgemart.sources.tables import read_source


class LazyModels:
    """Shared report inputs. Each source is read only when a model needs it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def source(self, table_name: str) -> DataFrame:
        """Read a raw source table."""
        return read_source(self._spark, self._folder, table_name)

    @cached_property
    def fee_rates(self) -> DataFrame:
        """Fee rates by channel."""
        return self.source("channel_fee_rates")

    @cached_property
    def bookings(self) -> DataFrame:
        """Staged bookings."""
        return stage_bookings(self.source("raw_bookings"))

    @cached_property
    def priced_bookings(self) -> DataFrame:
        """Staged bookings with nights, fee and net revenue."""
        return with_measures(self.bookings, self.fee_rates)

    @cached_property
    def guests(self) -> DataFrame:
        """Staged guests."""
        return stage_guests(self.source("raw_guests"))

    @cached_property
    def channels(self) -> DataFrame:
        """Staged channels."""
        return stage_channels(self.source("raw_channels"))

    @cached_property
    def messages(self) -> DataFrame:
        """Staged channel messages, including redeliveries."""
        return stage_bookings(self.source("booking_feed"))

    @cached_property
    def history(self) -> DataFrame:
        """The listing history built from all captures."""
        return build_listing_history(self.source("property_captures"))

    @cached_property
    def dim_property(self) -> DataFrame:
        """The property dimension."""
        return property_dimension(self.history)
