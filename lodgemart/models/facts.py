"""The two fact tables: additive measures per booking, and a daily occupancy snapshot per listing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import surrogate_key
from lodgemart.functions.dates import DateRange, date_key
from lodgemart.models.bookings import (
    OCCUPANCY_WINDOW,
    build_skew_balanced_spans,
    explode_nights,
    build_stay_spans,
)
from lodgemart.models.dimensions import (
    CALENDAR,
    channel_dimension,
    get_current_listings,
    date_dimension,
    guest_dimension,
    property_dimension,
)
from lodgemart.models.listings import build_listing_history
from lodgemart.models.staging import stage_channels, stage_guests
from lodgemart.operators.intervals import get_covered_range, fill_missing_days
from lodgemart.operators.joins import flag_known, lookup_join, point_in_time_join
from lodgemart.operators.skew import repartition_for_explode
from lodgemart.sources.tables import Sources

# Each task sorts its daily fact rows by month on write, so the task count scales with the row count to avoid spills.
GRID_ROWS_PER_TASK = 600_000


@dataclass(frozen=True)
class Dimensions:
    """The dimensions referenced by the booking fact."""

    properties: DataFrame
    channels: DataFrame
    guests: DataFrame
    dates: DataFrame

    @classmethod
    def derived_from(
        cls, sources: Sources, calendar: DateRange = CALENDAR
    ) -> Dimensions:
        """Derive the dimensions from the given sources on demand, without persisting them."""
        return cls(
            properties=property_dimension(build_listing_history(sources.captures)),
            channels=channel_dimension(
                stage_channels(sources.channels), sources.fee_rates
            ),
            guests=guest_dimension(stage_guests(sources.guests)),
            dates=date_dimension(sources.bookings.sparkSession, calendar),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the dimensions keyed by table name."""
        return {
            "dim_property": self.properties,
            "dim_channel": self.channels,
            "dim_guest": self.guests,
            "dim_date": self.dates,
        }


def with_dimension_keys(
    bookings: DataFrame, dimensions: Dimensions, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the four foreign keys to staged bookings. Unmatched keys are null, and no rows are dropped or duplicated.

    `property_key` references the version valid at the start of the check-in date, even if it is a tombstone.
    """
    keys_from = bookings if keys_from is None else keys_from
    versions = dimensions.properties
    dates = dimensions.dates.selectExpr(
        "calendar_date AS check_in_date", "date_key AS check_in_date_key"
    )
    flag_matches = partial(flag_known, spread_by=["booking_id"], keys_from=keys_from)
    joined = flag_matches(bookings, dimensions.guests, "guest_id", "guest_key")
    joined = point_in_time_join(
        joined,
        versions,
        "property_id",
        "check_in_date",
        ["property_key"],
        keys_from=keys_from,
    )
    joined = flag_matches(joined, dimensions.channels, "channel_code", "channel_key")
    joined = lookup_join(
        joined, dates, ["check_in_date"], spread_by=["booking_id"], keys_from=keys_from
    )
    # These two surrogate keys are hashes of the natural keys, so the joins only need to carry a match flag.
    natural_keys = {"guest_key": "guest_id", "channel_key": "channel_code"}
    return joined.withColumns(
        {
            key: F.when(F.col(key), surrogate_key(natural_key))
            for key, natural_key in natural_keys.items()
        }
    )


def build_booking_fact(
    enriched: DataFrame, dimensions: Dimensions, staged: DataFrame | None = None
) -> DataFrame:
    """Build the booking fact: one row per enriched booking, regardless of status.

    For a small batch, also pass the `staged` bookings. Spark overestimates the size of join output, and the
    dimensions can only be pruned before a shuffle or broadcast if the batch is known to be small.
    """
    return with_dimension_keys(enriched, dimensions, staged).select(
        surrogate_key("booking_id").alias("booking_key"),
        "property_key",
        "channel_key",
        "guest_key",
        "check_in_date_key",
        "booking_id",
        "booking_status",
        "nights",
        "gross_amount",
        "channel_fee",
        "net_revenue",
        "updated_at",
    )


def get_operating_days(
    bookings: DataFrame,
    window: DateRange = OCCUPANCY_WINDOW,
    calendar: DateRange = CALENDAR,
) -> DateRange:
    """Return the range from the first to the last occupied night of any property, known or not, clipped to `calendar`."""
    return get_covered_range(build_stay_spans(bookings, window)) & calendar


def build_occupancy_fact(
    bookings: DataFrame,
    dim_property: DataFrame,
    window: DateRange = OCCUPANCY_WINDOW,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Build the daily occupancy fact: one row per current listing and operating day, including vacant nights.

    Unlike the booking fact, every row references the listing's current version. `dim_property` is read twice (first
    to determine the task count), so prefer passing a materialized table.
    """
    spans = build_skew_balanced_spans(bookings, window & calendar)
    days = get_operating_days(bookings, window, calendar)
    return build_occupancy_from_spans(spans, dim_property, days)


def build_occupancy_from_spans(
    spans: DataFrame, dim_property: DataFrame, days: DateRange | None = None
) -> DataFrame:
    """Build the daily occupancy fact from the output of `build_occupied_spans`.

    If `spans` is materialized, `days` can be omitted and is inferred from the range the spans cover.
    """
    days = get_covered_range(spans) if days is None else days
    listings = get_current_listings(dim_property).select("property_id", "property_key")
    num_tasks = listings.count() * len(days) // GRID_ROWS_PER_TASK + 1
    nights = explode_nights(spans, num_tasks)
    grid = fill_missing_days(
        repartition_for_explode(listings, "property_id", num_tasks),
        nights,
        "property_id",
        "occupied_date",
        days,
    )
    return grid.withColumn("date_key", date_key("occupied_date")).select(
        surrogate_key("property_key", "date_key").alias("occupancy_key"),
        "property_key",
        "date_key",
        F.col("booking_id").isNotNull().alias("is_occupied"),
        "booking_id",
    )
