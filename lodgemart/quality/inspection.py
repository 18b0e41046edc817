"""Source validation that runs the full check suite and reports every failure instead of failing fast."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from lodgemart.functions.dates import DateRange
from lodgemart.models.bookings import enrich_bookings, build_occupied_spans
from lodgemart.models.dimensions import CALENDAR
from lodgemart.models.facts import (
    Dimensions,
    build_booking_fact,
    build_occupancy_from_spans,
)
from lodgemart.models.staging import (
    stage_bookings,
    stage_channels,
    stage_guests,
    stage_properties,
)
from lodgemart.quality.checks import CheckRunner, build_check_report
from lodgemart.quality.suite import SUITE
from lodgemart.session import JobPool
from lodgemart.sources.scratch import materialize, scratch_scope
from lodgemart.sources.tables import Sources, get_latest_capture


@dataclass(frozen=True)
class ValidationResult:
    """The results of all checks in a validation run."""

    report: DataFrame

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return self.report.filter("NOT passed").isEmpty()


def validate_sources(
    sources: Sources, window: DateRange = CALENDAR, calendar: DateRange = CALENDAR
) -> ValidationResult:
    """Derive every relation from the unmodified sources and run all checks without accessing a warehouse.

    `window` and `calendar` are the date ranges of the daily fact and the date dimension, as in a build.
    """
    spark = sources.bookings.sparkSession
    bookings = stage_bookings(sources.bookings)
    listings = get_latest_capture(sources.captures)
    enriched = enrich_bookings(bookings, sources.fee_rates)
    relations = {
        "raw_bookings": sources.bookings,
        "raw_guests": sources.guests,
        "raw_channels": sources.channels,
        "property_captures": listings,
        "stg_bookings": bookings,
        "stg_guests": stage_guests(sources.guests),
        "stg_channels": stage_channels(sources.channels),
        "stg_properties": stage_properties(listings),
        "bookings_enriched": enriched,
    }
    runner = CheckRunner(relations)

    def register_and_check(name: str, df: DataFrame) -> list[Row]:
        relations[name] = df
        return runner.run([check for check in SUITE if check.relation == name])

    # Materialize the listing versions, stay spans and booking fact to avoid recomputing them across checks.
    with scratch_scope(spark), JobPool(spark) as pool:
        spans_future = pool.submit(
            materialize, build_occupied_spans(bookings, window & calendar)
        )
        futures = [
            pool.submit(register_and_check, *relation) for relation in relations.items()
        ]
        derived = Dimensions.derived_from(sources, calendar)
        dimensions = replace(derived, properties=materialize(derived.properties))
        relations |= dimensions.by_name()
        futures.append(
            pool.submit(
                lambda: register_and_check(
                    "fct_bookings",
                    materialize(build_booking_fact(enriched, dimensions)),
                )
            )
        )
        daily_occupancy = build_occupancy_from_spans(
            spans_future.result(), dimensions.properties
        )
        futures.append(
            pool.submit(register_and_check, "fct_occupancy_daily", daily_occupancy)
        )
        futures += [
            pool.submit(register_and_check, *relation)
            for relation in dimensions.by_name().items()
        ]
    return ValidationResult(
        build_check_report(
            spark, [result for future in futures for result in future.result()]
        )
    )
