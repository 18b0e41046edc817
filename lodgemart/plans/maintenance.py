"""Maintenance operations for stored tables. Each repair returns its changes for auditing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange, month_of
from lodgemart.functions.money import MONEY_TOTAL_TYPE, amount_or_zero
from lodgemart.models.bookings import explode_nights, build_occupied_spans
from lodgemart.models.catalog import FCT_BOOKINGS, read_dimensions
from lodgemart.models.dimensions import CALENDAR
from lodgemart.models.facts import with_dimension_keys
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.compare import (
    diff_by_key,
    differing_fields,
    prune_unchanged_rows,
)
from lodgemart.operators.dedupe import KeyedRows
from lodgemart.operators.incremental import KeyedTable, delete_insert
from lodgemart.operators.joins import lookup_join
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build_from
from lodgemart.sources.scratch import materialize, scratch_scope
from lodgemart.sources.tables import Sources
from lodgemart.sources.warehouse import Table, Warehouse

STORED_SPANS = KeyedTable(
    Table("calendar", "stay_spans"),
    ("property_id", "first_day", "last_day"),
    nulls_match=True,
)
STORED_NIGHTS = KeyedTable(
    Table(
        "calendar",
        "occupied_nights",
        partition_by="trunc(occupied_date, 'quarter')",
        rebalance=False,
    ),
    ("property_id", "occupied_date"),
    nulls_match=True,
)


def refresh_booking_fact(
    sources: Sources, warehouse: Warehouse, options: BuildOptions
) -> DataFrame:
    """Run a full refresh of the booking fact and return the bookings that had drifted under incremental loads.

    A lookback misses deletions and changes that backdate or don't set `updated_at`, and never re-keys old
    rows. The returned net revenue changes sum to the change in the fact's total.
    """
    if options.policy is DataQualityPolicy.AS_IS:
        raise ValueError(
            "drift is listed per booking id, which the as-is policy doesn't keep unique"
        )
    old_fact = FCT_BOOKINGS.read(warehouse)
    build_from(sources, warehouse, replace(options, full_refresh=True))
    key_cols = ["booking_id"]
    compare_cols = sorted(set(old_fact.columns) - {"booking_id"})
    diff = diff_by_key(
        *prune_unchanged_rows(
            old_fact, FCT_BOOKINGS.read(warehouse), key_cols, compare_cols
        ),
        key_cols,
    )
    drift = (
        F.when(F.col("old").isNull(), "missing")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return diff.select(
        "booking_id",
        drift.alias("drift"),
        F.when(drift == "changed", differing_fields("old", "new", compare_cols)).alias(
            "changed_columns"
        ),
        (amount_or_zero("new.net_revenue") - amount_or_zero("old.net_revenue"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("net_revenue_change"),
    )


def rekey_booking_fact(warehouse: Warehouse, raw_bookings: DataFrame) -> DataFrame:
    """Update the fact's property and guest surrogate keys from the stored dimensions and return the changes.

    Keys go stale when a guest record arrives late or is deleted, or a listing gets a new version before
    the stay. The fact has no natural keys, so they come from `raw_bookings`. Bookings whose `updated_at`
    has changed since they were loaded are left to the next merge.
    """
    existing_fact = FCT_BOOKINGS.read(warehouse)
    dimension_keys = F.struct("property_key", "guest_key")
    with scratch_scope(warehouse.spark) as materialize_result:
        deduplicated = stage_bookings(
            KeyedRows.of(raw_bookings, ["booking_id"]).accepted()
        )
        rekeyed = with_dimension_keys(
            deduplicated, read_dimensions(warehouse), stage_bookings(raw_bookings)
        )
        compare_cols = ["property_key", "guest_key"]
        existing_fact, rekeyed = prune_unchanged_rows(
            existing_fact.dropna(subset="booking_id"),
            rekeyed,
            ["booking_id"],
            compare_cols,
        )
        new_keys = rekeyed.select(
            "booking_id",
            F.col("updated_at").alias("_stamp"),
            dimension_keys.alias("new"),
        )
        joined = existing_fact.withColumn("old", dimension_keys).join(
            new_keys, "booking_id"
        )
        stale_rows = materialize_result(
            joined.filter("updated_at <=> _stamp AND NOT old <=> new")
        )
    updates = stale_rows.withColumns(
        {"property_key": F.col("new.property_key"), "guest_key": F.col("new.guest_key")}
    )
    warehouse.publish(*FCT_BOOKINGS.merge(warehouse, updates))
    return stale_rows.selectExpr(
        "booking_id",
        "old.property_key AS old_property_key",
        "new.property_key AS new_property_key",
        "old.guest_key AS old_guest_key",
        "new.guest_key AS new_guest_key",
    )


def store_nights(
    warehouse: Warehouse, bookings: DataFrame, window: DateRange = CALENDAR
) -> None:
    """Write the stay spans and occupied nights of staged bookings, for `refresh_nights` to update incrementally."""
    span_drafts = STORED_SPANS.write(warehouse, _build_monthly_spans(bookings, window))
    warehouse.publish(
        *span_drafts,
        *STORED_NIGHTS.write(
            warehouse, explode_nights(STORED_SPANS.read(warehouse, *span_drafts))
        ),
    )


def refresh_nights(
    warehouse: Warehouse, bookings: DataFrame, window: DateRange = CALENDAR
) -> DataFrame:
    """Sync the stored nights with staged bookings and return the nights taken, freed or reassigned.

    Compares spans rather than timestamps, so it also detects deletions and edits that leave `updated_at`
    unchanged. Only affected property-months are exploded into nights, and only changed nights are written.
    """
    span_keys = STORED_SPANS.keys
    night_keys = STORED_NIGHTS.keys
    month_keys = ["property_id", "month"]
    with scratch_scope(warehouse.spark) as materialize_result:
        existing_spans = STORED_SPANS.read(warehouse)
        span_diff = materialize(
            diff_by_key(
                existing_spans, _build_monthly_spans(bookings, window), span_keys
            )
        )
        affected_months = span_diff.select(
            "property_id", month_of("first_day").alias("month")
        ).distinct()
        old_spans = materialize(
            lookup_join(
                existing_spans,
                affected_months,
                month_keys,
                "left_semi",
                nulls_match=True,
            )
        )
        new_spans = delete_insert(
            old_spans,
            _extract_new_rows(span_diff),
            span_keys,
            replacing=span_diff,
            nulls_match=True,
        )
        night_diff = materialize_result(
            diff_by_key(
                explode_nights(old_spans), explode_nights(new_spans), night_keys
            )
        )
        warehouse.publish(
            *STORED_SPANS.merge(
                warehouse,
                _extract_new_rows(span_diff),
                removing=span_diff.filter("new IS NULL"),
            ),
            *STORED_NIGHTS.merge(
                warehouse,
                _extract_new_rows(night_diff),
                removing=night_diff.filter("new IS NULL"),
            ),
        )
    return night_diff.selectExpr(
        *night_keys,
        "CASE WHEN old IS NULL THEN 'taken' WHEN new IS NULL THEN 'freed' ELSE 'reassigned' END AS change_kind",
        "old.booking_id AS old_booking_id",
        "new.booking_id AS new_booking_id",
    )


def compact(warehouse: Warehouse, table: Table) -> list[str]:
    """Compact each partition fragmented by appends into a single folder and return those partitions."""
    version = warehouse.published(table)
    fragmented = (
        [
            partition
            for partition, folders in version.folders.items()
            if len(folders) > 1
        ]
        if version
        else []
    )
    if fragmented:
        compacted = warehouse.append(
            table, warehouse.read(version, fragmented), dropping=fragmented
        )
        warehouse.publish(replace(compacted, as_of=version.as_of))
    return fragmented


def _build_monthly_spans(bookings: DataFrame, window: DateRange) -> DataFrame:
    return build_occupied_spans(bookings, window).withColumn(
        "month", month_of("first_day")
    )


def _extract_new_rows(diff: DataFrame) -> DataFrame:
    return diff.filter("new IS NOT NULL").select("*", "new.*").drop("old", "new")
