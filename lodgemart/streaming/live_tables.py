"""Tables maintained incrementally from each booking's latest state: the booking fact, revenue and occupancy.

Spark's state store holds the latest message per booking. Jobs that need to retract an earlier state also
maintain a ledger of applied rows, sorted by booking ID. Each micro-batch looks up its bookings in the ledger
once and appends its changes without rewriting existing data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange
from lodgemart.functions.money import sum_money
from lodgemart.models.bookings import build_stay_spans, stays, with_measures
from lodgemart.models.catalog import FCT_BOOKINGS, read_dimensions
from lodgemart.models.dimensions import CALENDAR
from lodgemart.models.facts import build_booking_fact
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.dedupe import NULL_KEY, REASON_COLUMN
from lodgemart.operators.incremental import KeyedTable
from lodgemart.operators.intervals import expand_days, split_by_month
from lodgemart.operators.joins import lookup_join, build_pushdown_filter
from lodgemart.session import run_concurrently
from lodgemart.sources.quarantine import quarantine
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import (
    TableVersion,
    TableNotFoundError,
    Table,
    Warehouse,
)
from lodgemart.streaming.job import StreamJob

REVENUE_LEDGER = KeyedTable(
    Table("live", "revenue_ledger", order_by="booking_id"), ("booking_id",)
)
CHANNEL_TOTALS = Table("live", "channel_totals")
STAY_LEDGER = KeyedTable(
    Table("live", "stay_ledger", partition_by="month", order_by="booking_id"),
    ("booking_id",),
)
LIVE_NIGHTS = KeyedTable(
    Table("live", "occupied_nights", partition_by="month"), ("property_id", "month")
)
UNKEYED_MESSAGES = "fct_bookings_feed"

_BOOKING_KEYS = ["booking_id"]


def get_latest_states(feed: DataFrame) -> DataFrame:
    """In update mode, emit the latest message seen so far for each booking in the micro-batch.

    Messages are ordered by `updated_at` (nulls lowest), with `message_id` as the tiebreaker. Messages
    with a null booking ID are grouped by `message_id` instead, to avoid a hot key.
    """
    order_cols = ["updated_at", "message_id"]
    message = F.struct(
        *order_cols, *(name for name in feed.columns if name not in order_cols)
    )
    null_key_salt = F.when(F.col("booking_id").isNull(), F.col("message_id")).alias(
        "orphan"
    )
    latest_df = feed.groupBy("booking_id", null_key_salt).agg(
        F.max(message).alias("latest")
    )
    return latest_df.select(*(f"latest.{name}" for name in feed.columns))


def upsert_booking_fact(
    feed: DataFrame, warehouse: Warehouse, fee_rates: DataFrame
) -> StreamJob:
    """Upsert messages into the existing booking fact, using the warehouse's stored dimensions.

    A message replaces the stored row unless that row has a later `updated_at`. Null booking IDs are quarantined.
    """
    if FCT_BOOKINGS.base not in warehouse:
        raise TableNotFoundError(
            f"{warehouse.root} holds no booking fact; build it first"
        )

    def upsert_bookings(states: DataFrame) -> list[TableVersion]:
        existing = (
            FCT_BOOKINGS.rows_for(warehouse, states)
            .groupBy(_BOOKING_KEYS)
            .agg(F.max("updated_at").alias("loaded"))
        )
        updates = states.join(existing, _BOOKING_KEYS, "left").filter(
            "loaded IS NULL OR updated_at >= loaded"
        )
        staged = stage_bookings(materialize(updates.drop("loaded")))
        fact_df = build_booking_fact(
            with_measures(staged, fee_rates), read_dimensions(warehouse), staged
        )
        return FCT_BOOKINGS.merge(warehouse, fact_df)

    def process_batch(states: DataFrame) -> list[TableVersion]:
        null_key_df = states.filter("booking_id IS NULL").withColumn(
            REASON_COLUMN, F.lit(NULL_KEY)
        )
        jobs = [
            partial(upsert_bookings, states.filter("booking_id IS NOT NULL")),
            partial(
                quarantine,
                warehouse,
                UNKEYED_MESSAGES,
                null_key_df,
                build_pushdown_filter(null_key_df, "message_id"),
            ),
        ]
        fact_versions, quarantine_version = run_concurrently(warehouse.spark, jobs)
        return [*fact_versions, quarantine_version]

    return StreamJob(
        "booking_fact", warehouse, get_latest_states(feed), process_batch, "update"
    )


def track_channel_revenue(
    feed: DataFrame, warehouse: Warehouse, fee_rates: DataFrame
) -> StreamJob:
    """Maintain running totals per channel. Each batch retracts its bookings' old amounts and adds the new ones."""

    def to_deltas(entries: DataFrame, sign: int) -> DataFrame:
        amount_count = F.when(F.col("net_revenue").isNotNull(), sign).otherwise(0)
        net = F.col("net_revenue") * sign
        return entries.select(
            "channel_code",
            F.lit(sign).alias("bookings"),
            amount_count.alias("amounts"),
            net.alias("net"),
        )

    def process_batch(states: DataFrame) -> list[TableVersion]:
        stay_revenue = with_measures(stays(stage_bookings(states)), fee_rates)
        entries = stay_revenue.select("booking_id", "channel_code", "net_revenue")
        deltas = to_deltas(entries, 1)
        if CHANNEL_TOTALS in warehouse:
            previous_entries = REVENUE_LEDGER.rows_for(warehouse, states)
            deltas = deltas.unionByName(to_deltas(previous_entries, -1)).unionByName(
                warehouse.read(CHANNEL_TOTALS)
            )
        totals = deltas.groupBy("channel_code").agg(
            F.sum("bookings").alias("bookings"),
            F.sum("amounts").alias("amounts"),
            sum_money("net").alias("net"),
        )
        jobs = [
            partial(REVENUE_LEDGER.merge, warehouse, entries, removing=states),
            partial(warehouse.write, CHANNEL_TOTALS, totals.filter("bookings > 0")),
        ]
        ledger_versions, totals_version = run_concurrently(warehouse.spark, jobs)
        return [*ledger_versions, totals_version]

    return StreamJob(
        "channel_revenue",
        warehouse,
        get_latest_states(feed.dropna(subset=_BOOKING_KEYS)),
        process_batch,
        "update",
    )


def live_channel_revenue(warehouse: Warehouse) -> DataFrame:
    """Return stay counts and net revenue per channel as of the last batch. Revenue is null if no stay has an amount."""
    totals = warehouse.read(CHANNEL_TOTALS)
    return totals.selectExpr(
        "channel_code", "bookings", "IF(amounts > 0, net, NULL) AS net_revenue"
    )


def track_occupied_nights(
    feed: DataFrame, warehouse: Warehouse, window: DateRange = CALENDAR
) -> StreamJob:
    """Maintain occupied nights. Each batch recomputes the property-months of its bookings' old and new stays."""
    month_keys = ["property_id", "month"]

    def process_batch(states: DataFrame) -> list[TableVersion]:
        spans = build_stay_spans(
            stage_bookings(states).filter("property_id IS NOT NULL"), window
        )
        affected_spans = monthly_spans = split_by_month(spans).select(
            "booking_id", *month_keys, "first_day", "last_day"
        )
        if STAY_LEDGER.base in warehouse:
            affected_spans = monthly_spans.unionByName(
                STAY_LEDGER.rows_for(warehouse, states)
            )
        affected_keys = materialize(affected_spans.select(month_keys).distinct())
        ledger_versions = STAY_LEDGER.merge(warehouse, monthly_spans, removing=states)
        ledger_df = STAY_LEDGER.read(
            warehouse,
            *ledger_versions,
            partitions=STAY_LEDGER.base.partitions_of(affected_keys),
        )
        stay_nights = expand_days(
            lookup_join(ledger_df, affected_keys, month_keys, "left_semi"),
            "occupied_date",
        )
        occupied_nights = stay_nights.groupBy(*month_keys, "occupied_date").agg(
            F.min("booking_id").alias("booking_id"), F.count("*").alias("stays")
        )
        return [
            *ledger_versions,
            *LIVE_NIGHTS.merge(warehouse, occupied_nights, removing=affected_keys),
        ]

    return StreamJob(
        "occupied_nights",
        warehouse,
        get_latest_states(feed.dropna(subset=_BOOKING_KEYS)),
        process_batch,
        "update",
    )


def live_occupied_nights(warehouse: Warehouse) -> DataFrame:
    """Return the stay count and minimum booking ID per property and night as of the last batch."""
    return LIVE_NIGHTS.read(warehouse).drop("month")
