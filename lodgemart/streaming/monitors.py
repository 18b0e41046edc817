"""Streaming monitors for the booking feed: volume, inactivity gaps, cancellation surges and request timeouts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import as_date, interval_literal, instant
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.incremental import LOOKBACK, KeyedTable, get_high_water_mark
from lodgemart.operators.joins import lookup_join, build_pushdown_filter
from lodgemart.quality.diagnostics import ERROR_AFTER, WARN_AFTER, freshness_status
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import TableVersion, Table, Warehouse
from lodgemart.streaming.job import StreamJob, deduplicate_stream

CHANNEL_ACTIVITY = Table("monitors", "channel_activity")
CANCELLATIONS = Table(
    "monitors",
    "cancellations",
    "trunc(day, 'month')",
    rebalance=False,
    order_by="property_id",
)
CANCELLATION_WINDOWS = KeyedTable(
    Table("monitors", "cancellation_windows", "trunc(window_start, 'month')"),
    ("property_id", "window_start"),
)
FEED_SILENCES = Table("monitors", "feed_silences")
REQUEST_EVENTS = Table(
    "monitors",
    "request_events",
    "trunc(date(updated_at), 'month')",
    rebalance=False,
    order_by="booking_id",
)
# Waiting requests get their own partition because every micro-batch scans them for timeouts.
_REQUEST_PARTITION_EXPR = (
    "IF(outcome = 'waiting', outcome, string(trunc(date(pending_at), 'month')))"
)
REQUESTS = KeyedTable(
    Table("monitors", "requests", _REQUEST_PARTITION_EXPR), ("booking_id",)
)

SURGE_WINDOW_DAYS = 7
SURGE_CANCELLATION_THRESHOLD = 3
RESPONSE_TIMEOUT = timedelta(hours=24)


def count_channel_activity(
    feed: DataFrame, warehouse: Warehouse, late_after: timedelta = LOOKBACK
) -> StreamJob:
    """Count messages per channel and event date, along with late arrivals that an incremental load could miss."""
    group_keys = ["event_date", "channel_code"]
    staged_df = stage_bookings(feed).select(
        "message_id", "received_at", "updated_at", "channel_code", "booking_status"
    )
    messages_df = deduplicate_stream(
        staged_df.filter("updated_at IS NOT NULL"), ["message_id"]
    )

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        counts_df = (
            batch_df.withColumn("event_date", as_date("updated_at"))
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("messages"),
                F.count_if(F.col("booking_status") == "cancelled").alias(
                    "cancellations"
                ),
                F.count_if(
                    F.col("received_at")
                    > F.col("updated_at") + interval_literal(late_after)
                ).alias("late_messages"),
            )
        )
        if CHANNEL_ACTIVITY in warehouse:
            sum_exprs = (
                F.sum(name).alias(name)
                for name in counts_df.columns
                if name not in group_keys
            )
            counts_df = (
                counts_df.unionByName(warehouse.read(CHANNEL_ACTIVITY))
                .groupBy(*group_keys)
                .agg(*sum_exprs)
            )
        return [warehouse.write(CHANNEL_ACTIVITY, counts_df)]

    return StreamJob(
        CHANNEL_ACTIVITY.name, warehouse, messages_df, process_batch, "update"
    )


def watch_cancellations(
    feed: DataFrame,
    warehouse: Warehouse,
    days: int = SURGE_WINDOW_DAYS,
    surge_threshold: int = SURGE_CANCELLATION_THRESHOLD,
) -> StreamJob:
    """Count cancelled bookings per property in sliding windows of `days` days, one starting at each midnight.

    The log stores one row per property, booking and day. Each micro-batch recomputes only the windows affected
    by its new rows, reading only the monthly log partitions that those windows cover.
    """
    window_keys = CANCELLATION_WINDOWS.keys
    cancelled_bookings_df = stage_bookings(feed).filter("booking_status = 'cancelled'")
    cancellations_df = cancelled_bookings_df.select(
        "property_id", "booking_id", as_date("updated_at").alias("day")
    ).dropna()

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", F.explode(F.sequence(F.date_sub("day", days - 1), "day"))
        )

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        log_version = warehouse.append(CANCELLATIONS, batch_df)
        covered_days = F.explode(
            F.sequence(F.date_sub("day", days - 1), F.date_add("day", days - 1))
        ).alias("day")
        log_df = warehouse.read(
            log_version,
            CANCELLATIONS.partitions_of(
                batch_df.select("day").distinct().select(covered_days)
            ),
        )
        candidates_df = explode_windows(
            log_df.filter(build_pushdown_filter(batch_df, "property_id"))
        )
        affected_df = lookup_join(
            candidates_df,
            explode_windows(batch_df).select(*window_keys).distinct(),
            window_keys,
            "left_semi",
        )
        counts_df = affected_df.groupBy(*window_keys).agg(
            F.count_distinct("booking_id").alias("cancelled_bookings")
        )
        flagged_df = counts_df.withColumn(
            "is_surge", F.col("cancelled_bookings") >= surge_threshold
        )
        return [log_version, *CANCELLATION_WINDOWS.merge(warehouse, flagged_df)]

    deduplicated_df = deduplicate_stream(cancellations_df, cancellations_df.columns)
    return StreamJob(
        CANCELLATION_WINDOWS.base.name,
        warehouse,
        deduplicated_df,
        process_batch,
        "update",
    )


def watch_silences(
    feed: DataFrame,
    warehouse: Warehouse,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> StreamJob:
    """Record every gap longer than `warn_after` between a channel's messages.

    The feed's latest arrival time serves as the current time. No such gap fits inside a tumbling window of length
    `warn_after`, so the state holds only each window's first and last arrival: a few rows per channel and day,
    regardless of volume.
    """
    tumbling_window = F.window(
        "received_at", f"{warn_after.total_seconds():.6f} seconds"
    )
    grouped = stage_bookings(feed).groupBy("channel_code", tumbling_window)
    arrivals_df = grouped.agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    ).drop("window")

    def process_batch(all_windows_df: DataFrame) -> list[TableVersion]:
        high_water_mark = instant(get_high_water_mark(all_windows_df, "last"))
        next_arrival = F.lead("first").over(
            Window.partitionBy("channel_code").orderBy("first")
        )
        gap_end = F.coalesce(next_arrival, high_water_mark)
        gaps_df = all_windows_df.filter("channel_code IS NOT NULL").select(
            "channel_code",
            F.col("last").alias("silent_from"),
            gap_end.alias("silent_until"),
            freshness_status(gap_end - F.col("last"), warn_after, error_after).alias(
                "status"
            ),
            next_arrival.isNull().alias("still_silent"),
        )
        return [warehouse.write(FEED_SILENCES, gaps_df.filter("status <> 'pass'"))]

    return StreamJob(
        FEED_SILENCES.name, warehouse, arrivals_df, process_batch, "complete"
    )


def watch_requests(
    feed: DataFrame, warehouse: Warehouse, timeout: timedelta = RESPONSE_TIMEOUT
) -> StreamJob:
    """Match each booking's first pending message to its first confirmation or cancellation within `timeout`.

    A late message can change the request or its response, so events are logged and each micro-batch recomputes
    its bookings' outcomes from the log. Timeouts are evaluated against the latest event time seen.
    """
    join_keys = ["booking_id"]
    events_df = stage_bookings(feed).select(
        "booking_id", "updated_at", "message_id", "booking_status"
    )

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        as_of = max(
            filter(
                None,
                [
                    warehouse.as_of(REQUEST_EVENTS),
                    get_high_water_mark(batch_df, "updated_at"),
                ],
            ),
            default=None,
        )
        request_events_df = batch_df.filter(
            F.col("booking_status").isin("pending", "confirmed", "cancelled")
        )
        log_version = replace(
            warehouse.append(REQUEST_EVENTS, request_events_df), as_of=as_of
        )
        affected_keys_df = request_events_df.select(join_keys)
        if REQUESTS.base in warehouse:
            waiting_df = REQUESTS.read(warehouse, partitions=["waiting"])
            affected_keys_df = materialize(
                affected_keys_df.union(
                    waiting_df.filter(_is_overdue(as_of, timeout)).select(join_keys)
                )
            )
        log_df = warehouse.read(log_version).filter(
            build_pushdown_filter(affected_keys_df, "booking_id")
        )
        outcomes_df = _compute_request_outcomes(
            materialize(
                lookup_join(log_df, affected_keys_df.distinct(), join_keys, "left_semi")
            ),
            as_of,
            timeout,
        )
        return [log_version, *REQUESTS.merge(warehouse, outcomes_df)]

    return StreamJob(
        REQUESTS.base.name,
        warehouse,
        events_df.dropna(subset=["booking_id", "updated_at"]),
        process_batch,
    )


def _is_overdue(as_of: datetime | None, timeout: timedelta) -> Column:
    return instant(as_of) > F.col("pending_at") + interval_literal(timeout)


def _compute_request_outcomes(
    events_df: DataFrame, as_of: datetime | None, timeout: timedelta
) -> DataFrame:
    is_request = F.col("booking_status") == "pending"
    pending_at = F.col("pending_at")
    requests_df = (
        events_df.filter(is_request)
        .groupBy("booking_id")
        .agg(F.min("updated_at").alias("pending_at"))
    )
    is_response = ~is_request & F.col("updated_at").between(
        pending_at, pending_at + interval_literal(timeout)
    )
    first_response = F.min(
        F.when(is_response, F.struct("updated_at", "message_id", "booking_status"))
    )
    events_by_request = lookup_join(
        events_df, requests_df, ["booking_id"], "inner"
    ).groupBy("booking_id", "pending_at")
    no_response_outcome = F.when(_is_overdue(as_of, timeout), "timed_out").otherwise(
        "waiting"
    )
    return events_by_request.agg(
        first_response["updated_at"].alias("answered_at"),
        F.coalesce(first_response["booking_status"], no_response_outcome).alias(
            "outcome"
        ),
    )
