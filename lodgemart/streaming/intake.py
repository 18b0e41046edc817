"""Streaming ingestion: validate booking messages and record captures of the listing source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import instant
from lodgemart.operators.dedupe import REASON_COLUMN
from lodgemart.operators.history import CAPTURED_AT
from lodgemart.plans.repair import with_rule_violations
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT, Snapshot
from lodgemart.session import run_concurrently
from lodgemart.sources.quarantine import quarantine, quarantine_table
from lodgemart.sources.warehouse import TableVersion, Table, Warehouse
from lodgemart.streaming.job import StreamJob, deduplicate_stream

ACCEPTED_MESSAGES = Table(
    "feed",
    "accepted_messages",
    partition_by="trunc(date(received_at), 'week')",
    rebalance=False,
)
REJECTED_MESSAGES = quarantine_table("booking_feed")


def validate_messages(
    feed: DataFrame, warehouse: Warehouse, fee_rates: DataFrame
) -> StreamJob:
    """Deduplicate messages, append valid ones to the accepted table, and quarantine the rest with their violations."""

    def route_messages(messages: DataFrame) -> list[TableVersion]:
        validated_df = with_rule_violations(messages, fee_rates)
        is_valid = F.col(REASON_COLUMN) == ""
        appends = [
            partial(
                warehouse.append,
                ACCEPTED_MESSAGES,
                validated_df.filter(is_valid).drop(REASON_COLUMN),
            ),
            partial(
                warehouse.append, REJECTED_MESSAGES, validated_df.filter(~is_valid)
            ),
        ]
        return run_concurrently(warehouse.spark, appends)

    return StreamJob(
        "validate_messages",
        warehouse,
        deduplicate_stream(feed, ["message_id"]),
        route_messages,
        "update",
    )


def message_verdicts(warehouse: Warehouse) -> DataFrame:
    """Return the validation result of each message processed so far."""
    accepted = warehouse.read(ACCEPTED_MESSAGES).withColumn(REASON_COLUMN, F.lit(""))
    return accepted.unionByName(warehouse.read(REJECTED_MESSAGES)).select(
        "message_id",
        "booking_id",
        (F.col(REASON_COLUMN) == "").alias("accepted"),
        F.col(REASON_COLUMN).alias("failed_checks"),
    )


def record_captures(
    captures: DataFrame, warehouse: Warehouse, snapshot: Snapshot = PROPERTY_SNAPSHOT
) -> StreamJob:
    """Apply each source capture to the snapshot history. A capture may span several micro-batches.

    Until a capture is complete, its missing listings appear delisted. Rows older than the last recorded capture
    are quarantined so that they don't permanently block the stream.
    """

    def process_batch(batch_df: DataFrame) -> list[TableVersion]:
        last_captured_at = snapshot.last_capture(warehouse)
        if last_captured_at is None:
            return snapshot.draft_catch_up(warehouse, batch_df)
        snapshot.complete(warehouse, batch_df)
        is_stale = F.col(CAPTURED_AT) < instant(last_captured_at)
        quarantine_version = quarantine(
            warehouse, f"{snapshot.name}_stale", batch_df.filter(is_stale).distinct()
        )
        return [
            quarantine_version,
            *snapshot.draft_catch_up(warehouse, batch_df.filter(~is_stale)),
        ]

    return StreamJob(snapshot.name, warehouse, captures, process_batch)
