"""SCD Type 2 history tables. Sources keep only their current state, so these tables can't be rebuilt."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import lower_case
from lodgemart.functions.dates import instant, timestamp_ntz_sql
from lodgemart.models.listings import LISTING_SCD_CONFIG
from lodgemart.models.staging import stage_properties
from lodgemart.operators.dedupe import CONFLICT_COLUMN, KeyedRows
from lodgemart.operators.history import (
    CAPTURED_AT,
    ScdConfig,
    apply_captures,
    batch_capture_times,
    replay_captures,
)
from lodgemart.operators.incremental import get_high_water_mark
from lodgemart.operators.joins import lookup_join
from lodgemart.session import run_concurrently
from lodgemart.sources.quarantine import quarantine, quarantine_table
from lodgemart.sources.scratch import materialize, scratch_scope
from lodgemart.sources.tables import with_captured_at
from lodgemart.sources.warehouse import TableVersion, Table, Warehouse

_OPEN = "open"


class StaleCaptureError(ValueError):
    """Raised when a capture is older than the last one applied, since applying it would rewrite history."""


@dataclass(frozen=True)
class Snapshot:
    """An SCD Type 2 history table for one source.

    `stage` transforms raw rows into the columns to store and passes other columns through. It runs after
    deduplication, because exact duplicates and key conflicts are distinguished on the raw rows.
    """

    name: str
    tracking: ScdConfig
    stage: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> Table:
        """The history table, with open versions in one partition and closed versions partitioned by month.

        Closed versions don't change, so a new capture only needs to read the open partition.
        """
        valid_to = self.tracking.valid_to
        partition_expr = f"IF({valid_to} <=> {timestamp_ntz_sql(self.tracking.open_end)}, '{_OPEN}', string(trunc(date({valid_to}), 'month')))"
        return Table("history", self.name, partition_by=partition_expr, rebalance=False)

    def last_capture(self, warehouse: Warehouse) -> datetime | None:
        """Return the timestamp of the last applied capture, even if it changed nothing."""
        return warehouse.as_of(self.table)

    def take(
        self, warehouse: Warehouse, source: DataFrame, captured_at: datetime
    ) -> DataFrame:
        """Snapshot the source as of `captured_at` and return the history.

        Reapplying the last capture only runs `complete`; an older capture raises `StaleCaptureError`.
        """
        capture = with_captured_at(source, captured_at)
        if self._is_news(warehouse, captured_at):
            warehouse.publish(
                *self._drafts(warehouse, capture, [[captured_at]], captured_at)
            )
        else:
            self.complete(warehouse, capture)
        return warehouse.read(self.table)

    def catch_up(self, warehouse: Warehouse, captures: DataFrame) -> DataFrame:
        """Merge late-arriving rows for the last applied capture, apply any newer captures, and return the history.

        Raises `StaleCaptureError` if all the captures are older than the last one applied.
        """
        self.complete(warehouse, captures)
        if drafts := self.draft_catch_up(warehouse, captures):
            warehouse.publish(*drafts)
        return warehouse.read(self.table)

    def draft_catch_up(
        self, warehouse: Warehouse, captures: DataFrame
    ) -> list[TableVersion]:
        """Apply newer captures and return unpublished history and quarantine versions, or [] if up to date."""
        last_captured_at = self.last_capture(warehouse)
        max_captured_at = get_high_water_mark(captures, CAPTURED_AT)
        if last_captured_at is not None:
            if not self._is_news(warehouse, max_captured_at or last_captured_at):
                return []
            captures = captures.filter(F.col(CAPTURED_AT) > instant(last_captured_at))
        return self._drafts(
            warehouse, captures, batch_capture_times(captures), max_captured_at
        )

    def complete(self, warehouse: Warehouse, captures: DataFrame) -> None:
        """Merge late-arriving rows for the last applied capture into the history.

        Keys missing from the partial capture get the history the full capture would have produced, and their
        incorrect tombstones are removed. Late rows that conflict with recorded data are quarantined in
        `<name>_late`. Rows already recorded are ignored, so this operation is idempotent.
        """
        last_captured_at = self.last_capture(warehouse)
        key_cols = [self.tracking.key]
        if last_captured_at is None:
            return
        with scratch_scope(warehouse.spark):
            active_versions = warehouse.read(self.table, [_OPEN]).filter(
                ~F.col(self.tracking.is_deleted)
            )
            late_rows = materialize(
                self._unrecorded(
                    warehouse,
                    captures.filter(F.col(CAPTURED_AT) == instant(last_captured_at)),
                    active_versions,
                )
            )
            if late_rows.isEmpty():
                return
            known_keys = (
                active_versions.select(key_cols)
                .union(self._rejected_last(warehouse).select(key_cols))
                .distinct()
            )
            missing_rows = KeyedRows.of(
                lookup_join(late_rows, known_keys, key_cols, "left_anti"), key_cols
            ).accepted()
            conflicts = lookup_join(
                late_rows, missing_rows.select(key_cols), key_cols, "left_anti"
            ).distinct()
            warehouse.publish(
                self._with_missed(warehouse, missing_rows, last_captured_at),
                quarantine(warehouse, f"{self.name}_late", conflicts),
            )

    def _rejected_last(self, warehouse: Warehouse) -> DataFrame:
        rejected = warehouse.read(quarantine_table(self.name))
        return rejected.filter(
            F.col(CAPTURED_AT) == instant(self.last_capture(warehouse))
        )

    def _unrecorded(
        self, warehouse: Warehouse, raw: DataFrame, active_versions: DataFrame
    ) -> DataFrame:
        """Return the raw rows that don't match an active version and haven't already been quarantined."""
        compare_cols = [self.tracking.key, *self.tracking.checked]
        staged = self.stage(raw.withColumn("_raw", F.struct("*")))
        unmatched = lookup_join(
            staged,
            active_versions.select(compare_cols),
            compare_cols,
            "left_anti",
            nulls_match=True,
        ).select("_raw.*")
        rejected = self._rejected_last(warehouse).select(raw.columns)
        return lookup_join(
            unmatched,
            rejected,
            raw.columns,
            "left_anti",
            nulls_match=True,
            keys_from=raw,
        )

    def _with_missed(
        self, warehouse: Warehouse, missing_rows: DataFrame, last_captured_at: datetime
    ) -> TableVersion:
        """Roll back the last capture for the keys in `missing_rows`, then reapply it with those rows."""
        config = self.tracking
        key_cols = [self.tracking.key]
        partitions = [_OPEN, last_captured_at.date().replace(day=1).isoformat()]
        recent_versions = warehouse.read(self.table, partitions)
        affected, unaffected = (
            lookup_join(recent_versions, missing_rows.select(key_cols), key_cols, how)
            for how in ("left_semi", "left_anti")
        )
        valid_to = F.col(config.valid_to)
        restored_valid_to = F.when(
            valid_to == instant(last_captured_at), instant(config.open_end)
        ).otherwise(valid_to)
        rolled_back = affected.filter(
            F.col(config.valid_from) < instant(last_captured_at)
        ).withColumn(config.valid_to, restored_valid_to)
        versions = apply_captures(
            rolled_back,
            self.stage(missing_rows.withColumn(CONFLICT_COLUMN, F.lit(False))),
            [last_captured_at],
            config,
        )
        return replace(
            warehouse.append(
                self.table, unaffected.unionByName(versions), dropping=partitions
            ),
            as_of=last_captured_at,
        )

    def _is_news(self, warehouse: Warehouse, captured_at: datetime) -> bool:
        last_captured_at = self.last_capture(warehouse)
        if last_captured_at is not None and captured_at < last_captured_at:
            raise StaleCaptureError(
                f"{self.name} already holds the capture of {last_captured_at}, which is after {captured_at}"
            )
        return captured_at != last_captured_at

    def _drafts(
        self,
        warehouse: Warehouse,
        captures: DataFrame,
        batches: Iterable[list[datetime]],
        max_captured_at: datetime | None,
    ) -> list[TableVersion]:
        open_versions = (
            warehouse.read(self.table, [_OPEN]) if self.table in warehouse else None
        )
        with scratch_scope(warehouse.spark):
            keyed_rows = KeyedRows.of(captures, [self.tracking.key, CAPTURED_AT])
            versions = replay_captures(
                open_versions, self.stage(keyed_rows.collapsed), batches, self.tracking
            )
            writes = [
                partial(warehouse.append, self.table, versions, dropping=[_OPEN]),
                partial(quarantine, warehouse, self.name, keyed_rows.rejected()),
            ]
            history_draft, quarantine_draft = run_concurrently(warehouse.spark, writes)
        return [replace(history_draft, as_of=max_captured_at), quarantine_draft]


def _stage_booking_terms(raw: DataFrame) -> DataFrame:
    terms = raw.drop("guest_id", "channel", "currency", "created_at", "updated_at")
    return terms.withColumn("status", lower_case("status")).withColumnRenamed(
        "status", "booking_status"
    )


PROPERTY_SNAPSHOT = Snapshot("property_snapshot", LISTING_SCD_CONFIG, stage_properties)

# Compares column values rather than timestamps, so it detects changes that a lookback misses:
# deletions and edits that leave `updated_at` unchanged.
BOOKING_SNAPSHOT = Snapshot(
    "booking_snapshot",
    ScdConfig(
        "booking_id",
        ("property_id", "booking_status", "check_in", "check_out", "gross_amount"),
        open_end=None,
    ),
    _stage_booking_terms,
)
