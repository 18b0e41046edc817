"""SCD Type 2 history: one row per version of a key, built by comparing full snapshots ("captures") of a source."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column, lower_case
from lodgemart.functions.dates import instant
from lodgemart.operators.dedupe import CONFLICT_COLUMN
from lodgemart.sources.scratch import materialize

START_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)
CAPTURED_AT = "captured_at"
# Captures applied per batch. This bounds both the timestamp list and the rows per key in a window partition.
CAPTURES_PER_PASS = 500


@dataclass(frozen=True)
class ScdConfig:
    """The key, tracked columns and three metadata column names of an SCD Type 2 table.

    Only a change in a `checked` column opens a new version; other columns keep the values they had when it
    opened. Open versions end at `open_end`, which may be None. With `tombstones`, a key removed from the
    source gets a version flagged as deleted; otherwise its last version stays open.
    """

    key: str
    checked: Sequence[str]
    open_end: datetime | None = END_OF_TIME
    tombstones: bool = True
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_deleted: str = "is_deleted"

    def is_open(self) -> Column:
        """Return a predicate that matches the latest version of each key."""
        return F.col(self.valid_to).eqNullSafe(instant(self.open_end))


def batch_capture_times(
    captures: DataFrame, batch_size: int = CAPTURES_PER_PASS
) -> Iterator[list[datetime]]:
    """Yield capture timestamps, oldest first, in batches of at most `batch_size`; one empty batch if there are none."""
    remaining = captures.select(CAPTURED_AT).distinct()
    while True:
        capture_times = [
            row[0] for row in remaining.orderBy(CAPTURED_AT).take(batch_size + 1)
        ]
        yield capture_times[:batch_size]
        if len(capture_times) <= batch_size:
            return
        remaining = remaining.filter(F.col(CAPTURED_AT) >= instant(capture_times[-1]))


def replay_captures(
    history: DataFrame | None,
    captures: DataFrame,
    batches: Iterable[Sequence[datetime]],
    config: ScdConfig,
) -> DataFrame:
    """Run `apply_captures` for each batch of timestamps in order, materializing the history between batches."""
    for batch_index, capture_times in enumerate(batches):
        history = apply_captures(
            materialize(history) if batch_index else history,
            captures,
            capture_times,
            config,
        )
    return history


def apply_captures(
    history: DataFrame | None,
    captures: DataFrame,
    capture_times: Sequence[datetime],
    config: ScdConfig,
) -> DataFrame:
    """Create or extend a history from the captures taken at `capture_times`, in a single shuffle.

    `capture_times` must be ascending and later than everything in the history. `captures` has one row per key
    and `captured_at`, as returned by `deduplicate_by_key`; a timestamp without rows is an empty capture. A key
    with conflicting rows is present but has no reliable values, so that capture neither updates nor deletes it.
    """
    schedule = F.array(*map(instant, capture_times)).cast("array<timestamp_ntz>")
    payload = F.struct(
        *(
            name
            for name in captures.columns
            if name not in (config.key, CAPTURED_AT, CONFLICT_COLUMN)
        )
    )
    batch_df = captures.filter(F.array_contains(schedule, F.col(CAPTURED_AT)))
    events = batch_df.select(
        config.key,
        *_event_columns(
            payload, CAPTURED_AT, gone=F.lit(False), disputed=F.col(CONFLICT_COLUMN)
        ),
    )
    if history is not None:
        history = history.withColumn(
            config.is_deleted, parse_deleted_flag(config.is_deleted)
        )
        open_version_cols = _event_columns(
            payload,
            config.valid_from,
            gone=F.col(config.is_deleted),
            disputed=F.lit(False),
        )
        events = events.unionByName(
            history.filter(config.is_open()).select(config.key, *open_version_cols)
        )
    if config.tombstones:
        events = _add_deletion_events(events, schedule, config.key)
    versions = _build_versions(events.filter(~F.col(CONFLICT_COLUMN)), config)
    return (
        versions
        if history is None
        else versions.unionByName(history.filter(~config.is_open()))
    )


def _event_columns(
    payload: Column, event_time: ColumnOrName, gone: Column, disputed: Column
) -> list[Column]:
    return [
        payload.alias("_row"),
        as_column(event_time).alias("_at"),
        gone.alias("_gone"),
        disputed.alias(CONFLICT_COLUMN),
    ]


def _add_deletion_events(events: DataFrame, schedule: Column, key: str) -> DataFrame:
    """Add a deletion event with a null payload after each event whose key is missing from the next capture."""
    # A stored version's timestamp is not in the schedule: position 0 makes the first capture its successor.
    next_capture = F.get(schedule, F.array_position(schedule, F.col("_at")).cast("int"))
    next_event_time = F.lead("_at").over(Window.partitionBy(key).orderBy("_at"))
    flagged = events.withColumn(
        "_missing_at", F.when(~next_event_time.eqNullSafe(next_capture), next_capture)
    )
    original_event = F.struct("_row", "_at", "_gone", CONFLICT_COLUMN)
    deletion_event = F.struct(
        *_event_columns(
            F.lit(None), "_missing_at", gone=F.lit(True), disputed=F.lit(False)
        )
    )
    return flagged.select(
        key, F.inline(F.array(original_event, deletion_event))
    ).filter(F.col("_at").isNotNull())


def _build_versions(events: DataFrame, config: ScdConfig) -> DataFrame:
    """Build a version from each event that changes its key's state, valid until the next change."""
    key_window = Window.partitionBy(config.key).orderBy("_at")
    payload = F.col("_row")
    is_deleted = F.col("_gone")
    # A deleted key has the same null state as one that was never accepted, so the latter gets no tombstone.
    state = F.when(~is_deleted, F.struct(*(payload[name] for name in config.checked)))
    is_stored_tombstone = is_deleted & payload.isNotNull()
    flagged = events.withColumn(
        "_opens", ~state.eqNullSafe(F.lag(state).over(key_window)) | is_stored_tombstone
    )
    versions = flagged.filter("_opens").select(
        config.key,
        F.coalesce(payload, F.lag(payload).over(key_window)).alias("_values"),
        F.col("_at").alias(config.valid_from),
        F.coalesce(F.lead("_at").over(key_window), instant(config.open_end)).alias(
            config.valid_to
        ),
        is_deleted.alias(config.is_deleted),
    )
    return versions.select(
        config.key, "_values.*", config.valid_from, config.valid_to, config.is_deleted
    )


def parse_deleted_flag(flag: ColumnOrName) -> Column:
    """Parse a deleted flag that another tool may have stored as a string. Anything but "true" (any case) is false."""
    return lower_case(as_column(flag).cast("string")).eqNullSafe("true")


def backdate_first_version(
    history: DataFrame, config: ScdConfig, start_time: datetime = START_OF_TIME
) -> DataFrame:
    """Backdate each key's first version to `start_time`, so that facts older than its first capture join to it."""
    is_first = (
        F.row_number().over(Window.partitionBy(config.key).orderBy(config.valid_from))
        == 1
    )
    valid_from = F.when(is_first, instant(start_time)).otherwise(
        F.col(config.valid_from)
    )
    return history.withColumn(config.valid_from, valid_from)


def with_previous_version(history: DataFrame, config: ScdConfig) -> DataFrame:
    """Add a `previous` struct with the tracked columns and deleted flag of the preceding version, if any."""
    key_window = Window.partitionBy(config.key).orderBy(config.valid_from)
    return history.withColumn(
        "previous", F.lag(F.struct(*config.checked, config.is_deleted)).over(key_window)
    )


def versions_as_of(
    history: DataFrame, timestamps: Sequence[datetime], config: ScdConfig
) -> DataFrame:
    """Return the non-deleted versions valid at each timestamp, with that timestamp in an `as_of` column."""
    as_of = F.col("as_of")
    non_deleted = history.filter(~parse_deleted_flag(config.is_deleted))
    candidates = non_deleted.withColumn(
        "as_of", F.explode(F.array(*map(instant, timestamps)))
    )
    return candidates.filter(
        (F.col(config.valid_from) <= as_of)
        & (config.is_open() | (as_of < F.col(config.valid_to)))
    )
