"""Write a stream to the warehouse with exactly-once semantics per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgemart.sources.scratch import scratch_scope, temporarily_stored
from lodgemart.sources.warehouse import TableVersion, Warehouse


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """In update mode, emit one row per key in the batch where it first appears, however late duplicates arrive.

    This uses an aggregation because built-in streaming deduplication has no map-side combine, so a burst of
    redeliveries would skew a single task. A key is new if all its rows share one batch timestamp, which Spark
    logs with the batch and reuses on replay.
    """
    timestamped = stream.select(
        *keys, F.struct("*").alias("_row"), F.current_timestamp().alias("_batch")
    )
    per_key = timestamped.groupBy(*keys).agg(
        F.first("_row").alias("_row"), F.expr("min(_batch) = max(_batch) AS _is_new")
    )
    return per_key.filter("_is_new").select("_row.*")


@dataclass(frozen=True)
class StreamJob:
    """A stream and the function that applies each of its micro-batches to the warehouse.

    `apply` returns a batch's unpublished table versions. They are published atomically with the batch ID,
    so a batch that Spark replays after a crash is either applied for the first time or skipped. The
    stream's checkpoint is stored inside the warehouse, so the two are retained or lost together.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame
    apply: Callable[[DataFrame], Iterable[TableVersion]]
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint, triggering at the interval `every`, or with `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self) -> Warehouse:
        """Process all available data and return the warehouse."""
        self.start().awaitTermination()
        return self.warehouse

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        note_key = f"streams/{self.name}"
        # Materializing the batch runs its stateful operators once and to completion, which is required even on
        # replay. It also moves the data to the main session, where adaptive query execution is enabled.
        with scratch_scope(self.warehouse.spark), temporarily_stored(
            batch_df, self.warehouse.spark
        ) as df:
            if batch_id > int(self.warehouse.refresh().note(note_key) or -1):
                self.warehouse.publish(*self.apply(df), notes={note_key: str(batch_id)})
