"""Greedy allocation of overlapping date intervals per key, in priority order."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_intervals(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    rank_by: Sequence[Column | str],
) -> DataFrame:
    """Greedily select non-overlapping half-open date intervals per key, in `rank_by` order.

    An interval is accepted unless it overlaps a previously accepted one. Only identical rows may tie in rank.

    Each decision can depend on all earlier ones in a run of overlapping intervals, so each run is processed
    sequentially in one task. Runs with a single interval are accepted without that step.
    """
    runs = find_overlapping_runs(df, key, start_col, end_col, rank_by)
    overlapping = (
        runs.filter("NOT is_alone")
        .repartition(key, "run")
        .sortWithinPartitions(key, "run", "best")
    )
    candidates = overlapping.select("best.row.*")

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, starts, ends = None, [], []
        for batch in batches:
            epoch_days = (
                batch[name].cast(pa.int32()).to_pylist()
                for name in (start_col, end_col)
            )
            accepted_mask = []
            for row_key, start, end in zip(batch[key].to_pylist(), *epoch_days):
                if row_key != current_key:
                    current_key, starts, ends = row_key, [], []
                insert_index = bisect_right(ends, start)
                is_available = (
                    insert_index == len(starts) or end <= starts[insert_index]
                )
                if is_available:
                    starts.insert(insert_index, start)
                    ends.insert(insert_index, end)
                accepted_mask.append(is_available)
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    return (
        runs.filter("is_alone")
        .select("best.row.*")
        .unionByName(candidates.mapInArrow(allocate_partition, candidates.schema))
    )


def find_overlapping_runs(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    rank_by: Sequence[Column | str],
) -> DataFrame:
    """Group candidate intervals into overlapping runs (gaps and islands).

    Each result has the input row in `best.row`, its `run` number, and an `is_alone` flag for single-interval runs.

    An interval that contains a higher-priority one is never accepted: anything that blocks the inner interval
    blocks it too. Rejected intervals block nothing, so it is safe to prune. Pruning within each start date leaves
    about two intervals per key and day regardless of row count, and that work is partitioned by key and day.
    """
    deduplicated = df.groupBy(key, start_col, end_col).agg(
        F.min(F.struct(*rank_by, F.struct("*").alias("row"))).alias("best")
    )
    running_best = F.min("best").over(
        Window.partitionBy(key, start_col).orderBy(end_col)
    )
    candidates = deduplicated.withColumn(
        "is_viable", F.col("best") == running_best
    ).filter("is_viable")

    window_spec = Window.partitionBy(key).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = candidates.withColumn(
        "opens", F.coalesce(max_previous_end <= F.col(start_col), F.lit(True))
    )
    is_alone = F.col("opens") & F.lead("opens", 1, True).over(window_spec)
    return flagged.select(
        key,
        "best",
        F.count_if("opens").over(window_spec).alias("run"),
        is_alone.alias("is_alone"),
    )
