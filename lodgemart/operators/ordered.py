"""Lag, lead and running sums over groups of any size.

A window function sorts an entire group in one task. To avoid that, hot groups are range-partitioned into
consecutive slices. Each slice is windowed independently and then corrected with carry values from the
other slices: their boundary rows and their sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.columns import all_of
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.skew import find_hot_keys, matches_fingerprints
from lodgemart.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """A skew-resistant window partitioned by `keys` and sorted ascending by `order`, which must have no ties.

    `hot` lists the groups to slice, from `skew.find_hot_keys`. Without keys, all rows form one hot group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: Sequence[int] = ()

    def scan(
        self, df: DataFrame, neighbours: Sequence[str] = (), weight: str | None = None
    ) -> DataFrame:
        """Add window columns computed within each group.

        `neighbours` adds the structs `previous` and `next`, which hold the lag and lead of those columns
        and are null at the group boundaries. `weight`, a column without nulls, adds `running`, its
        cumulative sum through the current row, and `total`, its sum over the group.
        """
        if not self.keys:
            return self._scan_in_slices(df, neighbours, weight)
        is_hot = matches_fingerprints(self.keys, self.hot)
        non_hot_df = self._scan_within(
            self.keys, df.filter(~is_hot), neighbours, weight
        )
        if not self.hot:
            return non_hot_df
        return non_hot_df.unionByName(
            self._scan_in_slices(df.filter(is_hot), neighbours, weight)
        )

    def _scan_within(
        self,
        partition_cols: Sequence[str],
        df: DataFrame,
        neighbours: Sequence[str],
        weight: str | None,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        window_cols = {}
        if neighbours:
            window_cols["previous"] = F.lag(F.struct(*neighbours)).over(window)
            window_cols["next"] = F.lead(F.struct(*neighbours)).over(window)
        if weight:
            start = Window.unboundedPreceding
            end = Window.unboundedFollowing
            window_cols["running"] = F.sum(weight).over(
                window.rowsBetween(start, Window.currentRow)
            )
            window_cols["total"] = F.sum(weight).over(window.rowsBetween(start, end))
        return df.withColumns(window_cols)

    def _scan_in_slices(
        self, df: DataFrame, neighbours: Sequence[str], weight: str | None
    ) -> DataFrame:
        # Range boundaries are nondeterministic, so materialize the slices before reading them twice.
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        sliced = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        partition_cols = [*self.keys, _SLICE]
        same_slice = all_of(
            F.col(name).eqNullSafe(F.col(f"_carry.{name}")) for name in partition_cols
        )
        # Safe to broadcast at any data size: the row count is at most shuffle partitions plus hot keys.
        carries = F.broadcast(self._carries(sliced, neighbours, weight))
        windowed = self._scan_within(partition_cols, sliced, neighbours, weight).join(
            carries, same_slice
        )

        corrected_cols = {}
        if neighbours:
            corrected_cols["previous"] = F.coalesce("previous", "_carry.previous")
            corrected_cols["next"] = F.coalesce("next", "_carry.next")
        if weight:
            corrected_cols["running"] = F.col("running") + F.col("_carry.before")
            corrected_cols["total"] = F.col("_carry.total")
        return windowed.withColumns(corrected_cols).drop(_SLICE, "_carry")

    def _carries(
        self, sliced: DataFrame, neighbours: Sequence[str], weight: str | None
    ) -> DataFrame:
        """Return one struct per group and slice with the boundary rows and sums carried over from the other slices."""
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        agg_exprs, carry_cols = [], []
        if neighbours:
            values = F.struct(*neighbours)
            sort_key = F.struct(*self.order)
            agg_exprs += [
                F.min_by(values, sort_key).alias("_first"),
                F.max_by(values, sort_key).alias("_last"),
            ]
            carry_cols += [
                F.lag("_last").over(slice_window).alias("previous"),
                F.lead("_first").over(slice_window).alias("next"),
            ]
        if weight:
            full_window = slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            agg_exprs.append(F.sum(weight).alias("_sum"))
            carry_cols.append(
                (F.sum("_sum").over(slice_window) - F.col("_sum")).alias("before")
            )
            carry_cols.append(F.sum("_sum").over(full_window).alias("total"))
        per_slice = sliced.groupBy(*self.keys, _SLICE).agg(*agg_exprs)
        return per_slice.select(
            F.struct(*self.keys, _SLICE, *carry_cols).alias("_carry")
        )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. The input is read more than once."""
    cumulative = OrderedGroups(keys, order_by, find_hot_keys(df, keys)).scan(
        df.withColumn("_one", F.lit(1)), weight="_one"
    )
    return cumulative.select(*df.columns, F.col("running").alias(output_col))


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-null column per group, taking the lower of two middle values."""
    histogram = df.groupBy(*keys, value_col).count()
    cumulative = OrderedGroups(keys, [value_col], find_hot_keys(df, keys)).scan(
        histogram, weight="count"
    )
    medians = cumulative.filter(
        "2 * running >= total AND 2 * (running - count) < total"
    )
    return medians.select(*keys, F.col(value_col).alias("median"))


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank all rows by a non-null column in descending order; ties share a rank. The input is read twice."""
    cumulative = OrderedGroups([], [value_col]).scan(
        df.groupBy(value_col).count(), weight="count"
    )
    return lookup_join(
        df,
        cumulative.select(value_col, F.expr("total - running + 1").alias(output_col)),
        [value_col],
        "inner",
    )
