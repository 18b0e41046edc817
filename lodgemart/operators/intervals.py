"""Date interval operations: expansion, gap filling and overlap counting.

Dates are generated from each interval's own bounds, so no calendar join is needed and the cost is
proportional to the output. A "span" is a row with the columns `first_day` and `last_day`, both inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName, as_column
from lodgemart.functions.dates import (
    EMPTY_DATE_RANGE,
    DateRange,
    date_literal,
    month_index,
    month_of,
    in_date_range,
)
from lodgemart.operators.joins import lookup_join


def date_spine(
    spark: SparkSession, date_range: DateRange, output_col: str
) -> DataFrame:
    """Return one row for each day in `date_range`."""
    day = F.date_add(date_literal(date_range.first), F.col("id").cast("int"))
    return spark.range(len(date_range), numPartitions=1).select(day.alias(output_col))


def to_spans(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName, date_range: DateRange
) -> DataFrame:
    """Convert each half-open interval [`start`, `end`) to a span clipped to `date_range`.

    Rows that don't overlap the range are dropped, as are null, empty and reversed intervals.
    """
    start, end = as_column(start), as_column(end)
    # greatest and least skip nulls, which would extend a null bound to the edge of the range.
    clipped = df.filter(start < end).withColumns(
        {
            "first_day": F.greatest(start, date_literal(date_range.first)),
            "last_day": F.least(F.date_sub(end, 1), date_literal(date_range.last)),
        }
    )
    return clipped.filter("first_day <= last_day")


def get_covered_range(spans: DataFrame) -> DateRange:
    """Return the range from the earliest to the latest day covered by any span."""
    first_day, last_day = spans.agg(F.min("first_day"), F.max("last_day")).first()
    return DateRange(first_day, last_day) if first_day else EMPTY_DATE_RANGE


def expand_days(spans: DataFrame, output_col: str) -> DataFrame:
    """Explode each span into one row per day. Empty spans are dropped, as `sequence` would count backwards."""
    days = F.explode(F.sequence("first_day", "last_day"))
    return (
        spans.filter("first_day <= last_day")
        .withColumn(output_col, days)
        .drop("first_day", "last_day")
    )


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add a `month` column holding the first day of the month."""
    start_month = month_of("first_day")
    max_offset = month_index("last_day") - month_index("first_day")
    exploded = spans.withColumn("_offset", F.explode(F.sequence(F.lit(0), max_offset)))
    month = F.add_months(start_month, F.col("_offset"))
    bounds = {
        "first_day": F.greatest("first_day", month),
        "last_day": F.least("last_day", F.last_day(month)),
    }
    return exploded.withColumns({"month": month, **bounds}).drop("_offset")


def build_monthly_spans(entities: DataFrame, date_range: DateRange) -> DataFrame:
    """Return one span per entity and month in `date_range`; the first and last month may be partial."""
    spans = entities.withColumns(
        {
            "first_day": date_literal(date_range.first),
            "last_day": date_literal(date_range.last),
        }
    )
    return split_by_month(spans.filter("first_day <= last_day"))


def fill_missing_days(
    entities: DataFrame,
    observations: DataFrame,
    key: str,
    date_col: str,
    date_range: DateRange,
) -> DataFrame:
    """Return one row per entity and day in `date_range`, with that day's observed values or nulls.

    `entities` has one row per key and `observations` at most one per key and day, so the rows per key are
    bounded by the number of days. The dense grid is never shuffled: each observation generates the missing
    days before it, and an entity's last observation also generates those after it.
    """
    value_cols = [name for name in observations.columns if name not in (key, date_col)]
    observed_date = F.col("_seen_on")
    key_window = Window.partitionBy(key).orderBy(observed_date)
    in_range_df = observations.filter(
        in_date_range(date_col, date_range)
    ).withColumnRenamed(date_col, "_seen_on")
    # Force a sort-merge join: Spark's size estimates ignore generated rows, so it might broadcast the larger side.
    sparse_df = entities.join(in_range_df.hint("merge"), key, "left")
    spans = sparse_df.withColumns(
        {
            "first_day": F.coalesce(
                F.date_add(F.lag(observed_date).over(key_window), 1),
                date_literal(date_range.first),
            ),
            "last_day": F.when(
                F.lead(observed_date).over(key_window).isNull(),
                date_literal(date_range.last),
            ).otherwise(observed_date),
        }
    )
    daily_values = [
        F.when(F.col(date_col) == observed_date, F.col(name)).alias(name)
        for name in value_cols
    ]
    return expand_days(spans, date_col).select(
        *entities.columns, date_col, *daily_values
    )


def find_gaps(
    entities: DataFrame, spans: DataFrame, key: str, date_range: DateRange
) -> DataFrame:
    """Return each entity's maximal runs of uncovered days in `date_range`. The spans must lie within that range."""
    # Only the longest span per start date matters, which bounds each window partition by the number of days.
    longest_spans = spans.groupBy(key, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    sentinel_day = F.date_add(date_literal(date_range.last), 1)
    sentinels = entities.select(
        key, sentinel_day.alias("first_day"), sentinel_day.alias("last_day")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(
        F.date_add(F.max("last_day").over(preceding_window), 1),
        date_literal(date_range.first),
    )
    gaps = longest_spans.join(entities, key, "left_semi").unionByName(sentinels)
    gaps = gaps.select(
        key, gap_start.alias("first_day"), F.date_sub("first_day", 1).alias("last_day")
    )
    return gaps.filter("first_day <= last_day")


def count_overlaps(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose interval overlaps others with the same key, with the count in `overlaps`.

    Intervals must be half-open and non-empty. A sweep line avoids a pairwise self-join: an interval overlaps
    all that start before its end, except those that have ended by its start, and both are running counts.
    Identical intervals are grouped first, so each window partition is bounded by the number of distinct date
    pairs regardless of how many rows the key has.
    """
    interval_cols = [key, start_col, end_col]
    is_start = F.col("_is_start")
    row_count = F.col("count")
    endpoints = (
        df.groupBy(*interval_cols)
        .count()
        .withColumn("_is_start", F.explode(F.lit([True, False])))
    )
    events = endpoints.withColumn(
        "_day", F.when(is_start, F.col(start_col)).otherwise(F.col(end_col))
    )
    # Ends sort before starts on the same day, so adjacent intervals don't overlap.
    running_window = Window.partitionBy(key).orderBy("_day", is_start)
    started_count = F.sum(F.when(is_start, row_count)).over(running_window)
    ended_count = F.sum(F.when(~is_start, row_count)).over(running_window)
    terms = events.withColumn(
        "_term", F.when(is_start, -ended_count).otherwise(started_count - 1)
    )
    overlapping = (
        terms.groupBy(*interval_cols)
        .agg(F.sum("_term").alias("overlaps"))
        .filter("overlaps > 0")
    )
    return lookup_join(df, overlapping, interval_cols, "inner", keys_from=keys_from)
