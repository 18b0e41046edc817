"""Approximate dashboard metrics that use fixed-size sketches to avoid shuffling all bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import month_label, month_of
from lodgemart.functions.money import MONEY_TYPE, from_cents, to_cents
from lodgemart.models.bookings import get_paid_stays
from lodgemart.operators.skew import coalesce_for_sketch
from lodgemart.reports.guests import guest_stays
from lodgemart.sources.warehouse import Table

GUEST_SKETCHES = Table("summaries", "guest_sketches")
# 2^14 registers: 8 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PRICE_PERCENTILES = (10, 50, 90, 99)


def sketch_guests(bookings: DataFrame) -> DataFrame:
    """Return the stay count and a HyperLogLog sketch of guests per channel and check-in month."""
    stays_df = coalesce_for_sketch(
        guest_stays(bookings).filter("channel_code IS NOT NULL")
    )
    sketches = stays_df.groupBy(
        "channel_code", month_of("check_in_date").alias("month")
    ).agg(
        F.count("*").alias("bookings"),
        F.hll_sketch_agg(F.xxhash64("guest_id"), SKETCH_BITS).alias("sketch"),
    )
    return sketches.withColumn("month", month_label("month"))


def roll_up_guests(sketches: DataFrame) -> DataFrame:
    """Cube stay counts and approximate distinct guests by channel and month. A null grouping column marks a total.

    Merging sketches doesn't double-count guests, so the bookings don't need to be rescanned.
    """
    return sketches.cube("channel_code", "month").agg(
        F.sum("bookings").alias("bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("guests"),
    )


def price_percentiles(
    bookings: DataFrame, percentiles: Sequence[int] = PRICE_PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the nightly price paid, by channel and year, without interpolation."""
    estimates = F.percentile_approx(
        to_cents("nightly_price"), [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    groups = coalesce_for_sketch(get_paid_stays(bookings)).groupBy(
        "channel_code", F.year("check_in_date").alias("year")
    )
    summaries = groups.agg(F.count("*").alias("stays"), estimates.alias("estimates"))
    return summaries.select(
        "*", F.posexplode("estimates").alias("position", "cents")
    ).select(
        "channel_code",
        "year",
        F.lit(list(percentiles))[F.col("position")].alias("percentile"),
        "stays",
        from_cents("cents").cast(MONEY_TYPE).alias("nightly_price"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values of each column that occur in more than `min_share` of all rows.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The
    second pass counts only those candidates to remove false positives.
    """
    candidates = (
        coalesce_for_sketch(df)
        .freqItems(list(columns), min_share / 2)
        .toDF(*columns)
        .first()
    )
    value_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(
                F.col(name).isin(candidates[name]), F.col(name).cast("string")
            ).alias("key_value"),
        )
        for name in columns
    )
    counts = (
        df.select(F.inline(F.array(*value_structs)))
        .groupBy("column_name", "key_value")
        .count()
    )
    totals = counts.withColumn(
        "total_rows", F.sum("count").over(Window.partitionBy("column_name"))
    )
    heavy_hitters = totals.filter(
        F.col("key_value").isNotNull()
        & (F.col("count") > F.col("total_rows") * min_share)
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_rows")
