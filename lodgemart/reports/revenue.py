"""Revenue reports by listing, location and period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import (
    DateRange,
    as_date,
    start_of_day,
    month_label,
    month_index,
    month_of,
)
from lodgemart.functions.money import (
    MONEY_TOTAL_TYPE,
    from_cents,
    integer_divide,
    safe_divide,
    to_cents,
    sum_money,
)
from lodgemart.models.bookings import OCCUPANCY_WINDOW, build_stay_spans, stays
from lodgemart.operators.intervals import expand_days
from lodgemart.operators.joins import lookup_join, point_in_time_join
from lodgemart.operators.skew import (
    find_hot_keys,
    matches_fingerprints,
    get_shuffle_partitions,
)

# Each cube task holds up to eight groups per stay, so the partition count scales with the number of stays.
CUBE_STAYS_PER_TASK = 50_000


def _is_valid_at(timestamp: Column) -> Column:
    return (F.col("valid_from") <= timestamp) & (timestamp < F.col("valid_to"))


def per_rate_version(
    priced_bookings: DataFrame, dim_property: DataFrame, property_id: str | None = None
) -> DataFrame:
    """Aggregate bookings of any status and their net revenue by the listing version valid at check-in.

    Versions without bookings are included, and each listing's versions are sorted oldest first.
    `property_id` filters the report to one listing.
    """
    if property_id is not None:
        priced_bookings, dim_property = (
            df.filter(F.col("property_id") == property_id)
            for df in (priced_bookings, dim_property)
        )
    # Pre-aggregate to one row per listing and day, so the join has no hot key to salt.
    daily_arrivals = priced_bookings.groupBy(
        F.col("property_id").alias("booked_id"), "check_in_date"
    ).agg(F.count("*").alias("arrivals"), F.sum("net_revenue").alias("net"))
    join_condition = (F.col("booked_id") == F.col("property_id")) & _is_valid_at(
        start_of_day("check_in_date")
    )
    return (
        dim_property.join(daily_arrivals.hint("merge"), join_condition, "left")
        .groupBy(
            "property_key", "property_id", "nightly_rate", "valid_from", "valid_to"
        )
        .agg(
            F.coalesce(F.sum("arrivals"), F.lit(0)).alias("bookings"),
            sum_money("net").alias("net_revenue"),
        )
        .orderBy("property_id", "valid_from")
        .withColumns(
            {"valid_from": as_date("valid_from"), "valid_to": as_date("valid_to")}
        )
    )


def compare_attributions(bookings: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Value each listing's nights at the check-in, booking-time and current list rates.

    A single join fetches all three listing versions for a stay, so stays are shuffled at most once.
    """
    valid_at_check_in = _is_valid_at(start_of_day("check_in_date"))
    valid_at_booking = _is_valid_at(F.col("created_at"))
    is_current = F.col("is_current")
    matched = lookup_join(
        stays(bookings).filter("check_out_date > check_in_date"),
        dim_property.select(
            "property_id", "nightly_rate", "valid_from", "valid_to", "is_current"
        ),
        ["property_id"],
        "inner",
        condition=valid_at_check_in | valid_at_booking | is_current,
        spread_by=["check_in_date"],
    )
    nights = F.datediff("check_out_date", "check_in_date")
    stay_value = nights * F.col("nightly_rate")
    return matched.groupBy("property_id").agg(
        F.count_if(is_current).alias("bookings"),
        F.sum(F.when(is_current, nights)).alias("nights"),
        sum_money(F.when(valid_at_check_in, stay_value)).alias("value_at_check_in"),
        sum_money(F.when(valid_at_booking, stay_value)).alias("value_at_booking"),
        sum_money(F.when(is_current, stay_value)).alias("value_today"),
    )


def revenue_spans(
    priced_bookings: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Return stay spans with net revenue split into `cents_per_night` and a remainder, `odd_cents`.

    The split covers the whole stay, including nights outside the window. The remainder goes to the first night.
    """
    cents = to_cents("net_revenue")
    allocation_cols = {
        "cents_per_night": integer_divide(cents, "nights"),
        "odd_cents": cents % F.col("nights"),
    }
    return build_stay_spans(priced_bookings, window).withColumns(allocation_cols)


def cents_earned(start_col: str, end_col: str) -> Column:
    """Return the revenue in cents of a `revenue_spans` row over an inclusive range of its nights."""
    remainder_cents = F.when(
        F.col(start_col) == F.col("check_in_date"), F.col("odd_cents")
    ).otherwise(0)
    return (
        F.col("cents_per_night") * (F.datediff(end_col, start_col) + 1)
        + remainder_cents
    )


def revenue_by_night(
    priced_bookings: DataFrame, window: DateRange = OCCUPANCY_WINDOW
) -> DataFrame:
    """Return stays and net revenue per property and night. Revenue is allocated without rounding loss."""
    spans = revenue_spans(
        priced_bookings.filter("property_id IS NOT NULL AND gross_amount IS NOT NULL"),
        window,
    )
    net_revenue = from_cents(F.sum(cents_earned("stay_date", "stay_date")))
    by_night = expand_days(spans, "stay_date").groupBy("property_id", "stay_date")
    return by_night.agg(F.count("*").alias("stays"), net_revenue.alias("net_revenue"))


def cube(priced_bookings: DataFrame, dim_property: DataFrame) -> DataFrame:
    """Aggregate stays, distinct guests and net revenue by city, channel and year, with all subtotals.

    `grouping_level` has one bit per rolled-up column, which distinguishes a subtotal from a real null.

    `DataFrame.cube` would shuffle each stay eight times to count distinct guests. Instead, stays are
    partitioned by guest and aggregated locally, which makes the guest counts additive. Hot guest keys
    are salted across partitions and retain their guest ID until their partial aggregates are merged.
    """
    grouping_bits = {"city": 4, "channel_code": 2, "year": 1}
    stays_df = stays(priced_bookings)
    num_partitions = max(
        get_shuffle_partitions(stays_df), stays_df.count() // CUBE_STAYS_PER_TASK + 1
    )
    is_hot_key = matches_fingerprints(
        ["guest_id"], find_hot_keys(stays_df, ["guest_id"])
    )
    stays_with_city = point_in_time_join(
        stays_df, dim_property, "property_id", "check_in_date", ["city"]
    )
    salted_key = F.hash(
        "guest_id",
        F.when(
            is_hot_key,
            F.pmod(F.hash("property_id", "check_in_date"), F.lit(num_partitions)),
        ),
    )
    derived_cols = {
        "year": F.year("check_in_date"),
        "cents": to_cents("net_revenue"),
        "lot": salted_key,
    }
    repartitioned = stays_with_city.withColumns(derived_cols).repartition(
        num_partitions, "guest_id", "lot"
    )
    grouping_level = F.col("grouping_level")
    sum_exprs = [F.sum(name).alias(name) for name in ("stays", "cents")]
    per_guest = (
        repartitioned.withColumn("grouping_level", F.explode(F.lit(list(range(8)))))
        .withColumns(
            {
                dim: F.when(grouping_level.bitwiseAND(bit) == 0, F.col(dim))
                for dim, bit in grouping_bits.items()
            }
        )
        .groupBy("guest_id", "lot", grouping_level, *grouping_bits)
        .agg(F.count("*").alias("stays"), F.sum("cents").alias("cents"))
    )
    hot_guest_id = F.when(is_hot_key, F.col("guest_id")).alias("spread_guest")
    partial_totals = per_guest.groupBy(
        hot_guest_id, grouping_level, *grouping_bits
    ).agg(*sum_exprs, F.count("guest_id").alias("guests"))
    return partial_totals.groupBy(grouping_level, *grouping_bits).agg(
        F.sum("stays").alias("bookings"),
        F.expr("sum(IF(spread_guest IS NULL, guests, 1))").alias("guests"),
        from_cents(F.sum("cents")).alias("net_revenue"),
    )


def year_over_year(priced_bookings: DataFrame) -> DataFrame:
    """Return net revenue per property and check-in month, with year-to-date totals and year-over-year growth."""
    valid_stays = stays(priced_bookings).dropna(
        subset=["property_id", "check_in_date", "gross_amount"]
    )
    month_start = month_of("check_in_date").alias("start")
    monthly_revenue = valid_stays.groupBy("property_id", month_start).agg(
        sum_money("net_revenue").alias("net")
    )
    prior_year_window = (
        Window.partitionBy("property_id")
        .orderBy(month_index("start"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("property_id", F.year("start")).orderBy("start")
    prior_year_revenue = F.col("last_year")
    return monthly_revenue.withColumn(
        "last_year", F.max("net").over(prior_year_window)
    ).select(
        "property_id",
        month_label("start").alias("month"),
        F.col("net").alias("net_revenue"),
        F.sum("net").over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("year_to_date"),
        prior_year_revenue,
        F.when(
            prior_year_revenue > 0,
            safe_divide(F.col("net") - prior_year_revenue, prior_year_revenue),
        ).alias("growth"),
    )


def top_listings_by_city(
    priced_bookings: DataFrame, dim_property: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top listings by net revenue per city (as of check-in) and year, breaking ties by lowest ID.

    Spark keeps only each task's top rows per group before the shuffle, so a large city does not cause skew.
    """
    priced_stays = stays(priced_bookings).filter("gross_amount IS NOT NULL")
    stays_with_city = point_in_time_join(
        priced_stays, dim_property, "property_id", "check_in_date", ["city"], "inner"
    )
    listing_revenue = stays_with_city.groupBy(
        "city", F.year("check_in_date").alias("year"), "property_id"
    ).agg(F.count("*").alias("bookings"), sum_money("net_revenue").alias("net_revenue"))
    rank = F.row_number().over(
        Window.partitionBy("city", "year").orderBy(F.desc("net_revenue"), "property_id")
    )
    ranked = listing_revenue.select(
        "city", "year", rank.alias("place"), "property_id", "bookings", "net_revenue"
    )
    return ranked.filter(F.col("place") <= top_n)
