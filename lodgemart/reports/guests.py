"""Guest lifetime value, retention and identity reports. A single agency account can heavily skew the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.columns import lower_case
from lodgemart.functions.dates import month_label, month_index, month_of
from lodgemart.functions.money import amount_or_zero, safe_divide
from lodgemart.models.bookings import stays
from lodgemart.operators.components import find_connected_components
from lodgemart.operators.joins import lookup_join, materialize_for_broadcast
from lodgemart.operators.ordered import OrderedGroups, with_rank
from lodgemart.operators.skew import find_hot_keys
from lodgemart.sources.scratch import materialize


def guest_stays(bookings: DataFrame) -> DataFrame:
    """Return stays with a non-null guest ID and check-in date."""
    return stays(bookings).filter("guest_id IS NOT NULL AND check_in_date IS NOT NULL")


def lifetime_value(priced_bookings: DataFrame) -> DataFrame:
    """Return each guest's stay count, net revenue, most used channel and overall revenue rank."""
    per_channel = (
        guest_stays(priced_bookings)
        .groupBy("guest_id", "channel_code")
        .agg(
            F.count("*").alias("stays"),
            F.min("check_in_date").alias("first"),
            F.max("check_in_date").alias("last"),
            F.sum("net_revenue").alias("net"),
        )
    )
    channel_sort_key = F.when(
        F.col("channel_code").isNotNull(), F.struct(-F.col("stays"), "channel_code")
    )
    guest_totals = per_channel.groupBy("guest_id").agg(
        F.sum("stays").alias("bookings"),
        F.min("first").alias("first_check_in"),
        F.max("last").alias("last_check_in"),
        amount_or_zero(F.sum("net")).alias("net_revenue"),
        F.min(channel_sort_key)["channel_code"].alias("main_channel"),
    )
    return with_rank(materialize(guest_totals), "net_revenue", "revenue_rank")


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of the first stay."""
    # collect_set deduplicates months, so its size is bounded by the number of months rather than stays.
    guest_months = (
        guest_stays(bookings)
        .groupBy("guest_id")
        .agg(F.collect_set(month_of("check_in_date")).alias("months"))
    )
    cohort_activity = guest_months.select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    )
    # Every guest is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("cohort"))
    return (
        cohort_activity.groupBy("cohort", "month")
        .count()
        .select(
            month_label("cohort").alias("cohort_month"),
            (month_index("month") - month_index("cohort")).alias("months_since"),
            F.col("count").alias("guests"),
            cohort_size.alias("cohort_size"),
            safe_divide("count", cohort_size).alias("retention"),
        )
    )


def channel_transitions(bookings: DataFrame) -> DataFrame:
    """Return the count, share and mean gap in days of channel transitions between a guest's consecutive stays."""
    order_cols = ["check_in_date", "booking_id", "channel_code"]
    valid_stays = stays(bookings).select("guest_id", *order_cols).dropna()
    by_guest = OrderedGroups(
        ["guest_id"], order_cols, find_hot_keys(valid_stays, ["guest_id"])
    )
    transitions = by_guest.scan(
        valid_stays.distinct(), neighbours=["channel_code", "check_in_date"]
    ).filter("previous IS NOT NULL")
    channel_pair = [
        F.col("previous.channel_code").alias("from_channel"),
        F.col("channel_code").alias("to_channel"),
    ]
    counts = transitions.groupBy(*channel_pair).agg(
        F.count("*").alias("moves"),
        F.sum(F.datediff("check_in_date", "previous.check_in_date")).alias("gap_days"),
    )
    return counts.withColumns(
        {
            "move_share": safe_divide(
                "moves", F.sum("moves").over(Window.partitionBy("from_channel"))
            ),
            "mean_gap_days": safe_divide("gap_days", "moves"),
        }
    ).drop("gap_days")


def identity_clusters(guests: DataFrame) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by email or by name and country.

    Each account is linked only to the smallest ID with the same match key, so an email shared by a million
    accounts produces a million edges rather than one per pair.
    """
    accounts = guests.filter("guest_id IS NOT NULL")
    email_key = F.struct(
        _normalize_text("email").alias("text"), F.lit("").alias("country")
    )
    name_key = F.struct(
        _normalize_text("full_name").alias("text"),
        _normalize_text("country").alias("country"),
    )
    match_keys = accounts.select(
        "guest_id", F.inline(F.array(email_key, name_key))
    ).dropna()
    key_stats = match_keys.groupBy("text", "country").agg(
        F.min("guest_id").alias("anchor"), F.count("*").alias("rows")
    )
    shared_keys = materialize_for_broadcast(key_stats.filter("rows > 1"))
    edges = lookup_join(
        match_keys, shared_keys, ["text", "country"], "inner", spread_by=["guest_id"]
    )

    components = find_connected_components(edges, "guest_id", "anchor").toDF(
        "guest_id", "cluster_id"
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("guest_id", F.col("cluster_id"))
    clustered = lookup_join(
        components, cluster_sizes, ["cluster_id"], "inner", spread_by=["guest_id"]
    ).unionByName(roots)
    return (
        accounts.select("guest_id")
        .distinct()
        .join(clustered, "guest_id", "left")
        .select(
            "guest_id",
            F.coalesce("cluster_id", "guest_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def _normalize_text(column: str) -> Column:
    return F.nullif(lower_case(F.trim(column)), F.lit(""))
