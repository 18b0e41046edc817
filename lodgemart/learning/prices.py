"""Model the nightly price paid as a markup on the list rate that varies by city and month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.money import safe_divide
from lodgemart.learning.shrinkage import shrunk_mean
from lodgemart.models.bookings import get_paid_stays
from lodgemart.operators.dedupe import filter_unique_key_rows
from lodgemart.operators.joins import lookup_join, point_in_time_join
from lodgemart.operators.skew import coalesce_for_sketch
from lodgemart.sources.scratch import materialize

# Prior weight: a month or city-month group needs this many stays before its median outweighs the parent estimate.
PRIOR_STAYS = 20


def get_stays_with_list_rate(
    bookings: DataFrame, dim_property: DataFrame, duplicate_ids: DataFrame
) -> DataFrame:
    """Return paid stays with a unique id, adding the `list_rate` at check-in and the `actual_price` per night."""
    paid_stays = filter_unique_key_rows(get_paid_stays(bookings), duplicate_ids)
    versions = dim_property.filter("nightly_rate > 0")
    attributes = ["city", F.col("nightly_rate").alias("list_rate")]
    with_list_rate = point_in_time_join(
        paid_stays,
        versions,
        "property_id",
        "check_in_date",
        attributes,
        "inner",
        keys_from=bookings,
    )
    return with_list_rate.withColumn(
        "actual_price", safe_divide("gross_amount", "nights")
    )


@dataclass(frozen=True)
class PriceModel:
    """Log markups at three levels: overall, per month of the year, and per city and month.

    Each is a median over all stays, so bad amounts need not be separated from genuine price peaks. Each level is
    shrunk toward its parent, so sparse and unseen groups fall back to the broader estimate.
    """

    overall: float
    by_month: DataFrame
    by_city_month: DataFrame

    @classmethod
    def fit(cls, stays: DataFrame) -> PriceModel:
        """Fit on `get_stays_with_list_rate` output in one pass. With no stays, the model predicts the list rate."""
        median = F.percentile_approx(
            F.log(safe_divide("actual_price", "list_rate")), 0.5
        ).alias("median")
        groups = coalesce_for_sketch(
            stays.withColumn("_month", F.month("check_in_date"))
        ).rollup("_month", "city")
        rollup_stats = materialize(
            groups.agg(F.grouping_id().alias("level"), median, F.count("*").alias("n"))
        )
        city_month_stats, month_stats, overall_stats = (
            rollup_stats.filter(F.col("level") == level) for level in (0, 1, 3)
        )
        overall = overall_stats.agg(F.max("median")).first()[0] or 0.0
        scaled_median = F.col("median") * F.col("n")
        by_month = month_stats.select(
            "_month",
            shrunk_mean(scaled_median, "n", overall, PRIOR_STAYS).alias("_in_month"),
        )
        city_log_markup = shrunk_mean(
            scaled_median, "n", F.col("_in_month"), PRIOR_STAYS
        ).alias("_in_city")
        return cls(
            overall,
            by_month,
            lookup_join(city_month_stats, by_month, ["_month"]).select(
                "city", "_month", city_log_markup
            ),
        )

    def predict(self, stays: DataFrame) -> DataFrame:
        """Add `predicted_price` to stays that have `list_rate`, `city` and `check_in_date` columns."""
        with_month_markup = lookup_join(
            stays.withColumn("_month", F.month("check_in_date")),
            self.by_month,
            ["_month"],
        )
        with_city_markup = lookup_join(
            with_month_markup, self.by_city_month, ["city", "_month"]
        )
        markup = F.exp(F.coalesce("_in_city", "_in_month", F.lit(self.overall)))
        return with_city_markup.select(
            *stays.columns, (F.col("list_rate") * markup).alias("predicted_price")
        )
