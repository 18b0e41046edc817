"""Recommend the nightly rate that maximises a listing's expected net revenue in each upcoming month.

Demand is logistic: the log odds of selling a night are the listing's seasonal baseline plus a term for the
premium over its usual rate. Price sensitivity is estimated from historical rate changes. Under this model,
higher occupancy implies a higher optimal rate, so recommendations are seasonal.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange, date_literal, ceil_to_date
from lodgemart.functions.day_masks import count_days, mask_between
from lodgemart.functions.money import MONEY_TYPE, safe_divide
from lodgemart.learning.shrinkage import shrunk_mean
from lodgemart.models.bookings import get_paid_stays
from lodgemart.models.calendars import build_monthly_occupancy_masks, with_occupancy
from lodgemart.models.listings import LISTING_SCD_CONFIG
from lodgemart.operators.intervals import split_by_month, to_spans
from lodgemart.operators.joins import lookup_join, point_in_time_join
from lodgemart.operators.skew import coalesce_for_sketch
from lodgemart.sources.scratch import materialize, scratch_scope

# Demand is treated as flat unless its sensitivity is this many standard errors below NEGLIGIBLE_SENSITIVITY, at
# which doubling the rate lowers the odds of a sale by about 20%. With flat demand, revenue has no maximum.
SIGNIFICANCE_Z_SCORE = 2
NEGLIGIBLE_SENSITIVITY = -0.25
MIN_FISHER_INFORMATION = 1e-6
MAX_NEWTON_ITERATIONS = 25
# Prior strength: the nights a listing or city-month needs before its own occupancy outweighs the market prior.
PRIOR_NIGHTS = 90


@dataclass(frozen=True)
class DemandModel:
    """Logistic model of a listing's monthly occupancy as a function of its nightly rate.

    `market_level` and `market_rate` are the occupancy and mean rate across all listings. `listings` holds each
    listing's `level` and `usual_rate`, and `seasons` a seasonal factor per city and month of the year. `sensitivity`
    is the change in the log odds of a sale per relative change in the rate, and `error` is its standard error.
    """

    market_level: float
    market_rate: float | None
    listings: DataFrame
    seasons: DataFrame
    sensitivity: float = 0.0
    error: float = math.inf

    @classmethod
    def fit(
        cls, bookings: DataFrame, history: DataFrame, training_period: DateRange
    ) -> DemandModel:
        """Fit the model on the days in `training_period` when listings were active and had a positive rate."""
        sold, offered = F.sum("sold"), F.sum("offered")
        mean_rate = safe_divide(F.sum(F.expr("nightly_rate * offered")), offered)
        seasonal_factor = shrunk_mean(
            sold, F.sum(F.expr("level * offered")), 1.0, PRIOR_NIGHTS
        ).alias("season")
        with scratch_scope(bookings.sparkSession) as persist_result:
            monthly_sales = materialize(
                _aggregate_monthly_sales(bookings, history, training_period)
            )
            market_level, market_rate = monthly_sales.agg(
                shrunk_mean(sold, offered, 0.5, 2), mean_rate
            ).first()
            level = shrunk_mean(sold, offered, market_level, PRIOR_NIGHTS).alias(
                "level"
            )
            listings = persist_result(
                monthly_sales.groupBy("property_id").agg(
                    level, mean_rate.alias("usual_rate")
                )
            )
            seasons = persist_result(
                monthly_sales.join(listings, "property_id")
                .groupBy("city", "month_of_year")
                .agg(seasonal_factor)
            )
            baseline_model = cls(market_level, market_rate, listings, seasons)
            fitted_model = _fit_sensitivity(
                baseline_model,
                materialize(baseline_model.with_usual_share(monthly_sales)),
            )
        return fitted_model if fitted_model.has_optimum else baseline_model

    @property
    def has_optimum(self) -> bool:
        """Whether demand falls significantly as the rate rises."""
        return (
            self.sensitivity + SIGNIFICANCE_Z_SCORE * self.error
            < NEGLIGIBLE_SENSITIVITY
        )

    def with_usual_share(self, listing_months: DataFrame) -> DataFrame:
        """Add `usual_rate` and the occupancy at that rate, `usual_share`, to listing versions with a `month_of_year`."""
        seasonal = lookup_join(
            listing_months, self.seasons, ["city", "month_of_year"], nulls_match=True
        )
        occupancy = F.coalesce("level", F.lit(self.market_level)) * F.coalesce(
            "season", F.lit(1.0)
        )
        return seasonal.join(self.listings, "property_id", "left").withColumns(
            {
                "usual_rate": F.coalesce(
                    "usual_rate", _valid_nightly_rate(), F.lit(self.market_rate)
                ),
                "usual_share": F.least(F.greatest(occupancy, F.lit(0.01)), F.lit(0.99)),
            }
        )

    def share_at(self, rate: Column) -> Column:
        """Predict the occupancy at `rate` for a row returned by `with_usual_share`."""
        return 1 / (
            1 + F.exp(-_baseline_log_odds() - self.sensitivity * _rate_premium(rate))
        )

    def with_best_rate(self, listing_months: DataFrame) -> DataFrame:
        """Add `best_rate`, which maximises rate times occupancy, to rows returned by `with_usual_share`.

        At the optimum, the odds w of a sale satisfy w + ln w = baseline log odds - sensitivity - 1, and the rate is
        usual_rate * (1 + w) / -sensitivity. Six Newton iterations from a close initial guess reach machine precision.
        """
        target = _baseline_log_odds() - self.sensitivity - 1
        initial_odds = F.greatest(target, F.lit(0)) + F.log1p(F.exp(-F.abs(target)))
        odds = F.aggregate(
            F.sequence(F.lit(1), F.lit(6)),
            initial_odds,
            lambda w, _: w * (1 + target - F.log(w)) / (1 + w),
        )
        return listing_months.withColumn(
            "best_rate", F.col("usual_rate") * (1 + odds) / -self.sensitivity
        )


def recommend_rates(
    priced_bookings: DataFrame, history: DataFrame, today: date, months: int = 3
) -> DataFrame:
    """Recommend a rate for each current listing in each of the `months` months after today's month.

    `expected_nights` and `expected_net_revenue` assume that rate; `expected_gain` is relative to the current rate.
    The model is fitted on the full history. If demand doesn't fall significantly as rates rise, `has_optimum` is
    false and the current rate is kept. A listing without a rate falls back to its usual rate, then the market rate.
    """
    start_date = history.agg(F.min("valid_from").cast("date")).first()[0] or today
    model = DemandModel.fit(
        priced_bookings, history, DateRange(start_date, today - timedelta(days=1))
    )
    net_revenue_ratio = _estimate_net_revenue_ratio(priced_bookings, history)

    def forecast_at_rate(unrounded_rate: Column) -> Column:
        rate = F.round(unrounded_rate, 2).try_cast(MONEY_TYPE)
        nights = F.dayofmonth(F.last_day("month")) * model.share_at(rate)
        return F.struct(
            (nights * rate * net_revenue_ratio).alias("net"),
            rate.alias("rate"),
            nights.alias("nights"),
        )

    forecasts = (
        history.filter(LISTING_SCD_CONFIG.is_open() & ~F.col("is_deleted"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumn(
            "month", F.add_months(date_literal(today.replace(day=1)), F.col("ahead"))
        )
        .withColumn("month_of_year", F.month("month"))
    )
    forecasts = model.with_usual_share(forecasts).withColumn(
        "unchanged", forecast_at_rate(F.coalesce(_valid_nightly_rate(), "usual_rate"))
    )
    if model.has_optimum:
        forecasts = model.with_best_rate(forecasts).withColumn(
            "best", F.greatest(forecast_at_rate(F.col("best_rate")), "unchanged")
        )
    else:
        forecasts = forecasts.withColumn("best", F.col("unchanged"))
    return forecasts.selectExpr(
        "property_id",
        "date_format(month, 'yyyy-MM') AS month",
        "nightly_rate AS current_rate",
        "best.rate AS recommended_rate",
        f"{model.has_optimum} AS has_optimum",
        "best.nights AS expected_nights",
        "best.net AS expected_net_revenue",
        "best.net - unchanged.net AS expected_gain",
    )


def _aggregate_monthly_sales(
    bookings: DataFrame, history: DataFrame, period: DateRange
) -> DataFrame:
    """Count the nights `offered` and `sold` per active listing version and month in `period`."""
    active_versions = history.filter(
        "status = 'active' AND NOT is_deleted AND nightly_rate > 0"
    )
    spans = split_by_month(
        to_spans(
            active_versions,
            ceil_to_date("valid_from"),
            ceil_to_date("valid_to"),
            period,
        )
    )
    offered_mask = mask_between("first_day", "last_day")
    return with_occupancy(
        spans, build_monthly_occupancy_masks(bookings, period)
    ).select(
        "property_id",
        "city",
        "nightly_rate",
        F.month("month").alias("month_of_year"),
        count_days(offered_mask).alias("offered"),
        count_days("occupied", among=offered_mask).alias("sold"),
    )


def _valid_nightly_rate() -> Column:
    return F.expr("IF(nightly_rate > 0, nightly_rate, NULL)")


def _baseline_log_odds() -> Column:
    return F.expr("ln(usual_share / (1 - usual_share))")


def _rate_premium(rate: Column) -> Column:
    return safe_divide(rate, "usual_rate") - 1


def _fit_sensitivity(model: DemandModel, monthly_sales: DataFrame) -> DemandModel:
    """Fit a logistic regression of sales on the premium over the usual rate, using Newton's method.

    Nights are correlated within stays and seasons, so the standard error is clustered by listing.
    """
    premium = _rate_premium(F.col("nightly_rate"))
    for _ in range(MAX_NEWTON_ITERATIONS):
        occupancy = model.share_at(F.col("nightly_rate"))
        per_listing = monthly_sales.groupBy("property_id").agg(
            F.sum(premium * (F.col("sold") - F.col("offered") * occupancy)).alias(
                "score"
            ),
            F.sum(
                premium * premium * F.col("offered") * occupancy * (1 - occupancy)
            ).alias("information"),
        )
        sums = per_listing.selectExpr(
            "sum(score)", "sum(information)", "sum(score * score)"
        )
        score, information, sum_squared_scores = sums.first()
        if (information or 0) < MIN_FISHER_INFORMATION:
            return replace(model, sensitivity=0.0, error=math.inf)
        step = score / information
        std_error = math.sqrt(max(sum_squared_scores, information)) / information
        model = replace(model, sensitivity=model.sensitivity + step, error=std_error)
        if abs(step) < std_error / 10:
            break
    return model


def _estimate_net_revenue_ratio(
    priced_bookings: DataFrame, history: DataFrame
) -> float:
    """Estimate net revenue per unit of list price, after markups and channel fees. The median is robust to bad amounts."""
    stays_with_rates = point_in_time_join(
        get_paid_stays(priced_bookings),
        history,
        "property_id",
        "check_in_date",
        ["nightly_rate"],
        "inner",
    )
    median_ratio = F.percentile_approx(
        safe_divide("net_revenue", F.col("nights") * F.col("nightly_rate")), 0.5
    )
    return (
        coalesce_for_sketch(stays_with_rates)
        .agg(F.coalesce(median_ratio, F.lit(1.0)))
        .first()[0]
    )
