"""Evaluate the ML models on held-out rows or on synthetic data with a known ground truth."""

import math
import sys
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.learning import queries
from lodgemart.learning.forecast import forecast_month, with_actual_nights
from lodgemart.learning.recommendations import recommend_listings
from lodgemart.models.bookings import stays
from lodgemart.models.on_demand import LazyModels
from lodgemart.models.staging import stage_bookings
from lodgemart.plain_sql import load_statement
from lodgemart.sources import schemas
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_booking,
    make_df,
    listing,
    run_sql,
    traffic,
    values,
    write_sources,
)


@pytest.mark.parametrize(
    ("name", "known_columns", "learned", "bounds"),
    [
        ("cancellation_risk", "held_out_bookings", "risk", (0, 1)),
        (
            "stay_price_model",
            "held_out_stays",
            "predicted_price",
            (sys.float_info.min, sys.float_info.max),
        ),
        ("occupancy_forecast", "booked_and_actual_nights", "forecast_nights", (0, 30)),
        ("property_segments", "nights_of_last_year", "segment", (0, 3)),
    ],
)
def test_predictions_are_complete_and_in_bounds_on_edge_cases(
    spark, odd_folder, name, known_columns, learned, bounds
):
    result_df = getattr(queries, name)(spark, odd_folder)
    assert_matches_sql(
        result_df.drop(learned), load_statement(known_columns), odd_folder
    )
    assert (
        result_df.where(F.col(learned).between(*bounds)).count()
        == result_df.count()
        > 0
    )


def test_cancellation_risk_meets_minimum_auc(spark, medium_folder):
    scored = queries.cancellation_risk(spark, medium_folder).toPandas()
    num_positive = scored.cancelled.sum()
    num_negative = (~scored.cancelled).sum()
    concordant_pairs = (
        scored.risk.rank()[scored.cancelled].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert concordant_pairs / (num_positive * num_negative) >= 0.60


def test_risk_defaults_to_one_half_without_training_cancellations(spark, tmp_path):
    bookings = [
        make_booking("old", created_at="2025-12-31 23:59"),
        make_booking("b1", status="cancelled"),
        make_booking("b2"),
    ]
    risks_df = queries.cancellation_risk(
        spark, write_sources(tmp_path, raw_bookings=bookings)
    )
    assert_rows(risks_df, "booking_id risk", [("b1", 0.5), ("b2", 0.5)])


def test_price_model_outperforms_list_rate_baseline(spark, medium_folder):
    prices = queries.stay_price_model(spark, medium_folder).toPandas()

    def median_relative_error(predicted):
        return (predicted.astype(float) / prices.actual_price - 1).abs().median()

    assert median_relative_error(prices.predicted_price) < 0.8 * median_relative_error(
        prices.list_rate
    )


@pytest.mark.parametrize(
    ("amounts", "price"), [([], 100), (["110.00", "110.00", "110.00", "11000.00"], 110)]
)
def test_price_model_trains_only_on_earlier_stays_and_ignores_outliers(
    spark, tmp_path, amounts, price
):
    training = [
        make_booking(f"old{n}", "2025-03-01", "2025-03-02", gross_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    held_out = make_booking(gross_amount="450.00")
    folder = write_sources(
        tmp_path, raw_bookings=[*training, held_out], property_captures=[listing()]
    )
    assert values(queries.stay_price_model(spark, folder), "predicted_price") == [
        (pytest.approx(price),)
    ]


def test_forecast_outperforms_booked_nights_baseline(spark, medium_folder):
    nights = queries.occupancy_forecast(spark, medium_folder).toPandas()

    def mean_squared_error(predicted):
        return ((predicted - nights.actual_nights) ** 2).mean()

    assert mean_squared_error(nights.forecast_nights) < 0.8 * mean_squared_error(
        nights.booked_nights
    )
    assert nights.forecast_nights.sum() == pytest.approx(
        nights.actual_nights.sum(), rel=0.15
    )


def test_segments_are_compact_and_ordered_by_occupancy(spark, medium_folder):
    nights = run_sql(load_statement("occupied_nights"), medium_folder).to_pandas(
        date_as_object=False
    )
    nights = nights[nights.occupied_date.dt.year == 2025]
    dates = nights.occupied_date.dt
    rates = (
        (1 / dates.days_in_month)
        .groupby([nights.property_id, dates.month])
        .sum()
        .unstack(fill_value=0)
    )
    segments = (
        queries.property_segments(spark, medium_folder)
        .toPandas()
        .set_index("property_id")
        .segment[rates.index]
    )
    profiles = rates.to_numpy()
    centroids = rates.groupby(segments).mean().to_numpy()
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert list(centroids.sum(axis=1).argsort()) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("nights", "segments"), [([3, 3], [0, 0]), ([3, 20, 3], [0, 1, 0])]
)
def test_identical_profiles_share_a_segment_even_if_other_segments_are_empty(
    spark, tmp_path, nights, segments
):
    bookings = [
        make_booking(None, "2025-05-01", date(2025, 5, 1 + n), property_id=str(i))
        for i, n in enumerate(nights)
    ]
    result_df = queries.property_segments(
        spark, write_sources(tmp_path, raw_bookings=bookings)
    )
    assert values(result_df.orderBy("property_id"), "nights", "segment") == list(
        zip(nights, segments)
    )


def test_recommendations_predict_held_out_stays_better_than_popularity_baseline(
    spark, medium_folder
):
    models = LazyModels(spark, medium_folder)
    train_df = models.bookings.where("year(check_in_date) < 2026")
    test_df = stays(models.bookings).where("year(check_in_date) >= 2026")

    def count_hits(dim_property):
        return (
            recommend_listings(train_df, dim_property)
            .join(test_df, ["guest_id", "property_id"], "left_semi")
            .count()
        )

    null_city_df = models.dim_property.withColumn("city", F.lit(None).cast("string"))
    assert count_hits(models.dim_property) > 1.2 * count_hits(null_city_df)


def test_preference_groups_in_same_city_get_different_recommendations(spark, tmp_path):
    rng, bookings = Random(2), []
    for category, num_guests in (("loft", 300), ("farm", 100)):
        for i in range(num_guests):
            for day, property_index in enumerate(rng.sample(range(9), 3), 1):
                ids = {
                    "guest_id": f"{category}-fan{i}",
                    "property_id": f"{category}{property_index}",
                }
                bookings.append(make_booking("b", date(2026, 3, day), **ids))
    captures = [
        listing(f"{category}{property_index}")
        for category in ("loft", "farm")
        for property_index in range(9)
    ]
    folder = write_sources(tmp_path, raw_bookings=bookings, property_captures=captures)
    recommendations = values(
        queries.property_recommendations(spark, folder), "guest_id", "property_id"
    )
    assert len(recommendations) == 5 * 400
    assert not set(recommendations) & {
        (row["guest_id"], row["property_id"]) for row in bookings
    }
    assert all(
        guest_id[:4] == property_id[:4] for guest_id, property_id in recommendations
    )


def write_guest_stay_sources(folder, stays_by_guest):
    """Write source tables in which each guest stays at the given listings, in order."""
    bookings = [
        make_booking(
            "b",
            date(2026, 3, day),
            date(2026, 3, day + 1),
            guest_id=guest_id,
            property_id=property_id,
        )
        for guest_id, property_ids in stays_by_guest.items()
        for day, property_id in enumerate(property_ids, 1)
    ]
    captures = [
        listing(property_id)
        for property_id in sorted({row["property_id"] for row in bookings})
    ]
    return write_sources(folder, raw_bookings=bookings, property_captures=captures)


def test_lowest_weight_edges_from_multiple_listings_sum_to_top_recommendation(
    spark, tmp_path
):
    hubs = [f"hub{i}" for i in range(4)]
    stays_by_guest = {"regular": hubs}
    for hub in hubs:
        stays_by_guest |= {
            f"{hub}-fan{n}": [hub, f"{hub}-near{n % 30}"] for n in range(3 * 30)
        }
        stays_by_guest |= {f"{hub}-rover{n}": [hub, "shared"] for n in range(2)}
    stays_by_guest |= {f"once{n}": [f"popular{n % 20}"] for n in range(9 * 20)}
    result_df = queries.property_recommendations(
        spark, write_guest_stay_sources(tmp_path, stays_by_guest)
    )
    assert_rows(
        result_df.where("guest_id = 'regular' AND place = 1"),
        "property_id shared_stays",
        [("shared", 8)],
    )


def test_all_edges_are_counted_in_large_preference_groups(spark, tmp_path):
    rng = Random(3)
    stays_by_guest = {
        f"{category}-fan{i}": [
            f"{category}{property_index}" for property_index in rng.sample(range(60), 4)
        ]
        for category, num_guests in (("loft", 900), ("farm", 600))
        for i in range(num_guests)
    }
    edge_weights = Counter(
        frozenset(pair)
        for history in stays_by_guest.values()
        for pair in pairwise(history)
    )
    folder = write_guest_stay_sources(tmp_path, stays_by_guest)
    result_df = queries.property_recommendations(spark, folder)
    for guest_id, property_id, shared_stays in values(
        result_df, "guest_id", "property_id", "shared_stays"
    ):
        assert guest_id[:4] == property_id[:4]
        assert shared_stays == sum(
            edge_weights[frozenset((visited, property_id))]
            for visited in stays_by_guest[guest_id]
        )
    assert_matches_sql(result_df, load_statement("property_recommendations"), folder)


def test_shuffle_is_bounded_when_candidates_are_tied(spark, tmp_path):
    stays_by_guest = {f"guest{i}": ["hub", f"near{i}"] for i in range(400)}
    folder = write_guest_stay_sources(tmp_path, stays_by_guest)
    with traffic(spark) as metrics:
        result_df = queries.property_recommendations(spark, folder)
    assert 0 < metrics["shuffled_rows"] < 100 * len(stays_by_guest)
    assert_matches_sql(result_df, load_statement("property_recommendations"), folder)


def test_small_blocks_and_oversized_accounts_do_not_change_recommendations(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lodgemart.learning.recommendations.FEWEST_BLOCK_VISITS", 40)
    rng = Random(4)
    property_ids = [f"p{i}" for i in range(200)]
    stays_by_guest = {
        f"agency{size}": rng.sample(property_ids, size)
        for size in (40, 41, 120, 197, 200)
    }
    for i in range(600):
        nearby_ids = property_ids[i % 10 :: 10]
        stays_by_guest[f"guest{i}"] = (
            rng.sample(nearby_ids, rng.randint(1, 4)) + property_ids[1 : 1 + i % 2]
        )
    bookings = [
        make_booking(
            "b",
            date(2025, 1, 1) + timedelta(days=day),
            guest_id=guest_id,
            property_id=property_id,
        )
        for guest_id, history in {**stays_by_guest, "newcomer": ["unlisted"]}.items()
        for day, property_id in enumerate(history)
    ]
    captures = [
        listing(
            property_id,
            city=("Eastwick", "Westby", None)[i % 3],
            status="active" if i % 7 else "inactive",
        )
        for i, property_id in enumerate(property_ids)
    ]
    folder = write_sources(tmp_path, raw_bookings=bookings, property_captures=captures)
    assert_matches_sql(
        queries.property_recommendations(spark, folder),
        load_statement("property_recommendations"),
        folder,
    )


def write_synthetic_market(
    folder, baseline_log_odds, sensitivity, variation_end_date=date(2026, 7, 1)
):
    """Write four years of data with rates alternating monthly between 90 and 110, then 100 from `variation_end_date`."""
    rng, bookings, captures = Random(6), [], []
    for i, (property_id, log_odds) in enumerate(baseline_log_odds.items()):
        for day in (date(2022, 7, 1) + timedelta(days=n) for n in range(1462)):
            premium = (0.1 if (day.month + i) % 2 else -0.1) * (
                day < variation_end_date
            )
            if day.day == 1:
                captures.append(
                    listing(
                        property_id, str(day), nightly_rate=f"{100 * (1 + premium):.2f}"
                    )
                )
            if rng.random() < 1 / (1 + math.exp(-sensitivity * premium - log_odds)):
                bookings.append(
                    make_booking(
                        "b",
                        day,
                        day + timedelta(days=1),
                        property_id=property_id,
                        gross_amount="100.00",
                    )
                )
    return write_sources(folder, raw_bookings=bookings, property_captures=captures)


@pytest.mark.parametrize(
    ("sensitivity", "swinging_until", "busy_rates_above"),
    [(-3, date(2026, 7, 1), 105), (-1.2, date(2024, 6, 1), 150)],
)
def test_rates_follow_known_demand_curve_even_when_extrapolating_from_old_data(
    spark, tmp_path, sensitivity, swinging_until, busy_rates_above
):
    baseline_log_odds = {
        **{f"busy{n}": 1.5 for n in range(30)},
        **{f"quiet{n}": -1.5 for n in range(30)},
    }
    folder = write_synthetic_market(
        tmp_path, baseline_log_odds, sensitivity, swinging_until
    )

    def compute_true_revenue(property_id, rate):
        return rate / (
            1
            + math.exp(-sensitivity * (rate / 100 - 1) - baseline_log_odds[property_id])
        )

    recommendations = queries.rate_recommendations(spark, folder).collect()
    assert {(row.property_id, row.month) for row in recommendations} == {
        (property_id, month)
        for property_id in baseline_log_odds
        for month in ("2026-08", "2026-09", "2026-10")
    }
    for row in recommendations:
        max_revenue = max(
            compute_true_revenue(row.property_id, rate) for rate in range(1, 1000)
        )
        assert (
            compute_true_revenue(row.property_id, float(row.recommended_rate))
            > 0.99 * max_revenue
        )
        assert row.has_optimum and row.expected_gain >= 0
        assert row.recommended_rate > busy_rates_above or row.property_id.startswith(
            "quiet"
        )


def test_inelastic_demand_is_flagged_and_keeps_current_rate(spark, tmp_path):
    result_df = queries.rate_recommendations(
        spark, write_synthetic_market(tmp_path, {f"p{n}": 0 for n in range(10)}, 0)
    )
    assert_rows(
        result_df,
        "has_optimum recommended_rate expected_gain",
        [(False, "100.00", 0)] * 30,
    )


def test_rate_recommendations_are_complete_and_valid_on_edge_cases(spark, odd_folder):
    result_df = queries.rate_recommendations(spark, odd_folder)
    valid_df = result_df.where(
        "recommended_rate > 0 AND expected_nights BETWEEN 0 AND 31 AND expected_gain >= 0"
    )
    listing_months_df = valid_df.select("property_id", "current_rate", "month")
    assert_matches_sql(
        listing_months_df, load_statement("coming_listing_months"), odd_folder
    )


def test_price_model_learns_peak_season_at_three_times_list_rate(spark, tmp_path):
    seasonal_prices = [(3, "100.00")] * 900 + [(8, "300.00")] * 600
    training = [
        make_booking(
            f"old{n}", date(2025, month, 1), date(2025, month, 2), gross_amount=amount
        )
        for n, (month, amount) in enumerate(seasonal_prices)
    ]
    held_out = make_booking("b1", "2026-08-01", "2026-08-02")
    folder = write_sources(
        tmp_path, raw_bookings=[*training, held_out], property_captures=[listing()]
    )
    assert values(queries.stay_price_model(spark, folder), "predicted_price") == [
        (pytest.approx(300, rel=0.01),)
    ]


def test_month_outside_default_window_has_booked_and_actual_nights():
    month = date(2027, 1, 1)
    early_booking = make_booking("b1", "2026-12-30", "2027-01-04")
    known_df = stage_bookings(make_df(schemas.BOOKINGS, [early_booking]))
    final_df = stage_bookings(
        make_df(
            schemas.BOOKINGS,
            [early_booking, make_booking("b2", "2027-01-30", "2027-02-05")],
        )
    )
    assert_rows(
        with_actual_nights(forecast_month(known_df, month), final_df, month),
        "booked_nights actual_nights",
        [(3, 5)],
    )
