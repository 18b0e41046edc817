"""Edge-case tests for reports, using small inputs and hand-calculated expected results."""

import pytest

from lodgemart.models.on_demand import LazyModels
from lodgemart.queries import QUERIES
from lodgemart.reports.channels import repricing_effect
from lodgemart.reports.occupancy import trailing_occupancy
from lodgemart.sources import schemas
from tests.support import (
    assert_rows,
    make_booking,
    make_df,
    make_guest,
    listing,
    make_message,
    write_sources,
)

NOON_RATE_CHANGE_CAPTURES = [
    listing("p1", "2026-01-10 08:00"),
    listing("p1", "2026-03-01 12:00", nightly_rate="150.00"),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares all columns with the expected rows."""

    def assert_query_result(query_name, expected, condition="true", **tables):
        result_df = QUERIES[query_name](
            spark, write_sources(tmp_path, **tables)
        ).filter(condition)
        assert_rows(result_df, " ".join(result_df.columns), expected)

    return assert_query_result


def make_direct_booking(booking_id, check_in, check_out, amount="100.00", **overrides):
    """Build a booking that defaults to the direct channel, which charges no fee."""
    return make_booking(
        booking_id,
        check_in,
        check_out,
        gross_amount=amount,
        **{"channel": "direct", **overrides},
    )


def test_attribution_compares_three_rates_and_check_in_rate_ignores_same_day_noon_change(
    check,
):
    stays = [
        make_booking("b1", "2026-03-01", "2026-03-03", created_at="2026-03-01 12:00"),
        make_booking("b2", "2026-03-02", "2026-03-03", created_at=None),
        make_booking("elsewhere", property_id="P1"),
        make_booking("no_night", "2026-03-02", "2026-03-02"),
    ]
    expected = [("p1", 2, 3, "350.00", "300.00", "450.00")]
    check(
        "attribution_comparison",
        expected,
        raw_bookings=stays,
        property_captures=NOON_RATE_CHANGE_CAPTURES,
    )


def test_booking_pace_includes_bookings_created_on_horizon_date(check):
    creation_times = [
        "2026-02-22 23:59",
        "2026-02-23",
        "2026-03-02",
        "2025-12-31",
        None,
    ]
    stays = [
        make_booking("b", "2026-03-01", "2026-03-02", created_at=created_at)
        for created_at in creation_times
    ]
    counts_by_horizon = {0: 3, 7: 2, 14: 1, 30: 1, 60: 1, 90: 0}
    check(
        "booking_pace",
        [
            ("2026-03-01", horizon, n, 4, n / 4)
            for horizon, n in counts_by_horizon.items()
        ],
        raw_bookings=stays,
    )


def test_status_history_opens_new_period_for_recurring_status_and_breaks_ties_by_message_id(
    check,
):
    updates = [
        (5, "PENDING", 1),
        (1, "pending", 2),
        (1, "pending", 2),
        (3, "pending", 3),
        (2, None, 3),
    ]
    feed = [
        make_message(message_id, status=status, updated_at=f"2026-07-0{day}")
        for message_id, status, day in updates
    ]
    expected = [
        ("b1", 1, "pending", "2026-07-01", "2026-07-03", 2),
        ("b1", 2, None, "2026-07-03", "2026-07-03", 1),
        ("b1", 3, "pending", "2026-07-03", None, 1),
    ]
    check(
        "booking_status_history",
        expected,
        booking_feed=[*feed, make_message(9, updated_at=None)],
    )


def test_channel_switching_orders_by_check_in_then_lexicographic_booking_id(check):
    trips = [
        ("b9", "03-01", "agent"),
        ("b10", "03-01", "Portal"),
        ("b10", "03-01", "portal"),
    ]
    trips += [
        ("b1", "03-11", "portal"),
        ("b2", "03-14", "portal"),
        (None, "03-20", "direct"),
    ]
    stays = [
        make_booking(booking_id, f"2026-{day}", channel=channel)
        for booking_id, day, channel in trips
    ]
    expected = [
        ("portal", "agent", 1, 0.5, 0),
        ("agent", "portal", 1, 1, 10),
        ("portal", "portal", 1, 0.5, 3),
    ]
    check("channel_switching", expected, raw_bookings=stays)


def test_city_kpis_allocate_revenue_by_night_and_count_overlapping_nights_once(check):
    stays = [
        make_direct_booking("b1", "2026-02-28", "2026-03-02"),
        make_direct_booking("b2", "2026-03-01", "2026-03-03", "30.00"),
    ]
    expected = [
        ("Eastwick", "2026-02", 1, 1, "50.00", 1, 50, 50),
        ("Eastwick", "2026-03", 2, 2, "80.00", 1, 40, 40),
        (None, "2026-02", 1, 0, "0.00", 0, None, 0),
        (None, "2026-03", 2, 0, "0.00", 0, None, 0),
    ]
    check(
        "city_month_kpis",
        expected,
        raw_bookings=stays,
        property_captures=[listing(), listing("p2", city=None)],
    )


def test_cohorts_count_distinct_guests_by_calendar_month(check):
    visits = [
        ("g1", "2025-12-31"),
        ("g1", "2026-01-01"),
        ("g1", "2026-01-31"),
        ("G1", "2025-12-01"),
    ]
    stays = [make_booking("b", day, guest_id=guest_id) for guest_id, day in visits]
    stays += [
        make_booking("b", "2025-01-01", status="cancelled"),
        make_booking("b", "2025-01-01", guest_id=None),
    ]
    check(
        "guest_cohorts",
        [("2025-12", 0, 2, 2, 1), ("2025-12", 1, 1, 2, 0.5)],
        raw_bookings=stays,
    )


def test_listed_days_run_from_midnight_after_first_capture_until_delisting(check):
    captures = [
        listing("p1", "2026-01-15 08:00"),
        listing("p2", "2026-02-03", status="inactive"),
    ]
    stays = [
        make_booking("b1", "2026-01-14", "2026-01-17"),
        make_booking(None, "2026-02-01", "2026-02-09"),
    ]
    expected = [("p1", "2026-01", 16, 1, "6.3"), ("p1", "2026-02", 2, 0, "0.0")]
    check(
        "listed_day_occupancy", expected, raw_bookings=stays, property_captures=captures
    )


def test_lookback_includes_threshold_timestamp_and_excludes_null_timestamps(check):
    late_arrivals = [
        (2, "b2", "2026-06-28"),
        (3, "b3", "2026-06-27 23:59:59"),
        (4, None, None),
        (4, None, None),
    ]
    feed = [
        make_message(message_id, booking_id, updated_at=ts, received_at="2026-07-02")
        for message_id, booking_id, ts in late_arrivals
    ]
    feed += [make_message(1, updated_at="2026-07-01"), make_message(5, updated_at=None)]
    expected = [
        (0, 5, 3, 2),
        (1, 5, 3, 2),
        (2, 5, 3, 2),
        (3, 5, 2, 1),
        (7, 5, 1, 0),
        (14, 5, 1, 0),
    ]
    check("lookback_sizing", expected, booking_feed=feed)


def test_rounding_remainder_goes_to_first_night_even_outside_window(check):
    stays = [
        make_direct_booking("b1", "2023-12-31", "2024-01-03"),
        make_direct_booking("b2", "2024-01-02", "2024-01-04", "-0.05"),
    ]
    expected = [
        ("p1", "2024-01-01", 1, "33.33"),
        ("p1", "2024-01-02", 2, "33.30"),
        ("p1", "2024-01-03", 1, "-0.02"),
    ]
    check("nightly_revenue", expected, raw_bookings=stays)


def test_four_week_windows_around_rate_change_split_at_next_midnight(check):
    spans = [
        ("2026-02-01", "2026-02-03"),
        ("2026-03-01", "2026-03-04"),
        ("2026-03-29", "2026-03-31"),
    ]
    stays = [make_booking("b", *span) for span in spans]
    expected = [("p1", "2026-03-01 12:00:00", "100.00", "150.00", 2, 3)]
    check(
        "rate_change_impact",
        expected,
        raw_bookings=stays,
        property_captures=NOON_RATE_CHANGE_CAPTURES,
    )


def test_revenue_cube_distinguishes_null_city_from_subtotal(check):
    stays = [
        make_booking(),
        make_booking(property_id="unknown", gross_amount=None),
        make_booking(status="pending"),
    ]
    expected = [
        (3, "Eastwick", None, None, 1, 1, "255.00"),
        (3, None, None, None, 1, 1, None),
    ]
    expected += [
        (4, None, "portal", 2026, 2, 1, "255.00"),
        (7, None, None, None, 2, 1, "255.00"),
    ]
    check(
        "revenue_cube",
        expected,
        "grouping_level IN (3, 4, 7)",
        raw_bookings=stays,
        property_captures=[listing()],
    )


def test_yoy_growth_requires_positive_revenue_in_same_month_of_prior_year(check):
    revenue_by_month = {
        "2025-02": "0.00",
        "2025-03": "100.00",
        "2026-02": "10.00",
        "2026-03": "150.00",
        "2026-04": "1.00",
    }
    stays = [
        make_direct_booking("b", f"{month}-01", None, amount)
        for month, amount in revenue_by_month.items()
    ]
    expected = [
        ("p1", "2025-02", "0.00", "0.00", None, None),
        ("p1", "2025-03", "100.00", "100.00", None, None),
        ("p1", "2026-02", "10.00", "10.00", "0.00", None),
        ("p1", "2026-03", "150.00", "160.00", "100.00", 0.5),
        ("p1", "2026-04", "1.00", "161.00", None, None),
    ]
    check("revenue_year_over_year", expected, raw_bookings=stays)


def test_references_preserve_id_case_and_whitespace_and_never_match_null(check):
    rows = [
        make_booking(channel="PORTAL", check_in="2029-12-31"),
        make_booking(property_id="P1", check_in="2030-01-01"),
    ]
    rows += [make_booking(guest_id=None, channel="Portal ", gross_amount=None)] * 2
    expected = [
        ("property", "P1", 1, "300.00"),
        ("date", "2030-01-01", 1, "300.00"),
        ("guest", None, 2, None),
    ]
    expected += [("channel", "portal ", 2, None), ("fee", "portal ", 2, None)]
    check(
        "unresolved_references",
        expected,
        raw_bookings=rows,
        raw_guests=[make_guest()],
        property_captures=[listing()],
    )


def test_reconciliation_counts_each_booked_night_once(check):
    stays = [
        make_booking("b1", "2026-12-29", "2027-01-03"),
        make_booking(None, "2026-12-27", "2026-12-30"),
    ]
    stays += [make_booking("b2", "2026-12-01", "2026-12-03", property_id=None)] * 2
    expected = [("p1", 8, 1, 2, 1, 0, 2, 3), (None, 4, 0, 0, 2, 2, 0, 0)]
    check(
        "night_reconciliation",
        expected,
        raw_bookings=stays,
        property_captures=[listing()],
    )


def test_revenue_movements_use_only_latest_booking_state_per_day(check):
    def make_direct_message(message_id, booking_id, day, **overrides):
        return make_message(
            message_id,
            booking_id,
            channel="direct",
            received_at=f"2026-07-0{day} 23:00",
            **overrides,
        )

    feed = [
        make_direct_message(1, "b1", 1, gross_amount="120.00"),
        make_direct_message(2, "new", 1, gross_amount=None),
        make_direct_message(3, "b1", 2, status="cancelled", updated_at="2026-01-01"),
        make_direct_message(4, "brief", 2),
        make_direct_message(5, "brief", 2, status="cancelled"),
        make_direct_message(6, "b1", 3, check_in="2026-04-01", gross_amount="130.00"),
    ]
    initial_bookings = [make_direct_booking("b1", "2026-03-01", None)] * 2 + [
        make_direct_booking("b2", "2026-03-09", None, "7.00")
    ]
    expected = [
        ("2026-07-01", "2026-03", 1, 0, "0.00", "0.00", "20.00", "127.00"),
        ("2026-07-03", "2026-03", 0, 1, "0.00", "120.00", "0.00", "7.00"),
        ("2026-07-03", "2026-04", 1, 0, "130.00", "0.00", "0.00", "130.00"),
    ]
    check(
        "daily_revenue_movements",
        expected,
        raw_bookings=initial_bookings,
        booking_feed=feed,
    )


def test_repricing_counts_only_stays_whose_rounded_amount_changes(spark, tmp_path):
    stays = [
        make_booking(gross_amount=amount) for amount in ("100.00", "0.01", None)
    ] + [make_booking(channel="agent")]
    priced_df = LazyModels(
        spark,
        write_sources(
            tmp_path, raw_bookings=[*stays, make_booking(status="cancelled")]
        ),
    ).priced_bookings
    effect_df = repricing_effect(
        priced_df, make_df(schemas.FEE_RATES, [("portal", "0.1600")])
    )
    expected = [
        ("portal", 2026, 3, 1, "85.01", "84.01"),
        ("agent", 2026, 1, 1, "276.00", "300.00"),
    ]
    assert_rows(effect_df, " ".join(effect_df.columns), expected)


def test_trailing_windows_span_multiple_months(spark, tmp_path):
    stays = [
        make_booking("b1", "2026-01-01", "2026-01-11"),
        make_booking("b2", "2026-04-10", "2026-04-11"),
    ]
    models = LazyModels(
        spark,
        write_sources(tmp_path, raw_bookings=stays, property_captures=[listing()]),
    )
    occupancy_df = trailing_occupancy(
        models.bookings, models.dim_property, lengths=(30, 90)
    )
    filtered_df = occupancy_df.filter(
        "calendar_date IN ('2026-01-31', '2026-03-31', '2026-04-01', '2026-04-09', '2026-04-10')"
    )
    expected = [
        (9, 10, 10 / 31),
        (0, 10, 10 / 90),
        (0, 9, 9 / 90),
        (0, 1, 1 / 90),
        (1, 1, 1 / 90),
    ]
    assert_rows(filtered_df, "occupied_30 occupied_90 rate_90", expected)
