from datetime import date

import pytest
from pyspark.errors import PySparkException

from lodgemart.functions.dates import ALL_DATES, DateRange
from lodgemart.models import queries
from lodgemart.models.bookings import (
    OCCUPANCY_WINDOW,
    enrich_bookings,
    find_occupied_nights,
)
from lodgemart.models.dimensions import date_dimension
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.compare import compare_to_expected
from lodgemart.reports.queries import monthly_occupancy
from lodgemart.sources import schemas
from tests.support import (
    FEE_RATES,
    assert_rows,
    assert_same_rows,
    make_booking,
    make_df,
    make_guest,
    listing,
    values,
    write_sources,
)

STAYS = [
    make_booking("b2", "2026-03-01", "2026-03-04"),
    make_booking("b10", "2026-03-03", "2026-03-05", status="Completed"),
    make_booking("b3", "2026-03-05", "2026-03-07", status="cancelled"),
    make_booking("b4", "2026-03-06", "2026-03-07", property_id="p2"),
    make_booking("b5", "2026-03-02", "2026-03-02", property_id="p2"),
    make_booking("b6", "2026-03-04", "2026-03-02", property_id="p2"),
    make_booking("b7", None, "2026-03-02", property_id="p2"),
]


def make_staged_bookings_df(*bookings):
    return stage_bookings(make_df(schemas.BOOKINGS, bookings))


def make_string_bookings_df(*bookings):
    return make_df(
        ", ".join(f"{name} string" for name in schemas.BOOKINGS.names), bookings
    )


def test_staging_casts_to_declared_types_and_fails_on_invalid_values():
    typed_df = stage_bookings(make_string_bookings_df(make_booking()))
    assert typed_df.dtypes == make_staged_bookings_df().dtypes
    assert_same_rows(typed_df, make_staged_bookings_df(make_booking()))
    with pytest.raises(PySparkException):
        stage_bookings(
            make_string_bookings_df(make_booking(gross_amount="a lot"))
        ).collect()


def test_views_are_registered_without_materialization(spark, tmp_path):
    queries.bookings_enriched(
        spark, write_sources(tmp_path, raw_bookings=[make_booking(channel="PORTAL")])
    )
    view_df = spark.sql("SELECT channel_code, net_revenue FROM bookings_enriched")
    assert values(view_df) == [("portal", "255.00")]
    assert all(str(tmp_path) in file for file in view_df.inputFiles())


def test_enrichment_computes_nights_fee_and_net_revenue():
    bookings_df = make_staged_bookings_df(
        make_booking("with_fee", "2026-03-01", "2026-03-04", gross_amount="300.00"),
        make_booking(
            "free", "2026-03-10", "2026-03-12", gross_amount="200.00", channel="direct"
        ),
        make_booking(
            "unlisted", "2026-03-10", None, gross_amount="100.00", channel=None
        ),
    )
    expected_df = make_df(
        "booking_id string, nights string, channel_fee string, net_revenue string",
        [
            ("with_fee", "3", "45.0", "255"),
            ("free", "2", "0", "200.00"),
            ("unlisted", None, "0.00", "100.00"),
        ],
    )
    assert (
        values(
            compare_to_expected(
                enrich_bookings(bookings_df, make_df(schemas.FEE_RATES, FEE_RATES)),
                expected_df,
            )
        )
        == []
    )


def test_expected_rows_are_compared_as_multisets():
    actual_df = make_df(
        "n int, ignored string", [(1, "a"), (1, "b"), (1, "c"), (None, "d")]
    )
    expected_df = make_df("n string", [("1",), ("2",), (None,)])
    assert_rows(
        compare_to_expected(actual_df, expected_df),
        "side n surplus",
        [("actual", 1, 2), ("expected", 2, 1)],
    )


def test_overlapping_night_is_assigned_to_lexicographically_smallest_id():
    expected = [
        ("p1", "2026-03-01", "b2"),
        ("p1", "2026-03-02", "b2"),
        ("p1", "2026-03-03", "b10"),
        ("p1", "2026-03-04", "b10"),
        ("p2", "2026-03-06", "b4"),
    ]
    assert_rows(
        find_occupied_nights(make_staged_bookings_df(*STAYS)),
        "property_id occupied_date booking_id",
        expected,
    )


@pytest.mark.parametrize(
    ("window", "nights"),
    [
        (OCCUPANCY_WINDOW, 2),
        (ALL_DATES, 4),
        (DateRange(date(2027, 1, 3), date(2027, 2, 1)), 0),
    ],
)
def test_stays_are_clipped_to_the_window(window, nights):
    assert (
        find_occupied_nights(
            make_staged_bookings_df(make_booking("b1", "2026-12-30", "2027-01-03")),
            window,
        ).count()
        == nights
    )


def test_daily_fact_is_dense(spark, tmp_path):
    folder = write_sources(
        tmp_path, raw_bookings=STAYS, property_captures=map(listing, ["p1", "p2", "p3"])
    )
    fact_df = queries.fct_occupancy_daily(spark, folder)
    assert_rows(
        fact_df.groupBy("is_occupied").count(),
        "is_occupied count",
        [(True, 5), (False, 13)],
    )
    expected = [("p1", "66.7"), ("p2", "16.7"), ("p3", "0.0")]
    assert_rows(monthly_occupancy(spark, folder), "property_id occupancy_pct", expected)


def test_daily_fact_is_empty_without_occupied_nights(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        raw_bookings=[make_booking(status="cancelled")],
        property_captures=[listing()],
    )
    assert queries.fct_occupancy_daily(spark, folder).isEmpty()


def test_dimension_lookups_do_not_drop_or_duplicate_bookings(spark, tmp_path):
    unmatched_booking = make_booking(
        "lost", "2030-01-01", property_id="P1", guest_id=None, channel="portal "
    )
    folder = write_sources(
        tmp_path,
        raw_bookings=[make_booking("found"), unmatched_booking],
        raw_guests=[make_guest("g1"), make_guest("g1", country="se"), make_guest(None)],
        raw_channels=[("portal", "Portal"), ("PORTAL", "Old portal")],
        property_captures=[listing("p1", "2026-06-01")],
    )
    keys_expr = "array(property_key, channel_key, guest_key, string(check_in_date_key))"
    result_df = queries.fct_bookings(spark, folder).selectExpr(
        "booking_id", f"size(array_compact({keys_expr})) AS keys"
    )
    assert_rows(result_df, "booking_id keys", [("found", 4), ("lost", 0)])


def test_date_dimension_covers_a_decade_and_weeks_start_on_sunday(spark):
    calendar_df = date_dimension(spark)
    assert values(
        calendar_df.selectExpr("count(*)", "min(date_key)", "max(date_key)")
    ) == [(3653, 20200101, 20291231)]
    days_df = calendar_df.filter("date_key IN (20260301, 20260306, 20260307)")
    assert values(days_df, "day_of_month", "day_of_week", "is_weekend") == [
        (1, 0, True),
        (6, 5, False),
        (7, 6, True),
    ]
