from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lodgemart.functions import dates, day_masks, money
from lodgemart.functions.columns import lower_case, surrogate_key, upper_case
from tests.support import make_df, values


@pytest.mark.parametrize(
    ("gross", "rate", "fee", "net"),
    [
        ("100.30", "0.1500", "15.05", "85.26"),
        ("-100.30", "0.1500", "-15.05", "-85.26"),
        ("99.99", "0.0800", "8.00", "91.99"),
        ("9999999999.99", "1.0000", "9999999999.99", "0.00"),
        (None, "0.1500", None, None),
    ],
)
def test_fee_and_net_each_round_half_away_from_zero(gross, rate, fee, net):
    df = make_df("gross decimal(12,2), rate decimal(5,4)", [(gross, rate)])
    assert values(
        df.select(
            money.channel_fee("gross", "rate"), money.net_revenue("gross", "rate")
        )
    ) == [(fee, net)]


def test_percentages_round_half_up():
    counts_df = make_df(
        "part int, whole int",
        [(23, 80), (1, 16), (2, 3), (0, 31), (2**31 - 1, 2**31 - 1)],
    )
    percentages_df = counts_df.select(money.percent("part", "whole"))
    assert values(percentages_df) == [
        ("28.8",),
        ("6.3",),
        ("66.7",),
        ("0.0",),
        ("100.0",),
    ]


def test_surrogate_keys_are_stable(spark):
    property_key = surrogate_key(F.lit("p1"), dates.instant(datetime(1900, 1, 1)))
    keys_df = spark.range(1).select(
        surrogate_key(F.lit("b1")),
        property_key,
        surrogate_key(property_key, F.lit(20260301)),
    )
    assert values(keys_df) == [
        (
            "edbab45572c72a5d9440b40bcc0500c0",
            "2bff72fe00754dac4aefe3b24e3e7811",
            "3110dd929a5f0e6dde0c85a59bab2974",
        )
    ]


def test_surrogate_keys_distinguish_null_positions_and_empty_strings():
    pairs_df = make_df(
        "a string, b string", [("x", None), (None, "x"), ("x", ""), (None, None)]
    )
    assert pairs_df.select(surrogate_key("a", "b")).dropna().distinct().count() == 4


def test_case_conversion_is_locale_independent(spark):
    java_locale = spark._jvm.java.util.Locale
    original_locale = java_locale.getDefault()
    icu_locale = spark._jvm.com.ibm.icu.util.ULocale
    df = make_df("text string", [("ÉI éiß",)])
    icu_locale.setDefault(icu_locale("tr_TR"))
    try:
        assert values(df.select(lower_case("text"), upper_case("text"))) == [
            ("éi éiß", "ÉI ÉISS")
        ]
    finally:
        icu_locale.setDefault(icu_locale.forLocale(original_locale))


def test_ceil_to_date_rounds_up_unless_exactly_midnight():
    timestamps_df = make_df(
        "at timestamp_ntz",
        [("2026-03-08 00:00",), ("2026-03-08 00:00:00.000001",), (None,)],
    )
    assert values(timestamps_df.select(dates.ceil_to_date("at"))) == [
        ("2026-03-08",),
        ("2026-03-09",),
        (None,),
    ]


def test_date_range_intersection():
    march = dates.DateRange(date(2026, 3, 1), date(2026, 3, 31))
    assert len(march & dates.ALL_DATES) == 31
    assert len(march & dates.DateRange(date(2026, 3, 31), date(2026, 5, 1))) == 1
    assert len(march & dates.EMPTY_DATE_RANGE) == 0


@pytest.mark.parametrize("length", [1, 7, 28, 29])
def test_trailing_counts_span_non_leap_february(length):
    occupied_dates = {
        date(2026, 2, 1) + timedelta(days=n) for n in range(59) if n % 3 != 1
    }
    february_mask, march_mask = (
        sum(1 << day.day - 1 for day in occupied_dates if day.month == month)
        for month in (2, 3)
    )
    days = [date(2026, 3, n) for n in range(1, 32)]
    masks_df = make_df(
        "day date, mask bigint, before bigint",
        [(day, march_mask, february_mask) for day in days],
    )
    expected = [
        (
            sum(
                day - timedelta(days=offset) in occupied_dates
                for offset in range(length)
            ),
        )
        for day in days
    ]
    assert (
        values(
            masks_df.select(
                day_masks.count_trailing_days(["mask", "before"], "day", length)
            )
        )
        == expected
    )


def test_trailing_counts_reject_windows_that_may_exceed_monthly_masks():
    with pytest.raises(ValueError):
        day_masks.count_trailing_days(["mask", "before"], "day", 30)
