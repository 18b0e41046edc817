"""Test the interval operators against brute-force daily and pairwise reference implementations."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest

from lodgemart.functions.dates import DateRange
from lodgemart.operators import intervals
from tests.support import assert_rows, make_df

DAY_RANGE = DateRange(date(2024, 1, 25), date(2024, 3, 12))
CALENDAR = [DAY_RANGE.first + timedelta(days=n) for n in range(len(DAY_RANGE))]
KEYS = ["busy", "quiet", "unused"]


def _random_interval(rng, interval_id):
    start = date(2024, 1, 20) + timedelta(days=rng.randrange(60))
    return (
        interval_id,
        "busy" if interval_id % 8 else "quiet",
        start,
        start + timedelta(days=rng.choice([1, 1, 2, 5])),
    )


_random = Random(7)
ROWS = [
    *(_random_interval(_random, interval_id) for interval_id in range(40)),
    (40, "stranger", date(2023, 1, 1), date(2025, 1, 1)),
]


@pytest.fixture
def rows():
    return make_df("number int, key string, start date, stop date", ROWS)


@pytest.fixture
def entities():
    return make_df("key string", [(key,) for key in KEYS])


def is_covered(key, day):
    return any(
        start <= day < stop for _, row_key, start, stop in ROWS if row_key == key
    )


def test_split_by_month_covers_each_day_in_range_once(rows):
    days_df = intervals.expand_days(
        intervals.split_by_month(intervals.to_spans(rows, "start", "stop", DAY_RANGE)),
        "day",
    )
    expected = [
        (interval_id, str(day.replace(day=1)), str(day))
        for interval_id, _, start, stop in ROWS
        for day in CALENDAR
        if start <= day < stop
    ]
    assert_rows(days_df, "number month day", expected)


def test_fill_missing_days_covers_all_entity_days_and_ignores_unmatched_observations(
    entities,
):
    matched = {
        ("busy", DAY_RANGE.first): 1,
        ("busy", DAY_RANGE.last): 2,
        ("quiet", date(2024, 2, 29)): 3,
    }
    unmatched = {
        ("quiet", date(2024, 3, 13)): 4,
        ("stranger", DAY_RANGE.first): 5,
        (None, DAY_RANGE.first): 6,
    }
    observations_df = make_df(
        "key string, day date, value int",
        [(*entity_day, value) for entity_day, value in (matched | unmatched).items()],
    )
    expected = [
        (key, str(day), matched.get((key, day))) for key in KEYS for day in CALENDAR
    ]
    assert_rows(
        intervals.fill_missing_days(entities, observations_df, "key", "day", DAY_RANGE),
        "key day value",
        expected,
    )


def test_find_gaps_returns_maximal_runs_of_uncovered_days(rows, entities):
    expected = []
    for key in KEYS:
        for covered, run in groupby(
            CALENDAR, lambda day, key=key: is_covered(key, day)
        ):
            days = list(run)
            if not covered:
                expected.append((key, str(days[0]), str(days[-1])))
    gaps_df = intervals.find_gaps(
        entities, intervals.to_spans(rows, "start", "stop", DAY_RANGE), "key", DAY_RANGE
    )
    assert_rows(gaps_df, "key first_day last_day", expected)


@pytest.mark.usefixtures("as_if_huge")
def test_count_overlaps_matches_pairwise_comparison(rows):
    expected_counts = [
        (
            interval_id,
            sum(
                other[1] == key and other[2] < stop and start < other[3]
                for other in ROWS
            )
            - 1,
        )
        for interval_id, key, start, stop in ROWS
    ]
    overlaps_df = intervals.count_overlaps(rows, "key", "start", "stop")
    assert_rows(
        overlaps_df, "number overlaps", [row for row in expected_counts if row[1] > 0]
    )
