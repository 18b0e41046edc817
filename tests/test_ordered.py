from itertools import accumulate
from random import Random
from statistics import median_low

import pytest

from lodgemart.operators.ordered import OrderedGroups, lower_median, with_rank
from lodgemart.operators.skew import find_hot_keys
from tests.support import assert_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_huge")

_random = Random(3)
KEYS = ["hot"] * 120 + [None] * 60 + ["pair"] * 2 + ["single"]
ROWS = [
    (key, n, _random.choice(["a", "b", None]), _random.randint(-3, 9))
    for n, key in enumerate(KEYS)
]


@pytest.fixture
def rows():
    return make_df(
        "key string, place int, tag string, amount bigint",
        Random(4).sample(ROWS, len(ROWS)),
    )


def compute_expected_scan(group):
    tags = [None, *((row[2],) for row in group), None]
    running_totals = list(accumulate(row[3] for row in group))
    return [
        (row[1], tags[n], tags[n + 2], running_totals[n], running_totals[-1])
        for n, row in enumerate(group)
    ]


def test_scan_with_split_hot_keys_matches_sequential_scan(rows):
    groups = OrderedGroups(["key"], ["place"], find_hot_keys(rows, ["key"]))
    assert len(groups.hot) == 2
    expected = [
        record
        for key in set(KEYS)
        for record in compute_expected_scan([row for row in ROWS if row[0] == key])
    ]
    assert_rows(
        groups.scan(rows, ["tag"], weight="amount"),
        "place previous next running total",
        expected,
    )


def test_scan_without_keys_treats_all_rows_as_one_group(rows):
    result_df = OrderedGroups([], ["place"]).scan(rows, ["tag"], weight="amount")
    assert_rows(
        result_df, "place previous next running total", compute_expected_scan(ROWS)
    )


def test_medians_are_exact(rows):
    expected = [
        (key, median_low(row[3] for row in ROWS if row[0] == key)) for key in set(KEYS)
    ]
    assert_rows(lower_median(rows, ["key"], "amount"), "key median", expected)


def test_ties_share_a_rank(rows):
    expected = [(row[1], 1 + sum(other[3] > row[3] for other in ROWS)) for row in ROWS]
    assert_rows(with_rank(rows, "amount", "rank"), "place rank", expected)
