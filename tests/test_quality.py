from collections import Counter
from datetime import datetime

from lodgemart.quality.checks import (
    AcceptedValues,
    Relationship,
    RowRule,
    Unique,
    run_checks,
    not_null,
)
from lodgemart.quality.diagnostics import check_freshness
from lodgemart.quality.inspection import validate_sources
from lodgemart.quality.suite import SUITE
from lodgemart.sources.tables import Sources
from tests.support import (
    assert_rows,
    make_booking,
    make_df,
    make_guest,
    listing,
    values,
    write_sources,
)


def test_suite_declares_47_distinct_checks():
    assert (
        len({(check.relation, check.column, check.name) for check in SUITE})
        == len(SUITE)
        == 47
    )
    expected = {
        "not_null": 20,
        "unique": 17,
        "accepted_values": 2,
        "relationships": 6,
        "stay_order": 1,
        "non_negative": 1,
    }
    assert Counter(check.name for check in SUITE) == expected


def test_run_checks_counts_violations_for_each_check_type():
    relations = {
        "child": make_df("n int", [(n,) for n in (1, 1, 2, 3, 3, 3, 4, None, None)]),
        "parent": make_df("id int", [(n,) for n in (1, 1, 2, 9, None)]),
    }
    expected_failures = {
        not_null("child", "n"): 2,
        Unique("child", "n"): 2,
        AcceptedValues("child", "n", (1,)): 3,
        Relationship("child", "n", "parent", "id"): 4,
        RowRule("child", "n", "small", "n > 1"): 5,
        RowRule("parent", "id", "positive", "id <= 0"): 0,
    }
    expected = [
        (check.relation, check.name, count, count == 0)
        for check, count in expected_failures.items()
    ]
    assert_rows(
        run_checks(relations, list(expected_failures)),
        "relation check_name failures passed",
        expected,
    )
    assert {
        check: check.violations(relations).count() for check in expected_failures
    } == expected_failures


def test_validate_sources_reports_pass_or_fail(spark, tmp_path, odd_folder):
    clean_folder = write_sources(
        tmp_path,
        raw_bookings=[make_booking()],
        raw_guests=[make_guest()],
        property_captures=[listing()],
    )
    assert validate_sources(Sources.today(spark, clean_folder)).passed
    assert not validate_sources(Sources.today(spark, odd_folder)).passed


def test_freshness_thresholds_trigger_only_when_strictly_exceeded():
    source_df = make_df(
        "stamp timestamp_ntz", [("2026-03-07 12:00",), ("2026-03-01",), (None,)]
    )
    times = [
        "2026-03-07 11:00",
        "2026-03-08",
        "2026-03-08 00:00:00.5",
        "2026-03-08 12:00",
        "2026-03-08 12:00:01",
    ]
    freshness_df = check_freshness(
        source_df, "stamp", [datetime.fromisoformat(time) for time in times]
    )
    expected = [
        (-3600, "pass"),
        (43200, "pass"),
        (43200.5, "warn"),
        (86400, "warn"),
        (86401, "error"),
    ]
    assert values(freshness_df, "age_seconds", "status") == expected
