"""Test behavior not covered by the SQL comparison: row order, parameters, approximations and iterative reports."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from lodgemart.models.bookings import OCCUPANCY_WINDOW
from lodgemart.plain_sql import load_statement
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build
from lodgemart.reports import analyst, queries
from lodgemart.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    make_booking,
    make_guest,
    listing,
    run_sql,
    values,
    write_sources,
)


@pytest.fixture(scope="module")
def marts(spark, odd_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    build(
        spark,
        odd_folder,
        root,
        BuildOptions(DataQualityPolicy.AS_IS, occupancy_window=OCCUPANCY_WINDOW),
    )
    return Warehouse(spark, root)


def test_channels_are_sorted_by_descending_revenue_from_sources_and_marts(
    spark, odd_folder, marts
):
    report = queries.revenue_by_channel(spark, odd_folder).collect()
    assert [row.net_revenue for row in report] == sorted(
        (row.net_revenue for row in report), reverse=True
    )
    assert analyst.query_marts(marts, analyst.CHANNEL_REVENUE).collect() == report


def test_channel_with_null_revenue_sorts_first(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        raw_bookings=[make_booking(), make_booking(channel="agent", gross_amount=None)],
    )
    assert values(queries.revenue_by_channel(spark, folder)) == [
        ("Agent", 1, None),
        ("Portal", 1, "255.00"),
    ]


def test_top_occupancy_months_are_sorted_from_sources_and_marts(
    spark, odd_folder, marts
):
    report = queries.top_occupancy(spark, odd_folder).collect()
    assert [row.asDict() for row in report] == run_sql(
        load_statement("top_occupancy"), odd_folder
    ).to_pylist()
    assert (
        analyst.query_marts(marts, analyst.TOP_OCCUPANCY_MONTHS, places=5).collect()
        == report
    )


def test_listing_versions_are_sorted_oldest_first_from_sources_and_marts(
    spark, odd_folder, marts
):
    report = queries.revenue_by_rate_version(
        spark, odd_folder, property_id="p1"
    ).collect()
    assert len(report) > 1 and {row.property_id for row in report} == {"p1"}
    assert [row.valid_to for row in report[:-1]] == [
        row.valid_from for row in report[1:]
    ]
    assert (
        analyst.query_marts(
            marts, analyst.LISTING_RATE_HISTORY, property_id="p1"
        ).collect()
        == report
    )


def test_weekdays_outside_date_range_are_omitted(spark, tmp_path):
    folder = write_sources(
        tmp_path,
        raw_bookings=[make_booking()],
        property_captures=[listing("p1"), listing("p2")],
    )
    expected = [(weekday, 2, "50.0") for weekday in (0, 1, 2)]
    assert_rows(
        queries.weekday_occupancy(spark, folder),
        "day_of_week available_nights occupancy_pct",
        expected,
    )


def compute_expected_verdicts(folder):
    allocated_nights, results = set(), []
    for stay in run_sql(load_statement("distinct_stays"), folder).to_pylist():
        check_in, check_out = stay["check_in"], stay["check_out"]
        nights = {
            (stay["property_id"], day)
            for day in range(check_in.toordinal(), check_out.toordinal())
        }
        if is_accepted := allocated_nights.isdisjoint(nights):
            allocated_nights |= nights
        results.append(
            (
                stay["booking_id"],
                stay["property_id"],
                str(check_in),
                str(check_out),
                is_accepted,
            )
        )
    return results


@pytest.mark.parametrize("source", ["small_folder", "odd_folder"])
def test_overlaps_are_resolved_first_come_first_served(spark, request, source):
    folder = request.getfixturevalue(source)
    resolved_df = queries.double_booking_resolution(spark, folder)
    assert_rows(
        resolved_df,
        "booking_id property_id check_in check_out kept",
        compute_expected_verdicts(folder),
    )


def test_rejected_stay_does_not_block_next_in_overlap_chain_spanning_batches(
    spark, tmp_path
):
    def make_overlapping_booking(n):
        check_in = date(2000, 1, 1) + timedelta(days=n)
        return make_booking(
            str(n),
            check_in,
            check_in + timedelta(days=2),
            created_at=datetime(1999, 1, 1, microsecond=n),
        )

    folder = write_sources(
        tmp_path, raw_bookings=map(make_overlapping_booking, range(10_101))
    )
    expected = [(str(n), n % 2 == 0) for n in range(10_101)]
    assert_rows(
        queries.double_booking_resolution(spark, folder), "booking_id kept", expected
    )


def compute_expected_guest_clusters(folder):
    ids_by_match_key = defaultdict(set)
    for row in run_sql(
        "FROM raw_guests WHERE guest_id IS NOT NULL", folder
    ).to_pylist():
        email, name, country = (
            (row[column] or "").strip(" ").lower()
            for column in ("email", "full_name", "country")
        )
        for match_key in filter(
            all, [(email,), (name, country), ("own", "id", repr(row["guest_id"]))]
        ):
            ids_by_match_key[match_key].add(row["guest_id"])
    clusters = {}
    for members in ids_by_match_key.values():
        merged = members.union(*(clusters.get(member, ()) for member in members))
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (guest_id, min(cluster), len(cluster)) for guest_id, cluster in clusters.items()
    ]


@pytest.fixture
def chained_folder(tmp_path):
    """Write a chain of 300 linked accounts with random IDs, plus 200 accounts sharing one email address."""
    ids = Random(5).sample(range(1000), 500)
    chain = [
        make_guest(
            str(ids[n]),
            email=f"{n // 2}@example.com",
            full_name=f"Name {(n + 1) // 2}",
            country="se",
        )
        for n in range(300)
    ]
    return write_sources(
        tmp_path,
        raw_guests=chain
        + [make_guest(str(n), email="desk@example.com") for n in ids[300:]],
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("source", ["small_folder", "odd_folder", "chained_folder"])
def test_accounts_are_clustered_transitively(spark, request, source):
    folder = request.getfixturevalue(source)
    clusters_df = queries.guest_identity_clusters(spark, folder)
    assert_rows(
        clusters_df,
        "guest_id cluster_id cluster_size",
        compute_expected_guest_clusters(folder),
    )


@pytest.mark.parametrize("source", ["medium_folder", "odd_folder"])
def test_distinct_guests_are_estimated_within_five_percent(spark, request, source):
    folder = request.getfixturevalue(source)
    exact_rows = run_sql(load_statement("exact_distinct_guests"), folder).to_pylist()
    expected_by_group = {(row["channel_code"], row["month"]): row for row in exact_rows}
    for row in queries.approx_distinct_guests(spark, folder).collect():
        expected = expected_by_group.pop((row.channel_code, row.month))
        assert row.bookings == expected["n"]
        assert row.guests == pytest.approx(expected["guests"], rel=0.05, abs=2)
    assert not expected_by_group


@pytest.mark.parametrize("source", ["medium_folder", "odd_folder"])
def test_price_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, source
):
    folder = request.getfixturevalue(source)
    exact_rows = run_sql(load_statement("sorted_nightly_prices"), folder).to_pylist()
    prices_by_group = {
        (row["channel_code"], row["year"]): row["prices"] for row in exact_rows
    }
    estimates = queries.approx_price_quantiles(spark, folder).collect()
    assert len(estimates) == 4 * len(prices_by_group)
    for row in estimates:
        prices = prices_by_group[row.channel_code, row.year]
        rank = row.percentile * len(prices) / 100
        tolerance = 0.005 * len(prices) + 1
        assert row.stays == len(prices) and row.nightly_price in prices
        assert bisect_left(prices, row.nightly_price) <= rank + tolerance
        assert bisect_right(prices, row.nightly_price) >= rank - tolerance
