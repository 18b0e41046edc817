from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from lodgemart.models.dimensions import property_dimension
from lodgemart.models.listings import build_listing_history
from lodgemart.operators.dedupe import deduplicate_by_key
from lodgemart.operators.history import ScdConfig, batch_capture_times, replay_captures
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT, StaleCaptureError
from lodgemart.sources import schemas
from lodgemart.sources.quarantine import quarantine_table
from lodgemart.sources.warehouse import Warehouse
from tests.support import assert_rows, make_df, listing, values

RATE_TRACKING = ScdConfig(
    "id",
    ["rate"],
    open_end=None,
    valid_from="since",
    valid_to="until",
    is_deleted="gone",
)
DAYS = ["2026-01-01", "2026-01-02", "2026-01-03", "2026-01-04"]
# Cases for a key in one capture: absent, a single rate, duplicate null rates, or conflicting rates.
DAILY_CAPTURE_CASES = [(), (1,), (None, None), (1, 2)]
CAPTURE_HISTORIES = list(product(DAILY_CAPTURE_CASES, repeat=len(DAYS)))


def compute_expected_versions(key, daily_rates, tombstones):
    versions = []
    for day, rates in zip(DAYS, daily_rates):
        latest = versions[-1] if versions else None
        if len(set(rates)) == 1 and (
            latest is None or latest["gone"] or latest["rate"] != rates[0]
        ):
            versions.append(
                {"rate": rates[0], "note": day, "since": day, "gone": False}
            )
        elif not rates and tombstones and latest and not latest["gone"]:
            versions.append({**latest, "since": day, "gone": True})
    end_dates = [version["since"] for version in versions[1:]] + [None]
    return [
        (key, v["rate"], v["note"], v["since"], end_date, v["gone"])
        for v, end_date in zip(versions, end_dates)
    ]


@pytest.mark.parametrize(
    ("per_pass", "tombstones"), [(1, True), (3, True), (4, True), (2, False)]
)
def test_replay_builds_scd2_history_for_all_capture_sequences(per_pass, tombstones):
    rows = [
        (key, rate, day, day)
        for key, daily_rates in enumerate(CAPTURE_HISTORIES)
        for day, rates in zip(DAYS, daily_rates)
        for rate in rates
    ]
    captures_df = make_df(
        "id int, rate int, note string, captured_at timestamp_ntz", rows
    )
    deduplicated = deduplicate_by_key(captures_df, ["id", "captured_at"])
    scd_config = replace(RATE_TRACKING, tombstones=tombstones)
    history_df = replay_captures(
        None, deduplicated, batch_capture_times(captures_df, per_pass), scd_config
    )
    expected = [
        version
        for key, daily_rates in enumerate(CAPTURE_HISTORIES)
        for version in compute_expected_versions(key, daily_rates, tombstones)
    ]
    assert_rows(history_df, "id rate note since until gone", expected)


def test_dimension_backdates_only_first_versions():
    captures = [
        listing("p1", "2026-01-10 08:00"),
        listing("p1", "2026-02-01", updated_at="2026-02-01", status="ACTIVE"),
        listing("p1", "2026-03-01 12:00", nightly_rate="120.00"),
        listing(None, "2026-04-01"),
        listing("p1", "2026-05-01", nightly_rate="120.00"),
    ]
    dimension_df = property_dimension(
        build_listing_history(make_df(schemas.PROPERTY_CAPTURES, captures))
    )
    expected = [
        ("100.00", "1900-01-01", "2026-03-01 12:00:00", False, False),
        ("120.00", "2026-03-01 12:00:00", "2026-04-01", False, False),
        ("120.00", "2026-04-01", "2026-05-01", False, True),
        ("120.00", "2026-05-01", "9999-12-31", True, False),
    ]
    assert_rows(
        dimension_df, "nightly_rate valid_from valid_to is_current is_deleted", expected
    )


@pytest.mark.parametrize(
    ("flag", "is_deleted"),
    [("'True'", True), ("'False'", False), ("'t'", False), ("NULL", False)],
)
def test_dimension_parses_string_is_deleted_flag(flag, is_deleted):
    history_df = build_listing_history(make_df(schemas.PROPERTY_CAPTURES, [listing()]))
    string_flag_df = history_df.drop("is_deleted").selectExpr(
        "*", f"string({flag}) AS is_deleted"
    )
    assert values(property_dimension(string_flag_df), "is_deleted") == [(is_deleted,)]


def take(warehouse, day, *rows):
    return PROPERTY_SNAPSHOT.take(
        warehouse, make_df(schemas.PROPERTIES, rows), datetime(2026, 1, day)
    )


def test_snapshot_is_idempotent_and_rejects_out_of_order_captures(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    take(warehouse, 1, listing("p1"))
    take(warehouse, 3, listing("p1"))
    rerun_df = take(Warehouse(spark, tmp_path), 3, listing("p1", nightly_rate="1.00"))
    assert values(rerun_df, "nightly_rate", "valid_from", "valid_to") == [
        ("100.00", "2026-01-01", "9999-12-31")
    ]
    assert dict(rerun_df.dtypes)["valid_to"] == "timestamp_ntz"
    with pytest.raises(StaleCaptureError):
        take(warehouse, 2, listing("p1"))
    with pytest.raises(StaleCaptureError):
        PROPERTY_SNAPSHOT.catch_up(
            warehouse, make_df(schemas.PROPERTY_CAPTURES, [listing("p1", "2026-01-02")])
        )


def test_empty_capture_soft_deletes_all_keys_and_closed_versions_are_not_rewritten(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    take(warehouse, 1, listing("p1"))
    take(warehouse, 2)
    closed_version_files = set(
        warehouse.read(PROPERTY_SNAPSHOT.table, ["2026-01-01"]).inputFiles()
    )
    history_df = take(warehouse, 3, listing("p1"))
    assert_rows(
        history_df,
        "valid_from is_deleted",
        [("2026-01-01", False), ("2026-01-02", True), ("2026-01-03", False)],
    )
    assert closed_version_files and closed_version_files < set(history_df.inputFiles())


def test_null_and_conflicting_keys_are_quarantined(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    rows = [
        listing("p1"),
        listing("p1"),
        listing("p2"),
        listing("p2", status="active"),
        listing(None),
    ]
    assert_rows(take(warehouse, 1, *rows), "property_id", [("p1",)])
    expected = [
        ("p2", "Active", "repeated_key"),
        ("p2", "active", "repeated_key"),
        (None, "Active", "null_key"),
    ]
    assert_rows(
        warehouse.read(quarantine_table("property_snapshot")),
        "property_id status reason",
        expected,
    )
