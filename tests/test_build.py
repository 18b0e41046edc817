from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from lodgemart.models import catalog
from lodgemart.models.bookings import OCCUPANCY_WINDOW, find_occupied_nights
from lodgemart.models.dimensions import CALENDAR
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.incremental import lookback
from lodgemart.plans import maintenance
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build, build_from
from lodgemart.plans.exports import build_from_exports
from lodgemart.plans.recovery import FailingWarehouse, BuildInterrupted
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT
from lodgemart.sources import schemas
from lodgemart.sources.landing import REJECTED_FILE_LINES
from lodgemart.sources.quarantine import quarantine_table
from lodgemart.sources.tables import Sources, read_source
from lodgemart.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    assert_same_rows,
    make_booking,
    make_df,
    make_guest,
    listing,
    list_scratch_entries,
    values,
    write_sources,
)

VALID_SOURCES = {
    "raw_bookings": [make_booking()],
    "raw_guests": [make_guest()],
    "property_captures": [listing()],
}
RATE_CHANGE_CAPTURES = [listing(), listing("p1", "2026-02-15", nightly_rate="150.00")]
KEYED_FACT_OPTIONS = BuildOptions(DataQualityPolicy.KEYED, only=["fct_bookings"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def sources(spark, tmp_path_factory):
    """Return a factory for valid sources, with optional per-table overrides."""
    return lambda **overrides: Sources.today(
        spark,
        write_sources(tmp_path_factory.mktemp("day"), **{**VALID_SOURCES, **overrides}),
    )


def read_all_tables(warehouse):
    """Return each table's sorted rows as exposed to readers, keyed by table path."""
    tables = {
        table.path: warehouse.read(table)
        for table in warehouse.refresh().tables()
        if table.area != "marts"
    }
    tables |= {
        f"marts/{name}": df for name, df in catalog.read_marts(warehouse).items()
    }
    return {path: sorted(values(df), key=repr) for path, df in tables.items()}


def test_repair_build_quarantines_rows_with_reasons_and_is_idempotent(
    spark, warehouse, tmp_path
):
    bookings = [
        *[make_booking("copied")] * 2,
        *[make_booking("disputed"), make_booking("disputed", status="Confirmed")],
        make_booking(None),
        make_booking(
            "broken", check_out="2026-02-01", channel=None, gross_amount="-1.00"
        ),
        make_booking("vague", None, None, status=None, gross_amount=None),
    ]
    channels = [("portal", "Portal"), ("agent", "Agent"), ("AGENT", "Agent")]
    captures = [
        listing(),
        listing("p1", "2026-02-01"),
        listing("p1", "2026-02-01", bedrooms=3),
    ]
    tables = {
        "raw_guests": [make_guest(), make_guest(None)],
        "raw_channels": channels,
        "property_captures": captures,
    }
    source_dir = write_sources(tmp_path / "sources", raw_bookings=bookings, **tables)
    build(spark, source_dir, warehouse.root, BuildOptions(DataQualityPolicy.REPAIR))

    warehouse.refresh()
    assert_rows(
        catalog.FCT_BOOKINGS.read(warehouse), "booking_id", [("copied",), ("vague",)]
    )
    assert_rows(warehouse.read(catalog.DIM_CHANNEL), "channel_code", [("portal",)])
    assert_rows(
        warehouse.read(catalog.DIM_PROPERTY), "bedrooms is_deleted", [(2, False)]
    )
    expected_rejects = [
        *[("disputed", "repeated_key")] * 2,
        (None, "null_key"),
        ("broken", "null_channel,stay_order,negative_net"),
    ]
    assert_rows(
        warehouse.read(quarantine_table("raw_bookings")),
        "booking_id reason",
        expected_rejects,
    )
    assert [
        spark.table(view).count()
        for view in ("stg_bookings", "stg_properties", "occupied_nights")
    ] == [2, 0, 3]

    first_run_tables = read_all_tables(warehouse)
    build(spark, source_dir, warehouse.root, BuildOptions(DataQualityPolicy.REPAIR))
    assert read_all_tables(warehouse) == first_run_tables


def test_incremental_load_upserts_only_rows_in_lookback_window(warehouse, sources):
    def make_update(booking_id, updated_at, amount="1.00"):
        return make_booking(booking_id, updated_at=updated_at, gross_amount=amount)

    old_bookings = [
        make_update(booking_id, "2026-03-01")
        for booking_id in ("on_threshold", "too_early", "deleted", "disputed")
    ]
    build_from(
        sources(raw_bookings=[make_update("newest", "2026-03-10"), *old_bookings]),
        warehouse,
        KEYED_FACT_OPTIONS,
    )
    incoming_bookings = [
        make_update("newest", "2026-03-08", "2.00"),
        make_update("on_threshold", "2026-03-07", "2.00"),
        make_update("on_threshold", "2026-03-02", "3.00"),
        make_update("too_early", "2026-03-06 23:59:59.999999", "2.00"),
        *[make_update("disputed", "2026-03-11", amount) for amount in ("2.00", "3.00")],
        *[make_update("new", "2026-03-11", "2.00")] * 2,
        make_update("backdated", "2026-03-01", "2.00"),
    ]
    build_from(sources(raw_bookings=incoming_bookings), warehouse, KEYED_FACT_OPTIONS)

    expected = [
        (booking_id, "2.00") for booking_id in ("newest", "on_threshold", "new")
    ]
    expected += [
        (booking_id, "1.00") for booking_id in ("too_early", "deleted", "disputed")
    ]
    assert_rows(
        catalog.FCT_BOOKINGS.read(warehouse), "booking_id gross_amount", expected
    )
    assert_rows(
        warehouse.read(quarantine_table("fct_bookings")),
        "booking_id",
        [("disputed",)] * 2,
    )


def test_incremental_build_writes_only_fact_rows_in_lookback_window(
    spark, warehouse, small_folder
):
    fact_table = catalog.FCT_BOOKINGS
    build_from(Sources.previous(spark, small_folder), warehouse, KEYED_FACT_OPTIONS)
    published_base = warehouse.published(fact_table.base)
    current_sources = Sources.today(spark, small_folder)
    lookback_count = lookback(
        current_sources.bookings, fact_table.read(warehouse), "updated_at"
    ).count()

    build_from(current_sources, warehouse, KEYED_FACT_OPTIONS)
    assert warehouse.published(fact_table.base) == published_base
    assert (
        0.9 * lookback_count
        <= warehouse.read(fact_table.changes).count()
        <= lookback_count
        < 0.2 * fact_table.read(warehouse).count()
    )


def test_build_keeps_all_calendar_nights_and_counts_clipped_stays(warehouse, sources):
    bookings = [
        make_booking("b1", "2026-12-30", "2027-01-01"),
        make_booking("b2", "2026-12-31", "2027-01-03"),
    ]
    current_sources = sources(raw_bookings=bookings)
    options = BuildOptions(only=["fct_occupancy_daily"])
    assert build_from(current_sources, warehouse, options).clipped_stays == 0
    assert sorted(warehouse.published(catalog.FCT_OCCUPANCY_DAILY).folders) == [
        "202612",
        "202701",
    ]
    assert (
        build_from(
            current_sources,
            warehouse,
            replace(options, occupancy_window=OCCUPANCY_WINDOW),
        ).clipped_stays
        == 1
    )
    assert_rows(
        warehouse.read(catalog.FCT_OCCUPANCY_DAILY),
        "date_key",
        [(20261230,), (20261231,)],
    )


def test_build_cleans_up_scratch_and_result_remains_readable(
    spark, warehouse, odd_folder
):
    entries_before = list_scratch_entries(spark)
    result = build(
        spark, odd_folder, warehouse.root, BuildOptions(DataQualityPolicy.REPAIR)
    )
    assert list_scratch_entries(spark) == entries_before
    assert result.report().filter("row_count > 0").count() == len(result.outcomes)


def test_builds_fact_from_csv_exports_and_listing_table(spark, warehouse, tmp_path):
    header = ",".join(schemas.BOOKINGS.names)
    line_template = "{},p1,g1,Portal,confirmed,2026-03-01,2026-03-04,{},usd,,"
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "monday.csv").write_text(
        "\r\n".join(
            [
                header,
                line_template.format("b1", "100"),
                line_template.format("b2", "1e3"),
            ]
        )
    )
    (export_dir / "tuesday.csv").write_text(
        "\n".join(
            [
                header,
                line_template.format("b1", "100.00"),
                line_template.format('"b,3"', "20"),
            ]
        )
    )
    source_dir = write_sources(tmp_path / "sources", raw_guests=[make_guest()])
    listings_df = make_df(schemas.PROPERTIES, [listing()])

    build_from_exports(
        spark,
        export_dir,
        source_dir,
        datetime(2026, 7, 1),
        warehouse.root,
        listings=listings_df,
    )
    first_run_tables = read_all_tables(warehouse)
    fact_df = catalog.FCT_BOOKINGS.read(warehouse).dropna(
        subset=["property_key", "guest_key"]
    )
    assert_rows(fact_df, "booking_id net_revenue", [("b1", "85.00"), ("b,3", "17.00")])
    assert_rows(
        warehouse.read(quarantine_table(REJECTED_FILE_LINES)),
        "reason",
        [("gross_amount",)],
    )
    assert_rows(
        warehouse.read(PROPERTY_SNAPSHOT.table), "valid_from", [("2026-07-01",)]
    )
    build_from_exports(
        spark,
        export_dir,
        source_dir,
        datetime(2026, 7, 1),
        warehouse.root,
        listings=listings_df,
    )
    assert read_all_tables(warehouse) == first_run_tables


def test_fact_without_watermark_loads_all_rows(warehouse, sources):
    build_from(sources(raw_bookings=[]), warehouse, KEYED_FACT_OPTIONS)
    build_from(
        sources(raw_bookings=[make_booking("b1", updated_at=None), make_booking("b2")]),
        warehouse,
        KEYED_FACT_OPTIONS,
    )
    assert_rows(catalog.FCT_BOOKINGS.read(warehouse), "booking_id", [("b1",), ("b2",)])


def test_interrupted_build_preserves_marts_and_retry_does_not_duplicate_history(
    spark, warehouse, sources
):
    build_from(sources(), warehouse, KEYED_FACT_OPTIONS)
    marts_before = {
        path: rows
        for path, rows in read_all_tables(warehouse).items()
        if path.startswith(catalog.MARTS)
    }
    current_sources = sources(
        raw_bookings=[make_booking("b2")],
        raw_guests=[make_guest("g2")],
        property_captures=RATE_CHANGE_CAPTURES,
    )
    with pytest.raises(BuildInterrupted):
        build_from(
            current_sources, FailingWarehouse(spark, warehouse.root), KEYED_FACT_OPTIONS
        )
    assert marts_before.items() <= read_all_tables(warehouse).items()
    assert warehouse.read(PROPERTY_SNAPSHOT.table).count() == 2

    build_from(current_sources, Warehouse(spark, warehouse.root), KEYED_FACT_OPTIONS)
    assert warehouse.refresh().read(PROPERTY_SNAPSHOT.table).count() == 2
    assert_rows(catalog.FCT_BOOKINGS.read(warehouse), "booking_id", [("b1",), ("b2",)])


def test_build_interrupted_during_merge_does_not_write_daily_fact(
    spark, warehouse, sources
):
    build_from(sources(), warehouse, KEYED_FACT_OPTIONS)
    with pytest.raises(BuildInterrupted):
        build_from(
            sources(),
            FailingWarehouse(spark, warehouse.root),
            BuildOptions(DataQualityPolicy.KEYED),
        )
    assert not Path(warehouse.root, catalog.FCT_OCCUPANCY_DAILY.path).exists()
    build_from(sources(), warehouse.refresh(), BuildOptions(DataQualityPolicy.KEYED))
    assert warehouse.read(catalog.FCT_OCCUPANCY_DAILY).count() == 3


def test_build_rejects_unknown_relations(warehouse, sources):
    with pytest.raises(ValueError, match="dim_host"):
        build_from(sources(), warehouse, BuildOptions(only=["dim_host"]))


def test_rekeyed_fact_matches_full_refresh(warehouse, sources):
    bookings = [
        make_booking("early", "2026-01-20", guest_id="late"),
        make_booking("after_change"),
        make_booking("fine", "2026-01-20"),
    ]
    build_from(sources(raw_bookings=bookings), warehouse, KEYED_FACT_OPTIONS)
    current_sources = sources(
        raw_bookings=bookings,
        raw_guests=[make_guest(), make_guest("late")],
        property_captures=RATE_CHANGE_CAPTURES,
    )
    build_from(
        current_sources, warehouse, BuildOptions(only=["dim_property", "dim_guest"])
    )

    rekeyed_df = maintenance.rekey_booking_fact(warehouse, current_sources.bookings)
    assert_rows(rekeyed_df, "booking_id", [("early",), ("after_change",)])
    assert maintenance.rekey_booking_fact(warehouse, current_sources.bookings).isEmpty()
    latest_capture_sources = replace(
        current_sources, captures=current_sources.captures.filter("nightly_rate = 150")
    )
    assert maintenance.refresh_booking_fact(
        latest_capture_sources, warehouse, KEYED_FACT_OPTIONS
    ).isEmpty()


def test_refreshed_nights_match_full_recompute(spark, warehouse, odd_folder):
    previous_df, current_df = (
        stage_bookings(read_source(spark, odd_folder, name))
        for name in ("prior_bookings", "raw_bookings")
    )
    maintenance.store_nights(warehouse, previous_df)
    maintenance.refresh_nights(warehouse, current_df)
    assert_same_rows(
        maintenance.STORED_NIGHTS.read(warehouse),
        find_occupied_nights(current_df, CALENDAR),
    )
    maintenance.refresh_nights(warehouse, previous_df)
    assert_same_rows(
        maintenance.STORED_NIGHTS.read(warehouse),
        find_occupied_nights(previous_df, CALENDAR),
    )
