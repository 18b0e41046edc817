import pyarrow.parquet as pq
import pytest

from lodgemart.cli import main
from lodgemart.sources import schemas
from lodgemart.sources.warehouse import Warehouse
from lodgemart.streaming.live_tables import live_channel_revenue, live_occupied_nights
from tests.support import (
    make_arrow_table,
    make_booking,
    make_guest,
    listing,
    make_message,
    values,
    write_sources,
)


@pytest.fixture
def sources(tmp_path):
    return write_sources(
        tmp_path / "sources",
        raw_bookings=[make_booking(), make_booking(None)],
        raw_guests=[make_guest()],
        property_captures=[listing()],
        booking_feed=[make_message(1)],
    )


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


def test_seed_build_sql_and_stream_end_to_end(spark, tmp_path, sources, root, capsys):
    seed_path = tmp_path / "fees.csv"
    seed_path.write_text("channel_code,fee_rate\nportal,0.5\n")
    assert main(["seed", str(seed_path), root]) == 0

    assert main(["build", sources, root]) == 1
    assert "not_null of raw_bookings.booking_id" in capsys.readouterr().err
    assert (
        main(
            [
                "build",
                sources,
                root,
                "--policy",
                "repair",
                "--occupancy-window",
                "2026-03-02",
                "2026-03-31",
            ]
        )
        == 0
    )
    assert "leaves out nights of 1 stays" in capsys.readouterr().err

    output_path = str(tmp_path / "answer")
    assert main(["sql", root, "channel_revenue", "--output", output_path]) == 0
    assert values(spark.read.parquet(output_path)) == [("Portal", 1, "150.00")]
    first_night_sql = (
        "SELECT min(date_key) FROM fct_occupancy_daily WHERE booking_id = :id"
    )
    assert main(["sql", root, first_night_sql, "--set", "id=b1"]) == 0
    assert main(["sql", root, "fullest_months", "--set", "places=1"]) == 0
    assert "20260302" in capsys.readouterr().out

    assert main(["stream", sources, root, "revenue"]) == 0
    assert values(live_channel_revenue(Warehouse(spark, root))) == [
        ("portal", 1, "150.00")
    ]


def test_builds_and_reports_from_landed_files_and_listing_table(
    tmp_path, sources, root, capsys
):
    export_path = tmp_path / "bookings.csv"
    export_path.write_text(
        f"{','.join(schemas.BOOKINGS.names)}\nx1,p1,g1,direct,completed,2027-03-01,2027-03-02,77.70,,,\n"
    )
    pq.write_table(
        make_arrow_table(schemas.PROPERTIES, [listing()]),
        f"{sources}/raw_properties.parquet",
    )
    assert main(["land-files", str(export_path), root]) == 0
    assert (
        main(["build", sources, root, "--landed", "--captured-at", "2027-01-05"]) == 0
    )
    capsys.readouterr()
    assert main(["reports", root]) == 0
    stdout = capsys.readouterr().out
    assert (stdout.count("77.70"), stdout.count("2027-03")) == (2, 1)


def test_nights_stream_respects_occupancy_window(spark, sources, root):
    assert (
        main(
            [
                "stream",
                sources,
                root,
                "nights",
                "--occupancy-window",
                "2026-03-03",
                "2028-01-01",
            ]
        )
        == 0
    )
    assert values(live_occupied_nights(Warehouse(spark, root)), "occupied_date") == [
        ("2026-03-03",)
    ]


def test_maintenance_commands_print_changed_rows(tmp_path, sources, root, capsys):
    keyed_fact_args = ["--policy", "keyed", "--only", "fct_bookings"]
    assert main(["build", sources, root, *keyed_fact_args]) == 0
    assert main(["nights", sources, root]) == 0
    assert main(["rekey", sources, root]) == main(["fold", root]) == 0

    empty_source_dir = write_sources(tmp_path / "emptied")
    assert main(["nights", empty_source_dir, root]) == 0
    assert main(["drift", empty_source_dir, root, *keyed_fact_args]) == 0
    stdout = capsys.readouterr().out
    assert (stdout.count("freed"), stdout.count("removed")) == (3, 1)


def test_failed_checks_and_stale_sources_return_exit_code_one(sources):
    assert main(["check", sources]) == 1
    assert main(["freshness", sources, "--as-of", "2026-02-01 13:00"]) == 0
    assert main(["freshness", sources, "--as-of", "2026-02-03"]) == 1


def test_snapshot_rejects_stale_capture(sources, root):
    capture_path = f"{sources}/property_captures.parquet"
    assert main(["snapshot", capture_path, root, "--captured-at", "2026-02-01"]) == 0
    assert main(["snapshot", capture_path, root, "--captured-at", "2026-01-01"]) == 1


def test_unbuilt_warehouse_reports_missing_table_error(sources, root, capsys):
    assert main(["sql", root, "channel_revenue"]) == 1
    assert main(["stream", sources, root, "booking-fact"]) == 1
    assert capsys.readouterr().err.count("holds no") == 2


def test_unused_command_lists_superseded_load(sources, root, capsys):
    assert main(["land", sources, root]) == main(["land", sources, root]) == 0
    assert main(["unused", root]) == 0
    assert capsys.readouterr().out.count(f"{root}/raw/exported_bookings/") == 1


def test_query_command_prints_results(sources, capsys):
    assert main(["query", sources, "revenue_by_channel"]) == 0
    assert "510.00" in capsys.readouterr().out
