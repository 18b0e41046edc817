"""Test that streaming jobs match single-pass results after multiple micro-batches and crash recovery."""

import re
from functools import partial
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lodgemart.models.bookings import OCCUPANCY_WINDOW
from lodgemart.models.catalog import FCT_BOOKINGS
from lodgemart.plain_sql import load_statement
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT
from lodgemart.sources import schemas
from lodgemart.sources.quarantine import quarantine_table
from lodgemart.sources.tables import read_source, source_path, stream_source
from lodgemart.sources.warehouse import Warehouse
from lodgemart.streaming import intake, live_tables, monitors
from tests.support import (
    FEE_RATES,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_booking,
    make_df,
    make_guest,
    listing,
    make_message,
    settings,
    write_sources,
)

TRACK_NIGHTS = partial(live_tables.track_occupied_nights, window=OCCUPANCY_WINDOW)


class CrashesBeforePublishing(Warehouse):
    def publish(self, *drafts, notes=None):
        raise RuntimeError("crashed on purpose")


class CrashesAfterPublishing(Warehouse):
    def publish(self, *drafts, notes=None):
        super().publish(*drafts, notes=notes)
        raise RuntimeError("crashed on purpose")


class StreamHarness:
    """Manage a source directory for test input files and the streaming job that reads it."""

    def __init__(self, spark, folder, job, table="booking_feed"):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()
        self.warehouse = Warehouse(spark, folder / "warehouse")

    def deliver(self, batch, failing_warehouse_cls=None):
        """Write a file and process all available input. With `failing_warehouse_cls`, crash once and then retry."""
        pq.write_table(batch, self.files / f"{len(list(self.files.iterdir()))}.parquet")
        stream_df = stream_source(self.spark, self.folder, self.table)
        if failing_warehouse_cls:
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                self.job(
                    stream_df, failing_warehouse_cls(self.spark, self.warehouse.root)
                ).catch_up()
        return self.job(
            stream_df, Warehouse(self.spark, self.warehouse.root)
        ).catch_up()

    def send(self, *messages):
        return self.deliver(make_arrow_table(schemas.BOOKING_FEED, messages))

    def deliver_roughly(self, batches):
        for batch, warehouse_cls in zip(
            batches,
            [None, CrashesBeforePublishing, CrashesAfterPublishing],
            strict=True,
        ):
            self.deliver(batch, warehouse_cls)
        return self.warehouse.refresh()


@pytest.fixture
def feed_parts(odd_folder):
    """Split the unordered edge-case feed into three overlapping batches."""
    feed = pq.read_table(source_path(odd_folder, "booking_feed"))
    return [feed[:100], feed[90:200], feed[190:]]


def make_table_reader(table):
    return lambda warehouse: warehouse.read(table)


@pytest.mark.parametrize(
    ("name", "job", "result"),
    [
        ("stream_occupied_nights", TRACK_NIGHTS, live_tables.live_occupied_nights),
        (
            "stream_channel_activity",
            monitors.count_channel_activity,
            make_table_reader(monitors.CHANNEL_ACTIVITY),
        ),
        (
            "stream_cancellation_surges",
            monitors.watch_cancellations,
            monitors.CANCELLATION_WINDOWS.read,
        ),
        (
            "stream_feed_silences",
            monitors.watch_silences,
            make_table_reader(monitors.FEED_SILENCES),
        ),
        ("stream_pending_timeouts", monitors.watch_requests, monitors.REQUESTS.read),
    ],
)
def test_feed_only_jobs_match_sql_after_crash_recovery(
    spark, tmp_path, odd_folder, feed_parts, name, job, result
):
    warehouse = StreamHarness(spark, tmp_path, job).deliver_roughly(feed_parts)
    assert_matches_sql(result(warehouse), load_statement(name), odd_folder)


@pytest.mark.parametrize(
    ("name", "job", "result"),
    [
        ("stream_validate_feed", intake.validate_messages, intake.message_verdicts),
        (
            "stream_revenue_by_channel",
            live_tables.track_channel_revenue,
            live_tables.live_channel_revenue,
        ),
    ],
)
def test_fee_rate_jobs_match_sql_after_crash_recovery(
    spark, tmp_path, odd_folder, feed_parts, name, job, result
):
    job_with_fees = partial(
        job, fee_rates=read_source(spark, odd_folder, "channel_fee_rates")
    )
    warehouse = StreamHarness(spark, tmp_path, job_with_fees).deliver_roughly(
        feed_parts
    )
    assert_matches_sql(result(warehouse), load_statement(name), odd_folder)


def test_booking_fact_upsert_matches_sql_and_quarantines_null_keys(
    spark, tmp_path, odd_folder, feed_parts
):
    job = partial(
        live_tables.upsert_booking_fact,
        fee_rates=read_source(spark, odd_folder, "channel_fee_rates"),
    )
    harness = StreamHarness(spark, tmp_path, job)
    build(
        spark,
        odd_folder,
        harness.warehouse.root,
        BuildOptions(DataQualityPolicy.KEYED, only=["fct_bookings"]),
    )
    warehouse = harness.deliver_roughly(feed_parts)
    assert_matches_sql(
        FCT_BOOKINGS.read(warehouse), load_statement("stream_fact_upsert"), odd_folder
    )
    null_key_sql = "SELECT DISTINCT *, 'null_key' AS reason FROM booking_feed WHERE booking_id IS NULL"
    assert_matches_sql(
        warehouse.read(quarantine_table(live_tables.UNKEYED_MESSAGES)),
        null_key_sql,
        odd_folder,
    )


def test_capture_split_across_batches_is_merged(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, intake.record_captures, "property_captures"
    )
    january_rows = [
        listing(name, "2026-01-01") for name in ("early", "same", "changed", "gone")
    ]
    late_rows = [listing(name, "2026-02-01") for name in ("same", "new")]
    late_rows += [
        listing(name, "2026-02-01", bedrooms=3) for name in ("changed", "early")
    ]
    expected = [
        (name, 2, "2026-01-01", "9999-12-31", False) for name in ("early", "same")
    ]
    expected += [
        (name, 2, "2026-01-01", "2026-02-01", False) for name in ("changed", "gone")
    ]
    expected += [
        (name, 2 + (name == "changed"), "2026-02-01", "9999-12-31", False)
        for name in ("changed", "new")
    ]
    expected += [("gone", 2, "2026-02-01", "9999-12-31", True)]

    harness.deliver(
        make_arrow_table(
            schemas.PROPERTY_CAPTURES, [*january_rows, listing("early", "2026-02-01")]
        )
    )
    for warehouse_cls in (CrashesAfterPublishing, None):
        warehouse = harness.deliver(
            make_arrow_table(schemas.PROPERTY_CAPTURES, late_rows), warehouse_cls
        )
        history_df = warehouse.read(PROPERTY_SNAPSHOT.table)
        assert_rows(
            history_df, "property_id bedrooms valid_from valid_to is_deleted", expected
        )
        assert_rows(
            warehouse.read(quarantine_table("property_snapshot_late")),
            "property_id bedrooms",
            [("early", 3)],
        )


def test_small_batch_writes_only_changed_fact_rows_and_prunes_dimensions(
    spark, tmp_path
):
    job = partial(
        live_tables.upsert_booking_fact, fee_rates=make_df(schemas.FEE_RATES, FEE_RATES)
    )
    harness = StreamHarness(spark, tmp_path, job)
    plans = []
    guests = [make_guest(f"g{i}") for i in range(60_000)]
    folder = write_sources(
        tmp_path / "sources", raw_bookings=[make_booking()], raw_guests=guests
    )
    build(
        spark,
        folder,
        harness.warehouse.root,
        BuildOptions(DataQualityPolicy.KEYED, only=["fct_bookings"]),
    )
    original_base = harness.warehouse.refresh().published(FCT_BOOKINGS.base)
    original_merge = type(FCT_BOOKINGS).merge

    def merge_spy(table, warehouse, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_merge(table, warehouse, df)

    broadcast_batch_only = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}
    )
    with broadcast_batch_only, patch.object(type(FCT_BOOKINGS), "merge", merge_spy):
        warehouse = harness.send(
            *(make_message(n, f"new{n}", guest_id=f"g{n}") for n in range(5000))
        )
    assert warehouse.published(FCT_BOOKINGS.base) == original_base
    assert warehouse.read(FCT_BOOKINGS.changes).count() == 5000
    assert re.search(r"BroadcastHashJoin \[guest_id#\d+\].*LeftSemi", plans[0])
    assert "marts/fct_bookings" not in plans[0]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.count_channel_activity)
    query = harness.job(
        stream_source(spark, tmp_path, "booking_feed"), harness.warehouse
    ).start(every="1 second")
    try:
        for n in (1, 2):
            staged_file = tmp_path / f"{n}.parquet"
            pq.write_table(
                make_arrow_table(
                    schemas.BOOKING_FEED, [make_message(1), make_message(n)]
                ),
                staged_file,
            )
            staged_file.rename(harness.files / staged_file.name)
            # The first call may return based on a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(
                harness.warehouse.read(monitors.CHANNEL_ACTIVITY), "messages", [(n,)]
            )
    finally:
        query.stop()


def test_booking_updates_retract_revenue_across_batches(spark, tmp_path):
    job = partial(
        live_tables.track_channel_revenue,
        fee_rates=make_df(schemas.FEE_RATES, FEE_RATES),
    )
    harness = StreamHarness(spark, tmp_path, job)
    steps = [
        (
            [make_message(1, "b1"), make_message(2, "b2", gross_amount=None)],
            [("portal", 2, "255.00")],
        ),
        (
            [make_message(3, "b1", channel="direct")],
            [("portal", 1, None), ("direct", 1, "300.00")],
        ),
        (
            [
                make_message(4, "b2", status="cancelled"),
                make_message(5, "b1", updated_at=None),
            ],
            [("direct", 1, "300.00")],
        ),
    ]
    for messages, expected in steps:
        totals_df = live_tables.live_channel_revenue(harness.send(*messages))
        assert_rows(totals_df, "channel_code bookings net_revenue", expected)


def test_request_times_out_on_global_event_time_and_late_messages_update_outcome(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, monitors.watch_requests)
    steps = [
        (make_message(1, "b1", status="pending", updated_at="2026-07-01"), "waiting"),
        (
            make_message(2, "b2", status="completed", updated_at="2026-07-02 00:00:01"),
            "timed_out",
        ),
        (
            make_message(3, "b1", status="Cancelled", updated_at="2026-07-02"),
            "cancelled",
        ),
        (make_message(4, "b1", status="pending", updated_at="2026-06-30"), "timed_out"),
    ]
    for message, outcome in steps:
        assert_rows(
            monitors.REQUESTS.read(harness.send(message)),
            "booking_id outcome",
            [("b1", outcome)],
        )
