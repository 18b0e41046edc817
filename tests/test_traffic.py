"""Tests for shuffle and write volume per booking when tables are too large to broadcast."""

import re
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lodgemart.models import catalog
from lodgemart.models.facts import build_occupancy_fact
from lodgemart.models.on_demand import LazyModels
from lodgemart.plain_sql import load_statement
from lodgemart.plans import maintenance, repair
from lodgemart.plans.build import BuildOptions, DataQualityPolicy, build_from
from lodgemart.queries import QUERIES
from lodgemart.sources.tables import Sources
from lodgemart.sources.warehouse import Warehouse
from tests import support

BOOKINGS, LISTINGS = 20_000, 100
KEYED_FACT_OPTIONS = BuildOptions(DataQualityPolicy.KEYED, only=["fct_bookings"])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write non-overlapping one-night stays, one per guest. The first guest is missing from raw_guests."""
    check_in_dates = (
        date(2026, 1, 1) + timedelta(days=n // LISTINGS) for n in range(BOOKINGS)
    )
    return support.write_sources(
        tmp_path_factory.mktemp("many"),
        raw_bookings=[
            support.make_booking(
                f"b{n}",
                day,
                day + timedelta(days=1),
                guest_id=f"g{n}",
                property_id=f"p{n % LISTINGS}",
            )
            for n, day in enumerate(check_in_dates)
        ],
        raw_guests=[support.make_guest(f"g{n}") for n in range(1, BOOKINGS)],
        property_captures=[support.listing(f"p{n}") for n in range(LISTINGS)],
    )


@pytest.fixture(autouse=True)
def small_broadcasts(spark, monkeypatch):
    monkeypatch.setattr("lodgemart.operators.joins.TINY_TABLE_BYTES", 0)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield


@pytest.fixture
def sources(spark, folder):
    return Sources.today(spark, folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def test_daily_fact_build_shuffles_each_stay_once(spark, sources, warehouse):
    with support.traffic(spark) as metrics:
        build_from(
            sources,
            warehouse,
            replace(KEYED_FACT_OPTIONS, only=["fct_occupancy_daily"]),
        )
    assert BOOKINGS <= metrics["shuffled_rows"] < 1.5 * BOOKINGS
    assert (
        warehouse.read(catalog.FCT_OCCUPANCY_DAILY).filter("is_occupied").count()
        == BOOKINGS
    )


def test_drift_report_shuffles_only_candidate_rows(spark, sources, warehouse):
    build_from(
        replace(sources, bookings=sources.bookings.filter("booking_id != 'b1'")),
        warehouse,
        KEYED_FACT_OPTIONS,
    )
    status = F.when(F.col("booking_id") != "b3", F.col("status"))
    updated_sources = replace(
        sources,
        bookings=sources.bookings.filter("booking_id != 'b2'").withColumn(
            "status", status
        ),
    )
    drift_df = maintenance.refresh_booking_fact(
        updated_sources, warehouse, KEYED_FACT_OPTIONS
    )
    expected = [
        ("b1", "missing", None),
        ("b2", "removed", None),
        ("b3", "changed", "booking_status"),
    ]
    with support.traffic(spark) as metrics:
        support.assert_rows(drift_df, "booking_id drift changed_columns", expected)
    assert 0 < metrics["shuffled_rows"] < BOOKINGS / 10


def test_lookup_avoids_fact_shuffle_when_batch_exceeds_broadcast_threshold(
    spark, sources, warehouse
):
    build_from(sources, warehouse, KEYED_FACT_OPTIONS)
    batch_df = sources.bookings.filter("property_id = 'p77'")
    with support.traffic(spark) as metrics:
        matched_ids = support.values(
            catalog.FCT_BOOKINGS.rows_for(warehouse, batch_df), "booking_id"
        )
    assert 0 < metrics["shuffled_rows"] < BOOKINGS / 4
    support.assert_rows(batch_df, "booking_id", matched_ids)


def test_deduplication_does_not_materialize_large_source(spark, sources):
    duplicate_df = sources.bookings.filter("booking_id = 'b1'")
    conflict_df = sources.bookings.filter("booking_id = 'b2'").withColumn(
        "status", F.lit("cancelled")
    )
    with support.traffic(spark) as metrics:
        result = repair.sift_by_key(
            sources.bookings.union(duplicate_df).union(conflict_df), "booking_id"
        )
    assert 0 < metrics["wrote"] < BOOKINGS
    assert result.accepted.count() == BOOKINGS - 1
    support.assert_rows(
        result.rejected, "booking_id status", [("b2", "confirmed"), ("b2", "cancelled")]
    )


def test_md5_key_compresses_to_about_sixteen_bytes(spark, warehouse):
    keys_df = spark.range(BOOKINGS, numPartitions=1).selectExpr(
        "md5(string(id)) AS guest_key"
    )
    with support.traffic(spark) as metrics:
        stored_df = warehouse.replace(catalog.DIM_GUEST, keys_df)
    assert 16 * BOOKINGS < metrics["wrote"] < 19 * BOOKINGS
    support.assert_same_rows(stored_df, keys_df)


def test_revenue_cube_partition_count_scales_with_stay_count(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr("lodgemart.reports.revenue.CUBE_STAYS_PER_TASK", BOOKINGS // 10)
    cube_df = QUERIES["revenue_cube"](spark, folder)
    cube_df.explain()
    assert re.search(
        r"hashpartitioning\(guest_id.*, 11\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    support.assert_matches_sql(cube_df, load_statement("revenue_cube"), folder)


def test_read_avoids_fact_shuffle_when_changes_exceed_broadcast_threshold(
    spark, sources, warehouse
):
    build_from(sources, warehouse, KEYED_FACT_OPTIONS)
    fact = catalog.FCT_BOOKINGS
    updates_df = (
        fact.read(warehouse)
        .filter("booking_id LIKE '%77'")
        .withColumn("nights", F.lit(2))
    )
    warehouse.publish(*fact.merge(warehouse, updates_df))
    with support.planned_as_if_huge(spark), support.traffic(spark) as metrics:
        support.assert_rows(
            fact.read(warehouse),
            "nights",
            [(2 if n % 100 == 77 else 1,) for n in range(BOOKINGS)],
        )
    assert 0 < metrics["shuffled_rows"] < BOOKINGS / 2


def test_rekeying_does_not_shuffle_full_rows_with_unchanged_keys(
    spark, sources, warehouse
):
    build_from(
        replace(sources, guests=sources.guests.filter("guest_id != 'g5'")),
        warehouse,
        KEYED_FACT_OPTIONS,
    )
    build_from(sources, warehouse, replace(KEYED_FACT_OPTIONS, only=["dim_guest"]))
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}
    ), support.traffic(spark) as metrics:
        rekeyed_df = maintenance.rekey_booking_fact(warehouse, sources.bookings)
    assert 0 < metrics["shuffled"] < 140 * BOOKINGS
    support.assert_rows(rekeyed_df, "booking_id old_guest_key", [("b5", None)])


def test_guest_lookup_shuffles_only_ids_when_guests_exceed_broadcast_threshold(
    spark, sources, warehouse
):
    with support.traffic(spark) as metrics:
        build_from(
            sources,
            warehouse,
            replace(KEYED_FACT_OPTIONS, policy=DataQualityPolicy.AS_IS),
        )
    assert 0 < metrics["shuffled"] < 25 * BOOKINGS
    unmatched_df = catalog.FCT_BOOKINGS.read(warehouse).filter(
        "NOT guest_key <=> md5(replace(booking_id, 'b', 'g'))"
    )
    support.assert_rows(unmatched_df, "booking_id guest_key", [("b0", None)])


def test_daily_fact_row_compresses_below_hex_key_length(spark, folder):
    with support.settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), support.traffic(spark) as metrics:
        fact_df = QUERIES["fct_occupancy_daily"](spark, folder)
    assert 0 < metrics["wrote"] < 28 * fact_df.count()
    support.assert_matches_sql(fact_df, load_statement("fct_occupancy_daily"), folder)


def test_standalone_daily_fact_query_shuffles_each_stay_once(spark, folder):
    with support.traffic(spark) as metrics:
        fact_df = QUERIES["fct_occupancy_daily"](spark, folder)
    assert BOOKINGS <= metrics["shuffled_rows"] < 1.5 * BOOKINGS
    assert fact_df.filter("is_occupied").count() == BOOKINGS


def test_large_daily_fact_uses_more_partitions_than_session_default(spark, tmp_path):
    stay = support.make_booking("b1", "2024-01-01", "2027-01-01")
    listings = [support.listing(f"p{n}") for n in range(2_000)]
    models = LazyModels(
        spark,
        support.write_sources(
            tmp_path, raw_bookings=[stay], property_captures=listings
        ),
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        fact_df = build_occupancy_fact(models.bookings, models.dim_property)
        partition_sizes = [
            size
            for (size,) in support.values(
                fact_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 2_000 * 1_096
    assert max(partition_sizes) < 700_000


def test_higher_daily_fact_parallelism_preserves_rows_without_extra_shuffle(
    spark, folder, sources, warehouse, monkeypatch
):
    monkeypatch.setattr("lodgemart.models.facts.GRID_ROWS_PER_TASK", BOOKINGS // 10)
    with support.traffic(spark) as metrics:
        build_from(
            sources,
            warehouse,
            replace(KEYED_FACT_OPTIONS, only=["fct_occupancy_daily"]),
        )
    assert BOOKINGS <= metrics["shuffled_rows"] < 1.5 * BOOKINGS
    assert (
        len(warehouse.read(catalog.FCT_OCCUPANCY_DAILY, ["202601"]).inputFiles()) == 11
    )
    support.assert_matches_sql(
        warehouse.read(catalog.FCT_OCCUPANCY_DAILY),
        load_statement("fct_occupancy_daily"),
        folder,
    )
