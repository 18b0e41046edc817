import pytest
from pyspark.sql import functions as F

from lodgemart.operators.joins import fits_broadcast, lookup_join, point_in_time_join
from lodgemart.operators.skew import (
    HOT_ROWS_SETTING,
    find_hot_keys,
    matches_fingerprints,
)
from tests.support import assert_rows, assert_same_rows, make_df, settings


@pytest.fixture
def facts(spark):
    """Return skewed fact rows: one third with key 7, one third with a null key, and the rest with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(6000, numPartitions=8).selectExpr(key_expr, "id % 2 AS size")


@pytest.fixture
def table():
    return make_df(
        "key bigint, limit bigint", [(7, 0), (7, 1), (2, 1), (5, 0), (None, 1), (-1, 1)]
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(facts, table, how, nulls_match):
    within_limit = F.col("size") <= F.col("limit")
    keys_match = F.expr("key <=> other" if nulls_match else "key = other")
    expected_df = facts.join(
        table.withColumnRenamed("key", "other"), keys_match & within_limit, how
    ).drop("other")
    assert_same_rows(
        lookup_join(
            facts, table, ["key"], how, condition=within_limit, nulls_match=nulls_match
        ),
        expected_df,
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot", ["key = 7", "key IS NULL"])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(
    facts, table, hot
):
    joined_df = lookup_join(facts.select("key"), table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.filter(hot).select("task").distinct().count() > 1


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_joins_small_fact_to_lookup_too_large_to_broadcast(spark, how):
    small_fact_df = make_df("key bigint", [(3,), (3,), (-1,), (None,)])
    large_lookup_df = spark.range(2_000_000).selectExpr("id AS key", "-id AS value")
    assert fits_broadcast(small_fact_df) and not fits_broadcast(large_lookup_df)
    assert_same_rows(
        lookup_join(small_fact_df, large_lookup_df, ["key"], how),
        small_fact_df.join(large_lookup_df, "key", how),
    )


def test_lookup_join_rejects_full_outer_join(facts, table):
    with pytest.raises(ValueError):
        lookup_join(facts, table, ["key"], "full")


def test_fits_broadcast_respects_size_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "800000"}):
        assert fits_broadcast(spark.range(100_000))
        assert not fits_broadcast(spark.range(100_001))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(100_000))


def test_finds_hot_keys_including_null(spark, facts):
    with settings(spark, {HOT_ROWS_SETTING: "2000"}):
        hot_keys = find_hot_keys(facts, ["key"])
    assert_rows(
        facts.filter(matches_fingerprints(["key"], hot_keys)).select("key").distinct(),
        "key",
        [(7,), (None,)],
    )
    assert find_hot_keys(facts, ["key"]) == []


def test_point_in_time_join_includes_valid_from_and_excludes_valid_to():
    versions_df = make_df(
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, label string",
        [
            ("a", "2026-01-01", "2026-02-01 12:00", "old"),
            ("a", "2026-02-01 12:00", None, "new"),
        ],
    )
    expected = [
        ("a", "2025-12-31", None),
        ("a", "2026-01-01", "old"),
        ("a", "2026-02-01", "old"),
        ("a", "2026-02-02", "new"),
        ("a", None, None),
        ("b", "2026-02-02", None),
    ]
    events_df = make_df("key string, day date", [row[:2] for row in expected])
    assert_rows(
        point_in_time_join(events_df, versions_df, "key", "day", ["label"]),
        "key day label",
        expected,
    )
