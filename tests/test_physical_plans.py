"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest

from lodgemart.models.facts import build_occupancy_fact
from lodgemart.models.on_demand import LazyModels
from lodgemart.operators.allocation import find_overlapping_runs
from lodgemart.queries import QUERIES
from lodgemart.reports.analyst import REVENUE_BY_ORIGIN
from lodgemart.sources.scratch import materialize
from tests.support import assert_rows, make_df

REPORTS = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "lodgemart.reports.queries"
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, odd_folder, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython",
        plan_of(QUERIES[name](spark, odd_folder)),
    )


def test_lookback_filter_is_pushed_down(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["incremental_lookback"](spark, odd_folder), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(updated_at,2026-05-29", plan
    )


def test_channel_revenue_prunes_columns_and_shuffles_only_aggregates(
    spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["revenue_by_channel"](spark, odd_folder), "formatted")
    assert (
        "ReadSchema: struct<channel:string,status:string,gross_amount:decimal(12,2)>"
        in plan
    )
    assert "SortMergeJoin" not in plan


def test_property_history_from_multiple_captures_uses_two_shuffles(
    spark, odd_folder, plan_of
):
    assert plan_of(LazyModels(spark, odd_folder).dim_property).count("Exchange") == 2


def test_occupancy_fact_does_not_shuffle_nights_or_daily_grid(
    spark, odd_folder, plan_of
):
    models = LazyModels(spark, odd_folder)
    plan = plan_of(
        build_occupancy_fact(models.bookings, materialize(models.dim_property)),
        "formatted",
    )
    shuffled_columns = re.findall(r"\(\d+\) \w*Exchange\nInput \[\d+\]: (.*)", plan)
    assert len(shuffled_columns) == 3
    assert not any(
        re.search("occupied_date|_seen_on", columns) for columns in shuffled_columns
    )


@pytest.mark.usefixtures("as_if_huge")
def test_star_query_pre_aggregates_fact_before_each_large_join(spark, plan_of):
    keys_df = spark.range(500).selectExpr("id", "md5(string(id)) AS key")
    keys_df.selectExpr(
        "key AS property_key",
        "reverse(key) AS guest_key",
        "int(id) AS check_in_date_key",
        "'confirmed' AS booking_status",
        "id AS nights",
        "id AS net_revenue",
    ).createOrReplaceTempView("fct_bookings")
    keys_df.selectExpr("key AS property_key", "id AS city").createOrReplaceTempView(
        "dim_property"
    )
    keys_df.selectExpr(
        "key AS guest_key", "id AS guest_id", "id AS country"
    ).createOrReplaceTempView("dim_guest")
    keys_df.selectExpr(
        "int(id) AS date_key", "2026 AS year", "true AS is_weekend"
    ).createOrReplaceTempView("dim_date")
    plan = plan_of(spark.sql(REVENUE_BY_ORIGIN))
    nodes_above_fact = re.findall(
        r"(?<=Join \[)[a-z_]+|(?<=functions=\[)partial", plan[: plan.index("Range")]
    )
    assert nodes_above_fact == [
        "partial",
        "property_key",
        "partial",
        "guest_key",
        "partial",
        "check_in_date_key",
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("name", "column"),
    [("cancellation_risk", "created_at"), ("stay_price_model", "check_in")],
)
def test_held_out_filter_is_pushed_down_through_salted_joins(
    spark, odd_folder, plan_of, name, column
):
    plan = plan_of(QUERIES[name](spark, odd_folder), "formatted")
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({column},2026-01-01", plan)


def test_only_overlapping_non_dominated_stays_are_processed_sequentially():
    stays = [
        ("alone", 1, 3),
        ("first", 3, 6),
        ("longer", 3, 9),
        ("second", 5, 7),
        ("free", 8, 9),
    ]
    stays_df = make_df(
        "place string, name string, rank int, start date, end date",
        [
            ("p", name, rank, f"2026-03-0{start}", f"2026-03-0{end}")
            for rank, (name, start, end) in enumerate(stays)
        ],
    )
    runs_df = find_overlapping_runs(stays_df, "place", "start", "end", ["rank"])
    expected = [
        ("alone", 1, True),
        ("first", 2, False),
        ("second", 2, False),
        ("free", 3, True),
    ]
    assert_rows(runs_df, "best.row.name run is_alone", expected)
