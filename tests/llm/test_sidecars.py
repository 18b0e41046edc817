from unittest.mock import patch

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from lodgemart.llm import sidecars
from lodgemart.llm.sidecars import attach_decisions, with_row_address
from tests.support import assert_rows, values


@pytest.fixture(scope="module")
def scan(spark, tmp_path_factory):
    """Return a multi-file Parquet scan with three rows per number and a column shadowing Spark's hidden `_metadata`."""
    folder = str(tmp_path_factory.mktemp("sidecars") / "two words")
    spark.range(0, 300, 1, 4).selectExpr(
        "id div 3 AS number", "'theirs' AS _metadata"
    ).write.parquet(folder)
    return spark.read.parquet(folder)


def attach_odd_squares(df):
    addressed_df = with_row_address(df, "address")
    decisions_df = addressed_df.selectExpr(
        "address", "if(number % 2 = 1, array(number * number), null) AS square"
    )
    return attach_decisions(addressed_df, decisions_df, "address")


@pytest.mark.parametrize(
    ("derive", "is_read_in_place"),
    [
        (lambda df: df, True),
        (
            lambda df: df.filter("number % 5 > 1").withColumn(
                "number", F.col("number") + 1
            ),
            True,
        ),
        (lambda df: df.filter("number < 0"), True),
        (lambda df: df.repartition(7), False),
        (lambda df: df.union(df), False),
        (
            lambda df: df.withColumn(
                "number", F.explode(F.array("number", -F.col("number")))
            ),
            False,
        ),
    ],
    ids=["scanned", "filtered", "empty", "shuffled", "doubled", "exploded"],
)
def test_attaches_matching_decision_to_each_row_without_shuffle(
    scan, derive, is_read_in_place
):
    input_df = derive(scan)
    with patch.object(sidecars, "ROWS_PER_STRETCH", 16):
        result_df = attach_odd_squares(input_df)
    expected = [
        (n, "theirs", n * n if n > 0 and n % 2 else None)
        for (n,) in values(input_df, "number")
    ]
    assert result_df.columns == [*input_df.columns, "square"]
    assert_rows(
        result_df.withColumn("square", F.get("square", 0)),
        "number _metadata square",
        expected,
    )
    assert (set(result_df.inputFiles()) == set(scan.inputFiles())) == is_read_in_place
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "spoil", [lambda df: df.filter("copy <> 7"), lambda df: df.union(df)]
)
def test_raises_on_missing_or_duplicate_decision(scan, spoil):
    addressed_df = with_row_address(scan, "address")
    with pytest.raises(PythonException, match="one decision per row"):
        attach_decisions(
            addressed_df,
            spoil(addressed_df.selectExpr("address", "number AS copy")),
            "address",
        ).collect()
