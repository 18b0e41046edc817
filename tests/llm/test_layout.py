import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lodgemart.llm import layout
from lodgemart.llm.layout import is_sorted_by, repartition_small_scan
from tests.support import assert_rows, settings


def make_parquet_scan(spark, folder, keys_per_file):
    for file_index, keys in enumerate(keys_per_file):
        pq.write_table(
            pa.table({"key": pa.array(keys, pa.int64())}),
            folder / f"{file_index}.parquet",
        )
    return spark.read.parquet(str(folder))


@pytest.mark.parametrize(
    ("files", "expected"),
    [
        ([[7, 8, 9], [-5, 0, 2], [], [4]], True),
        ([[]], True),
        ([[1, 3, 5], [2, 4]], False),
        ([[1, 2], [2, 3]], False),
        ([[2, 1]], False),
        ([[3, 4, 1, 2]], False),
        ([[1, 2, 2, 3]], False),
        ([[None, 1]], False),
    ],
    ids=[
        "rising",
        "empty",
        "interleaved",
        "touching",
        "falling",
        "falling between batches",
        "repeated",
        "null",
    ],
)
def test_is_sorted_by_requires_strictly_increasing_keys_and_disjoint_file_ranges(
    spark, tmp_path, files, expected
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            is_sorted_by(make_parquet_scan(spark, tmp_path, files), "key") == expected
        )


def test_sort_order_is_preserved_by_filter_but_not_by_repartition(spark, tmp_path):
    scan_df = make_parquet_scan(spark, tmp_path, [[1, 2, 3]])
    assert is_sorted_by(scan_df.filter("key <> 2"), "key")
    assert not is_sorted_by(scan_df.repartition(2), "key")


def test_repartitions_only_small_tables_with_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    single_file_df = make_parquet_scan(spark, tmp_path, [range(1000)])
    assert repartition_small_scan(single_file_df) is single_file_df

    monkeypatch.setattr(layout, "FEWEST_BYTES_PER_TASK", 100)
    repartitioned_df = repartition_small_scan(single_file_df)
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == 8
    assert_rows(repartitioned_df, "key", [(key,) for key in range(1000)])

    four_file_df = make_parquet_scan(spark, tmp_path, [range(1000)] * 4)
    assert repartition_small_scan(four_file_df) is four_file_df
    monkeypatch.setattr(layout, "MOST_DEALT_BYTES", 1000)
    assert repartition_small_scan(single_file_df) is single_file_df
