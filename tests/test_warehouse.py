from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lodgemart.cli import main
from lodgemart.operators.incremental import KeyedTable
from lodgemart.session import run_concurrently
from lodgemart.sources.filesystem import FileSystem
from lodgemart.sources.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    temporarily_stored,
)
from lodgemart.sources.warehouse import ConcurrentModificationError, Table, Warehouse
from tests.support import assert_rows, make_df, list_scratch_entries

PARCELS = Table("depot", "parcels", partition_by="shelf")
KEYED_PARCELS = KeyedTable(PARCELS, ("id",))


def make_parcels_df(*rows):
    return make_df("id string, shelf string", rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(
        PARCELS,
        make_parcels_df(("a", "top"), ("b", "top"), ("c", "low/1"), (None, None)),
    )
    return warehouse


def test_draft_is_invisible_until_published_and_reader_refreshes(spark, warehouse):
    draft = warehouse.write(PARCELS, make_parcels_df(("z", "top")))
    reader = Warehouse(spark, warehouse.root)
    warehouse.publish(draft, notes={"batch": "7"})
    assert (reader.read(PARCELS).count(), reader.note("batch")) == (4, None)
    reader.refresh()
    assert (reader.read(PARCELS).count(), reader.note("batch")) == (1, "7")


def test_second_concurrent_write_to_same_table_is_rejected(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    other_writer.publish(
        other_writer.append(PARCELS, make_parcels_df(("first", "new")))
    )
    with pytest.raises(ConcurrentModificationError):
        warehouse.publish(warehouse.append(PARCELS, make_parcels_df(("second", "new"))))
    assert_rows(warehouse.refresh().read(PARCELS, ["new"]), "id", [("first",)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, 'x', raise_error('lost')) AS id", "'top' AS shelf"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace(PARCELS, failing_df)
    assert Warehouse(spark, warehouse.root).read(PARCELS).count() == 4


def test_merges_do_not_rewrite_base_files_until_compaction(warehouse):
    base_files = set(warehouse.read(PARCELS).inputFiles())
    warehouse.publish(
        *KEYED_PARCELS.merge(
            warehouse,
            make_parcels_df(("a", "new"), ("d", "new"), ("e", "top"), (None, "new")),
        )
    )
    warehouse.publish(
        *KEYED_PARCELS.merge(
            warehouse,
            make_parcels_df(("a", "low/1"), ("a", "top")),
            removing=make_parcels_df(("e", None)),
        )
    )
    expected = [
        ("a", "low/1"),
        ("a", "top"),
        ("b", "top"),
        ("c", "low/1"),
        ("d", "new"),
        (None, None),
        (None, "new"),
    ]
    assert_rows(KEYED_PARCELS.read(warehouse), "id shelf", expected)
    assert_rows(
        KEYED_PARCELS.read(warehouse, partitions=["top"]), "id", [("a",), ("b",)]
    )
    lookup_keys_df = make_parcels_df(
        ("a", None), ("b", None), ("e", None), (None, None)
    )
    assert_rows(
        KEYED_PARCELS.rows_for(warehouse, lookup_keys_df), "id shelf", expected[:3]
    )
    assert set(warehouse.read(PARCELS).inputFiles()) == base_files

    KEYED_PARCELS.fold(warehouse)
    assert_rows(warehouse.read(PARCELS), "id shelf", expected)
    assert_rows(KEYED_PARCELS.read(warehouse), "id shelf", expected)


def test_merge_is_rejected_if_base_table_is_replaced_concurrently(spark, warehouse):
    drafts = KEYED_PARCELS.merge(warehouse, make_parcels_df(("a", "new")))
    Warehouse(spark, warehouse.root).replace(PARCELS, make_parcels_df())
    with pytest.raises(ConcurrentModificationError):
        warehouse.publish(*drafts)


def test_change_log_larger_than_base_table_does_not_trigger_compaction(warehouse):
    base_version = warehouse.published(PARCELS)
    for shelf in ("low/1", "top", "low/2", "low/3", "new"):
        warehouse.publish(
            *KEYED_PARCELS.merge(warehouse, make_parcels_df(("a", shelf)))
        )
    assert warehouse.published(PARCELS) == base_version
    KEYED_PARCELS.fold(warehouse)
    assert_rows(
        warehouse.read(PARCELS, ["new", "top"]),
        "id shelf",
        [("a", "new"), ("b", "top")],
    )


def test_latest_merge_wins_after_copying_tables_to_new_warehouse(
    spark, warehouse, tmp_path_factory
):
    for shelf in ("low/1", "low/2", "low/3"):
        warehouse.publish(
            *KEYED_PARCELS.merge(warehouse, make_parcels_df(("a", shelf)))
        )
    target = Warehouse(spark, tmp_path_factory.mktemp("copy"))
    target.publish(
        *(
            target.write(table, warehouse.read(table))
            for table in (KEYED_PARCELS.base, KEYED_PARCELS.changes)
        )
    )
    target.publish(*KEYED_PARCELS.merge(target, make_parcels_df(("a", "new"))))
    assert_rows(KEYED_PARCELS.read(target).filter("id = 'a'"), "shelf", [("new",)])


def test_merge_deleting_all_rows_preserves_schema(warehouse):
    all_rows_df = warehouse.read(PARCELS)
    table = KeyedTable(PARCELS, ("id",), nulls_match=True)
    warehouse.publish(*table.merge(warehouse, make_parcels_df(), removing=all_rows_df))
    assert table.read(warehouse).dtypes == all_rows_df.dtypes
    assert table.read(warehouse).count() == 0


def test_replaced_partition_is_listed_as_unused(warehouse):
    warehouse.publish(
        warehouse.append(PARCELS, make_parcels_df(("a", "top")), dropping=["top"])
    )
    assert [Path(path).name for path in warehouse.unused_paths()] == [
        "000000000001.json",
        "part=top",
    ]


def test_publish_retries_after_concurrent_commit_to_another_table(
    spark, warehouse, monkeypatch
):
    letters = Table("depot", "letters")
    original_create_text = FileSystem.create_text

    def create_after_concurrent_commit(fs, path, text):
        monkeypatch.setattr(FileSystem, "create_text", original_create_text)
        Warehouse(spark, warehouse.root).replace(letters, make_parcels_df(("x", None)))
        original_create_text(fs, path, text)

    monkeypatch.setattr("lodgemart.sources.warehouse._PUBLISHING", nullcontext())
    monkeypatch.setattr(FileSystem, "create_text", create_after_concurrent_commit)
    assert_rows(
        warehouse.replace(PARCELS, make_parcels_df(("z", "top"))), "id", [("z",)]
    )
    assert_rows(warehouse.read(letters), "id", [("x",)])


def test_appends_do_not_rewrite_files_until_compacted_into_one_directory(warehouse):
    base_files = set(warehouse.read(PARCELS).inputFiles())
    parcel_ids = list(map(str, range(33)))
    as_of = datetime(2026, 7, 1)
    for parcel_id in parcel_ids:
        warehouse.publish(
            replace(
                warehouse.append(PARCELS, make_parcels_df((parcel_id, "top"))),
                as_of=as_of,
            )
        )
    assert base_files <= set(warehouse.read(PARCELS).inputFiles())

    assert main(["fold", warehouse.root]) == 0
    partition_df = warehouse.refresh().read(PARCELS, ["top"])
    assert_rows(
        partition_df, "id", [(parcel_id,) for parcel_id in ("a", "b", *parcel_ids)]
    )
    assert len({Path(file).parent for file in partition_df.inputFiles()}) == 1
    assert (warehouse.read(PARCELS).count(), warehouse.as_of(PARCELS)) == (
        4 + len(parcel_ids),
        as_of,
    )


def test_append_rejects_schema_mismatch(warehouse):
    with pytest.raises(ValueError):
        warehouse.append(PARCELS, make_df("id int, shelf string", [(1, "top")]))


def test_reading_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(Table("depot", "letters"))


def test_concurrent_writes_to_different_tables_are_all_preserved(spark, warehouse):
    tables = [Table("annex", f"room_{number}") for number in range(6)]
    jobs = [
        partial(Warehouse(spark, warehouse.root).replace, table, make_parcels_df())
        for table in tables
    ]
    run_concurrently(spark, jobs)
    assert set(warehouse.refresh().tables()) == {PARCELS, *tables}


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_scratch_directory():
    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "rows"
    ).startswith("hdfs:///shared/lodgemart/rows-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            new_scratch_path(make_stub_session(master, None), "rows")


def test_temporary_files_are_deleted_on_context_exit(spark):
    with temporarily_stored(make_parcels_df(("a", "top")), spark) as stored_df:
        file = Path(stored_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists()


def test_scratch_scope_deletes_worker_thread_files_and_retains_only_result(spark):
    initial_entries = list_scratch_entries(spark)
    with scratch_scope(spark) as retain:
        (stored_df,) = run_concurrently(
            spark, [partial(materialize, make_parcels_df(("a", "top")))]
        )
        result_df = retain(stored_df)
    assert len(list_scratch_entries(spark) - initial_entries) == 1
    assert_rows(result_df, "id", [("a",)])
