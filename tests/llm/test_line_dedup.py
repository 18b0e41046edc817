import random

import pytest

from lodgemart.llm.line_dedup import (
    MAX_BUFFERED_RUN_ROWS,
    apply_bitmaps,
    compute_keep_bitmaps,
)
from lodgemart.llm.queries import repeated_lines
from lodgemart.plain_sql import load_statement
from tests.llm.corpus import collect_column_by_doc_id, make_documents_df, write_corpus
from tests.support import assert_matches_sql, assert_rows, make_df, settings

BOILERPLATE_LINE = "Every page of this site has this notice."


def run_line_dedup(docs_df, **options):
    return apply_bitmaps(docs_df, compute_keep_bitmaps(docs_df, **options))


def test_keeps_duplicate_line_only_in_last_document():
    texts = [
        f"a\n{BOILERPLATE_LINE}\nb\nc",
        f" \t{BOILERPLATE_LINE.upper()}\r\n",
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\nd",
    ]
    texts += [f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}", None, ""]
    docs_df = make_documents_df(texts)
    bitmaps_df = compute_keep_bitmaps(docs_df)
    keep_runs_by_doc = {
        row.doc: list(map(tuple, row.keep)) for row in bitmaps_df.collect()
    }
    assert keep_runs_by_doc == {0: [(0, 1), (2, 2)], 1: [(1, 1)], 2: [], 3: [(2, 1)]}
    expected = [
        ("a\nb\nc", 4, 1),
        ("", 2, 1),
        ("", 1, 1),
        ("d", 3, 2),
        (texts[4], 2, 0),
        (None, 1, 0),
        ("", 1, 0),
    ]
    assert_rows(apply_bitmaps(docs_df, bitmaps_df), "text n_lines n_dropped", expected)


def test_keeps_short_lines_rare_lines_and_non_ascii_case_variants():
    texts = [f"{'é' * 39}\n{'ü' * 40}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"] * 4 + [
        f"{'é' * 39}\n{'Ü' * 40}"
    ]
    assert (
        collect_column_by_doc_id(run_line_dedup(make_documents_df(texts)), "text")
        == texts
    )


def test_document_frequency_counts_distinct_non_null_keys():
    rows = [
        ("a", BOILERPLATE_LINE),
        ("a", BOILERPLATE_LINE),
        ("a", f"x\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
        ("b", BOILERPLATE_LINE),
    ]
    docs_df = make_df("doc_id string, text string", rows)
    assert_rows(run_line_dedup(docs_df, min_documents=3), "doc_id text", rows)
    assert_rows(
        run_line_dedup(docs_df, min_documents=2),
        "doc_id text",
        [("a", ""), ("a", ""), ("a", "x"), *rows[3:]],
    )


@pytest.mark.parametrize(("tasks", "batch_rows"), [(1, 7), (13, 3), (13, 10_000)])
def test_deduplicates_runs_spanning_batches_and_partitions(
    spark, as_if_huge, tmp_path, tasks, batch_rows
):
    rng = random.Random(0)
    lines = [f"{BOILERPLATE_LINE} {i}" for i in range(150)] + [BOILERPLATE_LINE] * 75
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=5)), None, None, None)
        for doc_id in range(200)
    ]
    folder = write_corpus(tmp_path, documents=docs)
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(
            repeated_lines(spark, folder), load_statement("repeated_lines"), folder
        )


def test_deduplicates_run_exceeding_buffer_limit(spark):
    num_copies = MAX_BUFFERED_RUN_ROWS // 3
    texts = [
        "\n".join(
            [BOILERPLATE_LINE] * num_copies
            + [f"{BOILERPLATE_LINE} {doc_id} {line_index}" for line_index in range(20)]
        )
        for doc_id in range(5)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_column_by_doc_id(
            run_line_dedup(make_documents_df(texts)), "n_dropped"
        ) == [num_copies] * 4 + [0]
