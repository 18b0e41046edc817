"""Test the corpus queries against realistic, edge-case and empty tables."""

import pytest

from lodgemart.llm import queries
from lodgemart.plain_sql import has_statement, load_statement
from tests.llm.corpus import make_edge_case_corpus
from tests.support import assert_matches_sql, assert_rows

EXPECTED_SCHEMAS = {
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.repeated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.document_lengths: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.token_stream: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
}
QUERIES_WITH_SQL = [
    query for query in EXPECTED_SCHEMAS if has_statement(query.__name__)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_realistic_tables(spark, medium_folder, query):
    assert_matches_sql(
        query(spark, medium_folder), load_statement(query.__name__), medium_folder
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_handles_edge_cases_with_large_table_plans(
    spark, as_if_huge, odd_corpus_folder, query
):
    result_df = query(spark, odd_corpus_folder)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    if query in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, load_statement(query.__name__), odd_corpus_folder)
    else:
        assert_rows(
            result_df.dropna(subset=result_df.columns[1]),
            "doc_id",
            [doc[:1] for doc in make_edge_case_corpus()["documents"]],
        )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_handles_empty_tables(spark, empty_corpus_folder, query):
    result_df = query(spark, empty_corpus_folder)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.document_lengths,
    ],
)
def test_row_wise_operators_prune_columns_evaluate_udf_once_and_avoid_shuffle(
    spark, small_folder, query
):
    result_df = query(spark, small_folder)
    plan = result_df.dropna()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert (
        "struct<doc_id:bigint,text:string>" in plan
        or "struct<page_id:bigint,url:string>" in plan
    )
