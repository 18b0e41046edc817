import hashlib

import pytest

import corpus_pipeline
from lodgemart.llm.queries import read_table
from lodgemart.sources.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, SYLLABLES, generate_text, write_corpus
from tests.support import values

BOILERPLATE_LINE = (
    "This made-up notice closes every page of the site that it was taken from."
)


def test_pipeline_applies_each_filter_and_preserves_clean_documents(spark, tmp_path):
    question = generate_text(700, 40)
    long_text = generate_text(701, 3000)
    texts = {
        doc_id: (generate_text(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    }
    texts |= {40: (f"{generate_text(40, 2000)} {question.replace('.', ',')}", "en")}
    texts |= {41: (generate_text(41, 100, "de"), None), 42: (long_text, "en")}
    expected = {doc_id: text for doc_id, (text, _) in texts.items()}
    texts |= {
        doc_id: (f"{generate_text(doc_id, 100)}\n{BOILERPLATE_LINE}", "en")
        for doc_id in range(50, 55)
    }
    expected |= {doc_id: generate_text(doc_id, 100) for doc_id in range(50, 54)} | {
        54: texts[54][0]
    }
    texts |= {
        60: ("404 ... 500", "en"),
        61: (None, "en"),
        62: texts[0],
        63: (f"{long_text} more", "en"),
    }
    texts |= {64: (f"{generate_text(64, 100)} {question}", "en")}

    docs = [(doc_id, text, lang, "source", 0) for doc_id, (text, lang) in texts.items()]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=docs, benchmark=[(1, question)])
    )
    expected_digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }
    assert dict(values(result_df, "doc_id", "decoded_sha256")) == expected_digests
    updated_char_counts = dict(
        values(result_df.filter("n_chars > 0"), "doc_id", "n_chars")
    )
    assert updated_char_counts == {
        doc_id: len(expected[doc_id]) for doc_id in range(50, 54)
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_handle_edge_cases_and_preserve_unrelated_columns(
    spark, odd_corpus_folder, stage
):
    docs_df = read_table(spark, odd_corpus_folder, "documents").withColumnRenamed(
        "source", "source.name"
    )
    result_df = materialize(stage(spark, docs_df, odd_corpus_folder))
    assert result_df.dtypes == docs_df.dtypes
    assert set(values(result_df, *CONFLICTING_COLUMNS)) == {
        ("theirs",) * len(CONFLICTING_COLUMNS)
    }


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, odd_corpus_folder, empty_corpus_folder
):
    encoded_df = corpus_pipeline.run(spark, odd_corpus_folder)
    assert (
        encoded_df.count()
        == encoded_df.select("decoded_sha256").distinct().count()
        > 40
    )
    assert corpus_pipeline.run(spark, empty_corpus_folder).collect() == []
