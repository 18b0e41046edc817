import json
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgemart.llm.pretokens import BYTE_LEVEL_PATTERN, Pretokenizer, vocabulary_path
from lodgemart.llm.queries import (
    COUNTING_VOCABULARY,
    STREAM_VOCABULARY,
    document_lengths,
    read_table,
)
from lodgemart.llm.token_counts import RankedMerges, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_texts_strategy,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def model():
    return json.loads(Path(vocabulary_path(COUNTING_VOCABULARY)).read_bytes())["model"]


@pytest.fixture(scope="module")
def merges(model):
    return RankedMerges(model["vocab"], model["merges"])


@settings(max_examples=400)
@given(
    text=edge_case_texts_strategy.filter(len)
    | st.text("a.= -", min_size=1, max_size=90)
)
def test_simultaneous_merges_match_reference_token_count(library, merges, text):
    text = text.replace("<|endoftext|>", "x")
    unique_pretokens, indices, _ = Pretokenizer(BYTE_LEVEL_PATTERN)(pa.array([text]))
    assert sum(merges.count([unique_pretokens[index] for index in indices])) == len(
        library.encode(text)
    )


def test_counts_match_reference_for_edge_cases_long_texts_and_special_tokens(library):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    all_tokens_text = "\n".join(
        library.decode_batch([[token_id] for token_id in range(50_256)])
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000, "de"),
        long_word,
        "a" * 100_001,
        " " * 5000,
        all_tokens_text,
    ]
    actual = collect_column_by_doc_id(
        count_tokens(make_documents_df(texts), vocabulary_path(COUNTING_VOCABULARY)),
        "n_tokens",
    )
    assert actual == [len(library.encode(text or "")) for text in texts]


def test_rejects_unsupported_tokenizers(model):
    with pytest.raises(ValueError, match="only byte-level BPE"):
        count_tokens(make_documents_df([]), vocabulary_path(STREAM_VOCABULARY))
    with pytest.raises(ValueError, match="ranked before"):
        RankedMerges(model["vocab"], model["merges"][::-1])


def test_document_lengths_query_flags_documents_over_context_limit(
    spark, small_folder, library
):
    docs = read_table(spark, small_folder, "documents").collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(library.encode(doc.text)))
        for doc in docs
    ]
    expected = [(*size, size[-1] > 1024) for size in sizes]
    assert_rows(
        document_lengths(spark, small_folder),
        "doc_id n_bytes n_tokens over_limit",
        expected,
    )
