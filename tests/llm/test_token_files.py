import struct
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodgemart.llm import ragged, simple8b, storage
from lodgemart.llm.pretokens import vocabulary_path
from lodgemart.llm.queries import (
    COUNTING_VOCABULARY,
    STREAM_VOCABULARY,
    read_table,
    token_stream,
)
from lodgemart.llm.token_files import (
    TokenFile,
    read_token_files,
    write_file,
    write_token_files,
)
from lodgemart.llm.word_encoder import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_texts_strategy,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df, values
from tests.support import settings as session_settings

token_run_strategy = st.one_of(
    st.integers(0, 64).flatmap(
        lambda bit_width: st.lists(st.integers(0, 2**bit_width - 1), max_size=40)
    ),
    st.integers(0, 300).map(lambda count: [0] * count),
)


def encode_with_reference_tokenizer(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoders():
    path = vocabulary_path(STREAM_VOCABULARY)
    return WordEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@settings(max_examples=300)
@given(st.lists(token_run_strategy, max_size=6), st.sampled_from([1, 7, 128, 512]))
def test_simple8b_blocks_decode_independently(runs, block_size):
    numbers = [number for run in runs for number in run]
    words, words_per_block = simple8b.encode(np.array(numbers, np.uint64), block_size)
    assert simple8b.decode(words).tolist() == numbers
    blocks = [
        simple8b.decode(block).tolist()
        for block in np.split(words, np.cumsum(words_per_block))[:-1]
    ]
    assert blocks == [
        numbers[start : start + block_size]
        for start in range(0, len(numbers), block_size)
    ]


def test_simple8b_packs_greedily_and_escapes_oversized_values():
    words, _ = simple8b.encode(
        np.array([0] * 120 + [1] * 60 + [1, 2, 3, 2**14] + [2**63 + 5], np.uint64), 512
    )
    packed = 1 | 2 << 15 | 3 << 30 | 2**14 << 45
    assert [divmod(word, 2**60) for word in words.tolist()] == [
        (1, 0),
        (2, 2**60 - 1),
        (12, packed),
        (0, 8),
        (15, 5),
    ]


def test_token_file_supports_range_reads_and_rejects_truncated_files(tmp_path):
    ids = np.random.default_rng(0).zipf(1.3, 700) % 50_000
    path = tmp_path / "ids.s8b"
    batches = [
        (pa.array([None, 5]), ids[:333], np.array([33, 300])),
        (pa.array([8]), ids[333:], np.array([367])),
    ]
    assert write_file(str(path), batches, block_ids=64) == (700, 3)
    with storage.open_file(str(path)) as file:
        token_file = TokenFile(file)
        assert (token_file.keys.to_pylist(), token_file.doc_offsets.tolist()) == (
            [None, 5, 8],
            [0, 33, 333, 700],
        )
        for start, stop in ((0, 700), (63, 65), (64, 128), (699, 700), (5, 5)):
            assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(path.read_bytes()[:-3]))


@settings(max_examples=500)
@given(texts=st.lists(edge_case_texts_strategy, min_size=1, max_size=4))
def test_word_encoder_matches_whole_text_encoding(encoders, texts):
    word_encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        ragged.to_lists(*word_encoder.encode(pa.array(texts))).to_pylist() == expected
    )


@pytest.mark.parametrize("vocabulary", [STREAM_VOCABULARY, COUNTING_VOCABULARY])
def test_token_files_contain_all_documents_in_order(
    spark, as_if_huge, tmp_path, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(seed, 40) for seed in range(30)),
    ]
    output_dir = f"{tmp_path}/token files"
    write_token_files(
        make_documents_df(texts), output_dir, vocabulary_path(vocabulary), end_id=2
    )
    expected = encode_with_reference_tokenizer(vocabulary, texts)
    tokens_df = read_token_files(spark, output_dir)
    assert len(list(Path(output_dir).glob("*.s8b"))) > 1
    assert collect_column_by_doc_id(tokens_df, "token_ids") == expected
    assert (
        collect_column_by_doc_id(tokens_df, "start")
        == list(accumulate(map(len, expected), initial=0))[:-1]
    )


@pytest.mark.parametrize("split_bytes", ["2k", "128m"])
def test_presorted_input_is_written_without_repartitioning(
    spark, tmp_path, split_bytes
):
    """Spark reads the largest files first, so a task receives key ranges that are out of order and non-contiguous."""
    texts = [
        generate_text(seed, 5 if 20 <= seed < 30 else 40 + seed) for seed in range(60)
    ]
    output_dir = f"{tmp_path}/tokens"
    table = pa.table({"doc_id": range(60), "text": texts})
    slices_by_path = {
        f"{tmp_path}/{start}.parquet": table[start:stop]
        for start, stop in ((0, 20), (20, 30), (30, 60))
    }
    for path, table_slice in slices_by_path.items():
        pq.write_table(table_slice, path, row_group_size=3)
    split_config = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": "0",
        "minPartitionNum": "1",
    }
    with (
        session_settings(
            spark,
            {f"spark.sql.files.{name}": value for name, value in split_config.items()},
        ),
        patch.object(
            type(docs_df := spark.read.parquet(*slices_by_path)),
            "repartitionByRange",
            side_effect=AssertionError,
        ),
    ):
        write_token_files(
            docs_df, output_dir, vocabulary_path(STREAM_VOCABULARY), end_id=2
        )
    expected = encode_with_reference_tokenizer(STREAM_VOCABULARY, texts)
    tokens_df = read_token_files(spark, output_dir)
    assert collect_column_by_doc_id(tokens_df, "token_ids") == expected
    assert (
        collect_column_by_doc_id(tokens_df, "start")
        == list(accumulate(map(len, expected), initial=0))[:-1]
    )


def test_null_keys_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    docs_df = make_df(
        "doc_id long, text string", [(7, None), (None, ""), (-3, ""), (7, None)]
    )
    output_dir = f"{tmp_path}/tokens"
    write_token_files(docs_df, output_dir, vocabulary_path(STREAM_VOCABULARY), end_id=2)
    actual = values(read_token_files(spark, output_dir).orderBy("start"))
    assert actual == [(None, 0, [2]), (-3, 1, [2]), (7, 2, [2]), (7, 3, [2])]
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, output_dir, vocabulary_path(STREAM_VOCABULARY), end_id=2
        )


def test_token_stream_query_returns_checksums_of_stored_tokens(spark, small_folder):
    expected, start = [], 0
    texts = collect_column_by_doc_id(
        read_table(spark, small_folder, "documents"), "text"
    )
    for doc_id, ids in enumerate(
        encode_with_reference_tokenizer(STREAM_VOCABULARY, texts)
    ):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows(
        token_stream(spark, small_folder), "doc_id start n_tokens ids_crc32", expected
    )
