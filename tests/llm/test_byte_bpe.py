import base64
import hashlib
import random
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from lodgemart.llm.byte_bpe import decode, encode, parse_ranks, serialise_model
from lodgemart.llm.pretokens import BYTE_LEVEL_PATTERN, BatchMemoizer, vocabulary_path
from lodgemart.llm.queries import ENCODING_VOCABULARY, bpe_round_trip, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def rank_file():
    return vocabulary_path(ENCODING_VOCABULARY)


def load_tiktoken_encoding(rank_file):
    ranks = parse_ranks(Path(rank_file).read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(rank_file):
    rng = random.Random(0)
    reference_encoding = load_tiktoken_encoding(rank_file)
    unicode_sample = [
        chr(code_point)
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    vocabulary_text = "\n".join(
        token.decode(errors="ignore")
        for token in reference_encoding.token_byte_values()
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000, "ru"),
        "".join(rng.choices("abcdeht", k=50_000)),
    ]
    texts += ["a".join(unicode_sample), vocabulary_text]
    result = (
        decode(encode(make_documents_df(texts), rank_file), rank_file)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == [
        reference_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_model_scores_each_piece_by_negative_rank(rank_file):
    ranks = parse_ranks(Path(rank_file).read_bytes())
    model = SentencePieceProcessor(model_proto=serialise_model(ranks))
    assert [model.get_score(piece_id) for piece_id in range(len(ranks))] == [
        -rank for rank in ranks.values()
    ]
    assert model.unk_id() == len(ranks)


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 300,
        b"ab": 400,
        b"xyz": 500,
    }
    rank_file = tmp_path / "small.tiktoken"
    rank_file.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for token, rank in ranks.items()
        )
    )
    token_ids = collect_column_by_doc_id(
        encode(make_documents_df(["abc", "xyz", "xyzx"]), str(rank_file)), "token_ids"
    )
    assert token_ids == [[97, 300], [500], [120, 121, 122, 120]]

    id_lists = [[500, 195], None, [], [299], [-1], [501], [97, None]]
    token_ids_df = make_df("doc_id long, token_ids array<int>", enumerate(id_lists))
    assert collect_column_by_doc_id(
        decode(token_ids_df, str(rank_file)), "decoded"
    ) == [b"xyz\xc3", b"", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")


def test_invalid_utf8_bytes_become_replacement_characters(spark, rank_file):
    invalid_utf8_df = spark.sql("SELECT 0 AS doc_id, cast(x'61FF62' AS string) AS text")
    assert collect_column_by_doc_id(
        decode(encode(invalid_utf8_df, rank_file), rank_file), "decoded"
    ) == ["a\ufffdb".encode()]


def test_memoizer_returns_correct_results_across_evictions():
    rng, cache_misses = random.Random(0), []
    memoizer = BatchMemoizer(
        lambda pieces: cache_misses.extend(pieces) or map(len, pieces), entries=20
    )
    for _ in range(50):
        pieces = ["x" * rng.choice([1, 2, 3, rng.randrange(80)]) for _ in range(30)]
        assert memoizer(pieces) == list(map(len, pieces))
    assert len(cache_misses) < 50 * 30 / 3


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, small_folder, rank_file
):
    reference_encoding = load_tiktoken_encoding(rank_file)
    expected = []
    for doc in read_table(spark, small_folder, "documents").collect():
        token_ids = reference_encoding.encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        )
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert_rows(
        bpe_round_trip(spark, small_folder),
        "doc_id n_tokens ids_sha256 decoded_sha256",
        expected,
    )
