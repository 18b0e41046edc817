"""Byte-level BPE using a sentencepiece model built directly from a token rank file, without training.

Sentencepiece merges the adjacent pair whose merged piece has the highest score, taking the leftmost on ties. This is
equivalent to byte-level BPE when each byte maps to one character, scores are negated ranks, and normalisation is off.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodgemart.llm import ragged
from lodgemart.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    TEXT_BYTES_PER_BATCH,
    BatchMemoizer,
    Pretokenizer,
    broadcast_tokenizer,
)
from lodgemart.llm.tasks import Columns, text_or_empty, with_computed_columns

# Byte b maps to code point U+0100 + b, a range with no special meaning to sentencepiece.
_CODEPOINT_OFFSET = 0x100
_BYTE_TO_CODEPOINT = {byte: _CODEPOINT_OFFSET + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Field numbers and enum values from sentencepiece's protobuf model schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _MODEL_TYPE_BPE = 2, 2


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file with one base64 token and its rank per line. All 256 single-byte tokens are required."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {
        token: int(rank)
        for encoded, rank in entries
        if (token := base64.b64decode(encoded))
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a sentencepiece model with one piece per token in the given order, then the required unknown piece."""
    pieces = [
        _encode_proto_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_proto_field(_PIECE_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_proto_field(_PIECE_TEXT, b"<unk>")
        + _encode_proto_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = (
        _encode_proto_field(option, 0)
        for option in (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
    )
    return (
        b"".join(_encode_proto_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_proto_field(
            _MODEL_TRAINER, _encode_proto_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        )
        + _encode_proto_field(
            _MODEL_NORMALIZER,
            _encode_proto_field(_NORMALIZER_NAME, b"identity")
            + b"".join(disabled_options),
        )
    )


class _Codec:
    """BPE encoder and decoder for one rank file. Ranks are used as token ids."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        self._ranks = parse_ranks(rank_file)
        self._model = SentencePieceProcessor(model_proto=serialise_model(self._ranks))
        self._rank_of_piece = list(self._ranks.values())
        self._split, self._packed_ids = Pretokenizer(pattern), BatchMemoizer(
            self._merge
        )
        tokens = {
            rank: _piece_to_token(self._model.id_to_piece(piece_id))
            for piece_id, rank in enumerate(self._rank_of_piece)
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def _merge(self, pretokens: list[str]) -> Iterator[bytes]:
        tokens = [pretoken.encode() for pretoken in pretokens]
        for token, piece_ids in zip(
            tokens,
            self._model.encode(list(map(_token_to_piece, tokens)), num_threads=1),
        ):
            # A pre-token already in the vocabulary is emitted as one token, even if no merges produce it.
            ranks = (
                [self._ranks[token]]
                if token in self._ranks
                else [self._rank_of_piece[piece_id] for piece_id in piece_ids]
            )
            yield array("i", ranks).tobytes()

    def encode(self, texts: pa.Array) -> Columns:
        pretokens = self._split(texts)
        packed, offsets = ragged.from_strings(
            pa.array(self._packed_ids(pretokens.distinct), pa.binary())
        )
        ids = np.frombuffer(packed, np.int32)
        ids, offsets = ragged.from_lists(
            ragged.to_lists(ids, offsets // ids.itemsize).take(pretokens.numbers)
        )
        return [ragged.to_lists(ids, offsets[pretokens.offsets])]

    def decode(self, id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        tokens = ragged.to_lists(
            self._tokens.take(valid_ids), ragged.from_lists(id_lists)[1]
        )
        return [pc.binary_join(tokens, b"")]


def encode(
    docs: DataFrame,
    rank_file: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add `token_ids` by encoding each match of `pattern` independently, without special tokens. Requires no shuffle.

    Null or empty text produces an empty list.
    """
    get_codec = broadcast_tokenizer(docs.sparkSession, _Codec, rank_file, pattern)
    input_col = text_or_empty(text_col)
    return with_computed_columns(
        docs,
        input_col,
        lambda texts: get_codec().encode(texts),
        "token_ids array<int>",
        TEXT_BYTES_PER_BATCH,
    )


def encode_and_decode(
    docs: DataFrame,
    rank_file: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    get_codec = broadcast_tokenizer(docs.sparkSession, _Codec, rank_file, pattern)

    def round_trip(texts: pa.Array) -> Columns:
        (id_lists,) = get_codec().encode(texts)
        return id_lists, *get_codec().decode(id_lists)

    output_schema = "token_ids array<int>, decoded binary"
    return with_computed_columns(
        docs, text_or_empty(text_col), round_trip, output_schema, TEXT_BYTES_PER_BATCH
    )


def decode(
    docs: DataFrame, rank_file: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, which may contain incomplete UTF-8 characters.

    A null or empty list decodes to empty bytes. A list with a null or out-of-vocabulary id decodes to null.
    """
    get_codec = broadcast_tokenizer(
        docs.sparkSession, _Codec, rank_file, BYTE_LEVEL_PATTERN
    )
    return with_computed_columns(
        docs,
        F.col(token_ids_col),
        lambda id_lists: get_codec().decode(id_lists),
        "decoded binary",
    )
