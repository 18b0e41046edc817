"""Encode text with the tokenizers library, caching token ids per word when that gives identical results."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lodgemart.llm import ragged
from lodgemart.llm.pretokens import BatchMemoizer
from lodgemart.llm.words import WHITESPACE, Words

# Normalizer and pre-tokenizer config of CLIP-style tokenizers, whose tokens never depend on adjacent words.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_END_OF_WORD_SUFFIX = "</w>"
_PUNCTUATION = ".,;:!?"
MAX_CACHED_WORDS = 690_000
ENCODE_BATCH_SIZE = 4096
WORDS_PER_LINE = 1024


def _is_wordwise(config: dict) -> bool:
    """Return whether word-by-word encoding is exact, even with ASCII lowercased and trailing punctuation split off."""
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and pre_tokenizers[:1] == [_WORD_LEVEL_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(rf"<[^\s{_PUNCTUATION}]*", token["content"])
            for token in config["added_tokens"]
        )
    )


class WordEncoder:
    """Encodes whole texts with a tokenizer file, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark runs one task per core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._is_wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        )
        self._remembered = BatchMemoizer(self._packed_words, MAX_CACHED_WORDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        if self._is_wordwise:
            packed, offsets = self._word_by_word(texts)
        else:
            packed, offsets = ragged.from_strings(
                pa.array(self._packed_ids(texts.to_pylist()), pa.binary())
            )
        token_ids = np.frombuffer(packed, np.uint32)
        return token_ids, offsets // token_ids.itemsize

    def _packed_ids(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), ENCODE_BATCH_SIZE):
            batch = texts[start : start + ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _packed_words(self, words: list[str]) -> list[bytes]:
        alpha_words = list(filter(str.isalpha, words))
        other_words = list(filterfalse(str.isalpha, words))
        packed_by_word = dict(zip(other_words, self._packed_ids(other_words)))
        for start in range(0, len(alpha_words), WORDS_PER_LINE):
            line_words = alpha_words[start : start + WORDS_PER_LINE]
            packed_by_word.update(zip(line_words, self._packed_line(line_words)))
        return list(map(packed_by_word.__getitem__, words))

    def _packed_line(self, words: list[str]) -> Iterable[bytes]:
        """Encode alphabetic words in one call and split the ids at end-of-word tokens (at least one per word)."""
        (packed,) = self._packed_ids([" ".join(words)])
        token_ids = np.frombuffer(packed, np.uint32)
        end_offsets = (
            np.flatnonzero(np.isin(token_ids, self._word_ends, kind="table")) + 1
        ) * token_ids.itemsize
        if len(end_offsets) != len(words):
            return self._packed_ids(words)
        return [
            packed[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])
        ]

    def _word_by_word(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        words = Words.of(_separate_punctuation(texts), WHITESPACE)
        dict_encoded = words.verbatim.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        normalized = pc.if_else(
            pc.ascii_is_alpha(distinct_words),
            pc.ascii_lower(distinct_words),
            distinct_words,
        )
        packed_per_word = pa.array(
            self._remembered(normalized.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        packed, offsets = ragged.from_strings(
            packed_per_word.take(dict_encoded.indices)
        )
        return packed, offsets[words.offsets]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and following punctuation to reduce the number of distinct words."""
    data, offsets = ragged.from_strings(texts)
    class_table = bytes(
        bytes([byte]).isalpha() + 2 * (chr(byte) in _PUNCTUATION) for byte in range(256)
    )
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    insert_positions = (
        np.flatnonzero((byte_classes[:-1] == 1) & (byte_classes[1:] == 2)) + 1
    )
    spaced = np.insert(np.frombuffer(data, np.uint8), insert_positions, ord(" "))
    return ragged.to_strings(
        spaced, offsets + np.searchsorted(insert_positions, offsets)
    )
