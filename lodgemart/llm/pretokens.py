"""Shared tokenization utilities: vocabulary loading, pre-tokenization and result caching."""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import cache, lru_cache
from itertools import islice
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Regex, pre_tokenizers

from lodgemart.llm import ragged, storage

T = TypeVar("T")

# GPT-2's pre-tokenization pattern, commonly used by byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Distinct pre-tokens are Python objects, which take about 15x the memory of their text.
TEXT_BYTES_PER_BATCH = 1024**2
MAX_CACHE_ENTRIES = 340_000
MAX_CACHED_LENGTH = 48

# An optional leading space followed by Latin letters, with or without accents.
_LATIN_WORD_PATTERN = r"\A ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}]+\z"
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return f"{(directory or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def broadcast_tokenizer(
    spark: SparkSession, factory: Callable[..., T], path: str, *options: object
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a getter for tasks that builds the tokenizer once per worker."""
    with storage.open_file(path) as file:
        vocab_broadcast = spark.sparkContext.broadcast(file.read())
    return lambda: _get_or_build_tokenizer(factory, vocab_broadcast.value, *options)


@lru_cache(maxsize=1)
def _get_or_build_tokenizer(
    factory: Callable[..., T], content: bytes, *options: object
) -> T:
    return factory(content, *options)


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: `numbers` indexes into `distinct`, and `offsets` marks where each text starts."""

    distinct: list[str]
    numbers: np.ndarray
    offsets: np.ndarray


class Pretokenizer:
    """Split texts into regex matches, consistent with the tokenizer libraries.

    For the byte-level pattern, most split points can be determined from two adjacent bytes. Those splits are
    vectorised, and the regex runs only on the distinct resulting segments that are not a single plain word.
    """

    def __init__(self, pattern: str) -> None:
        self._is_byte_level = pattern == BYTE_LEVEL_PATTERN
        self._find_all = regex.compile(pattern).findall
        self._library = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def __call__(self, texts: pa.Array) -> Pretokens:
        data, offsets = ragged.from_strings(texts)
        split_mask = _safe_split_mask(data) & self._is_byte_level
        # Don't split before a text's last byte based on lookahead, since the next byte belongs to another text.
        split_mask[offsets - 1] = False
        split_mask[offsets] = True
        split_points = np.flatnonzero(split_mask)
        segments = ragged.to_strings(data, split_points).dictionary_encode()
        matches = self._matches_of_each(segments.dictionary)
        encoded = matches.flatten().dictionary_encode()
        indices, ends = ragged.from_lists(
            ragged.to_lists(encoded.indices, matches.offsets).take(segments.indices)
        )
        return Pretokens(
            _as_list(encoded.dictionary),
            indices,
            ends[np.searchsorted(split_points, offsets)],
        )

    def _matches_of_each(self, segments: pa.Array) -> pa.ListArray:
        is_word = (
            np.asarray(pc.match_substring_regex(segments, _LATIN_WORD_PATTERN))
            & self._is_byte_level
        )
        words = ragged.to_lists(segments.filter(is_word), np.arange(is_word.sum() + 1))
        regex_matches = pa.array(
            map(self._matches, _as_list(segments.filter(~is_word))), words.type
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays([words, regex_matches]).take(indices)

    def _matches(self, text: str) -> list[str]:
        # `regex` is faster but may use a newer Unicode version, so fall back to `tokenizers` for recent characters.
        if text.isascii() or _unassigned_characters().isdisjoint(text):
            return self._find_all(text)
        return [pretoken for pretoken, _ in self._library.pre_tokenize_str(text)]


def _safe_split_mask(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where splitting does not change the byte-level pattern's matches.

    It is safe to split between an ASCII letter and an ASCII non-letter, and before a space not followed by whitespace.
    """
    raw = np.frombuffer(data, np.uint8)
    is_letter = _IS_ASCII_LETTER[raw]
    is_word_end = is_letter[:-1] & ~is_letter[1:] & (raw[1:] < 0x80)
    is_leading_space = (raw[:-1] == ord(" ")) & ~_MAY_START_WHITESPACE[raw[1:]]
    split_mask = np.zeros(len(raw) + 1, bool)
    split_mask[1:-1] = is_word_end
    split_mask[:-2] |= is_leading_space
    return split_mask


def _as_list(strings: pa.Array) -> list[str]:
    """Convert an Arrow string array to a list. Several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


@cache
def _unassigned_characters() -> frozenset[str]:
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned = "".join(regex.findall(r"\P{Cn}+", all_characters))
    return frozenset(
        character for character in assigned if unicodedata.category(character) == "Cn"
    )


class BatchMemoizer(Generic[T]):
    """Memoize a batch function with a bounded cache, computing results only for cache misses."""

    def __init__(
        self,
        compute_fn: Callable[[list[str]], Iterable[T]],
        entries: int = MAX_CACHE_ENTRIES,
    ) -> None:
        self._compute, self._entries = compute_fn, entries
        self._known: dict[str, T] = {}

    def __call__(self, keys: Sequence[str]) -> list[T]:
        results = list(map(self._known.get, keys))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        if miss_indices:
            missing_keys = list({keys[i] for i in miss_indices})
            new_entries = dict(
                zip(missing_keys, self._compute(missing_keys), strict=True)
            )
            for i in miss_indices:
                results[i] = new_entries[keys[i]]
            self._remember(new_entries)
        return results

    def _remember(self, new_entries: dict[str, T]) -> None:
        if len(self._known) + len(new_entries) > self._entries:
            # Frequent keys tend to appear early, so keep the older half of the cache and evict the rest.
            self._known = dict(islice(self._known.items(), self._entries // 2))
        self._known.update(
            entry for entry in new_entries.items() if len(entry[0]) <= MAX_CACHED_LENGTH
        )
