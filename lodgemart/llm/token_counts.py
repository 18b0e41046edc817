"""Count byte-level BPE tokens by merging all pre-tokens in a batch at once, using ragged NumPy arrays.

Each pass finds the lowest-ranked pair in every sequence and merges all of its occurrences. Sequences with no
mergeable pair are removed from the arrays, and only their final symbol counts are kept.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgemart.llm import ragged, storage
from lodgemart.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    TEXT_BYTES_PER_BATCH,
    BatchMemoizer,
    Pretokenizer,
    broadcast_tokenizer,
)
from lodgemart.llm.tasks import Columns, text_or_empty, with_computed_columns


def _byte_level_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


def _require_plain_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        config["normalizer"] or pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "only byte-level BPE without normalisation, affixes or stripping tokens can be counted"
        )


class RankedMerges:
    """BPE merge rules stored as arrays. A merge's rank is its index in the merge list."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str] | str]
    ) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        ids = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left_ids, right_ids, self._merged = np.array(ids, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._no_rank = len(pairs)
        self._symbol_of_byte = np.array(
            [vocabulary[char] for char in _byte_level_alphabet()]
        )

        # Merging all occurrences at once matches sequential merging only if no merge enables a lower-ranked one.
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self._merged] = ranks = np.arange(len(pairs))
        if (
            np.maximum(rank_by_token[left_ids], rank_by_token[right_ids]) > ranks
        ).any():
            raise ValueError("a merge is ranked before one that makes its parts")

        char_to_byte = {char: byte for byte, char in enumerate(_byte_level_alphabet())}
        self._is_bridged = np.zeros((256, 256), bool)
        for left, right in pairs:
            self._is_bridged[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

    def count(self, pretokens: list[str]) -> list[int]:
        """Return the token count of each pre-token. Pre-tokens must be non-empty."""
        data, offsets = ragged.from_strings(pa.array(pretokens, pa.large_string()))
        raw = np.frombuffer(data, np.uint8)
        # Split between bytes that no merge can span. Shorter sequences need fewer passes.
        is_start = np.append(True, ~self._is_bridged[raw[:-1], raw[1:]])
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        token_counts = self._survivors(
            self._symbol_of_byte[raw], np.diff(starts, append=len(raw))
        )
        return ragged.row_sums(token_counts, np.searchsorted(starts, offsets)).tolist()

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols[positions + 1]
        )
        return np.where(ranks < 0, self._no_rank, ranks)

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        token_counts = np.empty_like(lengths)
        active_ids = np.arange(len(lengths))
        ranks = np.empty(len(symbols), np.int32)
        is_new = np.ones(len(symbols), bool)
        while len(active_ids):
            offsets = ragged.lengths_to_offsets(lengths)
            is_stale = is_new | np.roll(is_new, -1)
            is_stale[offsets[1:] - 1], ranks[offsets[1:] - 1] = False, self._no_rank
            ranks[is_stale] = self._ranks_at(symbols, np.flatnonzero(is_stale))

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._no_rank
            token_counts[active_ids] = lengths
            keep = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep & (ranks == np.repeat(min_ranks, lengths)))
            )

            is_new = np.zeros(len(symbols), bool)
            symbols[merge_idx], is_new[merge_idx], keep[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                True,
                False,
            )
            lengths = (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[
                can_merge
            ]
            symbols = symbols[keep]
            ranks = ranks[keep]
            is_new = is_new[keep]
            active_ids = active_ids[can_merge]
        return token_counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting from the left."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        indices * ragged.run_start_mask(positions - indices)
    )
    return positions[(indices - run_start) % 2 == 0]


class _TokenCounter:
    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_tokens = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        )
        self._split = Pretokenizer(BYTE_LEVEL_PATTERN)
        self._counts = BatchMemoizer(
            RankedMerges(config["model"]["vocab"], config["model"]["merges"]).count
        )

    def count(self, texts: pa.Array) -> Columns:
        segments = [self._added_tokens.split(text) for text in texts.to_pylist()]
        pretokens = self._split(pa.array(chain(*segments), pa.large_string()))
        counts = np.array(self._counts(pretokens.distinct), np.int64)[pretokens.numbers]
        segment_offsets = ragged.lengths_to_offsets(list(map(len, segments)))
        bpe_counts = ragged.row_sums(counts, pretokens.offsets[segment_offsets])
        return [bpe_counts + np.diff(segment_offsets) - 1]


def count_tokens(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, matching the `tokenizers` library's count for a byte-level BPE file. No shuffle is needed.

    No tokens are inserted, truncated or padded. A special token in the text counts as one token, which is the
    library's default. Null and empty texts have 0 tokens. Unsupported tokenizers raise `ValueError`.
    """
    with storage.open_file(tokenizer_path) as file:
        _require_plain_byte_level_bpe(json.loads(file.read()))
    get_counter = broadcast_tokenizer(df.sparkSession, _TokenCounter, tokenizer_path)
    input_col = text_or_empty(text_col)
    return with_computed_columns(
        df,
        input_col,
        lambda texts: get_counter().count(texts),
        "n_tokens long",
        TEXT_BYTES_PER_BATCH,
    )
