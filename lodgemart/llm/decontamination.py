"""Benchmark decontamination: find and remove test set passages in training data.

Each task splits its texts into shards and builds a local word-level FM-index per shard. There is no shuffle, so
duplicates and frequent passages can't cause skew. Benchmark items are written to shared storage and streamed
through each index in batches, so they don't need to fit in memory on a single machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm import ragged, storage
from lodgemart.llm.fm_index import FmIndex
from lodgemart.llm.tasks import Columns, text_or_empty, with_computed_columns
from lodgemart.llm.words import ASCII_NON_ALPHANUMERIC, Words
from lodgemart.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 4 * 1024**2
ITEMS_PER_BATCH = 2048
PAIRS_PER_BATCH = 2**20

_OUTPUT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: int, end: int>>"
_UNKNOWN, _TEXT_END, _FIRST_WORD = range(3)


class _Shard:
    """An FM-index over consecutive texts, with the matches accumulated so far."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
        encoded = self._words.lowered.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._index = FmIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD,
                self._words.offsets[1:],
                _TEXT_END,
            )
        )
        self._text_starts = self._words.offsets + np.arange(len(texts) + 1)
        self._longest_hit = np.zeros(self._text_starts[-1], np.int64)
        self._item_ids = [set() for _ in range(len(texts))]

    def search(self, items: pa.RecordBatch, window_words: int) -> None:
        """Record all matches for every word window in a batch of benchmark items."""
        words = Words.of(items["text"], ASCII_NON_ALPHANUMERIC)
        symbols = (
            pc.add(pc.index_in(words.lowered, self._vocabulary), _FIRST_WORD)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        starts, lengths, windows_per_item = words.windows(window_words)
        first_rows, match_counts = self._index.search(symbols, starts, lengths)
        matched = np.flatnonzero(match_counts)

        # Identical windows share a suffix array range, so deduplicate them and locate each phrase once.
        phrase_keys = first_rows[matched] * (window_words + 1) + lengths[matched]
        _, unique_indices, window_phrase_ids = np.unique(
            phrase_keys, return_index=True, return_inverse=True
        )
        phrases = matched[unique_indices]
        positions = self._index.locate(
            ragged.concat_ranges(first_rows[phrases], match_counts[phrases])
        )
        hit_phrase_ids = ragged.row_indices(match_counts[phrases])
        np.maximum.at(self._longest_hit, positions, lengths[phrases][hit_phrase_ids])

        item_ids = items["item_id"].to_pylist()
        text_indices = self._text_at(positions)
        item_indices = ragged.row_indices(windows_per_item)[matched]
        for text_idx, item_idx in _join_on_phrase(
            (hit_phrase_ids, text_indices), (window_phrase_ids, item_indices)
        ):
            self._item_ids[text_idx].add(item_ids[item_idx])

    def findings(self) -> Columns:
        """Return the output columns for each text, merging overlapping or adjacent matches into one span."""
        positions = np.arange(len(self._longest_hit))
        is_hit = np.maximum.accumulate(positions + self._longest_hit) > positions
        boundaries = np.flatnonzero(np.diff(is_hit, prepend=False))
        text_indices = self._text_at(boundaries[::2])
        spans = self._words.spans(
            boundaries[::2] - text_indices, boundaries[1::2] - 1 - text_indices
        )
        item_ids = [sorted(ids - {None}) for ids in self._item_ids]
        return (
            self._words.counts,
            ragged.row_sums(is_hit, self._text_starts),
            item_ids,
            spans,
        )

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text_starts, positions, "right") - 1


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left * 2**32 + right), 2**32)


def _join_on_phrase(
    phrase_texts: tuple[np.ndarray, np.ndarray],
    phrase_items: tuple[np.ndarray, np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Join (phrase, text) and (phrase, item) pairs on phrase, yielding (text, item) pairs."""
    phrases, texts = _distinct_pairs(*phrase_texts)
    item_phrases, items = _distinct_pairs(*phrase_items)
    starts = np.searchsorted(item_phrases, phrases)
    counts = np.bincount(item_phrases)[phrases]
    for chunk in ragged.chunk_slices(
        ragged.lengths_to_offsets(counts), PAIRS_PER_BATCH
    ):
        pairs = _distinct_pairs(
            np.repeat(texts[chunk], counts[chunk]),
            items[ragged.concat_ranges(starts[chunk], counts[chunk])],
        )
        yield from zip(*(column.tolist() for column in pairs))


def _read_item_batches(paths: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for path in paths:
        with storage.open_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(
                ITEMS_PER_BATCH, use_threads=False
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Search all texts for the items in `benchmark`, which must have `item_id` and `text` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. A word in a text is matched
    if it falls within any occurrence of a window. Adds these columns:

    - `n_words` and `n_hit`: total and matched word counts. Both are 0 for a null or empty text.
    - `item_ids`: distinct IDs of the matching items, as sorted strings. Items with a null ID still match words
      but aren't listed.
    - `hit_spans`: merged spans of matched words, as [`start`, `end`) code point offsets.
    - `contaminated`: true if at least one word, and at least `threshold_percent` percent of all words, matched.

    Every shard is searched for every window, so increase `shard_bytes` for a large benchmark. Building an index
    takes about 25 times `shard_bytes` of memory.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    item_paths = [unquote(uri) for uri in materialize(items_df).inputFiles()]

    def search_shard(texts: pa.Array) -> Columns:
        shard = _Shard(texts)
        for batch in _read_item_batches(item_paths):
            shard.search(batch, window_words)
        return shard.findings()

    result_df = with_computed_columns(
        docs, text_or_empty(text), search_shard, _OUTPUT_SCHEMA, shard_bytes
    )
    n_hit = F.col("n_hit")
    return result_df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words")),
    )


def remove_spans(text: str = "text", spans: str = "hit_spans") -> Column:
    """Return the text with the given spans removed, as an alternative to dropping the whole document."""
    starts = F.concat(F.array(F.lit(0)), F.col(spans)["end"])
    ends = F.concat(F.col(spans)["start"], F.array(F.length(text)))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(clean_segments, "")).otherwise(
        F.col(text)
    )
