"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lodgemart.llm import ragged

WHITESPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_ASCII_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Word indices are global across the batch."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    separators: bytes

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> Words:
        """Split texts into words: maximal runs of bytes that contain none of the ASCII `separators`."""
        data, text_offsets = ragged.from_strings(texts)
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            separators,
        )

    @property
    def verbatim(self) -> pa.Array:
        """The words in their original case."""
        return self._spelled(None)

    @property
    def lowered(self) -> pa.Array:
        """The words with ASCII letters lowercased."""
        return self._spelled(_ASCII_LOWER)

    def _spelled(self, translation_table: bytes | None) -> pa.Array:
        word_bytes = self.data.translate(translation_table, self.separators)
        return ragged.to_strings(
            word_bytes, ragged.lengths_to_offsets(self.ends - self.starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and length of each sliding window of `size` words, and the window count per text.

        A text with at least one word but fewer than `size` yields a single window.
        """
        lengths = np.minimum(self.counts, size)
        window_counts = self.counts - lengths + (lengths > 0)
        return (
            ragged.concat_ranges(self.offsets[:-1], window_counts),
            np.repeat(lengths, window_counts),
            window_counts,
        )

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray, **fields: pa.Array
    ) -> pa.Array:
        """Convert ascending word ranges to per-text lists of zero-based `start` and `end` code point offsets."""
        text_indices = self.text_of(first_words)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_start, start, end = (
            byte_offset - np.searchsorted(continuation_offsets, byte_offset)
            for byte_offset in (
                self.text_offsets[text_indices],
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        columns = {
            "start": pa.array(start - text_start, pa.int32()),
            "end": pa.array(end - text_start, pa.int32()),
            **fields,
        }
        span_counts = np.bincount(text_indices, minlength=len(self.counts))
        return ragged.to_lists(
            pa.record_batch(columns).to_struct_array(),
            ragged.lengths_to_offsets(span_counts),
        )
