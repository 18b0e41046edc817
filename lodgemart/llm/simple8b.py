"""Vectorised Simple-8b integer encoding (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top 4 bits of each word select the count and bit width of the values packed into the other 60. Values are
encoded in word-aligned blocks, so each block can be decoded independently and all blocks are processed in lockstep.

Selector 0 is the escape for a value wider than 60 bits: its word stores only the top 4 bits of the single value
in the next word. Every word is therefore self-describing.
"""

from __future__ import annotations

import numpy as np

from lodgemart.llm import ragged

# Values per word and bits per value for selectors 0 to 15.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)
ESCAPE, SINGLE = 0, 15

_PAYLOAD_BITS = np.uint64(60)
_UINT16_BIT_WIDTHS = np.frexp(np.arange(2**16))[1].astype(np.uint8)


def _layout(selector: int) -> tuple[np.ndarray, np.uint64]:
    """Return the bit shift of each value in a word and the bit mask for a single value."""
    return np.arange(COUNTS[selector], dtype=np.uint64) * WIDTHS[selector], np.uint64(
        2 ** int(WIDTHS[selector]) - 1
    )


def _bit_widths(values: np.ndarray) -> np.ndarray:
    widths = _UINT16_BIT_WIDTHS[values.astype(np.uint16)]
    wide_indices = np.flatnonzero(values >= 2**16)
    if len(wide_indices):
        widths[wide_indices] = 16 + _bit_widths(values[wide_indices] >> np.uint64(16))
    return widths


def _greedy_selectors(widths: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    blocks = np.pad(
        widths, (0, -len(widths) % block_size), constant_values=255
    ).reshape(-1, block_size)
    selectors = np.full(blocks.shape, SINGLE, np.uint8)
    max_widths = blocks
    window_size = 1
    for selector in range(SINGLE - 1, ESCAPE, -1):
        # Sliding-window maximum: two overlapping windows of the previous size cover one of the current size.
        step = COUNTS[selector] - window_size
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        window_size = COUNTS[selector]
        selectors[:, : max_widths.shape[1]] -= max_widths <= WIDTHS[selector]
    return selectors.ravel()[: len(widths)]


def encode(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers of up to 64 bits and return the packed words and the word count per block."""
    values = values.astype(np.uint64)
    widths = _bit_widths(values)
    best_selectors = _greedy_selectors(widths, block_size)
    is_word_start = np.zeros(len(values), bool)
    cursors = np.arange(0, len(values), block_size)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % block_size != 0) & (cursors < len(values))]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices, (shifts, mask) = np.flatnonzero(selectors == selector), _layout(
            selector
        )
        slots = values[starts[word_indices] + np.arange(len(shifts))[:, None]] & mask
        words[word_indices] |= np.bitwise_or.reduce(slots << shifts[:, None])

    escape_indices = np.flatnonzero(widths[starts] > _PAYLOAD_BITS)
    words = np.insert(
        words, escape_indices, values[starts[escape_indices]] >> _PAYLOAD_BITS
    )
    return words, np.bincount(np.append(starts, starts[escape_indices]) // block_size)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the values from any number of complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.intp)
    offsets = ragged.lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices, (shifts, mask) = np.flatnonzero(selectors == selector), _layout(
            selector
        )
        values[offsets[word_indices] + np.arange(len(shifts))[:, None]] = (
            words[word_indices] >> shifts[:, None] & mask
        )
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[offsets[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values
