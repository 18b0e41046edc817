"""An FM-index over a sequence of integer symbols, with every operation vectorised across queries.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). For the level-wise
wavelet tree layout, see Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

from lodgemart.llm import ragged

SAMPLE_INTERVAL = 16


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = ragged.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        shifted = self._words[word_indices] << (63 - (positions & 63)).astype(np.uint64)
        bits = (shifted >> np.uint64(63)).astype(np.int64)
        return bits, self._ones_before[word_indices] + np.bitwise_count(shifted) - bits


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit, each level stably partitioned by the previous one.

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol. Descending from
    position i with symbol c therefore ends at the number of smaller symbols plus the rank of c before i.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to a leaf using the given symbol, or by default the symbol at that position."""
        for level, bit_vector in enumerate(self._levels):
            bits, ranks = bit_vector.probe(positions)
            goes_right = bits if symbols is None else symbols >> level & 1
            positions = np.where(
                goes_right, bit_vector.zeros + ranks, positions - ranks
            )
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The input must end with a sentinel 0 that occurs nowhere else.

    The first pass sorts by as many symbols as fit in an int64; later passes sort only the suffixes still tied.
    """
    size = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: size - offset] |= symbols[offset:]

    order = np.arange(size, dtype=np.int32)
    rank = np.empty(size, np.int32)
    tied = np.arange(size, dtype=np.int32)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied][sort_indices]
        is_run_start = ragged.run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FmIndex:
    """A phrase search index over positive symbols. Stores the Burrows-Wheeler transform instead of the sequence."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SAMPLE_INTERVAL
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_interval == 0
        self._size, self._largest = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each slice of `symbols`, returning its first suffix array row and match count."""
        bounds = np.stack(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._size)]
        )
        active, match_length = np.flatnonzero(lengths), 0
        while len(active):
            match_length += 1
            symbol = symbols[starts[active] + lengths[active] - match_length]
            is_known = (symbol > 0) & (symbol <= self._largest)
            bounds[:, active] = low, high = (
                self._transform.descend(bounds[:, active], symbol) * is_known
            )
            active = active[(low < high) & (lengths[active] > match_length)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_indices = self._is_sampled.probe(rows)
            found = is_sampled == 1
            positions[pending[found]] = self._samples[sample_indices[found]] + steps
            rows = self._transform.descend(rows[~found])
            pending = pending[~found]
            steps = steps + 1
        return positions
