"""Elias-Fano encoding of sorted integers, with vectorized search on the encoded data.

The low bits of each value are bit-packed and the high bits are unary-coded in a bitmap, for a total
of about 2 + log2(max_value / count) bits per value. Sparse queries locate bitmap positions through
sampled rank counts, while dense queries share a single scan.
"""

from collections.abc import Iterator

import numpy as np

from cliptrail.llm.blocks import lengths_to_bounds, sliding_uint64_view, run_bounds

_SEARCH_BATCH_SIZE = 1 << 14
_SWEEP_RANKS_PER_WORD = 2
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_BIT_OF_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").astype(np.uint8)


def encode(values: np.ndarray) -> list[np.ndarray]:
    """Encode a non-decreasing sequence into the arrays that `EliasFano` reads."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    unary = np.zeros((count + (max_value >> width) + 2 + 63) // 64 * 64, bool)
    unary[(values >> width) + np.arange(1, count + 1)] = True
    high = np.packbits(unary, bitorder="little").view("<u8")
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    low = np.packbits(np.unpackbits(value_bytes, 1, width, "little"), bitorder="little")
    ones = lengths_to_bounds(np.bitwise_count(high)).astype(np.uint32)
    return [
        np.array([count, width, max_value]),
        high,
        ones,
        np.append(low, np.zeros(8, np.uint8)),
    ]


class EliasFano:
    """Zero-copy view of an encoded sequence. Consumes the next four arrays from `arrays`."""

    def __init__(self, arrays: Iterator[np.ndarray]):
        self.count, self._width, self._largest = next(arrays).tolist()
        self._high = next(arrays)
        self._ones = next(arrays)
        self._zeros = 64 * np.arange(len(self._ones), dtype=np.uint32) - self._ones
        self._low_bytes = sliding_uint64_view(next(arrays), "<i8")

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            indices.ravel(), indices.size // _SEARCH_BATCH_SIZE + 1
        )
        return np.concatenate([*map(self._values, batches)]).reshape(indices.shape)

    def _values(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        batches = np.array_split(targets, len(targets) // _SEARCH_BATCH_SIZE + 1)
        return tuple(
            map(np.concatenate, zip(*map(self._successor, batches), strict=True))
        )

    def _successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        in_range = targets <= self._largest
        targets = np.minimum(targets, self._largest)
        high = targets >> self._width
        low = targets & (1 << self._width) - 1
        # Values with the same high bits lie between two consecutive zeros in the bitmap.
        run_offsets = run_bounds(high)
        high = high[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        start = np.repeat(self._select(high, ones=False) - high, run_lengths)
        end = np.repeat(self._select(high + 1, ones=False) - high - 1, run_lengths)
        for bit in reversed(range(int((end - start).max(initial=0)).bit_length())):
            rows = np.flatnonzero(start + (1 << bit) <= end)
            start[rows] += (self._low(start[rows] + (1 << bit) - 1) < low[rows]) << bit
        is_match = in_range & (start < end) & (self._low(start) == low)
        return np.where(in_range, start, self.count), is_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low_bytes[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1-bit (or 0-bit if not `ones`) at each zero-based rank."""
        prefix_counts = self._ones if ones else self._zeros
        rank_range = np.array(
            [ranks.min(initial=int(prefix_counts[-1])), ranks.max(initial=0)], np.uint32
        )
        first, last = np.searchsorted(prefix_counts, rank_range, "right") - 1
        if len(ranks) > _SWEEP_RANKS_PER_WORD * (last - first):
            words = (
                self._high[first : last + 1] if ones else ~self._high[first : last + 1]
            )
            bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            return 64 * first + np.flatnonzero(bits)[ranks - prefix_counts[first]]
        word_idx = np.searchsorted(prefix_counts, ranks.astype(np.uint32), "right") - 1
        word = self._high[word_idx] if ones else ~self._high[word_idx]
        rank = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            low_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = (rank >= low_popcount).view(np.uint8)
            rank -= low_popcount * in_upper_half
            offset += in_upper_half * half_width
            word >>= in_upper_half * half_width
        return 64 * word_idx + offset + _NTH_BIT_OF_BYTE[word.astype(np.uint8), rank]
