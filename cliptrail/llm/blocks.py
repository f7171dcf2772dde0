"""Shared task utilities for splitting Arrow batches into size-bounded blocks and word arrays."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 2 << 20
ROW_OVERHEAD = 64
# Words are delimited by ASCII whitespace, or by any non-alphanumeric ASCII character.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_HASH_MULTIPLIER_A = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_B = np.uint64(0xBF58476D1CE4E5B9)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about `size` bytes in `column`, plus at most one oversized row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + ROW_OVERHEAD)
        for start, stop in pairwise(run_bounds(ends // size)):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(*(batch[key].to_numpy() for key in keys))[-2]
        if (
            last_group_start
            or pending
            and any(pending[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` for wide integers."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted distinct non-negative integer pairs as two columns, plus inverse indices."""
    low_bits = int(second.max(initial=0)).bit_length()
    row_bits = len(first).bit_length()
    keys = first.astype(np.int64) << low_bits | second
    if int(keys.max(initial=0)).bit_length() + row_bits > 63:
        keys, inverse = np.unique(keys, return_inverse=True)
    else:
        # Packing the row index into the key and sorting is several times faster than an argsort.
        keys <<= row_bits
        keys |= np.arange(len(keys))
        keys.sort()
        rows = keys & (1 << row_bits) - 1
        is_run_start = np.ones(len(keys), bool)
        keys >>= row_bits
        is_run_start[1:] = keys[1:] != keys[:-1]
        keys = keys.compress(is_run_start)
        inverse = np.empty(len(rows), np.int64)
        inverse[rows] = np.cumsum(is_run_start) - 1
    return keys >> low_bits, keys & (1 << low_bits) - 1, inverse


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a column without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from data and byte offsets. The inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of each sliding 8-byte window as one integer."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values *= _HASH_MULTIPLIER_B
    return values


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every window of `width` tokens by repeated window doubling."""
    if tokens.dtype == np.uint8 and width >= 8:
        hashes = sliding_uint64_view(tokens, "<u8")
        covered = 8
    else:
        hashes, covered = tokens.astype(np.uint64), 1
    hashes = mix(hashes * _HASH_MULTIPLIER_A)
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix(hashes[:-step] * _HASH_MULTIPLIER_A + hashes[step:])
        covered = covered + step
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block.

    The words of text i are `vocabulary[codes[bounds[i] : bounds[i + 1]]]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, pattern: str, lower: bool = True) -> "Words":
        """Tokenize texts with `WHITESPACE_WORD_PATTERN` or `PLAIN_WORD_PATTERN`.

        `lower` lowercases ASCII letters only.
        """
        data, text_offsets = flat_bytes(texts)
        raw, alphabet = data.tobytes(), bytes(range(256))
        separators = re.sub(pattern.encode(), b"", alphabet)
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in alphabet)), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = raw.translate(alphabet.lower() if lower else None, separators)
        encoded = binary_column(
            word_bytes, lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, text_offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), word_offsets, starts, ends
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.codes]
