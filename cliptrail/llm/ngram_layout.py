"""Assign n-grams to model shards and serialize them for the shuffle."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from cliptrail.llm import blocks as B

Batches = Iterator[pa.RecordBatch]

_PACK_BATCH_SIZE = 1 << 12
_UNPACK_BATCH_BYTES = 1 << 15
_VARINT_PAYLOAD_MASKS = np.array([int.from_bytes(b"\x7f" * size) for size in range(9)])
_ID_LOOKUP_SIZE = 1 << 16


class ShardLayout:
    """Word counts and shard assignments derived from a histogram of (count, number of words).

    Word IDs are assigned by descending count, with the next ID reserved for unknown words. The
    histogram of N tokens has fewer than sqrt(2 N) rows, so it fits in each task's memory.

    N-grams are sharded by their penultimate word. Rare words share a shard of about `shard_tokens`
    tokens. More frequent words are split across shards, each covering a range of following words.
    """

    def __init__(self, histogram: Sequence[tuple[int, int]], shard_tokens: int):
        counts, num_words = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
        )
        self._counts = np.append(counts, 0)
        self._first_ids = B.lengths_to_bounds(num_words)
        self._masses = B.lengths_to_bounds(counts * num_words)
        self.shard_tokens = shard_tokens
        self.unknown, self.tokens = int(self._first_ids[-1]), int(self._masses[-1])
        frequent_counts = np.repeat(counts, num_words * (counts > shard_tokens))
        num_slices = -(-frequent_counts // shard_tokens)
        self.sliced_words = len(frequent_counts)
        self._first_shards = B.lengths_to_bounds(num_slices)
        self._frequent_mass = int(frequent_counts.sum())
        self._slice_widths = np.append(self.tokens // num_slices + 1, self.tokens + 1)
        self._first_steps = B.owners(
            np.minimum(self._first_ids, _ID_LOOKUP_SIZE)
        ).astype(np.uint16)

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[self._steps(ids)]

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities over the vocabulary plus the unknown word."""
        return (self.count(ids) + 1) / (self.tokens + self.unknown + 1)

    def shards(
        self, ids: np.ndarray, prev_idx: np.ndarray, last_idx: np.ndarray
    ) -> np.ndarray:
        """Return the shard of each n-gram ending in the words `ids[prev_idx]` and `ids[last_idx]`."""
        token_offsets = self._mass_before(ids)
        clipped_ids = np.minimum(ids, len(self._first_shards) - 1)
        base_shards = (
            np.maximum(token_offsets - self._frequent_mass, 0) // self.shard_tokens
        )
        base_shards += self._first_shards[clipped_ids]
        return (
            base_shards[prev_idx]
            + token_offsets[last_idx] // self._slice_widths[clipped_ids][prev_idx]
        )

    def is_slice(self, shard: int) -> bool:
        """Return whether the shard belongs to a frequent word that is split across shards."""
        return shard < self._first_shards[-1]

    def least_words(self, shards: np.ndarray | int) -> np.ndarray:
        """Return a close lower bound on the penultimate word IDs in each shard."""
        token_offsets = (
            self._frequent_mass
            + (shards - self._first_shards[-1]).clip(0) * self.shard_tokens
        )
        bins = np.searchsorted(self._masses, token_offsets, "right") - 1
        rare_ids = self._first_ids[bins] + (
            token_offsets - self._masses[bins]
        ) // self._counts[bins].clip(1)
        frequent_ids = np.searchsorted(self._first_shards, shards, "right") - 1
        return np.where(frequent_ids < self.sliced_words, frequent_ids, rare_ids)

    def _steps(self, ids: np.ndarray) -> np.ndarray:
        """Find each ID's histogram bin by table lookup for frequent words, otherwise binary search."""
        bins = np.append(self._first_steps, 0).take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= len(self._first_steps))
        bins[rare_idx] = np.searchsorted(self._first_ids, ids[rare_idx], "right") - 1
        return bins

    def _mass_before(self, ids: np.ndarray) -> np.ndarray:
        bins = self._steps(ids)
        return self._masses[bins] + (ids - self._first_ids[bins]) * self._counts[bins]


def repartition_by_shard(
    df: DataFrame, num_partitions: int, shard_id: Column, *sort_cols: str
) -> DataFrame:
    """Assign shards to partitions round-robin by `shard_id` and sort within each partition.

    Shard IDs are contiguous and shards are similar in size, so this has less skew than hashing.
    """
    partitioned_df = df.repartitionById(
        num_partitions, (shard_id % num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions(*sort_cols)


def argsort_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort rows by shard, and each shard's bounds in that order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    return order, B.run_bounds(shards[order])


def iter_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group batches already sorted by `key` into (key value, batch slices) pairs."""
    slices = (
        (batch[key][start].as_py(), batch.slice(start, stop - start))
        for batch in batches
        for start, stop in pairwise(B.run_bounds(batch[key].to_numpy()))
    )
    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(slices, itemgetter(0))
    )


def pack(columns: Sequence[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Encode rows of integers in [0, 2^56) as base-128 varints, one binary value per row range."""
    chunks = [np.empty(0, np.uint8)]
    row_sizes = [np.empty(0, np.int64)]
    for start in range(0, bounds[-1], _PACK_BATCH_SIZE):
        values = np.column_stack(
            [c[start : start + _PACK_BATCH_SIZE] for c in columns]
        ).ravel()
        sizes = np.ones(len(values), np.uint8)
        bit_width = int(values.max()).bit_length()
        values = values.astype(np.uint32 if bit_width <= 32 else np.uint64)
        for bits in range(7, bit_width, 7):
            sizes += (values >= 1 << bits).view(np.uint8)
        offsets = B.lengths_to_bounds(sizes)
        chunk = np.empty(offsets[-1] + 9, np.uint8)
        # Bytes written past a short varint's end are overwritten by earlier bytes of later values.
        for byte in reversed(range(sizes.max())):
            continuation_bits = (sizes > byte + 1).view(np.uint8) << 7
            chunk[byte:][offsets[:-1]] = (values >> 7 * byte).astype(
                np.uint8
            ) | continuation_bits
        chunks.append(chunk[: offsets[-1]])
        row_sizes.append(np.diff(offsets[:: len(columns)]))
    return B.binary_column(
        np.concatenate(chunks), B.lengths_to_bounds(np.concatenate(row_sizes))[bounds]
    )


def unpack(packed: pa.Array, num_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into `num_columns` columns and their row range bounds."""
    data, bounds = B.flat_bytes(packed)
    is_last_byte = data < 128
    chunks = [np.empty(0, np.int64)]
    start = 0
    int64_view = B.sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)), "<i8")
    while start < len(data):
        ends = np.flatnonzero(is_last_byte[start : start + _UNPACK_BATCH_BYTES]) + (
            start + 1
        )
        sizes = np.diff(ends, prepend=start)
        start = ends[-1]
        payloads, max_size = int64_view[ends - sizes] & _VARINT_PAYLOAD_MASKS[
            sizes
        ], int(sizes.max())
        payloads = payloads.astype(np.uint32) if max_size <= 4 else payloads
        chunks.append(
            sum(payloads >> byte & 127 << 7 * byte for byte in range(max_size))
        )
    counts = [
        np.count_nonzero(is_last_byte[first:stop])
        for first, stop in pairwise(bounds.tolist())
    ]
    return (
        np.concatenate(chunks).reshape(-1, num_columns).T,
        B.lengths_to_bounds(counts) // num_columns,
    )
