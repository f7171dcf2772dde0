"""NumPy routines for substring deduplication: bucketing suffixes and sorting each bucket."""

from typing import NamedTuple

import numpy as np

from cliptrail.llm.blocks import (
    distinct,
    sliding_uint64_view,
    rolling_hashes,
    run_bounds,
)

_SEGMENT = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MAX_MERGE_LENGTH = 1024
MAX_WINDOW = 1 << 20


class Runs(NamedTuple):
    """Runs of consecutive windows in the same bucket. `start` is an offset within the text."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    anchors: np.ndarray


def bucket_runs(
    tokens: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> Runs:
    """Bucket every sliding window of every text by its anchor (minimizer).

    The anchor is the n-gram of `anchor` tokens with the smallest hash in the window. Identical
    windows share an anchor, as do most adjacent windows. `anchors` is the number of anchor
    positions in a run, which exceeds one if the text is periodic.
    """
    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    if not (stops > bounds[:-1]).any():
        return Runs(*[np.empty(0, np.int64)] * 5)
    run_starts, buckets = _anchor_changes(tokens, window, anchor)
    merged_starts = run_starts[
        run_bounds(buckets, run_starts // _MAX_MERGE_LENGTH)[:-1]
    ]
    splits = distinct(np.concatenate([merged_starts, bounds, stops]))
    text_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < stops[text_idx]
    text_idx = text_idx[in_bounds]
    start = splits[:-1][in_bounds]
    stop = splits[1:][in_bounds]
    first_run = np.searchsorted(run_starts, start, "right") - 1
    anchor_counts = np.searchsorted(run_starts, stop) - first_run
    return Runs(
        text_idx,
        start - bounds[text_idx],
        stop - start,
        buckets[first_run].view(np.int64),
        anchor_counts,
    )


def _anchor_changes(
    tokens: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and each new anchor's hash."""
    segment_results = []
    num_candidates = window - anchor + 1
    for offset in range(0, len(tokens) - window + 1, _SEGMENT):
        hashes = rolling_hashes(tokens[offset : offset + _SEGMENT + window - 1], anchor)
        # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = run_bounds(minima)[:-1]
        positions = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        segment_results.append(
            (run_starts + offset, positions + offset, hashes[positions])
        )
    run_starts, positions, buckets = map(
        np.concatenate, zip(*segment_results, strict=True)
    )
    change_idx = run_bounds(positions)[:-1]
    return run_starts[change_idx], buckets[change_idx]


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort suffixes of `data` by their first `depth` bytes and return the offsets of ties.

    `starts` must be grouped by bucket. Each pass sorts and splits the groups by their next 8-byte
    digit, most significant first. A suffix in a singleton group is fully sorted and is dropped.
    The suffixes that remain after the last digit are exactly the duplicate windows.
    """
    digits = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]), ">u8")
    starts, is_group_start = starts.copy(), np.zeros(len(starts), bool)
    is_group_start[run_bounds(buckets)[:-1]] = True
    for offset in range(0, depth, 8):
        digit = digits[offset:][starts] >> np.uint64(8 * max(offset + 8 - depth, 0))
        splits = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if len(splits):
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            unsorted_idx = np.flatnonzero(needs_sort[group_ids])
            order = unsorted_idx[
                np.lexsort((digit[unsorted_idx], group_ids[unsorted_idx]))
            ]
            starts[unsorted_idx], digit[unsorted_idx] = starts[order], digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[is_tied]
        is_group_start = is_group_start[is_tied]
    return starts
