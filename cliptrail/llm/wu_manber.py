"""Wu-Manber multi-pattern search (1994) over word ids, vectorized across many cursors."""

from typing import NamedTuple

import numpy as np

from cliptrail.llm.blocks import mix

_LANE = 256
_BLOCK = 2


class Tables(NamedTuple):
    """The shift table, indexed by block hash, and the pattern `rows`, sorted by hash `keys`."""

    shifts: np.ndarray
    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray, rows: np.ndarray) -> "Tables":
        """Build the lookup tables for `patterns[rows]`."""
        selected = patterns[rows]
        length = patterns.shape[1]
        block_size = min(_BLOCK, length)
        bits = min(max((4 * selected.size).bit_length(), 10), 24)
        shifts = np.full(1 << bits, min(length - block_size + 1, 255), np.uint8)
        # Later positions in a pattern have smaller shifts, so overwriting keeps the minimum.
        for end in range(block_size, length + 1):
            shifts[_slots(selected[:, end - block_size : end], bits)] = min(
                length - end, 255
            )
        keys = _keys(selected, bits)
        order = np.argsort(keys)
        return cls(shifts, keys[order], rows[order].astype(np.int32))


class Matcher:
    """Searches for the rows of `patterns`, which are distinct, equal-length word id sequences.

    If `tables` is given, only the rows it indexes are matched. This lets `patterns` be a sliding
    window view of a text, so overlapping patterns use no more memory than the text itself.
    """

    def __init__(self, patterns: np.ndarray, tables: Tables | None = None):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._tables = tables or Tables.of(patterns, np.arange(len(patterns)))
        self._bits = len(self._tables.shifts).bit_length() - 1

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of all matches, including overlapping ones."""
        starts = self._unskipped(words) - self.length
        windows = words[starts[:, None] + np.arange(self.length)]
        keys = _keys(windows, self._bits)
        probes, ends = (
            self._tables.keys.searchsorted(keys, side) for side in ("left", "right")
        )
        matches = np.full(len(starts), -1)
        pending = np.flatnonzero(probes < ends)
        while len(pending):
            pattern_ids = self._tables.rows[probes[pending]]
            is_match = (windows[pending] == self.patterns[pattern_ids]).all(axis=1)
            matches[pending[is_match]] = pattern_ids[is_match]
            probes[pending] += 1
            pending = pending[~is_match & (probes[pending] < ends[pending])]
        return starts[matches >= 0], matches[matches >= 0]

    def _unskipped(self, words: np.ndarray) -> np.ndarray:
        """Return the end offsets of windows with a zero shift. Each cursor scans `_LANE` offsets."""
        cursors = np.arange(self.length, len(words) + 1, _LANE)
        limits = np.minimum(cursors + _LANE, len(words) + 1)
        candidates = [cursors[:0]]
        last_block = np.arange(-min(_BLOCK, self.length), 0)
        while len(cursors):
            shifts = self._tables.shifts[
                _slots(words[cursors[:, None] + last_block], self._bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)


def _slots(blocks: np.ndarray, bits: int) -> np.ndarray:
    return _hash_rows(blocks) >> np.uint64(64 - bits)


def _keys(windows: np.ndarray, bits: int) -> np.ndarray:
    """Build lookup keys from the last block's bucket and a prefix hash that narrows the bucket."""
    bucket = _slots(windows[:, -_BLOCK:], bits)
    return bucket << np.uint64(32) | _hash_rows(windows[:, :-_BLOCK]) >> np.uint64(32)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix(hashes + column.astype(np.uint64))
    return hashes
