"""Top-k search within one shard using the Best Position Algorithm (Akbarinia et al., VLDB 2007).

Scoring a document marks its position as seen in every posting list. A list's best position is the
end of its contiguous prefix of seen positions, which can extend well past the last direct access.
The sum of the impacts just after the best positions is an upper bound on any unseen score.
"""

from typing import NamedTuple

import numpy as np

from cliptrail.llm import blocks as B

_LOOKUP_BATCH_SIZE = 1 << 20


class SearchResult(NamedTuple):
    """Top documents sorted by descending score and then row, plus the number of documents scored."""

    rows: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Per-term posting lists sorted by descending impact, with random access by row.

    The input postings for term t are `rows[offsets[t] : offsets[t + 1]]`, in ascending order.
    """

    def __init__(self, offsets: np.ndarray, rows: np.ndarray, impacts: np.ndarray):
        terms = B.owners(offsets)
        order = np.lexsort((-impacts, terms))
        self._bounds = offsets
        self._rows = rows[order]
        self._impacts = impacts[order]
        self._documents = int(rows.max(initial=0)) + 1
        self._keys = np.append(terms * self._documents + rows, -1)
        self._places = np.empty(len(rows), np.int64)
        self._places[order] = np.arange(len(rows))

    def top(
        self, terms: np.ndarray, count: int, other_scores: np.ndarray, step: int = 4
    ) -> SearchResult:
        """Return the top `count` documents with a positive score for the given distinct terms.

        `other_scores` holds scores from other shards; a document that scores below `count` of them
        is excluded. Each pass makes `step` direct accesses after every best position, then grows
        the step by 50%. The search stops only when the threshold is strictly below the cutoff
        score, so all ties at the cutoff are considered.
        """
        starts = self._bounds[terms]
        ends = self._bounds[terms + 1]
        # Each list ends with a sentinel that is never marked, terminating its seen prefix.
        seen_offsets = B.lengths_to_bounds(ends - starts + 1)
        seen = np.zeros(seen_offsets[-1], bool)
        shifts = seen_offsets[:-1] - starts
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        cursors = starts.copy()
        while True:
            all_scores = np.concatenate([other_scores, scores])
            cutoff = (
                max(np.partition(all_scores, -count)[-count], 1)
                if len(all_scores) >= count
                else 1
            )
            active = np.flatnonzero(cursors < ends)
            if self._impacts[cursors[active]].sum() < cutoff:
                break
            read_counts = np.minimum(ends - cursors, step)
            positions = B.concat_ranges(cursors, read_counts)
            new_rows = B.distinct(
                self._rows[positions[~seen[positions + np.repeat(shifts, read_counts)]]]
            )
            # Skip exhausted lists, which cannot contain any of the new documents.
            new_scores = self._score(new_rows, terms[active], shifts[active], seen)
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            cursors[active] += [
                seen[start:].argmin() for start in (cursors + shifts)[active].tolist()
            ]
            step += step // 2
        candidates = np.flatnonzero(scores >= cutoff)
        top_indices = candidates[
            np.lexsort((rows[candidates], -scores[candidates]))[:count]
        ]
        return SearchResult(rows[top_indices], scores[top_indices], len(rows))

    def _score(
        self, rows: np.ndarray, terms: np.ndarray, shifts: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Sum each document's impacts across the posting lists and mark its positions as seen."""
        scores = np.zeros(len(rows), np.int64)
        batch_size = _LOOKUP_BATCH_SIZE // len(rows) + 1
        for start in range(0, len(terms), batch_size):
            keys = terms[start : start + batch_size, None] * self._documents + rows
            postings = np.searchsorted(self._keys[:-1], keys)
            term_idx, row_idx = np.nonzero(self._keys[postings] == keys)
            positions = self._places[postings[term_idx, row_idx]]
            seen[positions + shifts[start + term_idx]] = True
            np.add.at(scores, row_idx, self._impacts[positions])
        return scores
