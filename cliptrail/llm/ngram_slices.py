"""Compute global context counts for frequent words whose continuations span multiple slices.

Each slice computes partial counts for its contexts. These are merged in the context's owner shard,
which is the shard that scores the context's last word, and the sums are sent back to the slices.

A slice cannot know the backoff weight of a context that has no continuation in that slice. The
owner shard therefore stores the weight and adds it to a document's score one token early, which
avoids an extra message.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from cliptrail.llm import blocks as B
from cliptrail.llm.ngram_layout import ShardLayout

# A partial count record holds a context's words in reverse order, then its length, slice,
# slice-local ID, total count and number of distinct continuations. A sum record has the same
# fields except for the words and the slice.
PARTIAL_COUNT_FIELDS = 5
SUM_FIELDS = 4


def count_slice_contexts(
    layout: ShardLayout, shard: int, grams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    """Yield the owner shards and partial counts of a slice's contexts for each context length."""
    for length, context_ids in enumerate(_iter_context_ids(grams), 1):
        words = grams[1:, _representative_rows(context_ids)]
        words[length:] = 0
        local_ids = np.arange(words.shape[1])
        bigram_words = np.concatenate([words[min(length, 2) - 1], words[0]])
        total = np.bincount(context_ids, counts).astype(np.int64)
        num_continuations = np.bincount(B.distinct_pairs(context_ids, grams[0])[0])
        fields = np.broadcast_arrays(length, shard, local_ids, total, num_continuations)
        yield layout.shards(bigram_words, local_ids, local_ids + len(local_ids)), [
            *words,
            *fields,
        ]


def merge_partial_counts(
    partial_counts: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Aggregate partial counts by context.

    Return the slice and sum record for each input record, and the distinct contexts as
    (words, length, total count, distinct continuations).
    """
    *words, length, shard, local_ids, total, num_continuations = partial_counts
    context_ids = reduce(
        lambda acc, column: B.distinct_pairs(acc, column)[2], words, length
    )
    sums = [
        np.bincount(context_ids, column).astype(np.int64)
        for column in (total, num_continuations)
    ]
    contexts = np.vstack(
        [partial_counts[: len(words) + 1, _representative_rows(context_ids)], *sums]
    )
    return (
        shard,
        [length, local_ids, *(column[context_ids] for column in sums)],
        contexts,
    )


def global_context_counts(grams: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each n-gram's context total and distinct continuation count, per context length."""
    levels = []
    for length, context_ids in enumerate(_iter_context_ids(grams), 1):
        level_sums = sums[:, sums[0] == length]
        levels.append(level_sums[2:, _representative_rows(level_sums[1])[context_ids]])
    return np.array(levels)


def backoff_weights(contexts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Compute backoff weights from records ending in (length, total, distinct continuations)."""
    length, total, num_continuations = contexts[-3:]
    return np.asarray(discounts)[length - 1] * num_continuations / total


def _iter_context_ids(grams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each n-gram's context ID per context length. A slice's contexts share one last word."""
    yield (context_ids := np.zeros(grams.shape[1], np.int64))
    for context_words in grams[2:]:
        yield (context_ids := B.distinct_pairs(context_ids, context_words)[2])


def _representative_rows(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of one row from each group."""
    row_indices = np.empty(group_ids.max() + 1, np.int64)
    row_indices[group_ids] = np.arange(len(group_ids))
    return row_indices
