"""Store one shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

Contexts are paths from the root in reverse word order, and each lists its observed continuations.
Backoff weights and probabilities are quantized to one byte each. A shard is a single Arrow file
that is memory-mapped and searched in place.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from cliptrail.llm import blocks as B
from cliptrail.llm import elias_fano, files

QUANTIZATION_STEPS = 255


def write_trie(
    uri: str,
    grams: np.ndarray,
    counts: np.ndarray,
    unigram_probs: np.ndarray,
    discounts: Sequence[float],
    global_counts: np.ndarray | None = None,
) -> None:
    """Smooth n-gram counts with interpolated absolute discounting and write the resulting trie.

    `grams[0]` holds the predicted words, `grams[k]` the words k positions earlier, and
    `unigram_probs` each predicted word's unigram probability. An n-gram whose count is fully
    discounted has exactly its backoff probability, so it is pruned.

    A slice holds only some continuations of its contexts, so it is smoothed with `global_counts`.
    It stores probabilities divided by the contexts' backoff weights, which are stored separately.
    """
    arrays = []
    node = np.zeros(len(counts), np.int64)
    probability = unigram_probs
    parent_count, external_backoff = 1, np.ones(1)
    for depth, discount in enumerate(discounts, 1):
        parents, context_words, node = _edges(node, grams[depth])
        context, word, entry = B.distinct_pairs(node, grams[0])
        entry_counts = np.bincount(entry, counts)
        if global_counts is None:
            total = np.bincount(context, entry_counts)
            backoff = discount * np.bincount(context) / total
        else:
            total, num_continuations = np.empty((2, len(parents)))
            total[node], num_continuations[node] = global_counts[0]
            external_backoff = (
                external_backoff[parents] * discount * num_continuations / total
            )
            total = total * external_backoff
            backoff = np.ones(len(parents))
        smoothed = np.empty(len(entry_counts))
        smoothed[entry] = probability
        smoothed = (entry_counts - discount) / total[context] + backoff[
            context
        ] * smoothed
        entry_mask = entry_counts > discount
        context_mask = np.bincount(context, entry_mask) > 0
        compact_ids = np.cumsum(context_mask) - 1
        arrays += _TrieLevel.encode(
            parent_count,
            parents[context_mask],
            context_words[context_mask],
            backoff[context_mask],
        )
        parent_count = int(context_mask.sum())
        arrays += _TrieLevel.encode(
            parent_count,
            compact_ids[context[entry_mask]],
            word[entry_mask],
            smoothed[entry_mask],
        )
        if depth == len(discounts):
            break
        active = slice(None) if context_mask.all() else context_mask[node]
        grams, counts = grams[:, active], counts[active]
        node = compact_ids[node[active]]
        probability = smoothed[entry[active]]
        if global_counts is not None:
            global_counts = global_counts[1:, :, active]
            external_backoff = external_backoff[context_mask]
    files.write_arrays(uri, arrays)


def write_weights(
    uri: str, words: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> None:
    """Write a context-only trie of backoff weights, where context i is `words[:lengths[i], i]`."""
    arrays = []
    node = np.zeros(len(lengths), np.int64)
    parent_count = 1
    for depth in range(len(words)):
        parents, context_words, node = B.distinct_pairs(node, words[depth])
        values = np.ones(len(parents))
        is_longer = lengths > depth + 1
        values[node[~is_longer]] = weights[~is_longer]
        arrays += _TrieLevel.encode(parent_count, parents, context_words, values)
        words = words[:, is_longer]
        lengths = lengths[is_longer]
        weights = weights[is_longer]
        node, parent_count = node[is_longer], len(parents)
    files.write_arrays(uri, arrays)


class BackoffWeights:
    """Memory-mapped backoff weights for contexts of up to `depth` words."""

    def __init__(self, uri: str, depth: int):
        arrays = (array.to_numpy() for array in files.mmap_arrays(uri))
        self._levels = [_TrieLevel(arrays) for _ in range(depth)]

    def log_weights(self, grams: Sequence[np.ndarray]) -> np.ndarray:
        """For each n-gram, sum the log10 weights of the stored contexts that are its suffixes."""
        num_grams = len(grams[0])
        sums = np.zeros(num_grams)
        rows = np.arange(num_grams)
        node = np.zeros(num_grams, np.int64)
        for depth, contexts in enumerate(self._levels):
            node = contexts.find(node, grams[depth][rows])
            rows, node = rows[node >= 0], node[node >= 0]
            sums[rows] += contexts.values(node)
        return sums


class Trie:
    """A memory-mapped shard with contexts of up to `depth` words."""

    def __init__(self, uri: str, depth: int):
        arrays = (array.to_numpy() for array in files.mmap_arrays(uri))
        self._levels = [(_TrieLevel(arrays), _TrieLevel(arrays)) for _ in range(depth)]

    def log_probabilities(
        self, grams: np.ndarray, unigram_scores: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each n-gram's last word.

        The lookup starts at the longest stored context and backs off to shorter ones.
        `unigram_scores` holds each word's log10 unigram probability.
        """
        rows = np.arange(len(unigram_scores))
        node = np.zeros(len(unigram_scores), np.int64)
        paths = []
        for depth, (contexts, _) in enumerate(self._levels, 1):
            node = contexts.find(node, grams[depth][rows])
            matched = np.flatnonzero(node >= 0)
            rows, node = rows[matched], node[matched]
            paths.append((rows, node))
        scores = np.zeros(len(unigram_scores))
        missing = np.ones(len(unigram_scores), bool)
        for contexts, continuations in reversed(self._levels):
            rows, node = paths.pop()
            unresolved = np.flatnonzero(missing[rows])
            rows, node = rows[unresolved], node[unresolved]
            entry = continuations.find(node, grams[0][rows])
            values = contexts.values(node)
            found = np.flatnonzero(entry >= 0)
            values[found] = continuations.values(entry[found])
            scores[rows] += values
            missing[rows] = entry < 0
        return scores + missing * unigram_scores


class _TrieLevel:
    """One trie level: pointers to each parent's child range, and a word ID and value per child.

    Word IDs are offset by the last value of the previous range, so the entire level forms one
    ascending sequence.
    """

    def __init__(self, arrays: Iterator[np.ndarray]):
        self._pointers = elias_fano.EliasFano(arrays)
        self._words = elias_fano.EliasFano(arrays)
        self._codebook = next(arrays)
        self._codes = next(arrays)

    @staticmethod
    def encode(
        parent_count: int, parents: np.ndarray, words: np.ndarray, values: np.ndarray
    ) -> list:
        pointers = B.lengths_to_bounds(np.bincount(parents, minlength=parent_count))
        widths = np.append(0, words + 1)[pointers[1:]] * (np.diff(pointers) > 0)
        log_values = np.log10(values)
        max_log = log_values.max(initial=0)
        step = (log_values.min(initial=-1e-9) - max_log) / QUANTIZATION_STEPS
        return [
            *elias_fano.encode(pointers),
            *elias_fano.encode(B.lengths_to_bounds(widths)[parents] + words),
            max_log + np.arange(QUANTIZATION_STEPS + 1) * step,
            np.rint((log_values - max_log) / step).astype(np.uint8),
        ]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or -1 if there is no match."""
        if not self._words.count:
            return np.full(len(words), -1)
        parents, words, inverse = _edges(parents, words)
        runs = B.run_bounds(parents)
        nodes = parents[runs[:-1]]
        run_ids = B.owners(runs)
        start, stop = self._pointers[np.column_stack([nodes, nodes + 1])].T
        boundary_indices = np.column_stack([start - 1, start]).clip(
            0, self._words.count - 1
        )
        prev_key, min_key = self._words[boundary_indices].T
        targets = np.where(start > 0, prev_key + 1, 0)[run_ids] + words
        child = np.where(
            (targets == min_key[run_ids]) & (start < stop)[run_ids], start[run_ids], -1
        )
        # Most nodes have a single child and need no successor search.
        to_search = np.flatnonzero(
            (targets > min_key[run_ids]) & (start + 1 < stop)[run_ids]
        )
        positions, is_match = self._words.successor(targets[to_search])
        child[to_search] = np.where(
            is_match & (positions < stop[run_ids[to_search]]), positions, -1
        )
        return child[inverse]

    def values(self, children: np.ndarray) -> np.ndarray:
        return self._codebook[self._codes[children]]


def _edges(parents: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute `distinct_pairs`, skipping the sort at the root if word IDs span a narrow range."""
    if not len(words) or parents.any() or np.ptp(words) > 2 * len(words):
        return B.distinct_pairs(parents, words)
    offsets = words - words.min()
    edge_ids = np.bincount(offsets)
    distinct_offsets = np.flatnonzero(edge_ids)
    edge_ids[distinct_offsets] = np.arange(len(distinct_offsets))
    return (
        np.zeros_like(distinct_offsets),
        distinct_offsets + words.min(),
        edge_ids[offsets],
    )
