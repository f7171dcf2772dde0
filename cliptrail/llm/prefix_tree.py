"""Jaccard similarity join for one tile of sets, using a trie of sorted sets with length pruning."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np

from cliptrail.llm import blocks as B

_MAX_MARKS_PER_BATCH = 1 << 24


@dataclass
class _Node:
    """A trie node for sets with a common prefix. `label` is the part after the parent's prefix."""

    label: np.ndarray
    longest_rest: int
    smallest_size: int
    member: int
    in_one_class: bool
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of the `stored` sets, with union-find to track connected components.

    `paths[i]` holds the ranks of set i's elements in ascending order. It may omit elements that
    are unique to that set; `sizes[i]` is the full set size.
    """

    def __init__(
        self, paths: Sequence[np.ndarray], sizes: Sequence[int], stored: Sequence[int]
    ):
        self._paths, self._sizes = paths, sizes
        self._parents = list(range(len(paths)))
        self._marks = np.zeros(max(int(path[-1]) for path in paths) + 1, bool)
        self._top: list[_Node] = []
        members = sorted(
            stored, key=lambda member: paths[member].astype(">u4").tobytes()
        )
        prefix_lengths = [
            _common_prefix(paths[left], paths[right])
            for left, right in pairwise(members)
        ]
        stack = [(self._top, 0, len(members), 0)] if members else []
        while stack:
            siblings, start, stop, depth = stack.pop()
            subtree_members, path = members[start:stop], paths[members[start]]
            prefix_end = min(prefix_lengths[start : stop - 1], default=len(path))
            node = _Node(
                label=path[depth:prefix_end],
                longest_rest=max(len(paths[member]) for member in subtree_members)
                - prefix_end,
                smallest_size=min(sizes[member] for member in subtree_members),
                member=subtree_members[0],
                in_one_class=len(subtree_members) == 1,
            )
            siblings.append(node)
            if splits := [
                i + 1 for i in range(start, stop - 1) if prefix_lengths[i] == prefix_end
            ]:
                stack += [
                    (node.children, a, b, prefix_end)
                    for a, b in pairwise([start, *splits, stop])
                ]

    def class_of(self, member: int) -> int:
        """Return the smallest set ID in the current connected component of `member`."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def link(self, probe: int, threshold: Fraction) -> None:
        """Merge `probe` into one component with all stored sets that meet the Jaccard threshold.

        Subtrees already entirely in the probe's component are skipped, so a cluster of
        near-duplicates takes linear time.
        """

        def is_in_component(member: int, node: _Node) -> bool:
            return node.in_one_class and self.class_of(node.member) == self.class_of(
                member
            )

        expanded_nodes = []
        for node in self._search(
            probe, threshold, skip=partial(is_in_component, probe)
        ):
            if node.children:
                expanded_nodes.append(node)
            else:
                min_root, max_root = sorted(
                    (self.class_of(probe), self.class_of(node.member))
                )
                self._parents[max_root] = min_root
        for node in reversed(expanded_nodes):
            node.in_one_class = all(
                is_in_component(node.member, child) for child in node.children
            )

    def partners(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matching stored set with the `probes` that meet the Jaccard threshold for it.

        Probes traverse the trie in batches, and each is pruned by the same bound as in `_search`.
        """
        batch_size = _MAX_MARKS_PER_BATCH // len(self._marks) + 1
        for start in range(0, len(probes), batch_size):
            yield from self._search_together(
                probes[start : start + batch_size], threshold
            )

    def _search_together(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        paths = [self._paths[probe] for probe in probes]
        sizes = np.take(self._sizes, probes)
        bounds = B.lengths_to_bounds(list(map(len, paths)))
        elements = np.concatenate(paths)
        num_ranks, (numerator, denominator) = (
            len(self._marks),
            threshold.as_integer_ratio(),
        )
        keys = B.owners(bounds) * num_ranks + elements
        in_probe = np.zeros((num_ranks, len(probes)), bool)
        in_probe[elements, B.owners(bounds)] = True
        stack = [
            (node, np.arange(len(probes)), np.zeros_like(sizes)) for node in self._top
        ]
        while stack:
            node, active, overlap = stack.pop()
            remaining = node.longest_rest
            if len(node.label):
                overlap = (
                    overlap + in_probe[node.label].sum(axis=0, dtype=np.int32)[active]
                )
                suffix_starts = keys.searchsorted(
                    active * num_ranks + node.label[-1], "right"
                )
                remaining = np.minimum(bounds[active + 1] - suffix_starts, remaining)
            can_match = (overlap + remaining) * (
                numerator + denominator
            ) >= numerator * (sizes[active] + node.smallest_size)
            if can_match.any():
                stack += [
                    (child, active[can_match], overlap[can_match])
                    for child in node.children
                ]
                if not node.children:
                    yield node.member, probes[active[can_match]]

    def _search(
        self, probe: int, threshold: Fraction, skip: Callable[[_Node], bool]
    ) -> Iterator[_Node]:
        """Yield the nodes that may lead to a match, in preorder. Every yielded leaf is a match.

        The overlap with a prefix is computed once for all sets in its subtree. A subtree is pruned
        if too few elements remain to reach the overlap required for its smallest set.
        """
        path = self._paths[probe]
        size = self._sizes[probe]
        in_probe = self._marks
        numerator, denominator = threshold.as_integer_ratio()
        in_probe[path] = True
        stack = [(node, 0, len(path)) for node in self._top]
        while stack:
            node, overlap, remaining = stack.pop()
            if skip(node):
                continue
            if len(node.label):
                overlap += int(np.count_nonzero(in_probe[node.label]))
                remaining = len(path) - int(path.searchsorted(node.label[-1], "right"))
            max_overlap = overlap + min(remaining, node.longest_rest)
            if max_overlap * (numerator + denominator) >= numerator * (
                size + node.smallest_size
            ):
                stack += [(child, overlap, remaining) for child in node.children]
                yield node
        in_probe[path] = False


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
