"""A trie of sorted sets for Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np


@dataclass(slots=True)
class _Node:
    """A path-compressed trie node.

    `longest_rest` is the maximum remaining suffix length in this subtree, and `smallest` is its minimum set size.
    """

    items: np.ndarray
    longest_rest: int
    smallest: int
    members: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """An index of sets whose items are sorted ascending in one global order.

    When frequent items sort first, near duplicates share most of their path.
    A set may omit items that occur in no other set, but its entry in `sizes` still counts them.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        all_items = np.sort(np.concatenate(sets))
        self._items = all_items[np.append(True, all_items[1:] != all_items[:-1])]
        self._sizes = sizes
        self._root = _build_trie(
            [np.searchsorted(self._items, items) for items in sets], sizes
        )

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for matches with a Jaccard similarity of at least `percent`%.

        All probes traverse the trie together, and the overlap with a prefix is computed once for its subtree.
        A probe is pruned from a subtree as soon as too few items remain on either side to reach the threshold.
        """
        probe_bitsets = np.stack([self._bits(items) for items in probes])
        popcounts = np.bitwise_count(probe_bitsets)
        suffix_popcounts = popcounts.sum(axis=1, dtype=np.int32)[
            :, None
        ] - popcounts.cumsum(axis=1, dtype=np.int32)

        def meets_threshold(
            overlap: np.ndarray, active_probes: np.ndarray, size: int
        ) -> np.ndarray:
            return overlap * (100 + percent) >= percent * (sizes[active_probes] + size)

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active_probes, overlap = stack.pop()
            if len(node.items):
                first_word, (last_word, last_bit) = node.items[0] // 64, divmod(
                    int(node.items[-1]), 64
                )
                words = probe_bitsets[active_probes, first_word : last_word + 1]
                node_bitset = _to_bitset(
                    node.items - 64 * first_word, last_word + 1 - first_word
                )
                overlap = overlap + np.bitwise_count(words & node_bitset).sum(
                    axis=1, dtype=np.int64
                )
                remaining = suffix_popcounts[
                    active_probes, last_word
                ] + np.bitwise_count(words[:, -1] >> last_bit >> 1)
                can_match = meets_threshold(
                    overlap + np.minimum(remaining, node.longest_rest),
                    active_probes,
                    node.smallest,
                )
                active_probes, overlap = active_probes[can_match], overlap[can_match]
            for set_index in node.members:
                if (
                    is_match := meets_threshold(
                        overlap, active_probes, self._sizes[set_index]
                    )
                ).any():
                    yield set_index, active_probes[is_match], overlap[is_match]
            if len(active_probes):
                stack += [(child, active_probes, overlap) for child in node.children]

    def _bits(self, items: np.ndarray) -> np.ndarray:
        ranks = np.searchsorted(self._items, items)
        return _to_bitset(
            ranks[self._items.take(ranks, mode="clip") == items],
            len(self._items) // 64 + 1,
        )


def _to_bitset(ranks: np.ndarray, num_words: int) -> np.ndarray:
    present = np.zeros(64 * num_words, bool)
    present[ranks] = True
    return np.packbits(present, bitorder="little").view("<u8")


def _build_trie(paths: list[np.ndarray], sizes: np.ndarray) -> _Node:
    """Build a compressed trie from `paths` and return its root.

    In lexicographic order, each subtree is a contiguous range that splits where adjacent paths
    have the shortest common prefix.
    """
    order = np.array(
        sorted(
            range(len(paths)),
            key=lambda set_index: paths[set_index].astype(">u4").tobytes(),
        )
    )
    lengths = np.array([len(paths[set_index]) for set_index in order])
    prefix_lengths = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)],
        np.int64,
    )
    roots: list[_Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
        node = _Node(
            paths[order[low]][start:depth],
            lengths[low:high].max() - depth,
            sizes[order[low:high]].min(),
        )
        siblings.append(node)
        for a, b in pairwise(
            [
                low,
                *(low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)),
                high,
            ]
        ):
            if lengths[a] == depth:
                node.members.append(int(order[a]))
            else:
                stack.append((node.children, a, b, depth))
    return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.append(a[: len(b)] != b[: len(a)], True).argmax())
