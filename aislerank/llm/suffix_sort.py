"""Deep-shallow suffix sorting.

Multikey quicksort orders the suffixes by their first few 64-bit words, which resolves most of them.
The remaining ties have long common prefixes, which bytewise comparison would rescan repeatedly.
Each tied group is sorted with a blind trie, which inspects only the bytes where suffixes diverge
and compares each suffix in full just once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from aislerank.llm.arrays import mix64, concat_ranges, find_run_boundaries

SHALLOW_BYTES = 32


def deep_shallow_sort(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each suffix's common prefix length (LCP) with its predecessor."""
    prefixes = (
        np.array(suffixes, f"S{SHALLOW_BYTES}")
        .view(np.uint8)
        .reshape(-1, SHALLOW_BYTES)
    )
    order = multikey_quicksort(prefixes.view(">u8").astype(np.uint64))

    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    mismatches = prefixes[order[1:]] != prefixes[order[:-1]]
    lcp = np.concatenate([[0], mismatches.argmax(axis=1)])[: len(order)]
    group_bounds = np.flatnonzero(
        np.concatenate([[True], mismatches.any(axis=1), [True]])
    )
    for start, end in pairwise(group_bounds.tolist()):
        if end - start > 1:
            trie = BlindTrie(suffixes)
            for suffix_index in order[start:end].tolist():
                trie.insert(suffix_index)
            order[start:end], depths = zip(*trie.in_order())
            lcp[start + 1 : end] = depths[1:]
    lcp[1:] = np.minimum(lcp[1:], lengths[order[:-1]])
    return order, lcp


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `words` lexicographically.

    Each pass partitions every unsorted range into rows less than, equal to and greater than a pivot
    word. Rows equal to the pivot are then compared on their next word.
    """
    order = np.arange(len(words))
    starts, sizes, depths = np.array([[0], [len(words)], [0]])
    while (is_unsorted := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        pivot_positions = (
            starts + mix64((starts + sizes).view(np.uint64)).view(np.int64) % sizes
        )
        pivots = words[order[pivot_positions], depths][range_ids]
        keys = words[order[positions], depths[range_ids]]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions] = order[positions[permutation]]

        bounds = find_run_boundaries(partition_ids[permutation])
        parents, sides = np.divmod(partition_ids[permutation[bounds[:-1]]], 3)
        starts = positions[bounds[:-1]]
        sizes = np.diff(bounds)
        depths = depths[parents] + (sides == 1)
    return order


class BlindTrie:
    """A compacted trie that stores only the depths at which its suffixes diverge.

    An internal node is a (depth, children) tuple. Children are keyed by their byte at that depth,
    with the empty string marking the end of a suffix. A leaf lists the indices of equal suffixes.
    """

    def __init__(self, suffixes: list[bytes]):
        self._suffixes = suffixes
        self._top: dict[bytes, tuple | list] = {}

    def insert(self, suffix_index: int) -> None:
        suffix = self._suffixes[suffix_index]
        node = self._top.get(b"")
        if node is None:
            self._top[b""] = [suffix_index]
            return
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = self._suffixes[node[0]]
        if closest == suffix:
            node.append(suffix_index)
            return

        split_depth = _common_prefix_length(suffix, closest)
        siblings, branch = self._top, b""
        while isinstance(node := siblings[branch], tuple) and node[0] < split_depth:
            siblings = node[1]
            branch = suffix[node[0] : node[0] + 1]
        if not isinstance(node, tuple) or node[0] > split_depth:
            node = siblings[branch] = (
                split_depth,
                {closest[split_depth : split_depth + 1]: node},
            )
        node[1][suffix[split_depth : split_depth + 1]] = [suffix_index]

    def in_order(self) -> Iterator[tuple[int, int]]:
        """Yield (suffix index, common prefix length with the previous suffix) in sorted order."""
        stack = [(node, 0) for node in self._top.values()]
        while stack:
            node, lcp = stack.pop()
            if isinstance(node, tuple):
                depth, children = node
                first, *rest = sorted(children)
                stack += [(children[branch], depth) for branch in reversed(rest)]
                stack.append((children[first], lcp))
            else:
                for suffix_index in node:
                    yield suffix_index, lcp
                    lcp = len(self._suffixes[suffix_index])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
