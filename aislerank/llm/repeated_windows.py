"""Find repeated windows in a batch of texts using a sparse suffix array.

A window's anchor is the position of its minimizer, the n-gram with the smallest hash. It depends
only on the window's bytes, so identical windows have their anchors at the same offset, and adjacent
windows usually share an anchor. It is therefore enough to sort the suffixes that start at anchors
and the reversed prefixes that end there: a window with its anchor at offset d is repeated if and
only if another anchor's context matches for d bytes to the left and for the rest of the window to
the right. Hashes are only used to select anchors; duplicates are detected by comparing bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aislerank.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64,
    mix64,
    iter_chunk_ranges,
    find_run_boundaries,
)
from aislerank.llm.suffix_sort import deep_shallow_sort

# Texts are hashed in chunks that fit the CPU cache; the low bits store the position in the chunk.
HASH_CHUNK_BYTES = 1 << 15
POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows starting at `first` through `last` that share an `anchor` and its `hash`."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def find_anchor_runs(texts: RaggedArray, window: int, gram_size: int) -> AnchorRuns:
    """Assign every window to exactly one anchor run. Texts must be smaller than 16 MB."""
    runs = [np.empty((4, 0), np.int64)]
    for low, high in iter_chunk_ranges(texts.sizes, HASH_CHUNK_BYTES):
        base = texts.offsets[low]
        offsets = texts.offsets[low : high + 1] - texts.offsets[low]
        if np.diff(offsets).max() < window:
            continue
        hashes = _gram_hashes(texts.values[base : base + offsets[-1]], gram_size)
        minimizers = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window - gram_size + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        is_long = np.diff(offsets) >= window
        starts = offsets[:-1][is_long]
        ends = offsets[1:][is_long] - window + 1
        bounds = np.union1d(
            find_run_boundaries(minimizers), np.concatenate([starts, ends])
        )
        first, stop = bounds[:-1], bounds[1:]
        is_within_text = starts.searchsorted(first, "right") > ends.searchsorted(
            first, "right"
        )
        first = first[is_within_text]
        stop = stop[is_within_text]
        anchors = (minimizers[first] & POSITION_MASK).view(np.int64)
        positions = base + np.array([first, stop - 1, anchors])
        runs.append([*positions, hashes[anchors].view(np.int64)])
    return AnchorRuns(*np.hstack(runs))


def find_repeated_window_spans(
    texts: RaggedArray, window: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of spans that together cover all repeated windows in `texts`."""
    runs = find_anchor_runs(texts, window, gram_size)
    raw = texts.values.tobytes()
    contexts: dict[tuple[bytes, bytes], int] = {}
    pairs = (
        (raw[first:anchor][::-1], raw[anchor : last + window])
        for first, last, anchor in zip(*(positions.tolist() for positions in runs[:3]))
    )
    context_ids = np.array(
        [contexts.setdefault(pair, len(contexts)) for pair in pairs], np.int64
    )
    left = _AnchorSuffixArray([prefix for prefix, _ in contexts])
    right = _AnchorSuffixArray([suffix for _, suffix in contexts])

    # Track the minimum and maximum anchor offset of a repeated window for each distinct context.
    is_duplicate = np.bincount(context_ids) > 1
    min_offsets = np.where(is_duplicate, window - right.lengths, window)
    max_offsets = np.where(is_duplicate, left.lengths, -1)
    for offset in range(window - gram_size + 1):
        candidates = np.flatnonzero(
            (left.reach >= offset) & (right.reach >= window - offset)
        )
        if is_duplicate[candidates].all():
            continue
        group_keys = left.classes(offset, candidates) * (len(contexts) + 1)
        group_keys += right.classes(window - offset, candidates)
        _, group_ids, counts = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[group_ids] > 1]
        min_offsets[repeated] = np.minimum(min_offsets[repeated], offset)
        max_offsets[repeated] = np.maximum(max_offsets[repeated], offset)

    has_repeat = max_offsets[context_ids] >= 0
    anchors = runs.anchor[has_repeat]
    context_ids = context_ids[has_repeat]
    return (
        anchors - max_offsets[context_ids],
        anchors - min_offsets[context_ids] + window,
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the spans and merge those that are fewer than `gap` bytes apart."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1] + gap
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


class _AnchorSuffixArray:
    """A suffix array over the left or right contexts of the anchors.

    `reach` holds the length of each suffix's longest common prefix (LCP) with any other suffix.
    """

    def __init__(self, suffixes: list[bytes]):
        order, self._common = deep_shallow_sort(suffixes)
        self._ranks = np.argsort(order)
        self.lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
        self.reach = np.maximum(self._common, np.roll(self._common, -1))[self._ranks]

    def classes(self, depth: int, indices: np.ndarray) -> np.ndarray:
        """Return group ids for the suffixes at `indices`, grouped by their first `depth` bytes."""
        return np.cumsum(self._common < depth)[self._ranks[indices]]


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    width = 8 if gram_size >= 8 else 1
    hashes = (sliding_uint64(data)[:-7] if width == 8 else data).astype(np.uint64)
    for step in _doubling_steps(width, gram_size):
        left_hashes = hashes[:-step] * GOLDEN_GAMMA
        left_hashes ^= left_hashes >> 32
        hashes = left_hashes + hashes[step:]
    return mix64(hashes)


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from `width` to `target_width` by doubling."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
