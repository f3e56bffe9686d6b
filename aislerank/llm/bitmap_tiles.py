"""Set similarity search within one tile, using a bitmap filter to skip most intersections.

A set's signature flips one bit per element. Shared elements cancel out when two signatures are
XORed, so the popcount of the result is at most the size of the symmetric difference. This gives an
upper bound on the overlap at the cost of a few machine words.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from aislerank.llm.arrays import RaggedArray

# Signature bits per element for the smallest sets in a band. This keeps the bound within a few
# percent of the true overlap for pairs near the threshold.
BITS_PER_MEMBER = 8


def build_bitmap_signatures(sets: RaggedArray, band: int) -> np.ndarray:
    """Build one row of 64-bit words per set, sized for sets of about 2 ** `band` elements."""
    num_words = max(BITS_PER_MEMBER * 2**band // 64, 1)
    bitmaps = np.zeros(len(sets) * num_words, np.int64)
    word_index = (sets.values >> 6) % num_words
    bit_index = sets.values & 63
    np.bitwise_xor.at(bitmaps, sets.owners() * num_words + word_index, 1 << bit_index)
    return bitmaps.view(np.uint64).reshape(len(sets), num_words)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted sets."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def find_tile_edges(
    sets: RaggedArray, components: np.ndarray, band: int, threshold: Fraction
) -> list[tuple[int, int]]:
    """Return edges that connect the `components` of sets with Jaccard similarity >= `threshold`.

    Pairs that are already connected are skipped, so n near-duplicates cost n intersections.
    """
    sizes = sets.sizes
    bitmaps = build_bitmap_signatures(sets, band)
    members = list(sets)
    labels, edges = components.copy(), []
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    for row in range(len(sets) - 1):
        others = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if not len(others):
            break
        size_sums = sizes[row] + sizes[others]
        min_overlap = -(-size_sums * numerator // denominator)
        hamming = np.bitwise_count(bitmaps[others] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes[others], sizes[row])
        )
        is_candidate = max_overlap >= min_overlap
        for other, required in zip(
            others[is_candidate].tolist(), min_overlap[is_candidate].tolist()
        ):
            if (
                labels[other] != labels[row]
                and overlap(members[row], members[other]) >= required
            ):
                edges.append((labels[other], labels[row]))
                labels[labels == labels[other]] = labels[row]
    return edges
