"""64-bit hashing of words and word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aislerank.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([(1 << (8 * count)) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Ordered word `hashes` for each text, and a flat array of word `lengths` in bytes."""

    hashes: RaggedArray
    lengths: np.ndarray


def split_words(texts: RaggedArray) -> Words:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    blocks = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash blocks of up to 8 bytes, salted with the remaining word length to encode position."""
        return mix64(
            mix64(blocks[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_block_counts)
    block_offsets = 8 * concat_ranges(np.ones_like(long_words), tail_block_counts)
    tail_hashes = hash_blocks(
        starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_block_counts)[:-1]
    )
    return Words(RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), lengths)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return signed hashes of all `width`-word shingles; a shorter non-empty text is one shingle."""
    num_words = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(num_words)
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = words.values
    for offset in range(1, width):
        hashes = np.where(
            remaining > offset,
            hashes * GOLDEN_GAMMA + padded[offset : offset + num_words],
            hashes,
        )
    sizes = np.minimum(words.sizes, np.maximum(words.sizes - width + 1, 1))
    return RaggedArray(
        mix64(hashes[concat_ranges(words.offsets[:-1], sizes)]).view(np.int64),
        sizes_to_offsets(sizes),
    )
