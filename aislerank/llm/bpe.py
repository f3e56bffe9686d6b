"""Byte-pair encoding and decoding with contiguous rank arrays.

A short word is stored as an array of token ids and an array of merge ranks, one per adjacent pair.
Each step scans for the lowest rank, merges that pair and recomputes the two adjacent ranks. Steps
are vectorized across words with the same token count, and each distinct word in a batch is merged
only once. Encoding runs map-side, without a shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from aislerank.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from aislerank.llm.corpus import text
from aislerank.llm.pretokenize import find_word_boundaries
from aislerank.llm.tasks import broadcast, make_arrow_udf
from aislerank.llm.vocabulary import NO_MERGE, Vocabulary

# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
SHORT_WORD_BYTES = 96


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column encoding the full text; null or empty text gives an empty array.

    No special tokens are inserted, but any that appear literally in the text map to their ids.
    """
    broadcast_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encode(
            RaggedArray.of_bytes(texts), broadcast_vocabulary.value
        ).to_lists()

    # Mark as nondeterministic so Spark does not re-encode the text for each UDF that uses the ids.
    encode_udf = make_arrow_udf(encode_batch, "array<int>").asNondeterministic()
    return docs.withColumn("token_ids", encode_udf(text()))


def with_decoded_text(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `decoded` column with the text decoded from `token_ids`, including special tokens.

    A null list decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8, such
    as from a list truncated mid-character, is replaced with U+FFFD.
    """
    tokens = broadcast(encoded.sparkSession, vocabulary.tokens)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = decode(RaggedArray.of_lists(id_lists), tokens.value)
        return pa.array(
            [row.tobytes().decode(errors="replace") for row in decoded], pa.string()
        )

    return encoded.withColumn(
        "decoded", make_arrow_udf(decode_batch, "string")(col("token_ids"))
    )


def ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 of the token ids in training file format (little-endian uint32)."""

    def hash_batch(id_lists: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in RaggedArray.of_lists(id_lists)
        ]
        return pa.array(digests, pa.string())

    return make_arrow_udf(hash_batch, "string")(token_ids)


def encode(texts: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    """Encode each UTF-8 text as token ids."""
    added_spans = _find_added_token_spans(texts, vocabulary)
    split_offsets = np.union1d(texts.offsets, np.array(added_spans, np.int64))
    is_boundary = find_word_boundaries(
        RaggedArray(texts.values, split_offsets), vocabulary.classes
    )
    for start, end in added_spans:
        is_boundary[start + 1 : end] = False
    bounds = np.flatnonzero(is_boundary)

    words = RaggedArray(texts.values, bounds).to_binaries().dictionary_encode()
    distinct = RaggedArray.of_bytes(words.dictionary)
    word_indices = words.indices.to_numpy()
    tokens = vocabulary.byte_ids[distinct.values]
    sizes = distinct.sizes
    starts = distinct.offsets[:-1]
    for start, end in added_spans:
        word = word_indices[np.searchsorted(bounds, start)]
        tokens[starts[word]], sizes[word] = (
            vocabulary.added[texts.values[start:end].tobytes()],
            1,
        )

    long_words = np.flatnonzero(sizes > SHORT_WORD_BYTES)
    _merge_short_words(tokens, starts, sizes, vocabulary)
    for word in long_words:
        merged = _merge_long_word(tokens[starts[word] :][: sizes[word]], vocabulary)
        tokens[starts[word] :][: len(merged)], sizes[word] = merged, len(merged)

    offsets = sizes_to_offsets(sizes[word_indices])[
        np.searchsorted(bounds, texts.offsets)
    ]
    return RaggedArray(
        tokens[concat_ranges(starts[word_indices], sizes[word_indices])], offsets
    )


def decode(ids: RaggedArray, tokens: RaggedArray) -> RaggedArray:
    """Decode each row of token ids to bytes."""
    is_known = (ids.values >= 0) & (ids.values < len(tokens))
    decoded = tokens.take(ids.values[is_known].astype(np.int64))
    return RaggedArray(
        decoded.values, decoded.offsets[sizes_to_offsets(ids.count(is_known))]
    )


def _find_added_token_spans(
    texts: RaggedArray, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    raw = texts.values.tobytes()
    tokens = sorted(
        (token for token in vocabulary.added if token in raw), key=len, reverse=True
    )
    if not tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, tokens)))
    bounds = zip(texts.offsets[:-1], texts.offsets[1:])
    return [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(raw, start, end)
    ]


def _merge_short_words(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary
) -> None:
    """Apply merges in place, writing each word's tokens at its start offset and updating `sizes`.

    The working matrix shrinks by one column per step; words are added when it reaches their length.
    """
    initial_sizes = sizes.copy()
    max_width = initial_sizes[initial_sizes <= SHORT_WORD_BYTES].max(initial=1)
    words = np.empty(0, np.int64)
    ids = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max_width - 1), np.int32)
    for width in range(max_width, 1, -1):
        new_words = np.flatnonzero(initial_sizes == width)
        new_ids = tokens[starts[new_words, None] + np.arange(width)]
        words = np.concatenate([words, new_words])
        ids = np.concatenate([ids, new_ids])
        ranks = np.concatenate(
            [ranks, vocabulary.ranks(new_ids[:, :-1], new_ids[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(words)), merge_pos]
        is_done = min_ranks == NO_MERGE
        tokens[starts[words[is_done], None] + np.arange(width)] = ids[is_done]
        sizes[words[is_done]] = width

        keep_mask = (np.arange(width) != merge_pos[:, None]) & ~is_done[:, None]
        words = words[~is_done]
        merge_pos = merge_pos[~is_done]
        min_ranks = min_ranks[~is_done]
        ids = ids[keep_mask].reshape(len(words), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(words), width - 2)
        ids[np.arange(len(words)), merge_pos] = vocabulary.merged_ids[min_ranks]
        for adjacent_pos in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
            cols = adjacent_pos[rows]
            ranks[rows, cols] = vocabulary.ranks(ids[rows, cols], ids[rows, cols + 1])
    tokens[starts[words]], sizes[words] = ids[:, 0], 1


def _merge_long_word(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply merges in O(n log n) with a heap; `ranks[i]` ranks the pair starting at token `i`."""
    ids, end = tokens.copy(), len(tokens)
    ranks = [*vocabulary.ranks(ids[:-1], ids[1:]).tolist(), NO_MERGE]
    prev_pos = list(range(-1, end))
    next_pos = list(range(1, end + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right] = vocabulary.merged_ids[rank], -1
        ranks[pos] = ranks[right] = NO_MERGE
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < end:
                ranks[left] = int(vocabulary.ranks(ids[left], ids[next_pos[left]]))
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
    return ids[ids >= 0]
