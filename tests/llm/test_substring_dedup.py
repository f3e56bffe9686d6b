import os
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank.llm import queries, substring_dedup
from aislerank.llm.arrays import RaggedArray
from aislerank.llm.repeated_windows import find_repeated_window_spans
from aislerank.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpora import (
    create_documents_df,
    mutate_text,
    generate_text,
    sha256,
    read_documents,
    write_corpus,
)
from tests.support import NO_BROADCASTS, assert_same_rows, configured, rows


def compute_duplicate_masks(texts, window_size):
    """Return a mask per text marking the bytes covered by a window that occurs more than once."""
    starts_by_text = [range(len(text) - window_size + 1) for text in texts]
    counts = Counter(
        hash(text[pos : pos + window_size])
        for text, starts in zip(texts, starts_by_text)
        for pos in starts
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, starts, mask in zip(texts, starts_by_text, masks):
        for pos in starts:
            if counts[hash(text[pos : pos + window_size])] > 1:
                mask[pos : pos + window_size] = True
    return masks


def brute_force_dedup(records):
    texts = [(text or "").encode() for _, text in records]
    for (doc_id, _), text, mask in zip(
        records, texts, compute_duplicate_masks(texts, 400)
    ):
        num_spans = int((np.diff(mask.astype(int), prepend=0) == 1).sum())
        retained_bytes = np.frombuffer(text, np.uint8)[~mask].tobytes()
        yield doc_id, len(text), int(mask.sum()), num_spans, sha256(retained_bytes)


def test_substring_dedup_matches_brute_force(spark, corpus):
    actual = queries.suffix_array_dedup(spark, corpus).collect()
    assert_same_rows(actual, brute_force_dedup(read_documents(corpus)))


def test_splitting_skewed_ngram_groups_by_full_window_preserves_results(
    spark, tmp_path
):
    passage = generate_text(0, 150)
    texts = [
        f"{generate_text(n, 40)} {passage[: 130 + 13 * n]} {generate_text(n + 99, 40)}"
        for n in range(1, 50)
    ]
    texts += [mutate_text(passage, seed, 2) for seed in range(40)] + [
        generate_text(7, 90)
    ] * 9
    texts += [
        "-" * 70_000,
        "abc" * 500 + generate_text(8, 70),
        generate_text(9, 70) + "bca" * 133,
    ]
    corpus_dir = write_corpus(tmp_path, list(enumerate(texts)))
    with patch.object(substring_dedup, "GROUP_LOAD", (5, 5)), configured(
        spark, NO_BROADCASTS
    ):
        actual = queries.suffix_array_dedup(spark, corpus_dir).collect()
    assert_same_rows(actual, brute_force_dedup(read_documents(corpus_dir)))


def test_spans_merge_within_but_not_across_documents(spark):
    texts = ["xabcd", "efghy", "1abcdefgh2", "ab", "cd", "zzzzz"]
    deduplicated_df = substring_dedup.drop_repeated_substrings(
        create_documents_df(spark, enumerate(texts)), window=4
    )
    assert rows(deduplicated_df.select("doc_id", "removed", "kept")) == [
        (0, ((1, 5),), b"x"),
        (1, ((0, 4),), b"y"),
        (2, ((1, 9),), b"12"),
        (3, (), b"ab"),
        (4, (), b"cd"),
        (5, ((0, 5),), b""),
    ]


BYTE_CHUNKS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"\x00" * 31, b"c" * 40]
)
REPETITIVE_BYTES = st.lists(BYTE_CHUNKS, max_size=8).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES, max_size=40))
def test_deep_shallow_sort_returns_sort_order_and_lcp_array(suffixes):
    order, lcp = deep_shallow_sort(suffixes)
    sorted_suffixes = [suffixes[i] for i in order]
    assert sorted_suffixes == sorted(suffixes) and sorted(order) == list(
        range(len(suffixes))
    )
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert lcp.tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(REPETITIVE_BYTES, max_size=6), st.integers(1, 60), st.integers(1, 60))
def test_repeated_windows_match_brute_force_for_any_ngram_size(
    texts, window_size, ngram_size
):
    text_bytes = RaggedArray.of_bytes(pa.array(texts, pa.binary()))
    actual_mask = np.zeros(len(text_bytes.values), bool)
    for start, end in zip(
        *find_repeated_window_spans(
            text_bytes, window_size, min(ngram_size, window_size)
        )
    ):
        actual_mask[start:end] = True
    assert actual_mask.tolist() == [
        flag for mask in compute_duplicate_masks(texts, window_size) for flag in mask
    ]
