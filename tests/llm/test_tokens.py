import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from aislerank.llm import bpe, queries
from aislerank.llm.arrays import RaggedArray
from aislerank.llm.token_counts import (
    count_field_tokens,
    count_section_tokens,
    token_spans,
)
from aislerank.llm.vocabulary import load_vocabulary
from tests.llm.corpora import sha256, read_documents
from tests.support import assert_same_rows, create_df, get_query_plan, rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'S",
    "l",
    "d",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += [
    "7",
    "²",
    "!",
    "é",
    "🙂",
    "the",
    "<|endoftext|>",
    "<|end",
    "a" * 50,
    "=" * 70,
    "ing" * 40,
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizer_and_round_trip(
    vocabulary, tokenizer, texts
):
    token_ids = bpe.encode(
        RaggedArray.of_bytes(pa.array(texts, pa.string())), vocabulary
    )
    assert [row.tolist() for row in token_ids] == [
        tokenizer.encode(text).ids for text in texts
    ]
    assert [
        row.tobytes().decode() for row in bpe.decode(token_ids, vocabulary.tokens)
    ] == texts


@settings(deadline=None)
@given(TEXTS)
def test_character_spans_match_reference_tokenizer(vocabulary, tokenizer, text):
    text_bytes = RaggedArray.of_bytes(pa.array([text]))
    spans = token_spans(text_bytes, bpe.encode(text_bytes, vocabulary), vocabulary)
    assert list(zip(*spans)) == tokenizer.encode(text).offsets


def test_round_trip_checksums_match_reference_tokenizer(spark, corpus, tokenizer):
    expected = []
    for doc_id, text in read_documents(corpus):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected.append((doc_id, len(token_ids), sha256(packed_ids), sha256(decoded)))
    result_df = queries.bpe_round_trip(spark, corpus)
    assert get_query_plan(result_df).count(
        "token_ids("
    ) == 1 and "Exchange" not in get_query_plan(result_df)
    assert_same_rows(result_df.collect(), expected)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer
):
    truncated_ids = tokenizer.encode("ok 🙂🦀").ids[:-1]
    records = [(0, truncated_ids), (1, None), (2, [-1, 64, None, 10**6])]
    encoded_df = create_df(spark, records, "n int, token_ids array<int>")
    decoded_df = bpe.with_decoded_text(encoded_df, vocabulary)
    assert rows(decoded_df.select("n", "decoded")) == [
        (0, tokenizer.decode(truncated_ids)),
        (1, ""),
        (2, "a"),
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_tokens_are_counted_in_the_line_with_largest_overlap(spark, corpus, tokenizer):
    expected = []
    for doc_id, text in read_documents(corpus):
        lines = (text or "").split("\n")
        char_to_line = [
            line_id for line_id, line in enumerate(lines) for _ in range(len(line) + 1)
        ]
        line_ids_by_token = [
            char_to_line[start:end]
            for start, end in tokenizer.encode(text or "").offsets
        ]
        assigned_lines = [
            max(line_ids, key=line_ids.count) for line_ids in line_ids_by_token
        ]
        counts = (
            np.bincount(assigned_lines, minlength=len(lines)).tolist()
            if line_ids_by_token
            else [0]
        )
        num_multiline_tokens = sum(
            line_ids[0] != line_ids[-1] for line_ids in line_ids_by_token
        )
        expected.append(
            (
                doc_id,
                len(line_ids_by_token),
                counts[0],
                sum(counts[1:]),
                num_multiline_tokens,
                counts,
            )
        )
    assert_same_rows(queries.token_counts(spark, corpus).collect(), expected)


@pytest.mark.parametrize(
    ("rule", "split"),
    [("first", (2, 0)), ("largest", (1, 1)), ("shared", (4 / 3, 2 / 3))],
)
def test_attribution_rules_handle_boundary_tokens_and_invalid_sections(
    spark, vocabulary, rule, split
):
    records = [
        (0, "Hello world!", [(0, 7), (7, 11)]),
        (1, "Hello world!", [(-5, 5), (3, 2), (None, 9), None, (2, 99)]),
        (2, "Hello world!", None),
        (3, None, [(0, 4)]),
    ]
    docs = create_df(
        spark, records, "n int, text string, parts array<struct<start: int, end: int>>"
    )
    counts_df = count_section_tokens(docs, col("parts"), vocabulary, rule).drop(
        "text", "parts"
    )
    assert rows(counts_df) == [
        (0, 3, pytest.approx(split), 1, 1),
        (1, 3, (1, 0, 0, 0, 2), 0, 0),
        (2, 3, (), 3, 0),
        (3, 0, (0,), 0, 0),
    ]


def test_fields_are_encoded_together_and_separators_are_unassigned(spark, vocabulary):
    # Synthetic prompt and answer pairs.
    records = [("How are you?", "Fine"), (None, "Yes")]
    df = create_df(spark, records, "prompt string, answer string")
    counts_df = count_field_tokens(df, ["prompt", "answer"], vocabulary).drop("prompt")
    assert rows(counts_df) == [("Fine", 6, (4, 1), 1, 0), ("Yes", 2, (0, 1), 1, 0)]
