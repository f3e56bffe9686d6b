"""Per-section and per-field token counts from a single encoding of each document.

Encoding sections separately gives different tokens from those a model sees, because merges cross
section boundaries. Instead, each token's character span is range-joined with the section intervals,
and `rule` allocates tokens that overlap several sections:

- `first`: assign the token to the earliest section;
- `largest`: assign it to the section with the largest overlap, with ties going to the earliest;
- `shared`: split it across the sections in proportion to their overlap in characters.

Tokens that overlap no section are `unassigned`, so the counts always sum to `n_tokens`. The join
runs in the task that encodes the document, so tokens are never exploded into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
)

from aislerank.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from aislerank.llm.bpe import encode
from aislerank.llm.corpus import text, with_struct_fields
from aislerank.llm.pretokenize import is_character_start
from aislerank.llm.tasks import broadcast, make_arrow_udf, make_struct_array
from aislerank.llm.vocabulary import Vocabulary

ALLOCATION_RULES = ("first", "largest", "shared")
COUNTS_SCHEMA = (
    "n_tokens long, section_tokens array<double>, n_unassigned long, n_crossing long"
)

Spans = tuple[np.ndarray, np.ndarray]


def count_section_tokens(
    docs: DataFrame, sections: Column, vocabulary: Vocabulary, rule: str = "largest"
) -> DataFrame:
    """Add `n_tokens`, `section_tokens`, `n_unassigned` and `n_crossing` to `docs`.

    `sections` is an array of zero-based, end-exclusive (`start`, `end`) code point offsets in text
    order; `section_tokens` has one count per section. A section is clipped to the text and to the
    end of the preceding sections, and is empty if a bound is null. `n_crossing` counts the tokens
    that cross a section boundary. Null or empty text has no tokens.
    """
    starts, ends = (sections[bound].cast("array<long>") for bound in ("start", "end"))
    return with_struct_fields(
        docs, _count_tokens(docs, text(), starts, ends, vocabulary, rule)
    )


def count_line_tokens(
    docs: DataFrame, vocabulary: Vocabulary, rule: str = "largest"
) -> DataFrame:
    """Run `count_section_tokens` with one section per line, including its trailing newline."""

    def line_spans(column: pa.Array) -> pa.Array:
        spans = []
        for doc_text in column.to_pylist():
            bounds = sizes_to_offsets(
                [len(line) + 1 for line in doc_text.split("\n")]
            ).tolist()
            spans.append(list(zip(bounds, bounds[1:])))
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    lines = make_arrow_udf(line_spans, "array<struct<start: long, end: long>>")(text())
    return count_section_tokens(docs, lines, vocabulary, rule)


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    vocabulary: Vocabulary,
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens as in `count_section_tokens` for string columns concatenated with `separator`.

    Separators belong to no field, and null fields are treated as empty.
    """
    values = [make_valid_utf8(coalesce(df[field], lit(""))) for field in fields]
    starts = []
    ends = []
    offset = lit(0).cast("long")
    for value in values:
        starts.append(offset)
        ends.append(offset + length(value))
        offset = ends[-1] + len(separator)
    text_col = concat_ws(separator, *values)
    counts = _count_tokens(df, text_col, array(*starts), array(*ends), vocabulary, rule)
    return with_struct_fields(df, counts)


def token_spans(
    texts: RaggedArray, token_ids: RaggedArray, vocabulary: Vocabulary
) -> Spans:
    """Return each token's character span as offsets into the concatenated texts.

    If a multi-byte character is split across tokens, each of their spans includes it.
    """
    cumulative_chars = np.cumsum(is_character_start(texts.values))
    byte_offsets = sizes_to_offsets(vocabulary.tokens.sizes[token_ids.values])
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: str
) -> tuple[np.ndarray, ...]:
    """Return per-section token counts, and masks of unassigned and boundary-crossing tokens.

    Sections are sorted and disjoint, so those overlapping a token are found by binary search.
    """
    non_empty = np.flatnonzero(sections[1] > sections[0])
    starts = sections[0][non_empty]
    ends = sections[1][non_empty]
    first_section = np.searchsorted(ends, tokens[0], "right")
    overlap_counts = np.searchsorted(starts, tokens[1], "left") - first_section
    is_inside = overlap_counts == 1
    only_section = first_section[is_inside]
    is_inside[is_inside] = (starts[only_section] <= tokens[0][is_inside]) & (
        tokens[1][is_inside] <= ends[only_section]
    )
    is_crossing = (overlap_counts > 0) & ~is_inside

    crossing = np.flatnonzero(is_crossing)
    pairs = RaggedArray(
        concat_ranges(first_section[crossing], overlap_counts[crossing]),
        sizes_to_offsets(overlap_counts[crossing]),
    )
    section_indices = pairs.values
    token_indices = crossing[pairs.owners()]
    overlap = np.minimum(tokens[1][token_indices], ends[section_indices])
    overlap -= np.maximum(tokens[0][token_indices], starts[section_indices])
    weights = np.zeros(len(section_indices))
    if rule == "first":
        weights[pairs.offsets[:-1]] = 1
    elif rule == "largest":
        weights[RaggedArray(overlap, pairs.offsets).leaders()] = 1
    else:
        weights = overlap / np.repeat(
            np.add.reduceat(overlap, pairs.offsets[:-1]), pairs.sizes
        )

    totals = np.zeros(len(sections[0]))
    totals[non_empty] = np.bincount(first_section[is_inside], minlength=len(non_empty))
    totals[non_empty] += np.bincount(section_indices, weights, len(non_empty))
    return totals, overlap_counts == 0, is_crossing


def _count_tokens(
    df: DataFrame,
    text_col: Column,
    starts: Column,
    ends: Column,
    vocabulary: Vocabulary,
    rule: str,
) -> Column:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, got {rule!r}")
    broadcast_vocab = broadcast(df.sparkSession, vocabulary)

    def token_counts(column: pa.Array, *bounds: pa.Array) -> pa.Array:
        texts, (section_starts, section_ends) = RaggedArray.of_bytes(column), map(
            RaggedArray.of_lists, bounds
        )
        token_ids = encode(texts, broadcast_vocab.value)
        totals, is_unassigned, is_crossing = allocate_tokens(
            token_spans(texts, token_ids, broadcast_vocab.value),
            _normalize_sections(texts, section_starts, section_ends),
            rule,
        )
        return make_struct_array(
            n_tokens=token_ids.sizes,
            section_tokens=RaggedArray(totals, section_starts.offsets).to_lists(),
            n_unassigned=token_ids.count(is_unassigned),
            n_crossing=token_ids.count(is_crossing),
        )

    return make_arrow_udf(token_counts, COUNTS_SCHEMA)(text_col, starts, ends)


def _normalize_sections(
    texts: RaggedArray, section_starts: RaggedArray, section_ends: RaggedArray
) -> Spans:
    """Convert sections to offsets into the concatenated texts, clipped to be sorted and disjoint."""
    lengths = texts.count(is_character_start(texts.values))
    row_indices = section_starts.owners()
    is_valid = section_ends.values > section_starts.values
    starts, ends = (
        np.where(is_valid, bound.values, 0)
        .astype(np.int64)
        .clip(0, lengths[row_indices])
        + sizes_to_offsets(lengths)[row_indices]
        for bound in (section_starts, section_ends)
    )
    running_max_end = np.maximum.accumulate(np.concatenate([[0], ends]))
    return np.maximum(starts, running_max_end[:-1]), running_max_end[1:]
