"""Exact substring deduplication using a distributed sparse suffix array.

Texts are split into segments, each covering the windows that share an anchor gram. Identical
windows have identical anchor grams, so the suffix array can be partitioned by gram. Grams are
counted first, and only segments with a repeated gram are extracted and sorted.

A skewed gram can be too frequent for one task. Its segments are then deduplicated, and the distinct
ones are split again using a longer gram. In the last pass a gram is a whole window, so only exact
duplicate segments remain to be found. No matches are lost between passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    length,
    struct,
    substring,
    transform,
    when,
)

from aislerank.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from aislerank.llm.corpus import ROW_KEY, join_results, row_key, text_bytes, unpack_rows
from aislerank.llm.repeated_windows import (
    find_anchor_runs,
    merge_spans,
    find_repeated_window_spans,
)
from aislerank.llm.tasks import (
    limit_arrow_batch_size,
    make_arrow_udf,
    group_capacity,
    map_groups,
    make_struct_array,
)
from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.staging import stage, stage_with_metrics

# A chunk is a slice of `bytes` at offset `start` in a row's text, and represents the windows in it.
CHUNK_KEY = [*ROW_KEY, "start"]
WINDOWS_PER_CHUNK = 1 << 16
SPAN_SCHEMA = "doc long, version long, start long, end long"
RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"

# Min and max capacity for one gram's sort group, in load units. One unit is two windows of bytes
# (a typical segment), or the number of anchors that use the same memory, as in periodic text.
GROUP_LOAD = (500, 20_000)
ANCHORS_PER_LOAD = 16


def drop_repeated_substrings(docs: DataFrame, window: int = 400) -> DataFrame:
    """Add `n_bytes`, `n_removed`, the `removed` spans and the deduplicated `kept` bytes to `docs`.

    A byte is removed if it is part of a `window`-byte substring that also occurs elsewhere in the
    input: in another row (including a duplicate row) or in the same text, overlapping or not. All
    occurrences are removed, and matches never cross text boundaries. `removed` lists the maximal
    spans as zero-based (`start`, `end`). Null text is treated as empty, and texts shorter than
    `window` are unchanged. `kept` is binary because a span can end inside a multi-byte character.
    """
    spans_df = find_repeated_spans(docs, window)
    doc_spans_df = spans_df.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    result = make_arrow_udf(_cut_out, RESULT_SCHEMA)(
        text_bytes("row.text"), "spans.start", "spans.end"
    )
    return unpack_rows(join_results(docs, doc_spans_df).withColumn("result", result))


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return row keys with possibly overlapping (`start`, `end`) spans of the repeated windows."""
    if not 1 <= window <= WINDOWS_PER_CHUNK:
        raise ValueError(
            f"window must lie between 1 and {WINDOWS_PER_CHUNK}, got {window}"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(*row_key(), text_bytes().alias("bytes")).filter(
        length("bytes") >= window
    )
    starts_sql = f"sequence(0L, bigint(length(bytes) - {window}), {WINDOWS_PER_CHUNK}L)"
    chunk_sql = f"struct(at AS start, substring(bytes, at + 1, {WINDOWS_PER_CHUNK + window - 1}) AS bytes)"
    chunks_df = texts_df.selectExpr(
        *ROW_KEY, f"inline(transform({starts_sql}, at -> {chunk_sql}))"
    )

    span_dfs = []
    for gram in sorted({-(-window // 3), -(-7 * window // 8), window}):
        marked_df, has_skew = _mark_segments(
            chunks_df, window, gram, joined=not span_dfs
        )
        span_dfs.append(
            _sort_and_match(_explode_segments(marked_df, "ordinary"), window, gram)
        )
        if not has_skew:
            break
        duplicate_spans_df, chunks_df = _deduplicate_segments(
            _explode_segments(marked_df, "crowded")
        )
        span_dfs.append(duplicate_spans_df)
    return reduce(DataFrame.unionByName, span_dfs)


def _mark_segments(
    pieces: DataFrame, window: int, gram: int, joined: bool
) -> tuple[DataFrame, bool]:
    """Return the chunks with segments whose anchor gram repeats, and whether any gram is skewed.

    Adjacent segments overlap by a window, so each chunk is stored once with the bounds of its
    `ordinary` and `crowded` (skewed) segments, which are extracted only just before a shuffle.
    """

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _compute_segment_bounds(batch, window, gram, joined)

    schema = "doc long, version long, start long, gram long, skip int, length int, anchors int"
    extents_df, metrics = stage_with_metrics(
        pieces.mapInArrow(list_segments, schema), rows=count("*")
    )
    capacity = group_capacity(pieces.sparkSession, metrics["rows"], *GROUP_LOAD)
    load = expr(f"sum(1 + length div {2 * window} + anchors div {ANCHORS_PER_LOAD})")
    gram_stats_df = extents_df.groupBy("gram").agg(
        (F.sum("anchors") > 1).alias("repeats"), (load > capacity).alias("is_crowded")
    )
    repeated_grams = Lookup(
        gram_stats_df.filter("repeats").drop("repeats"),
        ["gram"],
        crowded=count_if("is_crowded"),
    )
    extent = struct("gram", "skip", "length")
    is_skewed = col("is_crowded")
    candidates_df = (
        repeated_grams.join(extents_df)
        .groupBy(*CHUNK_KEY)
        .agg(
            collect_set(when(~is_skewed, extent)).alias("ordinary"),
            collect_set(when(is_skewed, extent)).alias("crowded"),
        )
    )
    return stage(pieces.join(stage(candidates_df), CHUNK_KEY)), bool(
        repeated_grams.metrics["crowded"]
    )


def _explode_segments(marked_df: DataFrame, kind: str) -> DataFrame:
    """Explode the marked chunks into one row per segment of the given `kind`."""

    def extract_segment(extent: Column) -> Column:
        return struct(
            extent["gram"].alias("gram"),
            (col("start") + extent["skip"]).alias("start"),
            substring("bytes", extent["skip"] + 1, extent["length"]).alias("bytes"),
        )

    return marked_df.select(*ROW_KEY, inline(transform(kind, extract_segment)))


def _compute_segment_bounds(
    pieces: pa.RecordBatch, window: int, gram: int, joined: bool
) -> pa.RecordBatch:
    """Return one row per segment with its chunk key, gram hash, offset, length and anchor count.

    Periodic text has an anchor in every period. If `joined`, these are merged into one much smaller
    segment. Otherwise they form identical segments, which is better once a gram is known to be skewed.
    """
    texts = RaggedArray.of_bytes(pieces["bytes"])
    runs = find_anchor_runs(texts, window, gram)
    row_indices = texts.offsets.searchsorted(runs.first, "right") - 1
    bounds = find_run_boundaries(row_indices, runs.hash if joined else runs.first)
    first_run, last_run = bounds[:-1], bounds[1:] - 1
    extents = {
        "skip": runs.first[first_run] - texts.offsets[row_indices[first_run]],
        "length": runs.last[last_run] - runs.first[first_run] + window,
        "anchors": np.diff(bounds),
    }
    return pa.record_batch(
        {name: pieces[name].take(row_indices[first_run]) for name in CHUNK_KEY}
        | {"gram": runs.hash[first_run]}
        | {name: values.astype(np.int32) for name, values in extents.items()}
    )


def _sort_and_match(segments_df: DataFrame, window: int, gram: int) -> DataFrame:
    def match_windows(batch: pa.RecordBatch, _: np.ndarray) -> pa.RecordBatch:
        texts = RaggedArray.of_bytes(batch["bytes"])
        starts, ends = merge_spans(
            *find_repeated_window_spans(texts, window, gram), gap=0
        )
        row_indices = texts.offsets.searchsorted(starts, "right") - 1
        shift = (batch["start"].to_numpy() - texts.offsets[:-1])[row_indices]
        keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
        return pa.record_batch(keys | {"start": starts + shift, "end": ends + shift})

    return map_groups(segments_df, ["gram"], match_windows, SPAN_SCHEMA)


def _deduplicate_segments(segments_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of all duplicated segments, and one chunk per distinct segment."""
    representative = F.min(struct(*CHUNK_KEY)).alias("example")
    distinct_df = stage(
        segments_df.groupBy("bytes").agg(count("*").alias("copies"), representative)
    )
    duplicates_df = lookup_join(
        segments_df, distinct_df.filter("copies > 1").select("bytes"), ["bytes"]
    )
    spans_df = duplicates_df.selectExpr(*CHUNK_KEY, "start + length(bytes) AS end")
    return spans_df, distinct_df.select("example.*", "bytes")


def _cut_out(column: pa.Array, *bounds: pa.Array) -> pa.Array:
    texts, (span_starts, span_ends) = RaggedArray.of_bytes(column), map(
        RaggedArray.of_lists, bounds
    )
    # Leave a one-byte gap between texts so that adjacent spans merge only within the same text.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    shift = padded_offsets[span_starts.owners()]
    starts, ends = merge_spans(
        span_starts.values + shift, span_ends.values + shift, gap=1
    )
    span_lengths = RaggedArray(ends - starts, starts.searchsorted(padded_offsets))
    row_indices = span_lengths.owners()
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(starts - row_indices, span_lengths.values)] = False
    cumulative_removed = sizes_to_offsets(span_lengths.values)[span_lengths.offsets]
    removed_spans = make_struct_array(
        start=starts - padded_offsets[row_indices],
        end=ends - padded_offsets[row_indices],
    )
    deduplicated = RaggedArray(
        texts.values[keep_mask], texts.offsets - cumulative_removed
    )
    return make_struct_array(
        n_bytes=texts.sizes,
        n_removed=np.diff(cumulative_removed),
        removed=RaggedArray(removed_spans, span_lengths.offsets).to_lists(),
        kept=deduplicated.to_binaries(),
    )
