"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Comparing all sets in a size band would be quadratic, so tiles are narrowed by prefix filtering:
under any fixed shingle order, the prefixes of two similar sets must overlap. No step introduces
false negatives.

1. Group documents with identical shingle sets into one equivalence class.
2. Prune classes that share too few prefix shingles with other classes. This removes most of them,
   and shuffles only half of their shingles, packed at 12 bytes each.
3. Order the remaining sets with common shingles last. Sets in a size band that share a prefix
   shingle form a tile. Tiles with the same minimum node id are merged.
4. Within a tile, use popcounts as an upper bound on each overlap, and intersect the remaining pairs.

Tiles are compared in two rounds. First, each set is assigned to a single tile, which connects most
near-duplicate clusters at linear cost. Then all tiles that still span several components are
compared in full, except for pairs within their largest component. Large tiles are split into blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    collect_list,
    conv,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from aislerank.llm.arrays import RaggedArray, mix64, concat_ranges, find_run_boundaries
from aislerank.llm.bitmap_tiles import find_tile_edges
from aislerank.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    assign_component_ids,
)
from aislerank.llm.corpus import (
    ROW_KEY,
    doc_id,
    filter_by_row_keys,
    row_key,
    text_bytes,
)
from aislerank.llm.tasks import (
    make_arrow_udf,
    group_capacity,
    apply_in_chunks,
    map_groups,
    make_struct_array,
)
from aislerank.llm.words import hash_shingles, split_words
from aislerank.operators.lookup import lookup_join
from aislerank.operators.staging import stage, stage_with_metrics

TILE_KEY = ["leader", "band"]

# Step 2 requires 1 / PREFILTER_STEP of the minimum overlap, and extends the prefix by that amount.
PREFILTER_STEP = 3
PREFILTER_BUCKET_ENTRIES = 500_000
MIN_PREFILTER_BUCKETS = 256
WILDCARD_OWNER = 0

# Shingles that occur in more sets than this are ordered by frequency; rarer ones by hash only.
COMMON_SHINGLE_SETS = 16

# Limits on the shingles per block; a task holds two blocks at a time, at 8 bytes per shingle.
BLOCK_SHINGLES = (10_000, 500_000)


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    A document's shingle set holds its distinct `width`-word n-grams, split on ASCII whitespace,
    with A to Z lowercased, and compared as 64-bit hashes. A shorter text yields one shingle. Two
    documents are linked when their Jaccard similarity is at least `threshold`, in exact arithmetic.
    A null, empty or blank text has no shingles and is never linked. Links depend only on the text:
    a null id is never the minimum, and a duplicate id belongs to the component of each of its texts.
    """
    return _assign_components(docs, width, threshold).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one copy of the row with the minimum id in each component, with all its columns."""
    labeled = stage(_assign_components(docs, width, threshold))
    row_counts = labeled.groupBy(*ROW_KEY, "doc_id", "root").agg(
        count("*").alias("repeats")
    )
    sort_key = struct(isnull("doc_id"), *ROW_KEY, "repeats")
    representatives = (
        row_counts.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    selected = [row_counts.filter("root IS NULL"), representatives.select("first.*")]
    return filter_by_row_keys(
        docs, DataFrame.union(*(rows.select(*ROW_KEY, "repeats") for rows in selected))
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    return hash_shingles(
        split_words(RaggedArray.of_bytes(texts)).hashes, width
    ).tally()[0]


def _assign_components(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Label each row with its `component_id` and component `root`, which is null for singletons."""
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10_000)

    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        return make_struct_array(
            n_shingles=sets.sizes, digest=pa.array(_hash_sets(sets), pa.binary())
        )

    summary = make_arrow_udf(summarize_sets, "n_shingles long, digest binary")(
        text_bytes()
    )
    with_summary = docs.select(doc_id(), *row_key(), summary.alias("set"))
    rows = stage(with_summary.select("doc_id", *ROW_KEY, "set.*"))
    classes, metrics = stage_with_metrics(
        rows.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min(struct(*ROW_KEY)).alias("example"),
        )
        .withColumn("node", monotonically_increasing_id()),
        shingles=F.sum("n_shingles"),
    )
    candidates = _prefilter_candidates(
        docs, classes, metrics["shingles"] or 0, width, threshold
    )
    components = _find_components(
        *_build_node_shingles(docs, candidates, width), threshold
    )
    members = assign_component_ids(classes.drop("example", "n_shingles"), components)
    labeled = lookup_join(
        rows, members.select("digest", "root", "component_id"), ["digest"], "left"
    )
    return labeled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _hash_sets(sets: RaggedArray) -> list[bytes]:
    return [blake2b(shingles, digest_size=16).digest() for shingles in sets]


def _ceil_fraction_sql(size: str, ratio: Fraction) -> str:
    """Return a SQL expression for ceil(size * ratio) in integer arithmetic."""
    return f"(({size} * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator})"


def _prefilter_candidates(
    docs: DataFrame, classes: DataFrame, total: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return the classes that share enough prefix shingles, in hash order, to be candidates.

    At threshold t, a set of size n shares at least m = ceil(t * n) shingles with any similar set.
    Its prefix of length n - m + k, with k = m // PREFILTER_STEP + 1, therefore contains the first k
    shared shingles. The other set's prefix contains them too: if its own k is smaller, then so is
    its m, by at least as much.
    """
    buckets = max(total // (2 * PREFILTER_BUCKET_ENTRIES), MIN_PREFILTER_BUCKETS)

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = apply_in_chunks(
                lambda texts: build_shingle_sets(texts, width).to_lists(), batch[0]
            )
            yield _pack_prefixes(RaggedArray.of_lists(sets), threshold, buckets)

    # The output depends on how rows are batched, so a retried task must see the same row order.
    texts = docs.select(text_bytes().alias("text")).sortWithinPartitions(
        xxhash64("text")
    )
    postings = texts.mapInArrow(
        emit_prefixes, "bucket long, marks binary, owners binary"
    )
    partial_counts = map_groups(
        postings, ["bucket"], _count_matches, "owner long, matches long"
    )
    match_counts = partial_counts.groupBy("owner").agg(
        F.sum("matches").alias("matches")
    )
    owner = conv(F.hex(substring("digest", 1, 8)), 16, -10).cast("long")
    cutoff = f"{_ceil_fraction_sql('n_shingles', threshold)} div {PREFILTER_STEP}"
    return (
        classes.withColumn("owner", owner)
        .join(match_counts, "owner")
        .filter(f"matches > {cutoff}")
    )


def _pack_prefixes(
    sets: RaggedArray, threshold: Fraction, buckets: int
) -> pa.RecordBatch:
    """Pack the distinct sets' prefix shingles and their set ids (`owners`), one row per bucket."""
    set_ids = np.frombuffer(b"".join(_hash_sets(sets)), ">i8")[::2].astype(np.int64)
    set_ids, rows = np.unique(set_ids, return_index=True)
    sizes = sets.sizes[rows]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(
        sizes - min_overlap + min_overlap // PREFILTER_STEP + 1, sizes
    )
    hashes = sets.values[concat_ranges(sets.offsets[rows], prefix_lengths)].view(
        np.uint64
    )
    order = np.argsort(hashes)
    hashes, owners = hashes[order], np.repeat(set_ids, prefix_lengths)[order]

    # A shingle that repeats within this batch is known to be shared. To avoid bucket skew, salt its
    # hash per batch and emit a single unsalted wildcard entry for other batches to match.
    bounds = find_run_boundaries(hashes)
    is_repeated = np.diff(bounds) > 1
    wildcard_hashes = hashes[bounds[:-1][is_repeated]]
    hashes[np.repeat(is_repeated, np.diff(bounds))] += set_ids.view(np.uint64).sum()
    hashes = mix64(np.concatenate([hashes, wildcard_hashes]))
    owners = np.concatenate([owners, np.full(len(wildcard_hashes), WILDCARD_OWNER)])

    bucket_ids = (hashes >> 32).view(np.int64) % buckets
    order = np.argsort(bucket_ids)
    bounds = find_run_boundaries(bucket_ids[order])
    packed = [
        RaggedArray(
            values[order].view(np.uint8), values.itemsize * bounds
        ).to_binaries()
        for values in (hashes.astype(np.uint32), owners)
    ]
    return pa.record_batch(
        [bucket_ids[order[bounds[:-1]]], *packed], ["bucket", "marks", "owners"]
    )


def _count_matches(rows: pa.RecordBatch, buckets: np.ndarray) -> pa.RecordBatch:
    """For each bucket and set (`owner`), count the entries shared with another set."""
    match_counts = []
    for start, end in pairwise(buckets):
        fingerprints = RaggedArray.of_bytes(rows["marks"][start:end]).values.view(
            np.uint32
        )
        order = np.argsort(fingerprints)
        owners = RaggedArray.of_bytes(rows["owners"][start:end]).values.view(np.int64)[
            order
        ]
        bounds = find_run_boundaries(fingerprints[order])
        min_owner, max_owner = (
            ufunc.reduceat(owners, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        is_matched = np.repeat(min_owner != max_owner, np.diff(bounds)) & (
            owners != WILDCARD_OWNER
        )
        match_counts.append(np.unique(owners[is_matched], return_counts=True))
    return pa.record_batch(list(np.hstack(match_counts)), names=["owner", "matches"])


def _build_node_shingles(
    docs: DataFrame, classes: DataFrame, width: int
) -> tuple[DataFrame, int]:
    """Return the `shingles` of each class's `node`, and the block capacity in shingles."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return build_shingle_sets(texts, width).to_lists()

    texts = docs.select(*row_key(), text_bytes().alias("text"))
    representatives = lookup_join(texts, classes.select("example.*", "node"), ROW_KEY)
    shingles = make_arrow_udf(compute_shingles, "array<long>")("text").alias("shingles")
    sets, metrics = stage_with_metrics(
        representatives.dropDuplicates(["node"]).select("node", shingles),
        total=F.sum(F.size("shingles")),
    )
    return sets, group_capacity(docs.sparkSession, metrics["total"], *BLOCK_SHINGLES)


def _find_components(sets: DataFrame, capacity: int, threshold: Fraction) -> DataFrame:
    """Return the connected components of the sets as (`node`, `root`) edges."""
    entries = stage(_build_prefix_entries(sets, threshold))
    posting_lists = entries.groupBy("shingle", "band").agg(
        F.min("node").alias("leader"),
        (bool_or("is_host") & (count("*") > 1)).alias("has_pairs"),
    )
    leaders = posting_lists.filter("has_pairs").drop("has_pairs")
    entries = stage(lookup_join(entries.drop("is_host"), leaders, ["shingle", "band"]))

    first_tiles = entries.groupBy("node", "size").agg(
        F.min(struct(*TILE_KEY)).alias("tile")
    )
    tile_members = stage(
        first_tiles.selectExpr("tile.*", "node", "size", "node AS component")
    )
    components = connected_components(
        _compare_block_pairs(
            _pair_adjacent_blocks(tile_members, capacity), sets, threshold
        )
    )

    with_roots = lookup_join(entries, components, ["node"], "left")
    labeled = stage(
        with_roots.select(*entries.columns, coalesce("root", "node").alias("component"))
    )
    spans_components = (F.min("component") != F.max("component")).alias("is_open")
    unresolved_lists = (
        labeled.groupBy("shingle", "band")
        .agg(spans_components)
        .filter("is_open")
        .drop("is_open")
    )
    unresolved_entries = lookup_join(
        labeled, unresolved_lists, ["shingle", "band"], "left_semi"
    )
    tile_members = stage(unresolved_entries.drop("shingle").distinct())
    edges = _compare_block_pairs(
        _pair_all_blocks(tile_members, capacity), sets, threshold
    )
    return connected_components(components.unionByName(edges))


def _build_prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each set's prefix, common shingles last, for every band that could hold a smaller match.

    Band b covers sizes in [2 ** b, 2 ** (b + 1)). A pair is compared in the band of its smaller set
    (`is_host`), which must overlap by a larger fraction and so needs a shorter prefix.
    """
    exploded = sets.select("node", explode("shingles").alias("shingle"))
    common_shingles = (
        exploded.groupBy("shingle").count().filter(f"count > {COMMON_SHINGLE_SETS}")
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    suffixes = (
        lookup_join(exploded, common_shingles, ["shingle"])
        .groupBy("node")
        .agg(by_frequency.alias("last"))
    )
    ordered = sets.join(suffixes, "node", "left").selectExpr(
        "node",
        "bigint(size(shingles)) AS size",
        "coalesce(array_except(shingles, last) || last, shingles) AS shingles",
    )
    min_overlap = _ceil_fraction_sql("size", threshold)
    min_host_overlap = _ceil_fraction_sql("size", 2 * threshold / (1 + threshold))
    prefix = (
        f"posexplode(slice(shingles, 1, size - {min_overlap} + 1)) AS (place, shingle)"
    )
    bands = f"explode(sequence(length(bin({min_overlap})) - 1, length(bin(size)) - 1)) AS band"
    is_host = f"band = length(bin(size)) - 1 AND place <= size - {min_host_overlap} AS is_host"
    entries = ordered.selectExpr("node", "size", prefix).selectExpr("*", bands)
    return entries.selectExpr("shingle", "band", "node", "size", is_host)


def _pair_adjacent_blocks(tile_members: DataFrame, capacity: int) -> DataFrame:
    """Assign nodes to block pairs (`meeting`), pairing each block of a tile with the next only."""
    tiles = tile_members.groupBy(*TILE_KEY).agg(
        ceil(F.sum("size") / capacity).alias("blocks")
    )
    with_blocks = lookup_join(
        tile_members, tiles.filter("blocks > 1"), TILE_KEY, "left"
    ).fillna(1, "blocks")
    block = "pmod(xxhash64(node), blocks)"
    pair_ids = (
        f"sequence(greatest({block} - 1, 0), least({block}, greatest(blocks - 2, 0)))"
    )
    return with_blocks.selectExpr(
        *TILE_KEY, "node", "component", f"explode({pair_ids}) AS meeting"
    )


def _pair_all_blocks(tile_members: DataFrame, capacity: int) -> DataFrame:
    """Assign nodes to all block pairs of a tile, except pairs within its largest component."""
    component_sizes = tile_members.groupBy(*TILE_KEY, "component").agg(
        F.sum("size").alias("size")
    )
    tiles = component_sizes.groupBy(*TILE_KEY).agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil(F.max("size") / capacity).alias("joined"),
        ceil((F.sum("size") - F.max("size")) / capacity).alias("apart"),
    )
    node_hash = "xxhash64(node)"
    block = f"if(component = largest, apart + pmod({node_hash}, joined), pmod({node_hash}, apart))"
    with_blocks = lookup_join(tile_members, tiles, TILE_KEY).selectExpr(
        "*", f"{block} AS block", "apart + joined AS blocks"
    )
    partners = "array_remove(sequence(0L, if(block < apart, blocks, apart) - 1), block)"
    paired = with_blocks.selectExpr("*", f"explode({partners}) AS partner")
    pair_id = "least(block, partner) * blocks + greatest(block, partner) AS meeting"
    return paired.selectExpr(*TILE_KEY, "node", "component", pair_id)


def _compare_block_pairs(
    pair_assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def find_edges(rows: pa.RecordBatch, group_offsets: np.ndarray) -> pa.RecordBatch:
        shingles = RaggedArray.of_lists(rows["shingles"])
        components = rows["component"].to_numpy()
        bands, edges = rows["band"].to_pylist(), []
        for start, end in pairwise(group_offsets):
            tile = shingles.take(np.arange(start, end))
            edges += find_tile_edges(
                tile, components[start:end], bands[start], threshold
            )
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    return map_groups(
        pair_assignments.join(sets, "node"),
        [*TILE_KEY, "meeting"],
        find_edges,
        EDGE_SCHEMA,
    )
