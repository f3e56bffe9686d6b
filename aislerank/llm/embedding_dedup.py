"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors have nearly the same nearest reference points, or pivots. A vector's signature (the
`description` column) lists its nearest pivots in order, and the vector is added to the posting
lists of the first few. Two vectors in a posting list are candidates if their signatures share
enough pivots, and cosine similarity is computed only for candidates.

Candidate pairs are never shuffled. Each pair is assigned to the first posting list that contains
both vectors, so each list can emit partial link counts and a spanning forest of its links.
Identical vectors are indexed once, and long lists are split into blocks that are compared pairwise.
The search runs in several passes, so that executor disks never hold all postings of a vector at
once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    size,
    xxhash64,
)

from aislerank.llm.arrays import RaggedArray
from aislerank.llm.components import (
    connected_components,
    assign_component_ids,
    contract_to_stars,
)
from aislerank.llm.tasks import make_arrow_udf, group_capacity, map_groups
from aislerank.operators.lookup import lookup_join
from aislerank.operators.staging import stage

CONTENT_KEY = ["hash", "rehash"]
POSTING_LIST_KEY = ["width", "pivot"]
MATCH_SCHEMA = "node long, root long, links long"

# Limits on the vectors per block and on the vector-to-pivot similarities held in memory at once.
BLOCK_VECTORS = (128, 1024)
SCORES_PER_BATCH = 1 << 22

# Average number of times each vector is shuffled in one search pass.
POSTINGS_PER_PASS = 2


@dataclass(frozen=True)
class IndexParams:
    """Index parameters. The defaults give about 99% recall for pairs at cosine similarity 0.95.

    Attributes:
        pivots_per_root: n vectors get `pivots_per_root * sqrt(n)` pivots, which balances the cost
            of computing signatures against that of searching the posting lists.
        max_pivot_bytes: size limit for the pivot sample, and therefore for the pivot broadcast.
        described: number of nearest pivots in a vector's signature.
        posted: number of those pivots whose posting lists include the vector.
        min_shared: minimum number of pivots shared by the signatures of a candidate pair.
    """

    pivots_per_root: float = 8
    max_pivot_bytes: int = 64 << 20
    described: int = 16
    posted: int = 6
    min_shared: int = 4


DEFAULT_INDEX_PARAMS = IndexParams()


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    params: IndexParams = DEFAULT_INDEX_PARAMS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for every input row.

    Candidate pairs are linked if their double-precision cosine similarity is at least `threshold`.
    `n_links` counts the other directly linked rows, `component_id` is the minimum id in the
    connected component, and rows with that id are `kept`. Vectors that are null, empty or zero, or
    contain a null or non-finite element, are never linked; nor are vectors of different dimensions.
    Duplicate rows link to each other. A null id is never the minimum, so its row is kept only if
    its component has no non-null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie above 0 and not above 1, got {threshold}")
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    # Single-precision vectors are shuffled as is and upcast only for comparison.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = (
        embeddings.select("vec_id", vector.alias("vector"))
        .selectExpr(
            "bigint(vec_id) AS vec_id", f"if({is_valid}, vector, NULL) AS vector"
        )
        .selectExpr(
            "*", "xxhash64(vector) AS hash", "xxhash64(size(vector), vector) AS rehash"
        )
    )
    distinct_vectors = (
        rows.filter("vector IS NOT NULL")
        .groupBy(*CONTENT_KEY, size("vector").alias("width"))
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            first("vector").alias("vector"),
        )
    )
    count, width = distinct_vectors.agg(
        F.count("*"), percentile_approx("width", 0.5)
    ).first()
    pivots = choose_pivots(distinct_vectors, count, width or 1, threshold, params)
    index = _build_index(distinct_vectors, pivots, params)
    matches = _search_index(index, count, threshold, params)

    components = connected_components(matches.filter("node != root"))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    members = assign_component_ids(
        index.select(*CONTENT_KEY, "node", "copies", "first_id"), components
    )
    with_degrees = members.join(degrees, "node", "left")
    results = with_degrees.selectExpr(
        *CONTENT_KEY, "component_id", "nvl(links, 0) + copies - 1 AS links"
    )
    return lookup_join(rows.drop("vector"), results, CONTENT_KEY, "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def choose_pivots(
    classes: DataFrame, count: int, width: int, threshold: float, params: IndexParams
) -> np.ndarray:
    """Select unit-length pivots from a bounded hash-based sample of the distinct vectors.

    Vectors close to an earlier one are dropped. Otherwise a large cluster of near-duplicates would
    contribute many pivots whose relative order is just noise.
    """
    sample_size = math.ceil(params.pivots_per_root * math.sqrt(count))
    sample_size = max(min(sample_size, params.max_pivot_bytes // (8 * width)), 1)
    oversampled = classes.filter(pmod("hash", lit(max(count, 1))) < 2 * sample_size)
    sample = (
        oversampled.orderBy("rehash")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    vectors = _normalize_vectors(
        RaggedArray.of_lists(sample.combine_chunks()), width
    ).astype(np.float32)
    is_distinct = np.ones(len(vectors), bool)
    step = max(SCORES_PER_BATCH // sample_size, 1)
    for start in range(0, len(vectors), step):
        is_close = (
            vectors[start : start + step] @ vectors[: start + step].T
            > 2 * threshold - 1
        )
        is_distinct[start : start + step] = ~np.tril(is_close, start - 1).any(axis=1)
    return vectors[is_distinct]


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each unit vector's `count` nearest pivots, nearest first."""
    nearest = np.empty((len(vectors), count), np.int32)
    step = max(SCORES_PER_BATCH // len(pivots), 1)
    for start in range(0, len(vectors), step):
        distances = -(vectors[start : start + step].astype(np.float32) @ pivots.T)
        top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
        nearest[start : start + step] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def count_shared_pivots(
    left: np.ndarray, right: np.ndarray, upper_bound: float = math.inf
) -> np.ndarray:
    """For each pair of signatures, count the shared pivots with an index below `upper_bound`."""
    pivots, local_ids = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[local_ids[len(left) :], np.arange(len(right))[:, None]] = 1
    membership[pivots >= upper_bound] = 0
    return sum(membership[column] for column in local_ids[: len(left)].T)


def _normalize_vectors(vectors: RaggedArray, width: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, avoiding overflow and underflow.

    Vectors of other dimensions are zero-padded or folded to `width` so they can share the pivots.
    """
    values = vectors.values.astype(np.float64, copy=False)
    row_ids = vectors.owners()
    max_abs = np.maximum.reduceat(np.abs(values), vectors.offsets[:-1])
    flat_indices = (
        row_ids * width + (np.arange(len(row_ids)) - vectors.offsets[row_ids]) % width
    )
    matrix = np.bincount(flat_indices, values / max_abs[row_ids], len(vectors) * width)
    matrix = matrix.reshape(-1, width)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _build_index(
    classes: DataFrame, pivots: np.ndarray, params: IndexParams
) -> DataFrame:
    """Stage the distinct vectors, each with a `node` id and a pivot signature (`description`)."""
    broadcast_pivots = classes.sparkSession.sparkContext.broadcast(pivots)
    count = min(params.described, len(pivots))
    width = pivots.shape[1]

    def compute_signatures(column: pa.Array) -> pa.Array:
        nearest = find_nearest_pivots(
            _normalize_vectors(RaggedArray.of_lists(column), width),
            broadcast_pivots.value,
            count,
        )
        return RaggedArray(
            nearest.ravel(), np.arange(len(column) + 1) * count
        ).to_lists()

    signature = make_arrow_udf(compute_signatures, "array<int>")("vector").alias(
        "description"
    )
    return stage(
        classes.select("*", monotonically_increasing_id().alias("node"), signature)
    )


def _search_index(
    index: DataFrame, count: int, threshold: float, params: IndexParams
) -> DataFrame:
    """Return rows of a matched `node`, a `root` connected to it, and a partial `links` count."""
    capacity = group_capacity(index.sparkSession, count * params.posted, *BLOCK_VECTORS)
    pivot = explode(F.slice("description", 1, params.posted)).alias("pivot")
    postings = index.select("node", "copies", "vector", "width", "description", pivot)
    block_counts = postings.groupBy(*POSTING_LIST_KEY).agg(
        ceil(F.count("*") / capacity).alias("blocks")
    )
    pair_assignments = (
        lookup_join(
            postings, block_counts.filter("blocks > 2"), POSTING_LIST_KEY, "left"
        )
        .fillna(1, "blocks")
        .selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
        .selectExpr("*", "explode(sequence(0L, blocks - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) * blocks + greatest(block, partner) AS meeting"
        )
    )

    def search_posting_lists(
        rows: pa.RecordBatch, group_offsets: np.ndarray
    ) -> pa.RecordBatch:
        matches = [
            _compare_block_pair(rows[a:b], threshold, params)
            for a, b in pairwise(group_offsets)
        ]
        return pa.record_batch(
            list(np.hstack(matches)), names=["node", "root", "links"]
        )

    group_key = [*POSTING_LIST_KEY, "meeting"]
    num_passes = math.ceil(params.posted / POSTINGS_PER_PASS)
    pass_id = pmod(xxhash64(*group_key), lit(num_passes))
    pass_results = [
        stage(
            map_groups(
                pair_assignments.filter(pass_id == i),
                group_key,
                search_posting_lists,
                MATCH_SCHEMA,
            )
        )
        for i in range(num_passes)
    ]
    return reduce(DataFrame.union, pass_results)


def _compare_block_pair(
    rows: pa.RecordBatch, threshold: float, params: IndexParams
) -> np.ndarray:
    """Compare two blocks of a posting list, or one block with itself."""
    nodes, copies, blocks, partners = (
        rows[name].to_numpy() for name in ("node", "copies", "block", "partner")
    )
    left = np.flatnonzero(blocks <= partners)
    right = np.flatnonzero(blocks >= partners)
    signatures = rows["description"].flatten().to_numpy().reshape(len(rows), -1)
    prefixes = signatures[:, : params.posted]
    min_shared = min(params.min_shared, signatures.shape[1])
    is_candidate = (
        count_shared_pivots(signatures[left], signatures[right]) >= min_shared
    )
    is_candidate &= (
        count_shared_pivots(prefixes[left], prefixes[right], rows["pivot"][0].as_py())
        == 0
    )
    if blocks[0] == partners[0]:
        is_candidate = np.triu(is_candidate, 1)

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[left_mask][:, right_mask]
    vectors = _normalize_vectors(
        RaggedArray.of_lists(rows["vector"]), rows["width"][0].as_py()
    )
    src, dst = np.nonzero(
        is_candidate & (vectors[left] @ vectors[right].T >= threshold)
    )
    src, dst = left[src], right[dst]

    degrees = np.bincount(src, copies[dst], len(rows))
    degrees += np.bincount(dst, copies[src], len(rows))
    roots = np.arange(len(rows))
    members, member_roots = contract_to_stars(src, dst)
    roots[members] = member_roots
    return np.array([nodes, nodes[roots], degrees.astype(np.int64)])[:, degrees > 0]
