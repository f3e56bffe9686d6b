"""Lookalike audiences: customers whose purchases resemble those of high-value seed customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, explode, expr, sort_array

from aislerank.functions.labels import is_high_value
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import top_n_per_group, with_positions
from aislerank.operators.staging import stage, stage_with_metrics
from aislerank.plans.runs import get_current_run
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_recent_sales,
)
from aislerank.plans.scoring import WHOLE_BASE
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse

INITIAL_PERMUTATIONS = 2


def lookalike_audience(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 5,
    min_gain: float = 0.02,
    cell_size: int = 4096,
) -> DataFrame:
    """Find up to `count` lookalikes for each high-value customer among the shop's other customers.

    `similarity` is the exact Jaccard index of the two sets of leaf categories bought within the
    lookback window. The search is approximate: it doubles the number of permutations until the
    relative gain in total similarity is at most `min_gain`, so larger customer bases take more
    iterations.
    """
    warehouse = Warehouse.open(spark, source)

    def build_leaf_sets() -> DataFrame:
        sales = get_recent_sales(warehouse.sales, settings).filter(KNOWN_CUSTOMER)
        by_customer = join_categories_at_level(
            sales, warehouse.products, "leaf"
        ).groupBy("customer_id")
        return stage(by_customer.agg(sort_array(collect_set("leaf")).alias("leaves")))

    leaf_sets, run = run_concurrently(
        spark, build_leaf_sets, lambda: get_current_run(warehouse, WHOLE_BASE, settings)
    )
    seeds = run.filter(is_high_value()).selectExpr("customer_id", "true AS is_model")
    customers = leaf_sets.join(seeds, "customer_id", "left").fillna({"is_model": False})
    return find_nearest_sets(customers, count, min_gain, cell_size)


def find_nearest_sets(
    customers: DataFrame, count: int, min_gain: float, cell_size: int
) -> DataFrame:
    """For each seed customer (`is_model`), find non-seeds with the most similar sorted `leaves`.

    Identical sets are deduplicated before the search. Seeds with the same set have the same
    neighbors, and among non-seeds with the same set only the `count` lowest IDs can be selected.
    """
    top_per_set = top_n_per_group(
        customers, ["is_model", "leaves"], ["customer_id"], count
    )
    deduplicated = stage(top_per_set.filter("NOT is_model OR place = 1").drop("place"))
    seed_columns = ["leaves", "customer_id AS model_customer_id"]
    neighbors = (
        _search_neighbors(deduplicated, count, min_gain, cell_size)
        .join(
            deduplicated.filter("is_model").selectExpr(*seed_columns),
            "model_customer_id",
        )
        .drop("model_customer_id")
    )
    seeds = customers.filter("is_model").selectExpr(*seed_columns)
    matches = lookup_join(seeds, neighbors, ["leaves"])
    return matches.select("model_customer_id", "customer_id", "place", "similarity")


def _search_neighbors(
    customers: DataFrame, count: int, min_gain: float, cell_size: int
) -> DataFrame:
    """Return each seed's approximate nearest neighbors with `similarity` and rank (`place`)."""
    leaves = stage(customers.select(explode("leaves").alias("leaf")).distinct())
    candidates = _search_permutations(
        customers, leaves, count, range(INITIAL_PERMUTATIONS), cell_size
    )
    num_perms = INITIAL_PERMUTATIONS
    previous_total = None
    while True:
        order_by = [desc("similarity"), "customer_id"]
        neighbors, metrics = stage_with_metrics(
            top_n_per_group(
                candidates.distinct(), ["model_customer_id"], order_by, count
            ),
            total=expr("coalesce(sum(bigint(similarity * 1e6)), 0)"),
        )
        if previous_total is not None and metrics["total"] <= previous_total * (
            1 + min_gain
        ):
            return neighbors
        new_candidates = _search_permutations(
            customers, leaves, count, range(num_perms, 2 * num_perms), cell_size
        )
        candidates = neighbors.drop("place").union(new_candidates)
        num_perms = 2 * num_perms
        previous_total = metrics["total"]


def _search_permutations(
    customers: DataFrame,
    leaves: DataFrame,
    count: int,
    permutations: range,
    cell_size: int,
) -> DataFrame:
    """Return each seed's top candidates under each permutation.

    Sorting sets by their sorted hashes puts similar sets close together. Each resulting ordering is
    split into cells of `cell_size` customers, and each cell is searched with one matrix product.
    Unlike hash buckets, cells are not skewed by popular leaf categories, and no customer is dropped.
    """
    signatures, rank_dtype = _build_signatures(customers, leaves, permutations)
    signatures = signatures.withColumn("lot", F.hash("ordering", "customer_id"))

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, rank_dtype, count)

    return (
        with_positions(signatures, ["ordering"], ["signature", "lot", "customer_id"])
        .withColumn("cell", expr(f"position div {cell_size}"))
        .select("ordering", "cell", "customer_id", "is_model", "signature")
        .groupBy("ordering", "cell")
        .applyInArrow(
            search, "model_customer_id bigint, customer_id bigint, similarity double"
        )
    )


def _build_signatures(
    customers: DataFrame, leaves: DataFrame, permutations: range
) -> tuple[DataFrame, np.dtype]:
    """Return each customer's `signature` per permutation (`ordering`), and the dtype of its ranks.

    A permutation ranks the leaf categories by hash. A signature encodes a set's sorted ranks as
    big-endian bytes. It preserves the hash sort order and identifies the set exactly, so the leaf
    arrays do not need to be shuffled.
    """
    hashes_expr = f"transform(sequence({permutations[0]}, {permutations[-1]}), n -> hash(n, leaf)) AS hashes"
    leaf_table = leaves.selectExpr("leaf", hashes_expr).toArrow().sort_by("leaf")
    leaf_names = leaf_table["leaf"].combine_chunks()
    hashes = (
        pc.list_flatten(leaf_table["hashes"])
        .to_numpy()
        .reshape(len(leaf_names), len(permutations))
    )
    rank_matrix = hashes.T.argsort(kind="stable").argsort()
    rank_dtype = np.dtype(">u2" if len(leaf_names) <= 1 << 16 else ">u4")

    def encode_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_sizes = batch["leaves"].value_lengths().to_numpy()
            leaf_indices = pc.index_in(batch["leaves"].flatten(), leaf_names).to_numpy()
            row_offsets = np.repeat(np.arange(len(batch)) * len(leaf_names), set_sizes)
            byte_offsets = (
                np.append(0, set_sizes.cumsum()) * rank_dtype.itemsize
            ).astype(np.int32)
            for permutation, ranks in zip(permutations, rank_matrix):
                sorted_ranks = (
                    np.sort(row_offsets + ranks[leaf_indices]) - row_offsets
                ).astype(rank_dtype)
                buffers = [
                    None,
                    pa.py_buffer(byte_offsets),
                    pa.py_buffer(sorted_ranks.tobytes()),
                ]
                columns = {
                    "customer_id": batch["customer_id"],
                    "is_model": batch["is_model"],
                    "ordering": np.full(len(batch), permutation, np.int32),
                    "signature": pa.Array.from_buffers(
                        pa.binary(), len(batch), buffers
                    ),
                }
                yield pa.record_batch(columns)

    output_schema = (
        "customer_id bigint, is_model boolean, ordering int, signature binary"
    )
    return customers.mapInArrow(encode_signatures, output_schema), rank_dtype


def _search_cell(cell: pa.Table, rank_dtype: np.dtype, count: int) -> pa.Table:
    cell = cell.sort_by("customer_id")
    customer_ids = cell["customer_id"].to_numpy()
    is_seed = cell["is_model"].to_numpy()
    set_sizes = pc.binary_length(cell["signature"]).to_numpy() // rank_dtype.itemsize
    ranks = np.frombuffer(b"".join(cell["signature"].to_numpy()), rank_dtype).astype(
        np.int64
    )
    row_indices = np.repeat(np.arange(len(cell)), set_sizes)
    # Only leaves bought by a seed can be in an intersection; map the rest to one extra column.
    seed_leaves = np.unique(ranks[is_seed[row_indices]])
    rank_to_column = np.full(ranks.max(initial=0) + 1, len(seed_leaves))
    rank_to_column[seed_leaves] = np.arange(len(seed_leaves))
    incidence = np.zeros((len(cell), len(seed_leaves) + 1), np.float32)
    incidence[row_indices, rank_to_column[ranks]] = 1
    seeds = incidence[is_seed]
    candidates = incidence[~is_seed]
    set_sizes = set_sizes.astype(np.float32)
    intersection_sizes = seeds @ candidates.T
    union_sizes = set_sizes[is_seed, None] + set_sizes[~is_seed]
    union_sizes -= intersection_sizes
    similarity = np.divide(intersection_sizes, union_sizes, dtype=np.float64)

    seed_rows = np.arange(len(seeds))
    top_indices = np.zeros((min(count, len(candidates)), len(seeds)), dtype=np.int64)
    top_scores = np.zeros(top_indices.shape)
    for position in range(len(top_indices)):
        top_indices[position] = similarity.argmax(axis=1)
        top_scores[position] = similarity[seed_rows, top_indices[position]]
        similarity[seed_rows, top_indices[position]] = 0
    position, matched_seeds = top_scores.nonzero()
    return pa.table(
        {
            "model_customer_id": customer_ids[is_seed][matched_seeds],
            "customer_id": customer_ids[~is_seed][top_indices[position, matched_seeds]],
            "similarity": top_scores[position, matched_seeds],
        }
    )
