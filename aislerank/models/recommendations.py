"""Level-2 category recommendations based on purchase co-occurrence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from aislerank.functions.dates import date_id
from aislerank.operators.cooccurrence import count_cooccurrences, incidence_matrix
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import with_positions
from aislerank.operators.staging import stage, stage_with_metrics
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_completed_sales,
)
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse

# Target customers per block, reduced if a block would sum more than BLOCK_WEIGHTS weights.
BLOCK_CUSTOMERS = 20_000
BLOCK_WEIGHTS = 1 << 23

# Approximate number of scores a task holds in memory at once.
SCORE_CELLS = 1 << 18

RANKED_SCHEMA = (
    "customer_id long, place int, target string, score double, is_hit boolean,"
    " is_popularity_hit boolean"
)


def category_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    count: int = 5,
) -> DataFrame:
    """Recommend `count` level-2 categories that a customer had not bought by the previous run day.

    A target category's score is its share of all customers plus a weight for each source category
    in the customer's history. The weight measures how much more often the source's buyers buy the
    target than expected from the number of categories they buy. The model is a sparse table of
    these weights, and each block of customers is joined only to the rows it needs, so it scales to
    any number of categories. The model is published with the recommendations and the number of
    customers who later bought a recommended category, compared with a popularity baseline.
    """
    warehouse = Warehouse.open(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/category_recommendations"
    sales = get_completed_sales(warehouse.sales, settings, last=settings.window().last)
    in_history = f"sale_date_id <= {date_id(settings.previous_day)}"
    customers, metrics = stage_with_metrics(
        join_categories_at_level(
            sales.filter(KNOWN_CUSTOMER), warehouse.products, "category_level2"
        )
        .groupBy("customer_id")
        .agg(
            expr(f"collect_set(if({in_history}, category_level2, NULL)) AS history"),
            expr(f"collect_set(if({in_history}, NULL, category_level2)) AS later"),
        )
        .filter("size(history) > 0")
        .selectExpr(
            "customer_id", "history", "array_except(later, history) AS taken_up"
        ),
        population=F.count("*"),
    )
    pairs = stage(count_cooccurrences(customers, "history", "history"))
    categories = publish(
        _compute_popularity(pairs, metrics["population"]), f"{folder}/categories"
    )
    weights = publish(_compute_pair_weights(pairs, categories), f"{folder}/model")

    ranked = stage(
        _rank_categories(customers, metrics["population"], categories, weights, count)
    )
    publish(_evaluate_recommendations(customers, ranked), f"{folder}/quality")
    recommendations = ranked.selectExpr(
        "customer_id", "place", "target AS category_level2", "score"
    )
    return publish(recommendations, f"{folder}/scores")


def _compute_popularity(pairs: DataFrame, population: int) -> DataFrame:
    """Compute each category's customer `share`, popularity rank and co-occurrences (`pairings`)."""
    totals = pairs.groupBy(col("first").alias("target"), lit(0).alias("shop")).agg(
        expr("sum(if(first = second, together, 0)) AS buyers"),
        expr("sum(if(first = second, 0, together)) AS pairings"),
    )
    return with_positions(
        totals, ["shop"], [desc("buyers"), "target"], "pairings"
    ).selectExpr(
        "target",
        f"buyers / {population} AS share",
        "position AS popularity",
        "pairings",
        "group_total - pairings AS other_pairings",
    )


def _compute_pair_weights(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute weights for category pairs that co-occur more often than expected by chance."""
    draws_expr = "try_divide(pairings, other_pairings) AS draws"
    sources = categories.selectExpr("target AS source", draws_expr)
    buyer_counts = pairs.filter("first = second").selectExpr(
        "first AS source", "together AS buyers"
    )
    cross_pairs = pairs.filter("first <> second").selectExpr(
        "first AS source", "second AS target", "*"
    )
    enriched_pairs = lookup_join(
        cross_pairs, sources.join(buyer_counts, "source"), ["source"]
    )
    return (
        lookup_join(enriched_pairs, categories, ["target"])
        .selectExpr(
            "source",
            "target",
            "share",
            "(together - draws * pairings) / buyers AS weight",
        )
        .filter("weight > 0")
    )


def _rank_categories(
    customers: DataFrame,
    population: int,
    categories: DataFrame,
    weights: DataFrame,
    count: int,
) -> DataFrame:
    """Return each customer's top `count` unpurchased categories, with schema `RANKED_SCHEMA`.

    There are hundreds of candidates per customer, so they are never materialised as rows. Instead,
    customers are hash-partitioned into blocks, and each block is cogrouped with the model rows it
    needs, then scored and ranked locally.
    """
    buyer_counts = categories.selectExpr(
        "target AS source", f"share * {population} AS holders"
    )
    (num_terms,) = (
        lookup_join(weights, buyer_counts, ["source"]).agg(F.sum("holders")).first()
    )
    num_blocks = (
        max(population // BLOCK_CUSTOMERS, int(num_terms or 0) // BLOCK_WEIGHTS) + 1
    )
    customer_blocks = customers.withColumn(
        "block", pmod(xxhash64("customer_id"), lit(num_blocks))
    )
    block_sources = customer_blocks.select(
        "block", explode("history").alias("source")
    ).distinct()
    model = lookup_join(block_sources, weights, ["source"]).unionByName(
        _get_popular_candidates(customer_blocks, categories, count),
        allowMissingColumns=True,
    )

    def rank(customer_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        return _rank_block(customer_rows, model_rows, count)

    return (
        customer_blocks.groupBy("block")
        .cogroup(stage(model).groupBy("block"))
        .applyInArrow(rank, RANKED_SCHEMA)
    )


def _get_popular_candidates(
    customer_blocks: DataFrame, categories: DataFrame, count: int
) -> DataFrame:
    """Return per-block candidates covering each customer's `count` most popular unpurchased categories.

    No other category can be recommended without a pair weight, which keeps scoring sparse.
    """
    max_history_sizes = customer_blocks.groupBy("block").agg(
        F.max(size("history")).alias("held")
    )
    required_ranks = max_history_sizes.selectExpr(
        "block", f"explode(sequence(1L, held + {count}L)) AS popularity"
    )
    category_ranks = categories.select("popularity", "target", "share")
    return lookup_join(required_ranks, category_ranks, ["popularity"]).drop(
        "popularity"
    )


def _rank_block(customers: pa.Table, model: pa.Table, count: int) -> pa.Table:
    """Rank categories for one block of customers, indexing them in name order to break ties."""
    name_columns = [
        model["target"],
        *(pc.list_flatten(customers[c]) for c in ("history", "taken_up")),
    ]
    names = pc.unique(
        pa.concat_arrays([column.combine_chunks() for column in name_columns])
    ).sort()
    shares = np.full(len(names), -np.inf)
    shares[pc.index_in(model["target"], names).to_numpy()] = model["share"].to_numpy()
    pairs = model.filter(pc.is_valid(model["source"])).sort_by("source")
    sources, targets = (
        pc.index_in(pairs[c], names).to_numpy() for c in ("source", "target")
    )
    weights = pairs["weight"].to_numpy()
    offsets = sources.searchsorted(np.arange(len(names) + 1))

    ranked_batches = []
    for batch in customers.combine_chunks().to_batches(SCORE_CELLS // len(names) + 1):
        purchased, newly_purchased = (
            incidence_matrix(batch[c], names) for c in ("history", "taken_up")
        )
        rows, source_indices = purchased.nonzero()
        lengths = offsets[source_indices + 1] - offsets[source_indices]
        pair_indices = np.repeat(
            offsets[source_indices + 1] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        flat_indices = np.repeat(rows * len(names), lengths) + targets[pair_indices]
        weight_sums = np.bincount(
            flat_indices, weights[pair_indices], purchased.size
        ).reshape(purchased.shape)
        # Round to 9 decimal places so equal scores tie regardless of summation order.
        scores = np.floor((shares + weight_sums) * 1e9 + 0.5) / 1e9
        top_indices, top_scores = _pop_top_k(
            np.where(purchased, -np.inf, scores), count
        )
        popular_indices, _ = _pop_top_k(np.where(purchased, -np.inf, shares), count)
        rows, positions = np.isfinite(top_scores).nonzero()
        columns = {
            "customer_id": batch["customer_id"].take(rows),
            "place": (positions + 1).astype(np.int32),
            "target": names.take(top_indices[rows, positions]),
            "score": top_scores[rows, positions],
            "is_hit": newly_purchased[rows, top_indices[rows, positions]],
            "is_popularity_hit": newly_purchased[
                rows, popular_indices[rows, positions]
            ],
        }
        ranked_batches.append(pa.table(columns))
    return pa.concat_tables(ranked_batches)


def _pop_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top `count` scores.

    Modifies `scores` in place, setting the selected entries to -inf.
    """
    rows = np.arange(len(scores))
    top_indices = np.zeros((len(scores), min(count, scores.shape[1])), dtype=np.int64)
    top_scores = np.zeros(top_indices.shape)
    for position in range(top_indices.shape[1]):
        best_columns = top_indices[:, position] = scores.argmax(axis=1)
        top_scores[:, position] = scores[rows, best_columns]
        scores[rows, best_columns] = -np.inf
    return top_indices, top_scores


def _evaluate_recommendations(customers: DataFrame, ranked: DataFrame) -> DataFrame:
    rows_by_metric = {
        "test_customers": customers.filter("size(taken_up) > 0"),
        "hits": ranked.filter("is_hit"),
        "popularity_hits": ranked.filter("is_popularity_hit"),
    }
    test_customers, hits, popularity_hits = (
        df.select("customer_id", lit(name).alias("figure"))
        for name, df in rows_by_metric.items()
    )
    customer_metrics = test_customers.union(hits).union(popularity_hits).distinct()
    return customer_metrics.agg(
        *(count_if(col("figure") == name).alias(name) for name in rows_by_metric)
    )
