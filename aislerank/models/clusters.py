"""K-means clustering of customers within each level-1 category."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from aislerank.functions.labels import METRICS
from aislerank.models.per_category import apply_per_category
from aislerank.operators.lookup import lookup_join
from aislerank.plans.sales import KNOWN_CUSTOMER
from aislerank.plans.scoring import LEVEL1, compute_run_values
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse

# Order count and spend are heavy-tailed, so they are log-transformed.
FEATURE_EXPRESSIONS = {
    "recency": "double(last_purchase)",
    "frequency": "ln(order_count)",
    "monetary": "ln(1 + greatest(double(nmv), 0))",
}
Z_SCORE_COLUMNS = [f"z_{metric}" for metric in METRICS]
CELL_COLUMNS = [f"{metric}_cell" for metric in METRICS]

# Grid cell width in standard deviations. Few points can have large z-scores, so the number of
# occupied cells stays small.
CELL_WIDTH = 0.2

RESTARTS = 6


def rfm_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    clusters: int = 5,
) -> DataFrame:
    """Cluster each category's scored customers by standardised recency, order count and spend.

    Cluster 0 has the lowest spend. `distance` is the Euclidean distance from a customer to their
    cluster mean. The result is published along with the scaling statistics and cluster means.

    All categories are clustered together in a fixed number of passes: Spark bins customers into a
    sparse grid, k-means runs on each category's weighted cells, and every customer is then assigned
    to the nearest centroid.
    """
    warehouse = Warehouse.open(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/rfm_clusters"
    category_keys = ["category_level1"]
    features = (
        compute_run_values(warehouse, LEVEL1, settings)
        .where(f"{KNOWN_CUSTOMER} AND nmv IS NOT NULL")
        .selectExpr(
            *LEVEL1.member,
            *[f"{expr} AS {name}" for name, expr in FEATURE_EXPRESSIONS.items()],
        )
    )
    scaling_aggs = [avg(name).alias(f"{name}_mean") for name in METRICS] + [
        F.expr(
            f"if(min({name}) < max({name}), stddev_pop({name}), 0) AS {name}_deviation"
        )
        for name in METRICS
    ]
    scaling_stats = publish(
        features.groupBy(*category_keys).agg(*scaling_aggs), f"{folder}/scaling"
    )
    z_scores = lookup_join(features, scaling_stats, category_keys).selectExpr(
        *LEVEL1.member,
        *[
            f"coalesce(try_divide({m} - {m}_mean, {m}_deviation), 0) AS z_{m}"
            for m in METRICS
        ],
    )

    def fit_centroids(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(CELL_COLUMNS)
        fitted_centroids = weighted_kmeans(
            cells[Z_SCORE_COLUMNS].to_numpy(), cells.customers.to_numpy(), clusters
        )
        sorted_by_spend = fitted_centroids[
            np.argsort(fitted_centroids[:, -1], kind="stable")
        ]
        return pd.DataFrame({"centres": [sorted_by_spend.tolist()]})

    cell_exprs = [
        floor(col(z_col) / CELL_WIDTH).alias(name)
        for z_col, name in zip(Z_SCORE_COLUMNS, CELL_COLUMNS)
    ]
    cell_aggs = [
        count("*").alias("customers"),
        *[avg(z_col).alias(z_col) for z_col in Z_SCORE_COLUMNS],
    ]
    grid = z_scores.groupBy(*category_keys, *cell_exprs).agg(*cell_aggs)
    centroids = apply_per_category(
        grid, category_keys, fit_centroids, "centres array<array<double>>"
    )
    sq_distance = " + ".join(
        f"pow({z_col} - centre[{i}], 2)" for i, z_col in enumerate(Z_SCORE_COLUMNS)
    )
    nearest_id = f"array_min(transform(centres, (centre, id) -> struct({sq_distance} AS gap, id AS id))).id"
    assignments = lookup_join(z_scores, centroids, category_keys).withColumn(
        "cluster_id", F.expr(nearest_id)
    )

    cluster_keys = [*category_keys, "cluster_id"]
    means = assignments.groupBy(*cluster_keys).agg(
        *[avg(z_col).alias(f"mean_{z_col}") for z_col in Z_SCORE_COLUMNS]
    )
    sq_distance_to_mean = " + ".join(
        f"pow({z_col} - mean_{z_col}, 2)" for z_col in Z_SCORE_COLUMNS
    )
    members = lookup_join(
        assignments, publish(means, f"{folder}/centres"), cluster_keys
    ).selectExpr(
        *z_scores.columns, "cluster_id", f"sqrt({sq_distance_to_mean}) AS distance"
    )
    return publish(members, f"{folder}/members")


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several seeded runs of Lloyd's algorithm.

    Each run uses k-means++ initialisation.
    """
    if len(points) <= num_clusters:
        return points
    rng = np.random.default_rng(0)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    def compute_cost(centroids: np.ndarray) -> float:
        return weights @ compute_sq_distances(centroids).min(axis=1)

    def fit_once() -> np.ndarray:
        centroids, init_weights = points[:0], weights
        for _ in range(num_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=init_weights / init_weights.sum())
                    ],
                ]
            )
            init_weights = weights * compute_sq_distances(centroids).min(axis=1)
        while True:
            member_weights = (
                np.eye(num_clusters)[compute_sq_distances(centroids).argmin(axis=1)].T
                * weights
            )
            cluster_weights = member_weights.sum(axis=1, keepdims=True)
            updated = np.where(
                cluster_weights > 0,
                member_weights @ points / np.maximum(cluster_weights, 1),
                centroids,
            )
            if compute_cost(updated) >= compute_cost(centroids):
                return centroids
            centroids = updated

    return min((fit_once() for _ in range(RESTARTS)), key=compute_cost)
