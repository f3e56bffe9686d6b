"""Recency bands fitted to each category's observed repurchase behaviour."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, datediff, expr, lit

from aislerank.functions.dates import date_id, date_id_to_date
from aislerank.models.per_category import apply_per_category
from aislerank.plans import catalog
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales
from aislerank.plans.scoring import build_scorable_condition
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse


def learned_recency_bands(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the four recency `cuts` that best predict repurchase in each level-1 category.

    Customers from the previous run are labelled by whether they bought in the following period.
    `loss` is the mean squared error of predicting that label with the band's repurchase rate, and
    `fixed_loss` is the same metric for the configured bands. Spark counts customers and buyers per
    day of recency, and the optimal cuts are computed exactly on that small aggregate.
    """
    warehouse = Warehouse.open(spark, source)
    window = settings.window(settings.previous_day)
    sales = get_completed_sales(
        warehouse.sales, settings, window.first, settings.run_day
    )
    in_history = f"sale_date_id <= {date_id(window.day)}"
    active_days = settings.active_days
    fixed_cuts = settings.recency_bands

    def fit_bands(counts: pd.DataFrame) -> pd.DataFrame:
        customers = np.bincount(counts.last_purchase, counts.customers, active_days)
        buyers = np.bincount(counts.last_purchase, counts.buyers, active_days)
        errors = compute_band_errors(customers, buyers) / customers.sum()
        cuts = find_optimal_cuts(errors, len(fixed_cuts))
        fixed_loss = _loss(errors, np.minimum(fixed_cuts, active_days - 1))
        # If the fixed bands are also optimal, the two losses differ only by floating-point error.
        row = {
            "customers": counts.customers.sum(),
            "buyers": counts.buyers.sum(),
            "cuts": cuts,
            "loss": min(_loss(errors, cuts), fixed_loss),
            "fixed_loss": fixed_loss,
        }
        return pd.DataFrame([row])

    def aggregate_history_and_label(category_sales: DataFrame) -> DataFrame:
        return category_sales.groupBy("category_level1", "customer_id").agg(
            expr(f"max(if({in_history}, sale_date_id, NULL)) AS last_date_id"),
            expr(f"count(DISTINCT if({in_history}, order_id, NULL)) AS order_count"),
            expr(f"NOT every({in_history}) AS bought"),
        )

    categories = catalog.get_categories_at_level(warehouse.products)
    recency_counts = (
        aggregate_sales_by_key(
            "customer_id",
            sales.where(KNOWN_CUSTOMER),
            categories,
            aggregate_history_and_label,
        )
        .withColumn(
            "last_purchase", datediff(lit(window.day), date_id_to_date("last_date_id"))
        )
        .where(build_scorable_condition(settings))
        .groupBy("category_level1", "last_purchase")
        .agg(count("*").alias("customers"), count_if("bought").alias("buyers"))
    )
    result_schema = "customers bigint, buyers bigint, cuts array<int>, loss double, fixed_loss double"
    return apply_per_category(
        recency_counts, ["category_level1"], fit_bands, result_schema
    )


def compute_band_errors(customers: np.ndarray, buyers: np.ndarray) -> np.ndarray:
    """Return a matrix whose [i, j] entry is the squared error of a band covering days [i, j)."""
    prefix_sums = [
        np.concatenate([[0], np.cumsum(counts)]) for counts in (customers, buyers)
    ]
    band_customers, band_buyers = (
        sums[None, :] - sums[:, None] for sums in prefix_sums
    )
    return band_buyers * (band_customers - band_buyers) / np.maximum(band_customers, 1)


def find_optimal_cuts(errors: np.ndarray, num_cuts: int) -> list[int]:
    """Find the `num_cuts` ascending cuts that minimise total error, using dynamic programming.

    Each cut is the last day of a band. One additional band covers any remaining days.
    """
    positions = np.arange(len(errors))
    nonempty_errors = np.where(positions[:, None] < positions[None, :], errors, np.inf)
    min_errors, backpointers = nonempty_errors[0], []
    for _ in range(num_cuts - 1):
        candidate_errors = min_errors[:, None] + nonempty_errors
        backpointers.append(candidate_errors.argmin(axis=0))
        min_errors = candidate_errors.min(axis=0)
    band_ends = [(min_errors + errors[:, -1]).argmin()]
    for band_starts in reversed(backpointers):
        band_ends.insert(0, band_starts[band_ends[0]])
    return [int(end) - 1 for end in band_ends]


def _loss(errors: np.ndarray, cuts: Sequence[int]) -> float:
    edges = [0, *(cut + 1 for cut in cuts), len(errors) - 1]
    return float(errors[edges[:-1], edges[1:]].sum())
