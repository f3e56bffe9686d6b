"""Markov chain models of customer segments, assuming last period's transition rates persist.

Spark counts the transitions. This reduces each category to a matrix over at most 125 segments,
regardless of its customer count, and each matrix is solved within a single task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.models.per_category import apply_per_category
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.runs import get_segment_transitions
from aislerank.plans.sales import get_spend_since_previous_run
from aislerank.plans.scoring import HIERARCHY, LEVEL1
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse

NOT_SCORED = -1
TRANSITION_COLUMNS = ["old_segment", "new_segment"]


def segment_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    periods: int = 8,
) -> DataFrame:
    """Forecast segment sizes per level-1 category from the run day (period 0) to `periods` ahead.

    Segment -1 is an absorbing state for customers who are no longer scored. No new customers enter,
    so the forecast shows attrition of the current customer base. A segment that was empty in the
    previous run retains all of its customers.
    """

    def forecast_sizes(pdf: pd.DataFrame) -> pd.DataFrame:
        states, counts = _build_count_matrix(pdf)
        sizes = [np.where(states == NOT_SCORED, 0, counts.sum(axis=0))]
        counts[states == NOT_SCORED] = 0
        counts += np.diag(counts.sum(axis=1) == 0)
        transition_probs = counts / counts.sum(axis=1, keepdims=True)
        for _ in range(periods):
            sizes.append(sizes[-1] @ transition_probs)
        period_indices, state_indices = np.nonzero(sizes)
        return pd.DataFrame(
            {
                "period_number": period_indices,
                "segment": states[state_indices],
                "expected_customers": np.array(sizes)[period_indices, state_indices],
            }
        )

    transition_counts = (
        get_segment_transitions(Warehouse.open(spark, source), LEVEL1, settings)
        .fillna(NOT_SCORED, TRANSITION_COLUMNS)
        .groupBy("category_level1", *TRANSITION_COLUMNS)
        .agg(count("*").alias("customers"))
    )
    result_schema = "period_number int, segment int, expected_customers double"
    return apply_per_category(
        transition_counts, LEVEL1.category, forecast_sizes, result_schema
    )


def segment_lifetime_value(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    discount: float = 0.9,
) -> DataFrame:
    """Estimate customer lifetime value for each category and segment of the previous run.

    `period_value` is the segment's mean spend per customer in the following period.
    `lifetime_value` adds the discounted value of the segments those customers transitioned to.
    Customers who are no longer scored contribute no future value.
    """
    if not 0 <= discount < 1:
        raise ValueError("discount must be at least 0 and below 1")
    warehouse = Warehouse.open(spark, source)
    transitions, period_spend = run_concurrently(
        spark,
        lambda: get_segment_transitions(warehouse, HIERARCHY, settings),
        lambda: get_spend_since_previous_run(
            warehouse.sales, warehouse.products, settings
        ),
    )

    def compute_lifetime_values(pdf: pd.DataFrame) -> pd.DataFrame:
        states, counts = _build_count_matrix(pdf)
        spend = np.zeros(len(states), dtype=object)
        np.add.at(
            spend, np.searchsorted(states, pdf.old_segment), pdf.later_nmv.to_numpy()
        )
        has_customers = counts.any(axis=1)
        segment_sizes = counts.sum(axis=1)[has_customers]
        period_value = np.maximum(spend[has_customers].astype(float) / segment_sizes, 0)
        discounted_probs = (
            discount
            * counts[np.ix_(has_customers, has_customers)]
            / segment_sizes[:, None]
        )
        return pd.DataFrame(
            {
                "rfm_category_id": states[has_customers],
                "customers": segment_sizes,
                "period_value": period_value,
                "lifetime_value": discounted_sum(discounted_probs, period_value),
            }
        )

    transition_totals = (
        transitions.where("old_segment IS NOT NULL")
        .fillna(NOT_SCORED, TRANSITION_COLUMNS)
        .join(period_spend, HIERARCHY.member, "left")
        .groupBy(*CATEGORY_KEY, *TRANSITION_COLUMNS)
        .agg(
            count("*").alias("customers"),
            coalesce_zero(sum_money("later_nmv")).alias("later_nmv"),
        )
    )
    result_schema = "rfm_category_id int, customers bigint, period_value double, lifetime_value double"
    return apply_per_category(
        transition_totals, CATEGORY_KEY, compute_lifetime_values, result_schema
    )


def discounted_sum(discounted_probs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Solve v = values + discounted_probs @ v by doubling the horizon on each iteration.

    Unlike Gaussian elimination, this never subtracts, so a very large value in one segment cannot
    cause catastrophic cancellation in a small one.
    """
    while discounted_probs.any():
        values = values + discounted_probs @ values
        discounted_probs = discounted_probs @ discounted_probs
    return values


def _build_count_matrix(transitions: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted states and customer counts by old segment (row) and new segment (column)."""
    states = np.union1d(transitions.old_segment, transitions.new_segment)
    counts = np.zeros((len(states), len(states)), dtype=np.int64)
    counts[
        tuple(
            np.searchsorted(states, transitions[column])
            for column in TRANSITION_COLUMNS
        )
    ] = transitions.customers
    return states, counts
