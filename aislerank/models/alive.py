"""Customer churn estimation with the BG/NBD model (Fader, Hardie and Lee, 2005).

While active, each customer buys at a constant rate, distributed gamma(r, alpha) across customers.
After each repeat purchase they churn with a probability distributed beta(a, b) across customers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, countDistinct, datediff, expr, lit

from aislerank.functions.dates import date_id_to_date
from aislerank.models.per_category import apply_per_category
from aislerank.operators.lookup import lookup_join
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse

PARAMETERS = ["r", "alpha", "a", "b"]
LOWEST, HIGHEST = 0.001, 10_000.0

# Optimiser starting points for high, low and near-zero churn.
INITIAL_GUESSES = [
    (1.0, 100.0, 1.0, 1.0),
    (0.3, 50.0, 1.0, 10.0),
    (0.3, 100.0, 0.05, 20.0),
]

# The likelihood depends on durations only through logarithms, so histories are grouped into
# log-scale buckets of width 1/16. The date range then bounds the number of buckets per category.
STEPS_PER_LOG_DAY = 16

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def customer_alive_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    min_repeat_buyers: int = 50,
) -> DataFrame:
    """Estimate `p_alive`, the probability that a customer is still active in a level-1 category.

    Two months of inactivity signal churn for a weekly buyer but not for a yearly one. One model is
    fitted per category and stored with the scores. Categories with fewer than `min_repeat_buyers`
    repeat buyers are not fitted and get null probabilities.
    """
    warehouse = Warehouse.open(spark, source)
    sales_df = get_completed_sales(
        warehouse.sales, settings, last=settings.run_day
    ).where(KNOWN_CUSTOMER)

    def summarize_history(categorized_df: DataFrame) -> DataFrame:
        return (
            categorized_df.withColumn("day", date_id_to_date("sale_date_id"))
            .groupBy("category_level1", "customer_id")
            .agg(
                (countDistinct("day") - 1).alias("repeat_days"),
                datediff(F.max("day"), F.min("day")).alias("last_day"),
                datediff(lit(settings.run_day), F.min("day")).alias("age_days"),
            )
        )

    def fit_category(buckets: pd.DataFrame) -> pd.DataFrame:
        has_enough_buyers = (
            buckets.customers[buckets.repeat_days > 0].sum() >= min_repeat_buyers
        )
        return pd.DataFrame(
            [fit_parameters(buckets)] if has_enough_buyers else [], columns=PARAMETERS
        )

    product_categories = catalog.get_categories_at_level(warehouse.products)
    histories_df = stage(
        aggregate_sales_by_key(
            "customer_id", sales_df, product_categories, summarize_history
        )
    )
    buckets_df = histories_df.groupBy(
        "category_level1",
        "repeat_days",
        expr(f"floor(log1p(last_day) * {STEPS_PER_LOG_DAY}) AS span"),
        expr(f"floor(log1p(age_days - last_day) * {STEPS_PER_LOG_DAY}) AS silence"),
    ).agg(
        count("*").alias("customers"),
        avg("last_day").alias("last_day"),
        avg("age_days").alias("age_days"),
    )
    schema = ", ".join(f"{name} double" for name in PARAMETERS)
    params_df = apply_per_category(
        buckets_df, ["category_level1"], fit_category, schema
    )
    folder = resolve_output_folder(spark, output_dir)
    published_params_df = publish(params_df, f"{folder}/alive_parameters")
    churn_odds_sql = "a / (b + repeat_days - 1) * pow((alpha + age_days) / (alpha + last_day), r + repeat_days)"
    scores_df = lookup_join(
        histories_df, published_params_df, ["category_level1"], "left"
    ).withColumn(
        "p_alive",
        expr(
            f"if(r IS NULL, NULL, if(repeat_days = 0, 1, 1 / (1 + {churn_odds_sql})))"
        ),
    )
    return publish(scores_df, f"{folder}/alive_scores")


def fit_parameters(buckets: pd.DataFrame) -> np.ndarray:
    """Fit r, alpha, a and b by maximum likelihood to history buckets weighted by `customers`."""
    buckets = buckets.sort_values(["repeat_days", "last_day", "age_days"])
    objective = _mean_log_likelihood(buckets)
    local_optima = [
        _maximize_newton(objective, np.log(guess)) for guess in INITIAL_GUESSES
    ]
    best = max(local_optima, key=lambda log_params: objective(log_params)[0])
    return np.clip(np.exp(best), LOWEST, HIGHEST)


def _mean_log_likelihood(buckets: pd.DataFrame) -> Objective:
    """Build an objective that maps log-parameters to the mean log-likelihood and its gradient."""
    x, recency, age = (
        buckets[name].to_numpy() for name in ("repeat_days", "last_day", "age_days")
    )
    weights = buckets.customers.to_numpy() / buckets.customers.sum()
    k = np.arange(x.max())

    def sum_over_purchases(terms: np.ndarray) -> np.ndarray:
        """Sum the first x terms for each bucket, in place of evaluating a gamma function ratio."""
        return np.concatenate([[0.0], np.cumsum(terms)])[x]

    def objective(log_params: np.ndarray) -> tuple[float, np.ndarray]:
        r, alpha, a, b = np.exp(log_params)
        posterior_b = b + np.maximum(x - 1, 0)
        log_age_ratio = np.log((alpha + age) / (alpha + recency))
        churn_log_odds = np.where(
            x > 0, np.log(a / posterior_b) + (r + x) * log_age_ratio, -np.inf
        )
        log_normalizer = np.logaddexp(0, churn_log_odds)
        p_churned = np.exp(churn_log_odds - log_normalizer)
        log_gamma_ratios = sum_over_purchases(np.log((r + k) * (b + k) / (a + b + k)))
        log_likelihood = (
            log_gamma_ratios
            + r * np.log(alpha)
            - (r + x) * np.log(alpha + age)
            + log_normalizer
        )
        digamma_diff_ab = sum_over_purchases(1 / (a + b + k))
        gradients = [
            sum_over_purchases(1 / (r + k))
            + np.log(alpha / (alpha + age))
            + p_churned * log_age_ratio,
            r / alpha
            - (r + x)
            * ((1 - p_churned) / (alpha + age) + p_churned / (alpha + recency)),
            p_churned / a - digamma_diff_ab,
            sum_over_purchases(1 / (b + k)) - digamma_diff_ab - p_churned / posterior_b,
        ]
        return log_likelihood @ weights, np.array(gradients) @ weights * np.exp(
            log_params
        )

    return objective


def _maximize_newton(
    objective: Objective, log_params: np.ndarray, max_steps: int = 20_000
) -> np.ndarray:
    """Maximise `objective` by bounded, damped Newton ascent, fixing parameters at active bounds.

    Stops when the projected gradient vanishes or even the smallest step gives no improvement.
    """
    low, high = np.log(LOWEST), np.log(HIGHEST)
    epsilon, damping = 1e-5, 1e-2
    value, gradient = objective(log_params)
    for _ in range(max_steps):
        is_free = ~(
            ((log_params <= low) & (gradient < 0))
            | ((log_params >= high) & (gradient > 0))
        )
        if np.abs(gradient * is_free).max() < 1e-6 or damping > 1e12:
            return log_params
        perturbed_gradients = [
            objective(log_params + epsilon * axis)[1]
            for axis in np.eye(len(log_params))
        ]
        eigvals, eigvecs = np.linalg.eigh(
            (np.array(perturbed_gradients) - gradient)
            / epsilon
            * np.outer(is_free, is_free)
        )
        step = eigvecs @ (
            eigvecs.T @ (gradient * is_free) / (np.abs(eigvals) + damping)
        )
        trial = np.clip(log_params + step / max(1.0, np.abs(step).max()), low, high)
        trial_value, trial_gradient = objective(trial)
        if trial_value > value:
            log_params, value, gradient, damping = (
                trial,
                trial_value,
                trial_gradient,
                damping / 4,
            )
        else:
            damping *= 8
    raise ArithmeticError(f"the likelihood is still rising after {max_steps} steps")
