"""Tests that evaluate models against holdout data or a brute-force reference solution."""

import math
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislerank import Settings, Warehouse, models
from aislerank.models import recommendations
from aislerank.models.alive import PARAMETERS, fit_parameters
from aislerank.models.bands import compute_band_errors, find_optimal_cuts
from aislerank.models.clusters import Z_SCORE_COLUMNS
from aislerank.models.lookalikes import find_nearest_sets
from aislerank.models.transitions import discounted_sum
from aislerank.sinks.tables import Table
from tests.shops import make_product, make_sale, write_shop_tables
from tests.support import assert_same_rows, create_df, run_sql, watched_shuffles

CATEGORY_CUSTOMER_KEY = ["category_level1", "customer_id"]


@pytest.fixture(params=["awkward_shop", "large_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_shared_columns_match_sql(result, shop, sql):
    """Assert that the result matches the SQL query's rows on the columns the query returns."""
    expected = run_sql(shop, sql)
    assert_same_rows(
        result.select(expected.column_names).to_pylist(), expected.to_pylist()
    )


def without_sales_after(spark, shop, date_id):
    warehouse = Warehouse.open(spark, shop)
    past_sales_df = warehouse.sales.where(f"cart_finalize_date_id <= {date_id}")
    return warehouse.with_table("sales_order_item", past_sales_df)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_propensity_ranks_better_than_recency_and_is_calibrated(spark, shop, output):
    result = models.repurchase_propensity(spark, shop, output_dir=output).toArrow()
    expected_sql = """
        SELECT category_level1, customer_id,
               (DATE '2025-04-02' - max(day) FILTER (day <= '2025-04-02'))::INT AS last_purchase,
               max(day) > '2025-04-02' AS bought
        FROM (${level1_sales})
        WHERE day BETWEEN '2023-03-14' AND '2025-07-01' AND customer_id IS NOT NULL
        GROUP BY ALL HAVING last_purchase IS NOT NULL"""
    assert_shared_columns_match_sql(result, shop, expected_sql)
    scored = result.to_pandas()
    assert scored.probability.between(0, 1).all()
    quality = Table(spark, f"{output}/repurchase_propensity/quality").read().collect()
    assert sum(band.row_count for band in quality) == len(scored)
    if len(scored) >= 5000:
        recency_auc = roc_auc(-scored.last_purchase, scored.bought)
        model_auc = roc_auc(scored.probability, scored.bought)
        assert model_auc > max(0.75, recency_auc)
        reported = (
            Table(spark, f"{output}/repurchase_propensity/ranking_quality")
            .read()
            .collect()
        )
        assert dict(reported) == pytest.approx(
            {"model": model_auc, "recency": recency_auc}, abs=1e-4
        )
        assert abs(scored.probability.mean() - scored.bought.mean()) < 0.03


def test_outlook_for_past_date_matches_backtest(spark, awkward_shop):
    past_settings = Settings(run_day=Settings().previous_day)
    outlook_df = models.repurchase_outlook(spark, awkward_shop, past_settings)
    backtest_df = models.repurchase_propensity(spark, awkward_shop).drop("bought")
    assert_same_rows(outlook_df.collect(), backtest_df.collect())


def test_outlook_covers_current_buyers_and_scores_recent_buyers_higher(
    spark, sample_shop
):
    outlook = models.repurchase_outlook(spark, sample_shop).toArrow()
    expected_sql = """
        SELECT category_level1, customer_id, (DATE '2025-07-01' - max(day))::INT AS last_purchase
        FROM (${level1_sales})
        WHERE day BETWEEN '2023-06-12' AND '2025-07-01' AND customer_id IS NOT NULL GROUP BY ALL"""
    assert_shared_columns_match_sql(outlook, sample_shop, expected_sql)
    scored = outlook.to_pandas()
    inactive_mean, recent_mean = scored.groupby(
        scored.last_purchase <= 30
    ).probability.mean()
    assert recent_mean > 1.5 * inactive_mean


def test_predicted_spend_ranks_better_than_past_spend_and_approximates_total(
    spark, shop
):
    result = models.future_spend_model(spark, shop).toArrow()
    expected_sql = """
        SELECT customer_id, coalesce(sum(nmv) FILTER (day <= '2025-04-02'), 0) AS past_nmv,
               coalesce(sum(nmv) FILTER (day > '2025-04-02'), 0) AS actual_nmv
        FROM (${completed_sales})
        WHERE day BETWEEN '2023-03-14' AND '2025-07-01' AND customer_id IS NOT NULL
        GROUP BY ALL HAVING min(day) <= '2025-04-02'"""
    assert_shared_columns_match_sql(result, shop, expected_sql)
    scored = result.to_pandas().astype(float)
    assert scored.predicted_nmv.between(0, np.inf, inclusive="left").all()
    if len(scored) >= 1500:
        rank_correlation = scored.rank().corr().actual_nmv
        assert rank_correlation.predicted_nmv > max(0.45, rank_correlation.past_nmv)
        totals = scored.clip(0, scored.actual_nmv.quantile(0.99)).sum()
        assert 0.7 < totals.predicted_nmv / totals.actual_nmv < 1.4


def test_higher_predicted_uplift_has_higher_observed_lift(spark, shop):
    result = models.campaign_uplift_model(spark, shop).toArrow()
    expected_sql = """
        SELECT campaign_id, customer_id, is_control, bought FROM (${member_responses})
        WHERE contact_day BETWEEN '2025-01-01' AND '2025-06-17'"""
    assert_shared_columns_match_sql(result, shop, expected_sql)
    scored = result.to_pandas().sort_values(
        ["uplift", "campaign_id", "customer_id"], ascending=[False, True, True]
    )
    assert scored.uplift.between(-1, 1).all()

    def compute_lift(group):
        return (
            group.bought[~group.is_control].mean()
            - group.bought[group.is_control].mean()
        )

    if len(scored) >= 20_000:
        half = len(scored) // 2
        assert compute_lift(scored[:half]) > compute_lift(scored[half:]) + 0.01
        assert abs(scored.uplift.mean() - compute_lift(scored)) < 0.02


def test_recommendations_exclude_purchased_categories_and_beat_popularity_baseline(
    spark, shop, output
):
    recommended = models.category_recommendations(
        spark, shop, output_dir=output
    ).toPandas()
    purchases_sql = """
        SELECT customer_id, details_id AS category_level2, min(day) <= '2025-04-02' AS known
        FROM (${category_sales}) WHERE type_id = 2 AND customer_id IS NOT NULL GROUP BY ALL"""
    purchases = run_sql(shop, purchases_sql).to_pandas()
    history = purchases[purchases.known]
    holdout = purchases[~purchases.known]
    candidate_counts = (
        history.category_level2.nunique() - history.groupby("customer_id").size()
    )
    by_customer = recommended.sort_values("place").groupby("customer_id")
    expected_counts = candidate_counts[candidate_counts > 0].clip(upper=5)
    assert by_customer.category_level2.nunique().to_dict() == expected_counts.to_dict()
    assert (by_customer.cumcount().sort_index() + 1 == recommended.place).all()
    assert not (by_customer.score.diff() > 0).any()
    assert recommended.merge(history).empty

    (quality,) = (
        Table(spark, f"{output}/category_recommendations/quality").read().collect()
    )
    assert quality.hits == recommended.merge(holdout).customer_id.nunique()
    if quality.test_customers >= 2000:
        assert quality.hits > 1.1 * quality.popularity_hits


def test_recommendations_match_model_scores_without_shuffling_candidates(
    spark, awkward_shop, output
):
    small_blocks = patch.multiple(
        recommendations, create=True, BLOCK_CUSTOMERS=10, SCORE_CELLS=20
    )
    with small_blocks, watched_shuffles() as shuffles:
        actual = models.category_recommendations(
            spark, awkward_shop, output_dir=output
        ).collect()
    assert shuffles and not any(
        {"customer_id", "target"} <= keys for keys, _ in shuffles
    )

    categories, model = (
        Table(spark, f"{output}/category_recommendations/{name}").read().collect()
        for name in ("categories", "model")
    )
    weights = {(row.source, row.target): row.weight for row in model}
    history_sql = """
        SELECT customer_id, list(DISTINCT details_id) FROM (${category_sales})
        WHERE type_id = 2 AND customer_id IS NOT NULL AND day <= '2025-04-02' GROUP BY ALL"""
    expected = []
    for customer_id, purchased in map(
        dict.values, run_sql(awkward_shop, history_sql).to_pylist()
    ):
        scores = sorted(
            (
                -round(
                    row.share + sum(weights.get((s, row.target), 0) for s in purchased),
                    9,
                ),
                row.target,
            )
            for row in categories
            if row.target not in purchased
        )
        expected += [
            (customer_id, n + 1, name, -score)
            for n, (score, name) in enumerate(scores[:5])
        ]
    assert expected
    assert_same_rows(actual, expected)


def test_recommendations_handle_thousands_of_categories(spark, tmp_path):
    baskets = [(2 * n, 2 * n + 1) for n in range(2500)] + [(4000,), (7, 9), (9,)]
    purchases = [
        (customer, item) for customer, basket in enumerate(baskets) for item in basket
    ]
    shop = write_shop_tables(
        tmp_path,
        sales_order_item=[
            make_sale(n, buyer, 200, item=item)
            for n, (buyer, item) in enumerate(purchases)
        ],
        dim_product=[make_product(item, level2=f"{item:04}") for item in range(5000)],
    )
    recommended = (
        models.category_recommendations(spark, shop)
        .where("customer_id = 2500")
        .collect()
    )
    assert [row[2] for row in sorted(recommended)] == [
        "4001",
        "0009",
        "0007",
        "0000",
        "0001",
    ]


@pytest.mark.parametrize(
    ("model", "key", "prediction"),
    [
        (models.repurchase_propensity, CATEGORY_CUSTOMER_KEY, "probability"),
        (models.future_spend_model, ["customer_id"], "predicted_nmv"),
        (
            models.category_recommendations,
            ["customer_id", "place", "category_level2"],
            "score",
        ),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, awkward_shop, model, key, prediction
):
    sources = (awkward_shop, without_sales_after(spark, awkward_shop, 20250402))
    with_holdout_df, without_holdout_df = (
        model(spark, source).select(*key, prediction) for source in sources
    )
    assert_same_rows(with_holdout_df.collect(), without_holdout_df.collect())


def test_uplift_is_independent_of_treatment_assignment_and_holdout_sales(
    spark, awkward_shop
):
    def predict_uplift(warehouse, is_control):
        contacts_df = warehouse.table("campaign_contact").selectExpr(
            "contact_id",
            "campaign_id",
            "customer_id",
            f"if(year(contacted_at) < 2025, is_control, {is_control}) AS is_control",
            "least(contacted_at, TIMESTAMP_NTZ '2025-01-01') AS contacted_at",
        )
        source = warehouse.with_table("campaign_contact", contacts_df)
        scored_df = models.campaign_uplift_model(spark, source)
        return scored_df.select("campaign_id", "customer_id", "uplift").collect()

    without_holdout = predict_uplift(
        without_sales_after(spark, awkward_shop, 20241231), "false"
    )
    assert len({row.uplift for row in without_holdout}) > 10
    assert_same_rows(
        predict_uplift(Warehouse.open(spark, awkward_shop), "true"), without_holdout
    )


def log_likelihood(history, r, alpha, a, b):
    x, t_x, age = (
        history[name].to_numpy() for name in ("repeat_days", "last_day", "age_days")
    )
    lgamma = math.lgamma
    gamma_terms = [
        lgamma(r + n) + lgamma(b + n) - lgamma(a + b + n) for n in range(x.max() + 1)
    ]
    log_alive = -(r + x) * np.log(alpha + age)
    log_churned = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + t_x)
    log_total = np.where(x > 0, np.logaddexp(log_alive, log_churned), log_alive)
    return np.mean(
        np.array(gamma_terms)[x] - gamma_terms[0] + r * np.log(alpha) + log_total
    )


def random_search_max_likelihood(history, steps=1500):
    rng = np.random.default_rng(0)
    best_params = np.array([1.0, 30.0, 1.0, 2.0])
    best_score = -np.inf
    for _ in range(steps):
        trial_params = np.clip(
            best_params * np.exp(rng.normal(0, rng.choice([0.02, 0.2, 1]), 4)),
            0.001,
            10_000,
        )
        if (score := log_likelihood(history, *trial_params)) > best_score:
            best_params, best_score = trial_params, score
    return best_score


@pytest.mark.parametrize(
    "shop", ["awkward_shop", "sample_shop", "empty_shop"], indirect=True
)
def test_alive_model_reaches_maximum_likelihood(spark, shop):
    result = models.customer_alive_model(spark, shop).toArrow()
    expected_sql = """
        SELECT category_level1, customer_id, count(DISTINCT day) - 1 AS repeat_days,
               (max(day) - min(day))::INT AS last_day,
               (DATE '2025-07-01' - min(day))::INT AS age_days
        FROM (${level1_sales}) WHERE day <= '2025-07-01' AND customer_id IS NOT NULL GROUP BY ALL"""
    assert_shared_columns_match_sql(result, shop, expected_sql)
    for _, group in result.to_pandas().groupby("category_level1"):
        x = group.repeat_days
        if (x > 0).sum() < 50:
            assert group[[*PARAMETERS, "p_alive"]].isna().all(axis=None)
            continue
        ((r, alpha, a, b),) = group[PARAMETERS].drop_duplicates().to_numpy()
        assert (
            log_likelihood(group, r, alpha, a, b)
            > random_search_max_likelihood(group) - 0.001
        )
        churn_odds = (
            a
            / (b + x - 1)
            * ((alpha + group.age_days) / (alpha + group.last_day)) ** (r + x)
        )
        assert np.allclose(group.p_alive, np.where(x == 0, 1, 1 / (1 + churn_odds)))


@pytest.mark.parametrize(
    "histories",
    [
        [(10, 100, 100)],
        [(1, 1, 1000)],
        [(0, 0, 0), (900, 1000, 1000), (1, 500, 1000)],
        [(0, 0, 900), (0, 0, 800), (0, 0, 700), (30, 40, 1000), (2, 990, 1000)],
    ],
)
def test_fit_parameters_handles_optimum_at_parameter_bounds(histories):
    history_pdf = pd.DataFrame(
        histories, columns=["repeat_days", "last_day", "age_days"]
    )
    params = fit_parameters(history_pdf.assign(customers=1))
    assert ((params >= 0.001) & (params <= 10_000)).all()
    assert (
        log_likelihood(history_pdf, *params)
        > random_search_max_likelihood(history_pdf, 4000) - 0.001
    )


def test_large_lifetime_value_does_not_reduce_precision_of_small_values():
    transition_matrix = np.array([[1, 0, 0], [0.5, 0.25, 0.25], [0, 0, 1]])
    zero_ltv, large_ltv, small_ltv = discounted_sum(
        0.9 * transition_matrix, np.array([0, 1e15, 0.01])
    )
    assert zero_ltv == 0
    assert (large_ltv, small_ltv) == pytest.approx((1e15 / 0.775, 0.1), rel=1e-12)


def test_clusters_are_compact_and_converged(spark, shop):
    result = (
        models.rfm_clusters(spark, shop)
        .toPandas()
        .set_index(CATEGORY_CUSTOMER_KEY)
        .sort_index()
    )
    features_sql = """
        SELECT category_level1, customer_id, last_purchase::DOUBLE, ln(order_count),
               ln(1 + greatest(nmv, 0))
        FROM (${rfm_values_l1}) WHERE customer_id IS NOT NULL AND nmv IS NOT NULL"""
    all_features = (
        run_sql(shop, features_sql)
        .to_pandas()
        .set_index(CATEGORY_CUSTOMER_KEY)
        .sort_index()
    )
    assert list(result.index) == list(all_features.index)
    for category, group in result.groupby("category_level1"):
        features = all_features.loc[category]
        z_scores = ((features - features.mean()) / features.std(ddof=0)).fillna(0) * (
            features.nunique() > 1
        )
        assert np.allclose(group[Z_SCORE_COLUMNS], z_scores)
        assert group.cluster_id.between(0, 4).all()
        centroids = group.groupby("cluster_id")[Z_SCORE_COLUMNS].mean()
        distances = np.linalg.norm(
            group[Z_SCORE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assigned_idx = centroids.index.get_indexer(group.cluster_id)
        assert np.allclose(
            group.distance, distances[np.arange(len(group)), assigned_idx]
        )
        if len(group) >= 200:
            assert (group.distance**2).mean() <= 1.35
            assert (distances.argmin(axis=1) == assigned_idx).mean() >= 0.95


def squared_error(outcome_counts, cuts):
    bands = np.searchsorted(cuts, np.arange(len(outcome_counts)))
    non_buyers, buyers = (
        np.bincount(bands, column) for column in np.transpose(outcome_counts)
    )
    return sum(
        pos * neg / (pos + neg) for neg, pos in zip(non_buyers, buyers) if neg + pos
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=4, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_error(days):
    non_buyers, buyers = np.transpose(days)
    cuts = find_optimal_cuts(compute_band_errors(non_buyers + buyers, buyers), 4)
    candidates = list(combinations(range(len(days)), 4))
    assert tuple(cuts) in candidates
    assert squared_error(days, cuts) == pytest.approx(
        min(squared_error(days, c) for c in candidates)
    )


def test_learned_bands_report_correct_losses(spark, shop):
    outcomes_sql = """
        SELECT category_level1, last_purchase, later_nmv IS NOT NULL AS bought
        FROM (${level1_runs}) LEFT JOIN (${later_spend}) USING (type_id, details_id, customer_id)
        WHERE date_id = 20250402 AND customer_id IS NOT NULL"""
    outcomes_by_category = dict(
        list(run_sql(shop, outcomes_sql).to_pandas().groupby("category_level1"))
    )
    learned_bands = models.learned_recency_bands(spark, shop).collect()
    assert sorted(row.category_level1 for row in learned_bands) == sorted(
        outcomes_by_category
    )
    for row in learned_bands:
        outcomes = outcomes_by_category[row.category_level1]
        counts = np.zeros((370, 2))
        np.add.at(counts, (outcomes.last_purchase, outcomes.bought.astype(int)), 1)
        assert (row.customers, row.buyers) == (len(outcomes), outcomes.bought.sum())
        assert row.loss == pytest.approx(
            squared_error(counts, row.cuts) / len(outcomes)
        )
        assert row.fixed_loss == pytest.approx(
            squared_error(counts, [30, 60, 90, 120]) / len(outcomes)
        )
        assert row.loss <= row.fixed_loss


def test_duplicate_leaf_sets_do_not_saturate_search_cells(spark):
    profiles = [
        (True, ["a", "b"]),
        (False, ["a", "b", "c"]),
        (False, ["a"]),
        (True, ["z"]),
    ]
    records = [(n, *profiles[n % 4]) for n in range(400)]
    customers_df = create_df(
        spark, records, "customer_id long, is_model boolean, leaves array<string>"
    )
    actual = find_nearest_sets(customers_df, count=2, min_gain=0, cell_size=8).collect()
    expected = [
        (seed_id, 4 * n + 1, n + 1, 2 / 3)
        for seed_id in range(0, 400, 4)
        for n in range(2)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("shop", "cell_size", "least_share"),
    [("awkward_shop", 8192, 1), ("large_shop", 512, 0.8), ("large_shop", 64, 0.8)],
    indirect=["shop"],
)
def test_lookalikes_approximate_exact_nearest_neighbours(
    spark, shop, cell_size, least_share
):
    result = models.lookalike_audience(spark, shop, cell_size=cell_size).toPandas()
    purchases_sql = """
        SELECT DISTINCT customer_id, sales.details_id AS leaf,
               coalesce(high_value, false) AS is_model
        FROM (${category_sales}) AS sales LEFT JOIN (${whole_base_run}) USING (customer_id)
        WHERE sales.type_id = 3 AND day >= '2023-06-12' AND customer_id IS NOT NULL"""
    purchases = run_sql(shop, purchases_sql).to_pandas().assign(held=1.0)
    leaf_matrix = purchases.pivot(
        index=["is_model", "customer_id"], columns="leaf", values="held"
    ).fillna(0)
    seeds = leaf_matrix.loc[True]
    candidates = leaf_matrix.loc[False]
    intersection_sizes = seeds.to_numpy() @ candidates.to_numpy().T
    size_sums = np.add.outer(
        seeds.sum(axis=1).to_numpy(), candidates.sum(axis=1).to_numpy()
    )
    exact_jaccard = intersection_sizes / (size_sums - intersection_sizes)

    seed_idx = seeds.index.get_indexer(result.model_customer_id)
    candidate_idx = candidates.index.get_indexer(result.customer_id)
    assert min(seed_idx.min(), candidate_idx.min()) >= 0
    assert (result.similarity == exact_jaccard[seed_idx, candidate_idx]).all()
    assert (result.similarity > 0).all()
    ranked = result.sort_values(["similarity", "customer_id"], ascending=[False, True])
    assert (ranked.groupby("model_customer_id").cumcount() + 1 == ranked.place).all()
    assert result.place.max() == 5
    assert (
        result.similarity.sum()
        >= least_share * np.sort(exact_jaccard)[:, -5:].sum() - 1e-9
    )
