import math
import random
from collections import Counter
from statistics import correlation

import pytest

from aislerank import Warehouse, campaigns
from aislerank.campaigns import allocation
from aislerank.sinks.tables import Table
from tests.support import (
    NO_PARTITION_COALESCING,
    assert_same_rows,
    configured,
    create_df,
    rows,
    run_sql,
)


def allocate_quotas_sequentially(candidates):
    """Greedily allocate (customer, category, ...) tuples, appending the category quota and rank."""
    category_sizes = Counter(candidate[1] for candidate in candidates)
    allocated_customers = set()
    allocated_counts = Counter()
    allocations = []
    for customer, category, *rest in candidates:
        quota = math.ceil(category_sizes[category] / 5)
        if customer not in allocated_customers and allocated_counts[category] < quota:
            allocated_customers.add(customer)
            allocated_counts[category] += 1
            allocations.append(
                (customer, category, *rest, quota, allocated_counts[category])
            )
    return allocations


@pytest.mark.parametrize("shop", ["awkward_shop", "sample_shop", "empty_shop"])
def test_allocation_matches_sequential_reference(spark, request, shop):
    shop = request.getfixturevalue(shop)
    candidates_sql = """
        SELECT customer_id, category_level1, nmv FROM (${rfm_values_l1})
        WHERE customer_id IS NOT NULL AND nmv > 0 ORDER BY nmv DESC, customer_id, category_level1"""
    candidates = [
        tuple(row.values()) for row in run_sql(shop, candidates_sql).to_pylist()
    ]
    actual = campaigns.campaign_allocation(spark, shop).collect()
    assert_same_rows(actual, allocate_quotas_sequentially(candidates))


def test_allocation_is_exact_with_coarse_histograms_and_high_contention(
    spark, monkeypatch
):
    monkeypatch.setattr(allocation, "CUTOFF_RESOLUTION", 8)
    rng = random.Random(6)
    pairs = [
        (customer, category)
        for customer in range(300)
        for category in rng.sample("abcdefg", 5)
    ]
    rng.shuffle(pairs)
    candidates = [(*pair, 1, rank) for rank, pair in enumerate(pairs)]
    candidates_df = create_df(
        spark,
        candidates,
        "customer_id int, category_level1 string, nmv int, turn bigint",
    )
    allocated_ranks = [
        row.turn for row in allocation.allocate_by_quota(candidates_df, 0.2).collect()
    ]
    assert sorted(allocated_ranks) == [
        row[3] for row in allocate_quotas_sequentially(candidates)
    ]


def test_holdout_split_is_exactly_stratified_unbiased_and_deterministic(
    spark, sample_shop, output
):
    split_df = campaigns.campaign_holdout_split(
        spark, sample_shop, output_dir=output, seed=11
    )
    expected_sql = """
        SELECT category_level1_id, customer_id, rfm_category_id,
               count(*) OVER (PARTITION BY category_level1_id, rfm_category_id) AS size, size // 5
        FROM (${rfm_snapshot_l1}) WHERE customer_id IS NOT NULL"""
    assert_same_rows(
        split_df.drop("is_control").collect(),
        run_sql(sample_shop, expected_sql).to_pylist(),
    )
    split_rows = split_df.collect()
    control_counts = Counter(
        (row.category_level1, row.rfm_category_id)
        for row in split_rows
        if row.is_control
    )
    assert all(
        control_counts[r.category_level1, r.rfm_category_id] == r.stratum_controls
        for r in split_rows
    )
    customer_ids, control_flags = zip(
        *[(row.customer_id, row.is_control) for row in split_rows]
    )
    assert abs(correlation(customer_ids, control_flags, method="ranked")) < 0.07
    stored_df = Table(spark, f"{output}/campaign_holdout").read()
    assert {row.seed for row in stored_df.collect()} == {11}

    warehouse = Warehouse.open(spark, sample_shop)
    repartitioned = warehouse.with_table(
        "sales_order_item", warehouse.sales.repartition(7, "nmv")
    )
    with configured(spark, NO_PARTITION_COALESCING):
        assert rows(
            campaigns.campaign_holdout_split(spark, repartitioned, seed=11)
        ) == rows(split_df)
    assert rows(campaigns.campaign_holdout_split(spark, sample_shop, seed=12)) != rows(
        split_df
    )
