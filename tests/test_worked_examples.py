"""Test reports, audiences and forecasts against hand-calculated results on synthetic data."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal

import pytest

from aislerank import Settings
from aislerank.cli import JOBS
from tests.shops import (
    MIDNIGHT,
    date_id_days_ago,
    make_product,
    make_sale,
    write_shop_tables,
)
from tests.support import assert_same_rows

APPLES = make_product(1, category_level1_name="Food")
CARDS = make_product(2, "toys", "games", "cards")


def make_contact(contact_id, customer_id, days_ago, is_control=False):
    return {
        "contact_id": contact_id,
        "campaign_id": 1,
        "customer_id": customer_id,
        "is_control": is_control,
        "contacted_at": MIDNIGHT - timedelta(days=days_ago),
    }


# Food customers in BASIC_SHOP, with (recency in days, orders, spend) and their segment per scheme:
#
#   customer   90 days ago    level 1   hierarchy         today          level 1   hierarchy
#   1          (10, 2, 30)    511       511               (10, 3, 60)    511       511
#   2          (50, 3, 120)   222       422               (140, 3, 120)  112       112
#   3          (290, 2, 10)   111       111               (380, 2, 10)   -         -
#   4          -              -         -                 (20, 2, 2)     211       511
BASIC_SHOP = {
    "dim_product": [APPLES, CARDS],
    "sales_order_item": [
        *(
            make_sale(1, 1, 200, 10),
            make_sale(2, 1, 100, 20),
            make_sale(3, 1, 10, 30),
            make_sale(4, 1, 50, 7, item=2),
        ),
        *(make_sale(5, 2, 160, 40), make_sale(6, 2, 150, 40), make_sale(7, 2, 140, 40)),
        *(make_sale(8, 3, 400, 5), make_sale(9, 3, 380, 5)),
        make_sale(10, 4, 40, 1),
        make_sale(11, 4, 20, 1, loaded_at=MIDNIGHT - timedelta(days=18)),
        make_sale(12, 4, 15, 9, order_status=6),
    ],
    "campaign": [
        {"campaign_id": 1, "category_level1": "food", "cost_per_contact": Decimal(2)}
    ],
    "campaign_contact": [
        make_contact(1, 1, 15),
        make_contact(2, 2, 15),
        make_contact(3, 4, 25, is_control=True),
    ],
}

# Apples have two product rows, pears have an inconsistent category spelling, and one sale is duplicated.
DIRTY_DATA_SHOP = {
    "dim_product": [
        make_product(1),
        make_product(1, leaf_name="Apples"),
        make_product(2, "Food ", leaf="pears"),
    ],
    "sales_order_item": [
        *(make_sale(1, 1, 5), make_sale(1, 1, 5), make_sale(2, 1, 3, -4, item=2)),
        make_sale(3, None, 1, item=9, cart_finalize_date_id=20250230),
    ],
}

# With these low percentile cutoffs, customer 1 is high-value in food and toys, and customer 2 in food.
LOW_PERCENTILES = (0.1, 0.2, 0.3, 0.4)
LOW_PERCENTILE_OPTIONS = {
    "settings": Settings(
        frequency_percentiles=LOW_PERCENTILES, monetary_percentiles=LOW_PERCENTILES
    )
}
PURCHASE_DAYS_AGO = {1: (150, 140, 130), 2: (150, 140, 130), 3: (5, 4)}
ELITE_SHOP = {
    "dim_product": [APPLES, CARDS],
    "sales_order_item": [
        make_sale(
            days_ago * 100 + customer_id * 10 + item_id,
            customer_id,
            days_ago,
            item=item_id,
        )
        for customer_id, item_id in [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)]
        for days_ago in PURCHASE_DAYS_AGO[customer_id]
    ],
    "campaign_contact": [make_contact(1, 2, 3)],
}

# Twenty orders: five with apples and cards, five with only apples, and ten with only pears.
BASKET_SHOP = {
    "dim_product": [APPLES, CARDS, make_product(3, leaf="pears")],
    "sales_order_item": [
        make_sale(order_id * 10 + item_id, order_id, 1, item=item_id, order_id=order_id)
        for order_id, item_ids in enumerate([(1, 2)] * 5 + [(1,)] * 5 + [(3,)] * 10)
        for item_id in item_ids
    ],
}

# Of two customers in segment 511, one stays in the segment and the other churns.
HALVING_SHOP = {
    "dim_product": [APPLES],
    "sales_order_item": [
        *(make_sale(1, 1, 400), make_sale(2, 1, 380), make_sale(3, 1, 10)),
        *(make_sale(4, 2, 400), make_sale(5, 2, 380)),
    ],
}

FOOD, TOP = (1, "food"), "type_id = 1"
MIN_AMOUNT = Decimal("0.0001")

# Job name -> (input tables, result filter, expected rows).
EXAMPLES = {
    "active_customers_daily": (
        BASIC_SHOP,
        "date_id IN (20250620, 20250701) AND category_level1 = 'food'",
        [(20250620, "food", 4, 1, 0, 1, 0, 2), (20250701, "food", 3, 2, 0, 0, 0, 1)],
    ),
    "basket_rules": (
        BASKET_SHOP,
        "true",
        [(["apples"], "cards", 5, 0.5, 2.0), (["cards"], "apples", 5, 1.0, 2.0)],
    ),
    "campaign_attribution": (BASIC_SHOP, "true", [(1, 1, 1, 1, 1, 30)]),
    "campaign_lift": (BASIC_SHOP, "true", [(1, 2, 1, 1, 1, 30, 1, -0.5, 28.0, 7.0)]),
    "category_sales_rollup": (
        BASIC_SHOP,
        "grain = 'year' AND type_id = 0",
        [
            ("year", 20240101, 0, "ALL", 3, 3, 2, 20, None),
            ("year", 20250101, 0, "ALL", 8, 8, 3, 179, 20),
        ],
    ),
    "category_vs_whole_base": (BASIC_SHOP, "true", [("food", 3, 2, 3, 2, 3, 0, 0, 0)]),
    "cohort_retention": (
        BASIC_SHOP,
        "cohort_month = 202505 AND month_number = 1",
        [("food", 202505, 1, 1, 1, 1.0, 2), ("toys", 202505, 1, 1, 0, 0.0, 7)],
    ),
    "cross_sell_audience": (ELITE_SHOP, "true", [(2, "food", "toys", 1, 0.5)]),
    "dropped_customers": (
        BASIC_SHOP,
        "true",
        [("food", 3, 111, 10, 380, 2, "inactive", False)],
    ),
    "fanout_audit": (
        DIRTY_DATA_SHOP,
        TOP,
        [(*FOOD, 2, 2, 1, 20, 20, 80), (1, "Food ", 1, 0, 0, -4, -4, -4)],
    ),
    "frozen_cut_drift": (
        BASIC_SHOP,
        "metric = 'frequency'",
        [("food", "frequency", 3, 3, 2, 2 / 5.5 * math.log(2.5 / 1.5))],
    ),
    "gateway_categories": (BASIC_SHOP, "true", [("food", 1, 1, 0, 10, 0)]),
    "hierarchy_conflicts": (
        DIRTY_DATA_SHOP,
        "true",
        [
            ("level2_parent", "fruit", 2, ["Food ", "food"]),
            ("spelling_level1", "FOOD", 2, ["Food ", "food"]),
        ],
    ),
    "high_value_overlap": (ELITE_SHOP, TOP, [(*FOOD, "toys", 2, 1, 1, 0.5)]),
    "input_quality_report": (
        DIRTY_DATA_SHOP,
        "bad_rows > 0",
        [("repeated_row", 1, 4, 1), ("negative_nmv", 1, 4, 2)]
        + [
            (check_name, 1, 4, 3)
            for check_name in ("null_customer", "no_real_date", "unknown_item")
        ],
    ),
    "leaf_segment_fallback": (
        DIRTY_DATA_SHOP,
        "true",
        [(1, "apples", 2, "fruit", 511), (1, "pears", 2, "fruit", 511)],
    ),
    "next_label_gap": (
        BASIC_SHOP,
        f"{TOP} AND customer_id > 1",
        [
            (*FOOD, 2, 50, 10, 20, 1, MIN_AMOUNT, 230),
            (*FOOD, 4, 10, 10, 10, 2, 58 + MIN_AMOUNT, 11),
        ],
    ),
    "outlier_accounts": (BASIC_SHOP, "true", [("food", 2, 120, 3, 40, 10, 8)]),
    "overdue_customers": (
        BASIC_SHOP,
        "true",
        [("fruit", 2, 3, 10, 140, date_id_days_ago(130), 1)],
    ),
    "recency_scheme_comparison": (
        BASIC_SHOP,
        "true",
        [
            ("food", 10, 10, 1, 10, 10),
            ("food", 40, 10, 1, 20, 20),
            ("food", 50, 50, 1, 140, 140),
        ],
    ),
    "repurchase_intervals": (BASIC_SHOP, TOP, [(*FOOD, 6, 4, 250 / 6, 10, 20, 100, 0)]),
    "rfm_cuts_hier": (
        BASIC_SHOP,
        TOP,
        [(*FOOD, 3, 3, 3, 3, 3, 60, 120, 120, 120, True)],
    ),
    "rfm_cuts_l1": (
        BASIC_SHOP,
        "true",
        [("food", 3, 10, 10, 10, 20, 3, 3, 3, 3, 60, 120, 120, 120)],
    ),
    "rfm_labels_approx": (
        BASIC_SHOP,
        f"{TOP} AND customer_id > 1",
        [
            (*FOOD, 2, 140, 3, 120, 50, 10, 20, 112),
            (*FOOD, 4, 20, 2, 2, 10, 10, 10, 511),
        ],
    ),
    "rfm_scores_cleaned": (
        DIRTY_DATA_SHOP,
        TOP,
        [(1, "FOOD", 1, 3, 2, 6, 10, 10, 10, 511)],
    ),
    "rfm_values_rollup": (
        BASIC_SHOP,
        "customer_id = 1 AND details_id IN ('ALL', 'toys')",
        [(0, "ALL", 1, 10, 200, 4, 4, 67), (1, "toys", 1, 50, 50, 1, 1, 7)],
    ),
    "sales_arrival_delays": (
        BASIC_SHOP,
        "sale_month = 202506 AND waited_days IN (1, 3)",
        [(202506, 1, 2, 1, 1, 0.5), (202506, 3, 2, 0, 0, 1.0)],
    ),
    "sales_by_segment_asof": (
        BASIC_SHOP,
        "run_date_id = 20250531",
        [(20250531, "food", 511, 1, 1, 1, 30), (20250531, "food", None, 1, 1, 1, 1)],
    ),
    "scope_funnel": (
        BASIC_SHOP,
        "outcome <> 'other_status'",
        [("scored", 8, 3, 182), ("inactive", 2, 1, 10), ("too_few_orders", 1, 1, 7)],
    ),
    "second_purchase_survival": (
        BASIC_SHOP,
        "true",
        [("food", 10, 4, 1, 0.75), ("food", 20, 3, 2, 0.25), ("food", 100, 1, 1, 0.0)],
    ),
    "segment_backtest": (
        BASIC_SHOP,
        f"{TOP} AND rfm_category_id > 400",
        [(*FOOD, 511, 1, 1, 30, 1.0, 3.0), (*FOOD, 422, 1, 0, 0, 0.0, 0.0)],
    ),
    "segment_forecast": (
        HALVING_SHOP,
        "period_number = 2",
        [("food", 2, 511, 0.25), ("food", 2, -1, 0.75)],
    ),
    "segment_lifetime_value": (
        BASIC_SHOP,
        f"{TOP} AND rfm_category_id > 400",
        [(*FOOD, 511, 1, 30.0, 300.0), (*FOOD, 422, 1, 0.0, 0.0)],
    ),
    "segment_migration": (
        BASIC_SHOP,
        TOP,
        [
            (*FOOD, *transition, 1, 1.0, nmv_change)
            for *transition, nmv_change in [
                (511, 511, 30),
                (422, 112, 0),
                (111, None, -10),
                (None, 511, 2),
            ]
        ],
    ),
    "segment_return_rates": (
        BASIC_SHOP,
        "undone_nmv > 0",
        [("food", 211, 1, 1, 2, 9, 1 / 3)],
    ),
    "segment_summary": (
        BASIC_SHOP,
        TOP,
        [
            (*FOOD, "Food", 511, 2, 5, 62, 15.0, 1, 2 / 3),
            (*FOOD, "Food", 112, 1, 3, 120, 140.0, 0, 1 / 3),
        ],
    ),
    "segment_top_items": (
        BASIC_SHOP,
        "true",
        [
            ("food", 511, 1, 1, 1, 60),
            ("food", 211, 1, 1, 1, 2),
            ("food", 112, 1, 1, 1, 120),
        ],
    ),
    "value_concentration": (
        BASIC_SHOP,
        TOP,
        [(*FOOD, 4, 192, 404 / 768, 120 / 192, 2), (1, "toys", 1, 7, 0.0, 1.0, 1)],
    ),
    "winback_audience": (ELITE_SHOP, "true", [(1, "food", 130, 30, 144, 411, 2)]),
    "window_sensitivity": (
        BASIC_SHOP,
        "lookback_days = 375 AND active_days = 180 AND min_orders = 3",
        [(375, 180, 3, "food", 2, 180, 60, 120)],
    ),
}
JOB_OPTIONS = {
    job: LOW_PERCENTILE_OPTIONS
    for job, (shop, *_) in EXAMPLES.items()
    if shop is ELITE_SHOP
}
JOB_OPTIONS["outlier_accounts"] = {"factor": 10}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job, run concurrently because one small job leaves most cores idle."""

    def run_job(job, data_dir):
        tables, result_filter, _ = EXAMPLES[job]
        result_df = JOBS[job](
            spark, write_shop_tables(data_dir, **tables), **JOB_OPTIONS.get(job, {})
        )
        return result_df.filter(result_filter).collect()

    module_items = [item for item in request.session.items if item.path == request.path]
    selected_jobs = [item.callspec.params["job"] for item in module_items]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_hand_calculated_results(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][-1])
