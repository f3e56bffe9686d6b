"""Test scoring rules on datasets small enough to verify by hand."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence

from aislerank import Settings, Warehouse, campaigns, reports
from aislerank.operators.lookup import BROADCAST_BYTES_SETTING
from aislerank.plans.sales import get_undated_sales
from aislerank.plans.scoring import HIERARCHY, LEVEL1, score
from aislerank.sources.schemas import InputError
from tests.shops import (
    TODAY,
    date_id_days_ago,
    make_product,
    make_sale,
    write_shop_tables,
    write_table,
)
from tests.support import (
    assert_matches_sql,
    configured,
    get_query_plan,
    count_scanned_rows,
)

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def make_customer_orders(customer_id, item_id, recency_days, order_count, spend):
    """Build a customer's same-day orders, assigning all spend to the first order."""
    amounts = [spend, *[None] * (order_count - 1)]
    start_id = item_id * 100_000 + customer_id * 100
    return [
        make_sale(start_id + i, customer_id, recency_days, nmv, item_id)
        for i, nmv in enumerate(amounts)
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    categories = [
        "ten",
        "many",
        "one",
        "gaps",
        "blank",
        None,
        "edges",
        "renamed",
        "moved",
    ]
    products = [
        make_product(item_id, category, None, None)
        for item_id, category in enumerate(categories)
    ]
    products += [
        products[7] | {"category_level1_name": "x", "category_level1_name_fa": "x"}
    ]
    products += [
        make_product(8, "elsewhere", None, None),
        make_product(8, "elsewhere", None, None),
    ]
    profiles = [(n, 0, 10 * n, n if n > 8 else 2, 10 * n) for n in range(1, 11)]
    profiles += [(n, 1, 5, 2, n) for n in range(1, 52)]
    profiles += [
        (1, 3, 5, 2, None),
        (2, 3, 5, 2, 10),
        (3, 3, 5, 2, 20),
        (1, 4, 5, 2, None),
    ]
    profiles += [
        (1, 6, 5, 1, 10),
        (2, 6, 369, 2, 10),
        (3, 6, 370, 2, 10),
        (4, 6, -3, 2, 10),
    ]
    profiles += [(1, item_id, 5, 2, 10) for item_id in (2, 5, 7, 8)]
    sales = [sale for profile in profiles for sale in make_customer_orders(*profile)]
    sales += [make_sale(1, 5, 1, item=6), make_sale(2, 5, 750, item=6)]
    sales += [make_sale(3, 6, 1, item=6), make_sale(4, 6, 751, item=6)]
    return write_shop_tables(
        tmp_path_factory.mktemp("shop"), sales_order_item=sales, dim_product=products
    )


def collect_scores_by_category(spark, shop, scheme, settings=Settings()):
    scores_df = score(Warehouse.open(spark, shop), scheme, settings, [settings.run_day])
    scores_by_category = {}
    for row in scores_df.orderBy("customer_id").collect():
        scores_by_category.setdefault(row[scheme.category[-1]], []).append(row)
    return scores_by_category


@pytest.fixture(scope="module")
def level1(spark, shop):
    return collect_scores_by_category(spark, shop, LEVEL1)


@pytest.fixture(scope="module")
def hierarchy(spark, shop):
    return collect_scores_by_category(spark, shop, HIERARCHY)


def test_assigns_labels_by_percentile_cutoffs(level1):
    assert [row.recency_id for row in level1["ten"]] == [
        10,
        20,
        30,
        40,
        40,
        50,
        50,
        50,
        50,
        50,
    ]
    assert [row.frequency_id for row in level1["ten"]] == [10] * 8 + [30, 40]
    assert [row.monetary_id for row in level1["ten"]] == [10] * 5 + [20] * 3 + [30, 40]
    assert [row.rfm_category_id for row in level1["ten"]][::9] == [511, 144]


def test_hierarchy_scoring_uses_fixed_recency_bands(hierarchy):
    assert [row.recency_id for row in hierarchy["ten"]] == [10] * 3 + [20] * 3 + [
        30
    ] * 3 + [40]


def test_top_label_requires_more_than_fifty_customers(level1):
    label_counts = Counter(row.monetary_id for row in level1["many"])
    assert label_counts == {10: 26, 20: 13, 30: 6, 40: 5, 50: 1}


def test_single_customer_gets_lowest_label_ids(level1):
    (row,) = level1["one"]
    assert (row.recency_id, row.frequency_id, row.monetary_id) == (10, 10, 10)


def test_null_spend_is_excluded_from_cutoffs_and_gets_highest_label_id(level1):
    assert [row.monetary_id for row in level1["gaps"]] == [50, 10, 20]
    assert [(row.nmv, row.monetary_id) for row in level1["blank"]] == [(None, 50)]


def test_items_without_a_category_are_not_scored(level1, hierarchy):
    assert None not in level1
    assert None not in hierarchy


def test_only_active_repeat_buyers_within_the_lookback_are_scored(level1):
    assert {row.customer_id: row.last_purchase for row in level1["edges"]} == {
        2: 369,
        4: -3,
        5: 1,
    }


def test_product_join_fanout_inflates_spend_but_not_order_count(level1, hierarchy):
    def get_spend_and_order_counts(scores):
        return [
            (scores[category][0].nmv, scores[category][0].order_count)
            for category in ("renamed", "moved")
        ]

    assert get_spend_and_order_counts(level1) == [(20, 2), (10, 2)]
    assert get_spend_and_order_counts(hierarchy) == [(40, 2), (20, 2)]


def test_thresholds_and_run_day_are_configurable(spark, shop):
    yesterday = TODAY - timedelta(days=1)
    settings = Settings(
        yesterday, backdated=True, min_orders=1, active_days=369, lookback_days=749
    )
    edge_case_rows = collect_scores_by_category(spark, shop, LEVEL1, settings)["edges"]
    assert {row.customer_id: row.order_count for row in edge_case_rows} == {
        1: 1,
        2: 2,
        5: 2,
        6: 1,
    }
    assert {row.date_id for row in edge_case_rows} == {date_id_days_ago(1)}


@pytest.mark.parametrize(
    ("table", "damage", "complaint"),
    [
        (
            "sales_order_item",
            lambda df: df.drop("order_id"),
            "order_id .* but is missing",
        ),
        (
            "sales_order_item",
            lambda df: df.withColumn("nmv", lit(1.5)),
            "nmv .* but is double",
        ),
        ("dim_date", lambda df: df.filter("day_lag <> 750"), "dim_date"),
        ("dim_monetary", lambda df: df.filter("monetary_id < 50"), "one row for each"),
        ("dim_monetary", lambda df: df.union(df), "one row for each"),
        (
            "dim_recency",
            lambda df: df.withColumn("recency_score", lit("x")),
            "one digit",
        ),
    ],
)
def test_invalid_input_raises_input_error(spark, shop, table, damage, complaint):
    warehouse = Warehouse.open(spark, shop)
    with pytest.raises(InputError, match=complaint):
        score(
            warehouse.with_table(table, damage(warehouse.table(table))),
            LEVEL1,
            Settings(),
            [TODAY],
        )


def test_large_catalog_uses_sort_merge_join_on_item_and_broadcast_join_on_kind(
    spark, awkward_shop
):
    small_warehouse = Warehouse.open(spark, awkward_shop)
    unsold_products_df = small_warehouse.products.filter(
        "product_item_id = 42"
    ).withColumn("product_item_id", explode(sequence(lit(1000), lit(5000))))
    large_warehouse = small_warehouse.with_table(
        "dim_product", small_warehouse.products.union(unsold_products_df)
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: "50000"}):
        rfm_values_df = reports.rfm_values_hier(spark, large_warehouse)
        rollup_df = reports.rfm_values_rollup(spark, large_warehouse)
    assert "SortMergeJoin [item_id" in get_query_plan(rfm_values_df)
    assert "BroadcastHashJoin [kind" in get_query_plan(rfm_values_df)
    assert_matches_sql(rfm_values_df, awkward_shop, "rfm_values_hier")
    assert_matches_sql(rollup_df, awkward_shop, "rfm_values_rollup")


@pytest.mark.parametrize(("name", "shuffles"), [("shop", 1), ("sample_shop", 2)])
def test_all_hierarchy_levels_share_one_filtered_scan(spark, request, name, shuffles):
    """The sample shop is skewed by a reseller, whose partial aggregates need a second shuffle."""
    with configured(
        spark, UNTRUNCATED_PLAN_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        plan = get_query_plan(
            reports.rfm_values_hier(spark, request.getfixturevalue(name))
        )
    (scan,) = [line for line in plan.splitlines() if "sales_order_item" in line]
    assert "EqualTo(order_status,4)" in scan
    assert "GreaterThanOrEqual(cart_finalize_date_id,20230612)" in scan
    assert "loaded_at" not in scan
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "SinglePartition" not in plan


def test_undated_sales_scan_skips_files_with_only_valid_dates(spark, tmp_path):
    shop = write_shop_tables(tmp_path, sales_order_item=None)
    invalid_date_ids = [None, 0, 19990230, 20250230, 20251301, 20990431]
    sales_by_file = [[make_sale(i, 1, 5 + i % 20) for i in range(500)]]
    sales_by_file += [
        [make_sale(1000, 1, 0, cart_finalize_date_id=date_id)]
        for date_id in invalid_date_ids
    ]
    for file_index, sales in enumerate(sales_by_file):
        write_table(
            f"{shop}/sales_order_item.parquet/{file_index}.parquet",
            "sales_order_item",
            sales,
        )
    undated_df = get_undated_sales(Warehouse.open(spark, shop).sales, Settings())
    assert undated_df.count() == count_scanned_rows(undated_df) == len(invalid_date_ids)


@pytest.mark.parametrize(
    "job", [campaigns.campaign_lift, campaigns.campaign_attribution]
)
def test_campaign_jobs_push_down_contact_window_to_sales_scan(spark, awkward_shop, job):
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_query_plan(job(spark, awkward_shop))
    (scan,) = [line for line in plan.splitlines() if "sales_order_item" in line]
    assert "GreaterThanOrEqual(cart_finalize_date_id,202" in scan
    assert "LessThanOrEqual(cart_finalize_date_id,202" in scan
