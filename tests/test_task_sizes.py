"""Test that sales aggregations scale shuffle partitions with input size, not the session default."""

import pytest

from aislerank.cli import JOBS
from aislerank.operators.staging import stage
from tests.shops import make_change_record, make_product, make_sale, write_shop_tables
from tests.support import assert_matches_sql, configured, watched_shuffles


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write 6,000 skewed synthetic sales: 25% reseller, 25% guest and 25% duplicates of one row."""
    customer_ids = [1] * 1500 + [None] * 1500 + [2 + n % 300 for n in range(1500)]
    sales = [
        make_sale(n, customer_id, n * 7 % 700, item=n % 7, order_id=n // 3)
        for n, customer_id in enumerate(customer_ids)
    ]
    return write_shop_tables(
        tmp_path_factory.mktemp("crowded"),
        sales_order_item=sales + [make_sale(9000, 5, 3)] * 1500,
        dim_product=[make_product(i % 6, f"aisle {i % 4}") for i in range(8)],
        order_item_change=[
            make_change_record(1, "U", make_sale(7, 2, 5)),
            make_change_record(2, "D", make_sale(8, 2, 5)),
        ],
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [
        ("stream_rfm_values", "customer_id"),
        ("scope_funnel", "customer_id"),
        ("sales_change_merge", "bucket"),
    ],
)
def test_shuffle_partition_count_scales_with_sales_row_count(spark, shop, job, key):
    with configured(
        spark, {"spark.aislerank.taskRows": "500"}
    ), watched_shuffles() as shuffles:
        result_df = stage(JOBS[job](spark, shop))
    assert (
        max(num_partitions for keys, num_partitions in shuffles if key in keys)
        == 6000 // 500
    )
    assert_matches_sql(result_df, shop, job)
