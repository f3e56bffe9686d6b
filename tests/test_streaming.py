"""Test that streaming matches batch results regardless of arrival order, batching or failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from aislerank import Settings, streaming
from aislerank.sinks.tables import Table
from aislerank.sources.schemas import InputError
from aislerank.streaming.runner import StreamConfig
from tests.shops import (
    MIDNIGHT,
    date_id_days_ago,
    make_edge_case_tables,
    make_product,
    make_sale,
    write_shop_tables,
    write_table,
)
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    configured,
    failing_commit,
    rows,
    watched_shuffles,
)

SALES_TABLE = "sales_order_item"


@pytest.mark.parametrize(
    ("job", "streamed", "crashing_table"),
    [
        ("stream_sales_ingest", [SALES_TABLE], "quarantine"),
        ("stream_rfm_values", [SALES_TABLE], "values"),
        ("stream_category_daily", [SALES_TABLE], "totals"),
        ("stream_spend_upgrades", [SALES_TABLE], "daily_spend"),
        ("stream_lapse_alerts", [SALES_TABLE], "spells"),
        ("stream_campaign_conversions", [SALES_TABLE, "campaign_contact"], "contacts"),
        ("stream_segment_refresh", ["order_item_change"], "customer_values"),
    ],
)
def test_replayed_micro_batch_is_applied_exactly_once(
    spark, tmp_path, output, job, streamed, crashing_table
):
    tables = make_edge_case_tables()
    shop = write_shop_tables(tmp_path / "shop", **tables | dict.fromkeys(streamed))
    for table_name in streamed:
        shuffled_rows = random.Random(5).sample(
            tables[table_name], len(tables[table_name])
        )
        for part in range(3):
            write_table(
                f"{shop}/{table_name}.parquet/{part}.parquet",
                table_name,
                shuffled_rows[part::3],
            )

    def run_stream():
        return getattr(streaming, job)(
            spark, shop, output_dir=output, pace=StreamConfig(files_per_batch=1)
        )

    with failing_commit(crashing_table, after=1, once_done=True):
        run_stream()
    assert_matches_sql(run_stream(), shop, job)
    assert len(list(Path(output).glob("*/checkpoints/1/commits/[0-9]"))) == 3


def test_segment_refresh_does_not_reshuffle_by_order_id(spark, awkward_shop):
    with watched_shuffles() as shuffles:
        segments_df = streaming.stream_segment_refresh(spark, awkward_shop)
    assert_matches_sql(segments_df, awkward_shop, "stream_segment_refresh")
    assert shuffles and not any("order_id" in keys for keys, _ in shuffles)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds a sales file to a single-product shop and returns the shop path."""
    shop = write_shop_tables(
        tmp_path / "shop", sales_order_item=None, dim_product=[make_product(1)]
    )

    def add_sales_file(*sales):
        staging_path = Path(shop, f"{SALES_TABLE}.parquet", ".draft")
        write_table(staging_path, SALES_TABLE, sales)
        staging_path.rename(
            staging_path.with_name(f"{sales[0]['order_item_id']}.parquet")
        )
        return shop

    return add_sales_file


def test_late_arriving_sale_merges_two_activity_periods(spark, deliver, output):
    def run_lapse_alerts(*sales):
        return rows(
            streaming.stream_lapse_alerts(spark, deliver(*sales), output_dir=output)
        )

    assert run_lapse_alerts(make_sale(1, 7, 300), make_sale(2, 7, 100)) == [
        (
            "food",
            7,
            date_id_days_ago(300),
            date_id_days_ago(300),
            1,
            date_id_days_ago(179),
            date_id_days_ago(100),
        ),
        ("food", 7, date_id_days_ago(100), date_id_days_ago(100), 1, None, None),
    ]
    assert run_lapse_alerts(make_sale(3, 7, 180)) == [
        ("food", 7, date_id_days_ago(300), date_id_days_ago(100), 3, None, None)
    ]


def test_late_arriving_refund_retracts_spend_upgrades(spark, deliver, output):
    def run_spend_upgrades(*sales):
        return rows(
            streaming.stream_spend_upgrades(spark, deliver(*sales), output_dir=output)
        )

    upgrades = run_spend_upgrades(
        make_sale(1, 7, 200), make_sale(2, 7, 100), make_sale(3, 7, 10, nmv=5)
    )
    assert upgrades == [
        ("food", 7, label, date_id_days_ago(10), 25) for label in (20, 30, 40, 50)
    ]
    assert run_spend_upgrades(make_sale(4, 7, 20, nmv=-5)) == []


LATER_RUN_SETTINGS = Settings(run_day=date(2025, 8, 15))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            streaming.stream_lapse_alerts,
            [
                (
                    "food",
                    7,
                    date_id_days_ago(100),
                    date_id_days_ago(100),
                    1,
                    date_id_days_ago(-21),
                    None,
                ),
                (
                    "food",
                    7,
                    date_id_days_ago(730),
                    date_id_days_ago(730),
                    1,
                    date_id_days_ago(609),
                    date_id_days_ago(100),
                ),
                (
                    "food",
                    8,
                    date_id_days_ago(200),
                    date_id_days_ago(-10),
                    4,
                    None,
                    None,
                ),
            ],
        ),
        (
            streaming.stream_rfm_values,
            [
                (*category, *values)
                for category in enumerate(["food", "fruit", "apples"], 1)
                for values in [
                    (7, date_id_days_ago(100), 1, 10, False),
                    (8, date_id_days_ago(-10), 4, 40, True),
                ]
            ],
        ),
        (
            streaming.stream_spend_upgrades,
            [("food", 8, label, date_id_days_ago(-10), 40) for label in (30, 40, 50)],
        ),
    ],
)
def test_stream_resumed_45_days_later_updates_results_without_new_sales(
    spark, deliver, output, job, expected
):
    purchases = [(7, 730), (7, 100), (8, 200), (8, 110), (8, 60), (8, -10)]
    shop = deliver(
        *(
            make_sale(order_item_id, *purchase)
            for order_item_id, purchase in enumerate(purchases)
        )
    )
    assert sorted(rows(job(spark, shop, Settings(), output))) != sorted(expected)
    assert sorted(rows(job(spark, shop, LATER_RUN_SETTINGS, output))) == sorted(
        expected
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, deliver, output):
    shop = deliver(make_sale(1, 7, 3))
    stream_config = StreamConfig(interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_category_daily,
            spark,
            shop,
            Settings(),
            output,
            stream_config,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(
                make_sale(2, 7, 3, order_id=1, loaded_at=MIDNIGHT), make_sale(1, 7, 3)
            )
            time.sleep(0.5)
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result()) == [(date_id_days_ago(3), "food", 2, 1, 20, 1)]


def test_ingest_partitions_valid_rows_by_month_and_quarantines_invalid_rows(
    spark, deliver, output
):
    shop = deliver(make_sale(1, 7, 0), make_sale(2, 7, 1), make_sale(3, 7, 1, item=9))
    streaming.stream_sales_ingest(spark, shop, output)
    assert Table(spark, f"{output}/sales_ingest/accepted").partitions() == [
        202506,
        202507,
    ]
    quarantine_df = Table(spark, f"{output}/sales_ingest/quarantine").read()
    assert rows(quarantine_df.select("order_item_id", "verdict")) == [
        (3, "unknown_item")
    ]


def test_stream_joins_catalog_too_large_to_broadcast(spark, awkward_shop):
    with configured(spark, NO_BROADCASTS):
        totals_df = streaming.stream_category_daily(spark, awkward_shop)
    assert_matches_sql(totals_df, awkward_shop, "stream_category_daily")


def test_ingest_rejects_files_with_mismatched_schema(spark, tmp_path, output):
    shop = write_shop_tables(tmp_path / "shop", sales_order_item=None)
    write_table(
        f"{shop}/{SALES_TABLE}.parquet/1.parquet", "dim_product", [make_product(1)]
    )
    with pytest.raises(InputError, match="order_item_id"):
        streaming.stream_sales_ingest(spark, shop, output)
