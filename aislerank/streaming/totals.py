"""Exact running totals over streaming sales.

Distinct counts are not additive, so these jobs track the orders already counted and increment the
count only for new ones. The orders of a single day or a very large customer are never collected
into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, sort_array

from aislerank.functions.dates import is_late_arriving, date_id, to_month_id
from aislerank.functions.money import sum_money
from aislerank.operators.lookup import Lookup
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import get_completed_sales, get_recent_sales
from aislerank.plans.scoring import HIERARCHY, compute_member_rfm_values
from aislerank.plans.summaries import CategorisedSales, CategoryLookup
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.keyed import KeyedTable
from aislerank.sources.warehouse import Warehouse
from aislerank.streaming.ledger import DeduplicationStore
from aislerank.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamConfig,
    read_table_stream,
    run_stream,
)


def stream_rfm_values(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain each customer's last purchase date, order count and spend at every category level.

    The window starts at the run day's lookback date. `eligible` indicates whether the row would be
    scored on the run day. Each batch writes only the affected rows. Restarting with a different run
    day rebuilds the table, so that sales outside the new window are excluded from the totals.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_values"
    rfm_values = KeyedTable(spark, f"{folder}/values", HIERARCHY.member)
    counted_orders = KeyedTable(
        spark, f"{folder}/counted_orders", ["customer_id", "order_id"]
    )
    item_categories = catalog.collect_item_categories(
        Warehouse.open(spark, source).products
    )
    category_lookup = CategoryLookup.of(
        Lookup(item_categories.withColumn("places", sort_array("places")), ["item_id"])
    )
    distinct_categories = expr("array_distinct(flatten(collect_set(places))) AS places")

    def explode_categories(df: DataFrame) -> DataFrame:
        return df.select("*", inline("places"))

    def process_batch(sales: DataFrame, batch: Batch) -> None:
        categorised = CategorisedSales(
            sales, category_lookup.narrowed_to(sales), ["customer_id"]
        )
        batch_values = compute_member_rfm_values(
            categorised, rfm_values.keys, settings.window(), explode_categories
        )
        order_items = categorised.in_parts("customer_id", split_by="order_id").filter(
            "order_id IS NOT NULL"
        )
        orders = (
            order_items.groupBy(*counted_orders.keys, "part")
            .agg(distinct_categories)
            .drop("part")
        )
        if batch.is_first:
            for table, df in ((rfm_values, batch_values), (counted_orders, orders)):
                if not batch.is_in(table):
                    batch.merge(table, df)
            return

        orders = stage(orders)
        # `rfm_values` is committed first, so `counted_orders` contains only earlier batches here.
        if not batch.is_in(rfm_values):
            already_counted = _join_counted_orders(
                orders, counted_orders.rows_for(orders)
            )
            increments = batch_values.unionByName(
                already_counted.selectExpr(
                    "inline(places)", "customer_id", "-1L AS order_count"
                ),
                allowMissingColumns=True,
            )
            batch.accumulate(
                rfm_values,
                increments.repartition(categorised.tasks, *rfm_values.keys),
                F.max("last_date_id").alias("last_date_id"),
                expr("coalesce(sum(order_count), 0) AS order_count"),
                sum_money().alias("nmv"),
            )
        batch.accumulate(counted_orders, orders, distinct_categories)

    def select_recent_sales(order_items: DataFrame) -> DataFrame:
        return get_recent_sales(order_items, settings).select(
            *counted_orders.keys, "item_id", "sale_date_id", "nmv"
        )

    state_settings = [
        settings.window().first,
        settings.window().last,
        settings.completed_status,
    ]
    run_stream(
        read_table_stream(spark, source, "sales_order_item", pace),
        folder,
        pace,
        state_settings,
        select_recent_sales,
        process_batch,
    )
    is_active = col("last_date_id") > date_id(
        settings.days_before(settings.active_days)
    )
    has_min_orders = col("order_count") >= settings.min_orders
    return rfm_values.read().withColumn("eligible", is_active & has_min_orders)


def _join_counted_orders(orders: DataFrame, counted_orders: DataFrame) -> DataFrame:
    """Return each order with its already counted categories in `places`, or null for a new order."""
    previous_orders = counted_orders.withColumnRenamed("places", "earlier")
    return (
        orders.unionByName(previous_orders, allowMissingColumns=True)
        .groupBy("customer_id", "order_id")
        .agg(expr("array_intersect(max(places), max(earlier)) AS places"))
    )


def stream_category_daily(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain the dashboard's row count, order count and value per sale day and level-1 category.

    Late-arriving order items update the totals for their sale date, and count towards `late_rows`
    if they arrive more than a day late. Redelivered order items are deduplicated.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/category_daily"
    keys = ["date_id", "category_level1"]
    month = to_month_id("date_id")
    daily_totals = KeyedTable(spark, f"{folder}/totals", keys, cluster_by="date_id")
    seen_order_items = DeduplicationStore(
        spark, f"{folder}/seen_lines", month, ["order_item_id"]
    )
    seen_orders = DeduplicationStore(
        spark, f"{folder}/seen_orders", month, ["order_id", *daily_totals.keys]
    )
    category_lookup = Lookup(
        catalog.get_categories_at_level(Warehouse.open(spark, source).products),
        ["item_id"],
    )

    def select_distinct_sales(order_items: DataFrame) -> DataFrame:
        is_late = is_late_arriving("sale_date_id").cast("long").alias("late_rows")
        sale_date = col("sale_date_id").alias("date_id")
        sales = get_completed_sales(order_items, settings)
        return sales.select(
            "order_item_id", "order_id", "item_id", sale_date, "nmv", is_late
        ).distinct()

    def update_daily_totals(order_items: DataFrame, batch: Batch) -> None:
        categorised = category_lookup.narrowed_to(order_items).join(order_items)
        batch_orders = stage(
            categorised.select("order_id", *daily_totals.keys).dropna().distinct()
        )
        new_orders = seen_orders.unseen(batch_orders, batch)
        increments = categorised.withColumn("sale_rows", lit(1)).unionByName(
            new_orders.withColumn("orders", lit(1)), allowMissingColumns=True
        )
        aggregations = [
            F.sum("sale_rows").alias("sale_rows"),
            expr("coalesce(sum(orders), 0) AS orders"),
            sum_money().alias("nmv"),
            F.sum("late_rows").alias("late_rows"),
        ]
        run_concurrently(
            spark,
            lambda: batch.accumulate(daily_totals, increments, *aggregations),
            lambda: seen_orders.add(new_orders, batch),
        )

    def process_batch(order_items: DataFrame, batch: Batch) -> None:
        new_items = seen_order_items.unseen(order_items, batch)
        run_concurrently(
            spark,
            lambda: update_daily_totals(new_items, batch),
            lambda: seen_order_items.add(new_items, batch),
        )

    stream = read_table_stream(spark, source, "sales_order_item", pace)
    run_stream(
        stream,
        folder,
        pace,
        [settings.completed_status],
        select_distinct_sales,
        process_batch,
    )
    return daily_totals.read()
