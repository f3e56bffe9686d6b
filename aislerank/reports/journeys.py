"""Reports on behaviour that RFM scores do not capture: acquisition, cancellations and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, when

from aislerank.functions.dates import date_id_to_date
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.plans import catalog
from aislerank.plans.runs import get_current_run
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_completed_sales,
    get_dated_sales,
)
from aislerank.plans.scoring import LEVEL1
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse


def gateway_categories(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    first_days: int = 365,
) -> DataFrame:
    """Report customer outcomes by the level-1 category of their first purchase.

    A category with few high-value customers of its own may still drive their acquisition. For
    customers acquired at least `first_days` ago, this counts those who repurchased within that
    initial period and those who bought in another category, and splits their spend between the
    entry category and the rest. A customer who bought in several categories on their first day
    counts towards each.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_completed_sales(
        warehouse.sales, settings, last=settings.run_day
    ).filter(KNOWN_CUSTOMER)
    customer_window = Window.partitionBy("customer_id")

    def aggregate_initial_purchases(categorised_sales: DataFrame) -> DataFrame:
        return (
            categorised_sales.groupBy(
                *LEVEL1.member, date_id_to_date("sale_date_id").alias("day")
            )
            .agg(F.sum("nmv").alias("nmv"))
            .withColumn("entered", F.min("day").over(customer_window))
            .filter(col("entered") <= settings.days_before(first_days))
            .filter(datediff("day", "entered") <= first_days)
            .groupBy(*LEVEL1.member)
            .agg(
                expr("any(day = entered) AS is_entry"),
                expr("any(day > entered) AS bought_later"),
                coalesce_zero(sum_money()).alias("nmv"),
            )
            .select(
                "*",
                F.max("bought_later").over(customer_window).alias("came_back"),
                F.max(~col("is_entry")).over(customer_window).alias("broadened"),
                F.sum("nmv").over(customer_window).alias("all_nmv"),
            )
        )

    return (
        aggregate_sales_by_key(
            "customer_id",
            sales,
            catalog.get_categories_at_level(warehouse.products),
            aggregate_initial_purchases,
        )
        .filter("is_entry")
        .groupBy("category_level1")
        .agg(
            count("*").alias("entrants"),
            count_if("came_back").alias("came_back"),
            count_if("broadened").alias("broadened"),
            sum_money().alias("own_nmv"),
            sum_money(expr("all_nmv - nmv")).alias("other_nmv"),
        )
    )


def segment_return_rates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    reversal_statuses: Sequence[int] = (5, 6),
) -> DataFrame:
    """Report cancellations and returns per level-1 category and segment over the lookback window.

    Scoring uses completed sales only, so a customer who returns most of their orders can rank high
    yet be costly to target. `heavy_returners` counts customers who cancelled or returned more value
    than they kept, and `undone_share` is the fraction of the segment's order lines that were
    cancelled or returned.
    """
    warehouse = Warehouse.open(spark, source)
    window = settings.window()
    has_final_status = col("order_status").isin(
        settings.completed_status, *reversal_statuses
    )
    sales = get_dated_sales(
        warehouse.sales.filter(has_final_status), window.first, window.last
    )
    current_run, categorised_sales = run_concurrently(
        spark,
        lambda: get_current_run(warehouse, LEVEL1, settings),
        lambda: join_categories_at_level(sales, warehouse.products),
    )
    is_completed = col("order_status") == settings.completed_status
    return (
        categorised_sales.groupBy(*LEVEL1.member)
        .agg(
            count("*").alias("lines"),
            count_if(~is_completed).alias("undone_lines"),
            coalesce_zero(sum_money(when(is_completed, col("nmv")))).alias("kept_nmv"),
            coalesce_zero(sum_money(when(~is_completed, col("nmv")))).alias(
                "undone_nmv"
            ),
        )
        .join(current_run, LEVEL1.member)
        .groupBy("category_level1", "rfm_category_id")
        .agg(
            count("*").alias("customers"),
            expr("count_if(undone_nmv > greatest(kept_nmv, 0)) AS heavy_returners"),
            sum_money("kept_nmv").alias("kept_nmv"),
            sum_money("undone_nmv").alias("undone_nmv"),
            expr("sum(undone_lines) / sum(lines) AS undone_share"),
        )
    )
