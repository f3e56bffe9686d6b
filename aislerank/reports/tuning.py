"""Reports for tuning scoring thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from aislerank.functions.labels import VALUE_COLUMNS, assign_label
from aislerank.functions.money import sum_money
from aislerank.operators.quantiles import Quantiles, exact_quantiles, quantile_rank_sql
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import get_completed_sales
from aislerank.plans.scoring import (
    LEVEL1,
    stage_scorable_values,
    aggregate_rfm_by_window,
)
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse


def window_sensitivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    lookbacks: Sequence[int] = (375, 750, 1000),
    activity_limits: Sequence[int] = (180, 370),
    order_minimums: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Summarise scorable customers per level-1 category for each combination of the three filters.

    Returns the customer count, total spend, and the lowest (`median_nmv`) and highest (`top_cut_nmv`)
    monetary thresholds. All combinations share a single scan, and amounts are not double-counted.
    """
    warehouse = Warehouse.open(spark, source)
    windows = [
        settings.window(first=settings.days_before(days))
        for days in sorted(set(lookbacks))
    ]
    sales = get_completed_sales(
        warehouse.sales, settings, windows[-1].first, windows[-1].last
    )
    all_customers = aggregate_sales_by_key(
        "customer_id",
        sales,
        catalog.get_categories_at_level(warehouse.products),
        lambda df: aggregate_rfm_by_window(df, LEVEL1.member, windows),
    )
    active_customers = all_customers.filter(col("last_purchase") < max(activity_limits))
    values = stage(
        active_customers.select("lookback_days", "category_level1", *VALUE_COLUMNS)
    )
    scorable_values = (
        values.withColumn("active_days", explode(lit(sorted(set(activity_limits)))))
        .withColumn("min_orders", explode(lit(sorted(set(order_minimums)))))
        .filter("last_purchase < active_days AND order_count >= min_orders")
    )
    scenario_keys = ["lookback_days", "active_days", "min_orders", "category_level1"]
    lowest, *_, highest = settings.monetary_percentiles
    thresholds = exact_quantiles(
        scorable_values, scenario_keys, [Quantiles("nmv", "nmv", (lowest, highest))]
    )
    return (
        scorable_values.groupBy(*scenario_keys)
        .agg(count("*").alias("customers"), sum_money().alias("nmv"))
        .join(
            thresholds.toDF(*scenario_keys, "median_nmv", "top_cut_nmv"),
            scenario_keys,
            "left",
        )
    )


def recency_scheme_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate recency labels from category percentiles against those from fixed day bands.

    If nearly all customers fall into one band, the bands do not fit the category's purchase cadence.
    Recency has low cardinality, so percentiles are computed directly from its histogram.
    """
    values = stage_scorable_values(
        Warehouse.open(spark, source), LEVEL1, settings, [settings.window()]
    )
    category_window = Window.partitionBy("category_level1")
    cumulative_count = F.sum("customers").over(category_window.orderBy("last_purchase"))
    threshold_ranks = [
        quantile_rank_sql(fraction, "size") for fraction in settings.recency_percentiles
    ]
    return (
        values.groupBy("category_level1", "last_purchase")
        .agg(count("*").alias("customers"))
        .withColumns(
            {
                "first_rank": cumulative_count - col("customers") + 1,
                "size": F.sum("customers").over(category_window),
            }
        )
        .groupBy(
            "category_level1",
            assign_label("first_rank", threshold_ranks).alias("percentile_label"),
            assign_label("last_purchase", settings.recency_bands).alias("band_label"),
        )
        .agg(
            F.sum("customers").alias("customers"),
            F.min("last_purchase").alias("min_days"),
            F.max("last_purchase").alias("max_days"),
        )
    )
