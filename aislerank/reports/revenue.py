"""Revenue reports: period rollups, customer spend concentration and outlier accounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    concat,
    count,
    countDistinct,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from aislerank.functions.money import MONEY, sum_money
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import with_positions
from aislerank.operators.quantiles import Quantiles, exact_quantiles, quantile_rank_sql
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales, get_recent_sales
from aislerank.plans.summaries import CategorisedSales, aggregate_sales_by_key
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse

# Number of months in each time grain.
GRAINS = {"month": 1, "quarter": 3, "year": 12}


def category_sales_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by month, quarter and year, overall and per category, with prior-year NMV.

    Orders and customers are exact distinct counts, so they are not additive across months. To avoid
    a separate count per grain, each order or customer is reduced to a yearly bitmask of its active
    months and counted in every overlapping period. Additive metrics are computed in the orders pass.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_completed_sales(warehouse.sales, settings, last=settings.window().last)
    item_categories = catalog.collect_item_categories(warehouse.products)
    categorised_sales = CategorisedSales(
        sales, item_categories, ["order_id", "customer_id"], "left"
    )
    year_keys = [*CATEGORY_KEY, "year"]

    def explode_with_month_mask(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            "int(sale_date_id div 10000) AS year",
            "shiftleft(1, int(sale_date_id div 100 % 100) - 1) AS months",
        ).select("*", catalog.explode_categories_with_overall())

    def count_by_month_mask(
        id_col: str, count_col: str, *additive_aggs: Column
    ) -> DataFrame:
        """Count distinct `id_col` values per `months` bitmask and compute `additive_aggs` per month."""
        keys = [*year_keys, id_col, "part"]
        grouped = explode_with_month_mask(
            categorised_sales.in_parts(id_col, spark_partition_id())
        ).groupBy(*keys, "months")
        by_month = grouped.agg(lit(0).alias(count_col), *additive_aggs)
        value_cols = by_month.columns[len(keys) :]
        by_id = by_month.groupBy(*keys).agg(
            bit_or("months").alias("months"),
            collect_list(struct(*value_cols)).alias("details"),
        )
        null_metrics = [lit(None).alias(column) for column in value_cols[2:]]
        count_row = struct(
            "months", isnotnull(id_col).cast("int").alias(count_col), *null_metrics
        )
        rows = (
            concat(array(count_row), "details") if additive_aggs else array(count_row)
        )
        skewed_key = when(isnotnull("part") & (col(count_col) > 0), col(id_col)).alias(
            "giant"
        )
        partial_totals = stage(
            by_id.select(*keys, inline(rows))
            .groupBy(*year_keys, "months", skewed_key)
            .agg(*(F.sum(column).alias(column) for column in value_cols[1:]))
        )
        merge_aggs = [bit_or("months").alias("months"), lit(1).alias(count_col)]
        skewed_counts = (
            partial_totals.filter("giant IS NOT NULL")
            .groupBy(*year_keys, "giant")
            .agg(*merge_aggs)
        )
        return partial_totals.filter("giant IS NULL").unionByName(
            skewed_counts, allowMissingColumns=True
        )

    sales_aggs = [count("*").alias("sale_rows"), sum_money().alias("nmv")]
    orders, customers = run_concurrently(
        spark,
        lambda: count_by_month_mask("order_id", "orders", *sales_aggs),
        lambda: count_by_month_mask("customer_id", "customers"),
    )
    totals_by_mask = orders.unionByName(customers, allowMissingColumns=True)

    period_window = Window.partitionBy(*CATEGORY_KEY, "grain", "first_month")
    return (
        totals_by_mask.select("*", _explode_periods())
        .filter("(months & period_months) <> 0")
        .groupBy(*year_keys, "grain", "first_month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("sale_rows", "orders", "customers", "nmv")
            ]
        )
        .select(
            "grain",
            expr("year * 10000 + first_month * 100 + 1 AS period_start"),
            *CATEGORY_KEY,
            "sale_rows",
            "orders",
            "customers",
            "nmv",
            F.max("nmv")
            .over(period_window.orderBy("year").rangeBetween(-1, -1))
            .alias("nmv_year_before"),
        )
    )


def _explode_periods() -> Column:
    """Return a generator column with one row per period of a year, including its month bitmask."""
    periods = [
        f"'{grain}', {start + 1}, {(2**length - 1) << start}"
        for grain, length in GRAINS.items()
        for start in range(0, 12, length)
    ]
    stacked = expr(f"stack({len(periods)}, {', '.join(periods)})")
    return stacked.alias("grain", "first_month", "period_months")


def value_concentration(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top_fraction: float = 0.02,
) -> DataFrame:
    """Measure spend concentration among each category's paying customers.

    Returns the Gini coefficient, the spend share of the top `top_fraction` of customers, and the
    minimum number of customers accounting for 80% of spend. High concentration makes a category
    sensitive to the churn of a few customers.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_recent_sales(warehouse.sales, settings).filter(KNOWN_CUSTOMER)
    customer_spend = aggregate_sales_by_key(
        "customer_id",
        sales,
        catalog.get_item_categories(warehouse.products),
        lambda df: df.groupBy(*CATEGORY_KEY, "customer_id").agg(
            sum_money().alias("nmv")
        ),
    )
    paying_customers = stage(customer_spend.filter("nmv > 0"))
    is_top_spender = f"position <= {quantile_rank_sql(top_fraction, 'group_size')}"
    return (
        with_positions(
            paying_customers, CATEGORY_KEY, [desc("nmv"), "customer_id"], summing="nmv"
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            count("*").alias("customers"),
            sum_money().alias("nmv"),
            expr("sum((group_size + 1 - 2 * position) * nmv) AS imbalance"),
            expr(f"sum(if({is_top_spender}, nmv, NULL)) AS top_nmv"),
            expr(
                "count_if((running_total - nmv) * 5 < group_total * 4) AS customers_for_80"
            ),
        )
        .selectExpr(
            *CATEGORY_KEY,
            "customers",
            "nmv",
            "double(imbalance) / double(nmv) / customers AS gini",
            "double(top_nmv) / double(nmv) AS top_share",
            "customers_for_80",
        )
    )


def outlier_accounts(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    factor: float = 20,
) -> DataFrame:
    """Find customers whose level-1 spend is over `factor` median absolute deviations above the median.

    Medians are used because outliers would skew a mean. A high order count suggests a reseller;
    a `largest_line` close to the total suggests a data entry error.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_recent_sales(warehouse.sales, settings).filter(KNOWN_CUSTOMER)
    totals = aggregate_sales_by_key(
        "customer_id",
        sales,
        catalog.get_categories_at_level(warehouse.products),
        lambda df: df.groupBy("category_level1", "customer_id").agg(
            sum_money().alias("nmv"),
            countDistinct("order_id").alias("order_count"),
            F.max("nmv").alias("largest_line"),
        ),
    )
    accounts = stage(totals.filter("nmv IS NOT NULL"))
    deviations = _with_median(accounts, "nmv", "median_nmv").withColumn(
        "distance", expr(f"cast(abs(nmv - median_nmv) AS {MONEY})")
    )
    return (
        _with_median(deviations, "distance", "spread")
        .filter(
            f"spread > 0 AND nmv > median_nmv + {Decimal(str(factor)):f}BD * spread"
        )
        .drop("distance")
    )


def _with_median(accounts: DataFrame, input_col: str, output_col: str) -> DataFrame:
    category_keys = ["category_level1"]
    medians = exact_quantiles(
        accounts, category_keys, [Quantiles(output_col, input_col, [0.5])]
    )
    return lookup_join(
        accounts, medians.toDF(*category_keys, output_col), category_keys
    )
