"""Purchase cadence reports: repurchase intervals, retention, active and overdue customers.

All reports use a customer's distinct purchase days or months, so group sizes are bounded by the
date range rather than by the customer's purchase volume.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    countDistinct,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    first,
    get,
    lead,
    lit,
    product,
    sequence,
    size,
)

from aislerank.functions.dates import (
    month_end_before,
    month_index_to_id,
    month_index,
    to_date_id,
    date_id_to_date,
)
from aislerank.functions.labels import LABELS
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.operators.lookup import Lookup
from aislerank.operators.quantiles import quantile_rank_sql
from aislerank.plans import catalog
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_completed_sales,
    purchase_days,
    get_recent_sales,
)
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse

# Number of days between consecutive entries of the sorted `days` array.
PURCHASE_GAPS_SQL = (
    "transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))"
)


def _collect_purchase_days(sales: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Collect each known customer's purchase `days` per category in `item_categories`."""
    category_keys = [
        column for column in item_categories.columns if column != "item_id"
    ]
    customer_sales = sales.filter(KNOWN_CUSTOMER)
    return aggregate_sales_by_key(
        "customer_id",
        customer_sales,
        item_categories,
        partial(purchase_days, category=category_keys),
    )


def repurchase_intervals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distribution of days between a customer's purchases for each category.

    In categories where many gaps exceed 120 days, loyal customers often fall into the worst
    default recency band.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_recent_sales(warehouse.sales, settings)
    category_window = Window.partitionBy(*CATEGORY_KEY)
    percentiles = {"p25_days": 0.25, "median_days": 0.5, "p90_days": 0.9}
    return (
        _collect_purchase_days(sales, catalog.get_item_categories(warehouse.products))
        .selectExpr(*CATEGORY_KEY, f"posexplode({PURCHASE_GAPS_SQL}) AS (nth, gap)")
        .groupBy(*CATEGORY_KEY, "gap")
        .agg(count("*").alias("seen"), expr("count_if(nth = 0) AS first_gaps"))
        .withColumns(
            {
                "through": F.sum("seen").over(category_window.orderBy("gap")),
                "size": F.sum("seen").over(category_window),
            }
        )
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.sum("seen").alias("gaps"),
            F.sum("first_gaps").alias("repeat_buyers"),
            expr("sum(gap * seen) / sum(seen) AS mean_days"),
            *[
                expr(
                    f"min(if(through >= {quantile_rank_sql(fraction, 'size')}, gap, NULL)) AS {name}"
                )
                for name, fraction in percentiles.items()
            ],
            expr("sum(if(gap > 120, seen, 0)) AS over_120"),
        )
    )


def cohort_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly cohort retention per level-1 category through the last full month.

    Cohorts are defined by first purchase month. Each has one row per month from then on, with its
    retention rate and cumulative spend.
    """
    warehouse = Warehouse.open(spark, source)
    last_day = month_end_before(settings.run_day)
    last_month = last_day.year * 12 + last_day.month - 1
    sales = get_completed_sales(warehouse.sales, settings, last=last_day).filter(
        KNOWN_CUSTOMER
    )
    customer_keys = ["category_level1", "customer_id"]
    cohort_window = Window.partitionBy("category_level1", "cohort").orderBy(
        "active_month"
    )
    next_active_month = lead("active_month", 1, last_month + 1).over(cohort_window)

    def aggregate_monthly_activity(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                *customer_keys, month_index("sale_date_id").alias("active_month")
            )
            .agg(F.sum("nmv").alias("nmv"))
            .withColumn(
                "cohort", F.min("active_month").over(Window.partitionBy(*customer_keys))
            )
        )

    item_categories = catalog.get_categories_at_level(warehouse.products)
    return (
        aggregate_sales_by_key(
            "customer_id", sales, item_categories, aggregate_monthly_activity
        )
        .groupBy("category_level1", "cohort", "active_month")
        .agg(count("*").alias("active"), sum_money().alias("nmv"))
        .withColumns(
            {
                "cohort_size": first("active").over(cohort_window),
                "nmv_to_date": coalesce_zero(F.sum("nmv").over(cohort_window)),
                "until_next": sequence("active_month", next_active_month - 1),
            }
        )
        .withColumn("month", explode("until_next"))
        .withColumn("buyers", expr("if(month = active_month, active, 0)"))
        .select(
            "category_level1",
            month_index_to_id("cohort").alias("cohort_month"),
            expr("month - cohort AS month_number"),
            "cohort_size",
            "buyers",
            expr("buyers / cohort_size AS retention"),
            "nmv_to_date",
        )
    )


def active_customers_daily(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 365,
) -> DataFrame:
    """Count daily active customers by level-1 category and recency band for the last `days` days.

    Avoids materialising a row per customer per day. After a purchase, a customer moves through the
    bands in order until their next purchase. Band entries and exits are aggregated as daily deltas,
    and their running sum gives the exact band sizes.
    """
    warehouse = Warehouse.open(spark, source)
    run_day = f"DATE '{settings.run_day}'"
    start_date = settings.days_before(days + settings.active_days)
    sales = get_completed_sales(warehouse.sales, settings, start_date, settings.run_day)

    # Days are offsets from the run day. `lasts` is days until the next purchase, capped at `active_days`.
    purchases = (
        _collect_purchase_days(
            sales, catalog.get_categories_at_level(warehouse.products)
        )
        .selectExpr("category_level1", "days", "posexplode(days) AS (nth, day)")
        .groupBy(
            "category_level1",
            expr(f"datediff(day, {run_day}) AS bought"),
            expr(
                f"least(datediff(get(days, nth + 1), day), {settings.active_days}) AS lasts"
            ),
        )
        .agg(count("*").alias("customers"))
    )
    band_starts = [0, *(limit + 1 for limit in settings.recency_bands)]
    band_ends = [*band_starts[1:], settings.active_days]
    bands_sql = ", ".join(
        f"{band}, {start}, {end}"
        for band, start, end in zip(LABELS, band_starts, band_ends)
    )
    band_cols = [f"band_{band}" for band in LABELS]
    date_window = Window.partitionBy("category_level1").orderBy("changed")
    daily_counts = (
        purchases.selectExpr(
            "*", f"stack({len(LABELS)}, {bands_sql}) AS (band, enters, leaves)"
        )
        .filter("enters < lasts")
        .selectExpr(
            "category_level1",
            "band",
            "stack(2, bought + enters, customers, bought + least(leaves, lasts), -customers)"
            " AS (changed, change)",
        )
        .filter("changed <= 0")
        .groupBy("category_level1", "changed")
        .agg(
            *[
                expr(f"sum(if(band = {band}, change, 0)) AS band_{band}")
                for band in LABELS
            ]
        )
        .select(
            "category_level1",
            sequence("changed", lead("changed", 1, 1).over(date_window) - 1).alias(
                "valid_on"
            ),
            *[F.sum(name).over(date_window).alias(name) for name in band_cols],
        )
        .withColumn("day", explode("valid_on"))
    )
    calendar = (
        warehouse.table("dim_date")
        .select(
            "date_id", datediff(date_id_to_date("date_id"), expr(run_day)).alias("day")
        )
        .filter(col("day").between(1 - days, 0))
    )
    return (
        daily_counts.join(calendar, "day")
        .selectExpr(
            "int(date_id) AS date_id",
            "category_level1",
            f"{' + '.join(band_cols)} AS active_customers",
            *band_cols,
        )
        .filter("active_customers > 0")
    )


def second_purchase_survival(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Kaplan-Meier curve of time from first to second purchase per level-1 category.

    `still_waiting` is the estimated share of customers with no second purchase after `elapsed_days`.
    One-time buyers are right-censored at the run day, so recent ones do not bias the estimate.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_completed_sales(warehouse.sales, settings, last=settings.run_day)
    elapsed_days = datediff(
        coalesce(get("days", 1), lit(settings.run_day)), get("days", 0)
    )
    category_window = Window.partitionBy("category_level1")
    return (
        _collect_purchase_days(
            sales, catalog.get_categories_at_level(warehouse.products)
        )
        .groupBy("category_level1", elapsed_days.alias("elapsed_days"))
        .agg(count("*").alias("ended"), expr("count_if(size(days) > 1) AS came_back"))
        .withColumn(
            "at_risk",
            F.sum("ended").over(category_window.orderBy(desc("elapsed_days"))),
        )
        .filter("came_back > 0")
        .select(
            "category_level1",
            "elapsed_days",
            "at_risk",
            "came_back",
            product(expr("1 - came_back / at_risk"))
            .over(category_window.orderBy("elapsed_days"))
            .alias("still_waiting"),
        )
    )


def overdue_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find regular buyers of a level-2 category with no purchase for over twice their median gap.

    Regular buyers have at least three purchase days, and the median gap is computed per customer.
    The result includes their due date and most frequently bought item, for reorder reminders.
    """
    warehouse = Warehouse.open(spark, source)
    join_keys = ["category_level2", "customer_id"]
    sales = get_completed_sales(
        warehouse.sales, settings, settings.window().first, settings.run_day
    )
    item_categories = catalog.get_categories_at_level(
        warehouse.products, "category_level2"
    )
    purchase_history, categorised_sales = run_concurrently(
        spark,
        lambda: _collect_purchase_days(sales, item_categories),
        lambda: join_categories_at_level(sales, warehouse.products, "category_level2"),
    )
    last_purchase_date = array_max("days")
    overdue = Lookup(
        purchase_history.filter("size(days) >= 3")
        .withColumn(
            "usual_gap",
            expr(f"get(sort_array({PURCHASE_GAPS_SQL}), int(size(days) / 2) - 1)"),
        )
        .select(
            *join_keys,
            size("days").cast("bigint").alias("purchase_days"),
            "usual_gap",
            datediff(lit(settings.run_day), last_purchase_date).alias("last_purchase"),
            to_date_id(date_add(last_purchase_date, "usual_gap")).alias("due_date_id"),
        )
        .filter(
            f"last_purchase > 2 * usual_gap AND last_purchase < {settings.active_days}"
        ),
        join_keys,
    )
    return (
        overdue.join(categorised_sales)
        .groupBy(*overdue.frame.columns, "item_id")
        .agg(countDistinct("sale_date_id").alias("item_days"))
        .groupBy(*overdue.frame.columns)
        .agg(expr("min(struct(-item_days, item_id)).item_id AS usual_item_id"))
    )
