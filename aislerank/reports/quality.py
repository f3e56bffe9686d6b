"""Data quality audits that report input issues and their impact on the scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    countDistinct,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from aislerank.functions.dates import (
    arrival_delay_days,
    is_late_arriving,
    date_id,
    is_valid_date_id,
    date_id_to_date,
    to_month_id,
)
from aislerank.functions.keys import normalize_key
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.operators.lookup import lookup_join
from aislerank.plans import catalog
from aislerank.plans.catalog import CATEGORY_KEY, LEVELS
from aislerank.plans.sales import (
    get_completed_sales,
    sale_date_predicate,
    get_recent_sales,
)
from aislerank.plans.scoring import (
    LEVEL1,
    resolve_sales_windows,
    build_scorable_condition,
    compute_member_rfm_values,
)
from aislerank.plans.summaries import CategorisedSales
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish_daily_partition
from aislerank.sources.warehouse import Source, Warehouse

SALE_DATE = "cart_finalize_date_id"


def input_quality_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the sales rows failing each of thirteen checks and write the run day's partition.

    All rows are checked, regardless of status or age, and a row can fail several checks.
    `first_bad_id` identifies a sample failing order line. A missing column or a wrong data type
    raises an error.
    """
    warehouse = Warehouse.open(spark, source)
    sales = warehouse.sales.withColumn(
        "real_date_id", when(is_valid_date_id(SALE_DATE), col(SALE_DATE))
    )
    items = catalog.known_items(warehouse.products).withColumn("known", lit(True))
    group_aggs = [
        count("*").alias("row_count"),
        F.min("order_item_id").alias("first_id"),
    ]

    row_results = _aggregate_check_results(
        lookup_join(sales, items, ["item_id"], "left").selectExpr(
            "*", "1L AS row_count", "order_item_id AS first_id"
        ),
        every_row=lit(True),
        null_customer=isnull("customer_id"),
        null_order=isnull("order_id"),
        null_item=isnull("item_id"),
        null_nmv=isnull("nmv"),
        null_status=isnull("order_status"),
        negative_nmv=expr("nmv < 0"),
        no_real_date=isnull("real_date_id"),
        future_date=col("real_date_id") > date_id(settings.run_day),
        late_row=is_late_arriving(SALE_DATE),
        unknown_item=expr("item_id IS NOT NULL AND known IS NULL"),
    )
    line_counts = sales.groupBy("order_item_id").agg(*group_aggs)
    duplicate_results = _aggregate_check_results(
        line_counts.withColumn("row_count", expr("row_count - 1")),
        repeated_row=expr("row_count > 0"),
    )
    order_results = _aggregate_check_results(
        sales.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *group_aggs,
            expr("min(customer_id) < max(customer_id) AS several_customers"),
            expr("min(real_date_id) < max(real_date_id) AS several_dates"),
        ),
        order_customers=col("several_customers"),
        order_dates=col("several_dates"),
    )
    report = (
        row_results.union(duplicate_results)
        .union(order_results)
        .agg(
            collect_list("tally").alias("tallies"),
            F.max("tally.bad_rows").alias("total_rows"),
        )
        .select("total_rows", inline("tallies"))
        .filter("check_name <> 'every_row'")
        .select("check_name", "bad_rows", "total_rows", "first_bad_id")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/input_quality_report"
    return publish_daily_partition(report, path, date_id(settings.run_day))


def _aggregate_check_results(groups: DataFrame, **checks: Column) -> DataFrame:
    """Return one result row per check.

    Each input row represents a group of `row_count` sales whose minimum id is `first_id`.
    """
    result_structs = [f"""struct(
            '{name}' AS check_name,
            coalesce(sum(if({name}, row_count, 0)), 0) AS bad_rows,
            min(if({name}, first_id, NULL)) AS first_bad_id)""" for name in checks]
    totals = groups.withColumns(checks).agg(
        expr(f"array({', '.join(result_structs)}) AS results")
    )
    return totals.select(explode("results").alias("tally"))


def sales_arrival_delays(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    wait_days: Sequence[int] = (0, 1, 3, 7, 14, 30, 90),
) -> DataFrame:
    """Count the completed order lines yet to arrive after each of `wait_days`, per sale month.

    This shows how incomplete a run is on its run day, and how long to wait before restating it.
    Completeness is overstated for recent months, whose late-arriving lines are still outstanding.
    """
    sales = get_completed_sales(
        Warehouse.open(spark, source).sales, settings, last=settings.run_day
    )
    missing_filter = "FILTER (WHERE delay > waited_days)"
    return (
        sales.groupBy(
            to_month_id("sale_date_id").alias("sale_month"),
            arrival_delay_days("sale_date_id").alias("delay"),
        )
        .agg(count("*").alias("lines"), sum_money().alias("nmv"))
        .withColumn("waited_days", explode(lit(sorted(set(wait_days)))))
        .groupBy("sale_month", "waited_days")
        .agg(
            F.sum("lines").alias("sale_rows"),
            expr(f"coalesce(sum(lines) {missing_filter}, 0) AS missing_rows"),
            coalesce_zero(expr(f"sum(nmv) {missing_filter}")).alias("missing_nmv"),
        )
        .withColumn("completeness", expr("1 - missing_rows / sale_rows"))
    )


def scope_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate sales by outcome: scored at level 1, or the first rule that excludes the row.

    Row counts and amounts reconcile with the sales table, explaining the gap between scored value
    and revenue. A row whose item is in several categories gets the best outcome among them.
    """
    warehouse = Warehouse.open(spark, source)
    (window,) = resolve_sales_windows(warehouse, settings, [settings.run_day])
    item_categories = (
        catalog.get_category_paths(warehouse.products)
        .groupBy("item_id")
        .agg(sort_array(collect_set("category_level1")).alias("categories"))
    )
    rejection_reason = (
        when(~col("order_status").eqNullSafe(settings.completed_status), "other_status")
        .when(~is_valid_date_id("sale_date_id"), "no_real_date")
        .when(~expr(sale_date_predicate(window.first, None)), "too_old")
        .when(~expr(sale_date_predicate(None, window.last)), "after_run_day")
        .when(isnull("categories"), "unknown_item")
        .when(size("categories") == 0, "no_category")
    )
    sales = warehouse.sales.withColumnRenamed(SALE_DATE, "sale_date_id")
    categorised_sales = CategorisedSales(
        sales, item_categories, ["customer_id"], "left"
    )

    def explode_valid_sales(df: DataFrame) -> DataFrame:
        return df.filter(rejection_reason.isNull()).withColumn(
            "category_level1", explode("categories")
        )

    # Wrap the join key in a struct to make the join null-safe for guests (null customer_id).
    buyer_key = struct("customer_id").alias("buyer")
    repeat_buyers = (
        compute_member_rfm_values(
            categorised_sales, LEVEL1.member, window, explode_valid_sales
        )
        .filter(col("order_count") >= settings.min_orders)
        .withColumn(
            "last_purchase", datediff(lit(window.day), date_id_to_date("last_date_id"))
        )
        .groupBy(buyer_key)
        .agg(
            collect_list("category_level1").alias("repeated"),
            expr(
                f"collect_list(if({build_scorable_condition(settings)}, category_level1, NULL)) AS scored"
            ),
        )
    )

    # Rows with the same customer and categories share an outcome, so aggregate before the join.
    outcome = """CASE
        WHEN arrays_overlap(categories, scored) THEN 'scored'
        WHEN arrays_overlap(categories, repeated) THEN 'inactive'
        ELSE 'too_few_orders' END"""
    return (
        categorised_sales.in_parts("customer_id", split_by="order_id")
        .withColumn("rejection", rejection_reason)
        .withColumn("categories", expr("if(rejection IS NULL, categories, NULL)"))
        .groupBy("customer_id", "part", "rejection", "categories")
        .agg(count("*").alias("sale_rows"), sum_money().alias("nmv"))
        .select("*", buyer_key)
        .repartition(categorised_sales.tasks, "buyer")
        .join(repeat_buyers.hint("merge"), "buyer", "left")
        .groupBy(expr(f"coalesce(rejection, {outcome}) AS outcome"))
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            countDistinct("customer_id").alias("customers"),
            sum_money().alias("nmv"),
        )
    )


def fanout_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how much join fan-out inflates each category's scored spend.

    Fan-out comes from items with several product rows. `nmv_once` is the actual sales value in the
    lookback window; `nmv_l1` and `nmv_hier` are the same sales as counted by level-1 and
    three-level scoring.
    """
    warehouse = Warehouse.open(spark, source)
    item_sales = (
        get_recent_sales(warehouse.sales, settings)
        .groupBy("item_id")
        .agg(count("*").alias("sale_rows"), sum_money().alias("nmv"))
    )
    level1_weights = catalog.level1_weights(warehouse.products).selectExpr(
        "item_id",
        "1 AS type_id",
        "category_level1 AS details_id",
        "weight AS level1_weight",
    )
    return (
        catalog.hierarchy_weights(warehouse.products)
        .join(level1_weights, ["item_id", *CATEGORY_KEY], "left")
        .join(item_sales, "item_id")
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            expr("sum(if(weight > 1, sale_rows, 0)) AS inflated_rows"),
            expr("count_if(weight > 1) AS inflated_items"),
            sum_money().alias("nmv_once"),
            sum_money(expr("nmv * level1_weight")).alias("nmv_l1"),
            sum_money(expr("nmv * weight")).alias("nmv_hier"),
        )
    )


def hierarchy_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List violations of the category hierarchy's tree structure, with the conflicting `variants`.

    `kind` is item_<level> for an item in several categories, <level>_parent for a category under
    several parents, and spelling_<level> for keys that differ only in case or trailing spaces.
    """
    item_id = col("product_item_id").cast("string")
    relations = {
        "leaf_parent": (col("leaf"), "category_level2"),
        "level2_parent": (col("category_level2"), "category_level1"),
    }
    for column in LEVELS.values():
        level = column.removeprefix("category_")
        relations[f"item_{level}"] = (item_id, column)
        relations[f"spelling_{level}"] = (normalize_key(column), column)
    relation_structs = [
        struct(
            lit(kind).alias("kind"),
            subject.alias("subject"),
            col(value).alias("variant"),
        )
        for kind, (subject, value) in relations.items()
    ]
    return (
        Warehouse.open(spark, source)
        .products.select(inline(array(*relation_structs)))
        .dropna()
        .distinct()
        .groupBy("kind", "subject")
        .agg(
            count("*").alias("variant_count"),
            sort_array(collect_list("variant")).alias("variants"),
        )
        .filter("variant_count > 1")
    )
