"""Reports on current RFM segments for the dashboard and campaign planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    struct,
)

from aislerank.functions.labels import (
    LABEL_COLUMNS,
    LABELS,
    METRICS,
    cut_columns,
    is_high_value,
)
from aislerank.functions.money import MONEY, SMALLEST_AMOUNT, sum_money
from aislerank.operators.cooccurrence import count_cooccurrences
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import top_n_per_group
from aislerank.plans import catalog
from aislerank.plans.catalog import CATEGORY_KEY, LEVELS
from aislerank.plans.runs import get_current_run, get_current_snapshot
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_recent_sales,
)
from aislerank.plans.scoring import (
    HIERARCHY,
    LEVEL1,
    WHOLE_BASE,
    compute_run_values,
    add_rfm_labels,
)
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse


def segment_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard table with each segment's size, orders, spend and newly scored customers.

    The table has one row per category (at any level) and segment. `customer_share` is the segment's
    share of its category's scored customers.
    """
    warehouse = Warehouse.open(spark, source)
    segments = (
        get_current_snapshot(warehouse, HIERARCHY, settings)
        .groupBy(*CATEGORY_KEY, "rfm_category_id")
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("orders"),
            sum_money().alias("nmv"),
            avg("last_purchase").alias("mean_last_purchase"),
            count_if(isnull("prev_rfm_category_id")).alias("newcomers"),
        )
        .withColumn(
            "customer_share",
            col("customers")
            / F.sum("customers").over(Window.partitionBy(*CATEGORY_KEY)),
        )
    )
    segment_cols = [column for column in segments.columns if column not in CATEGORY_KEY]
    enriched = segments.join(
        _get_most_common_category_names(warehouse.products), list(CATEGORY_KEY), "left"
    )
    summary = enriched.select(*CATEGORY_KEY, "category_name", *segment_cols)
    path = f"{resolve_output_folder(spark, output_dir)}/segment_summary"
    return publish(summary, path, view=settings.view("segment_summary"))


def _get_most_common_category_names(products: DataFrame) -> DataFrame:
    """Return the most frequent name for each category across product rows."""
    levels_sql = ", ".join(
        f"{type_id}, {key}, {key}_name" for type_id, key in LEVELS.items()
    )
    return (
        products.select(
            expr(f"stack({len(LEVELS)}, {levels_sql})").alias(*CATEGORY_KEY, "name")
        )
        .dropna()
        .groupBy(*CATEGORY_KEY, "name")
        .agg(count("*").alias("votes"))
        .groupBy(*CATEGORY_KEY)
        .agg(expr("min(struct(-votes, name)).name AS category_name"))
    )


def segment_top_items(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    items: int = 10,
) -> DataFrame:
    """Return the top items by distinct buyers in each level-1 segment, for use in campaigns.

    Ranking by buyers prevents one high-volume customer from dominating the list; spend breaks ties.
    """
    warehouse = Warehouse.open(spark, source)
    customer_segments, sales = run_concurrently(
        spark,
        lambda: get_current_run(warehouse, LEVEL1, settings).select(
            *LEVEL1.member, "rfm_category_id"
        ),
        lambda: join_categories_at_level(
            get_recent_sales(warehouse.sales, settings), warehouse.products
        ),
    )
    segment_keys = ["category_level1", "rfm_category_id"]
    item_sales = (
        lookup_join(sales, customer_segments, LEVEL1.member)
        .groupBy(*segment_keys, "item_id")
        .agg(countDistinct("customer_id").alias("buyers"), sum_money().alias("nmv"))
    )
    top_items = top_n_per_group(
        item_sales,
        segment_keys,
        [desc("buyers"), desc_nulls_last("nmv"), "item_id"],
        items,
    )
    return top_items.select(*segment_keys, "place", "item_id", "buyers", "nmv")


def next_label_gap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each scored customer's gap to the next label and days left in their recency band.

    `orders_needed` and `nmv_needed` use the current thresholds and are null at the top label. In the
    last recency band, `days_left` is the number of days until the customer is no longer scored.
    """
    values = compute_run_values(Warehouse.open(spark, source), HIERARCHY, settings)

    def build_upper_bound_sql(metric: str, thresholds: list) -> str:
        branches = " ".join(
            f"WHEN {label} THEN {threshold}"
            for label, threshold in zip(LABELS, thresholds)
        )
        return f"CASE {metric}_id {branches} END"

    max_orders = build_upper_bound_sql("frequency", cut_columns("frequency"))
    max_spend = build_upper_bound_sql("monetary", cut_columns("monetary"))
    max_days = build_upper_bound_sql(
        "recency", [*settings.recency_bands, settings.active_days - 1]
    )
    return (
        add_rfm_labels(values, HIERARCHY, settings)
        .filter(KNOWN_CUSTOMER)
        .selectExpr(
            *HIERARCHY.member,
            *LABEL_COLUMNS,
            f"{max_orders} - order_count + 1 AS orders_needed",
            f"cast({max_spend} - nmv + {SMALLEST_AMOUNT} AS {MONEY}) AS nmv_needed",
            f"{max_days} - last_purchase + 1 AS days_left",
        )
    )


def leaf_segment_fallback(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign a segment to every buyer of a leaf category, falling back to parent categories.

    Most buyers order from a leaf only once and are not scored there. They fall back to their level-2
    segment, then their level-1 segment, then null. The `source_` columns identify the category used.
    """
    warehouse = Warehouse.open(spark, source)
    category_paths = catalog.get_category_paths(warehouse.products).filter(
        "leaf IS NOT NULL"
    )
    sales = get_recent_sales(warehouse.sales, settings).filter(KNOWN_CUSTOMER)
    scores, categorised_sales = run_concurrently(
        spark,
        lambda: get_current_run(warehouse, HIERARCHY, settings),
        lambda: lookup_join(sales, category_paths, ["item_id"]),
    )
    candidate_sql = "struct(-type_id AS depth, details_id, rfm_category_id)"
    return (
        categorised_sales.select("customer_id", *LEVELS.values())
        .distinct()
        .select("customer_id", "leaf", catalog.explode_levels())
        .join(
            scores.select(*HIERARCHY.member, "rfm_category_id"),
            HIERARCHY.member,
            "left",
        )
        .groupBy("customer_id", "leaf")
        .agg(expr(f"min(if(rfm_category_id IS NULL, NULL, {candidate_sql})) AS chosen"))
        .selectExpr(
            "customer_id",
            "leaf",
            "-chosen.depth AS source_type_id",
            "chosen.details_id AS source_details_id",
            "chosen.rfm_category_id",
        )
    )


def category_vs_whole_base(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per level-1 category, the customers whose category scores match their overall scores.

    `high_category_only` counts high-value customers that overall scoring alone would miss, and
    `high_overall_only` counts those it would incorrectly target for this category.
    """
    warehouse = Warehouse.open(spark, source)
    score_struct = struct(
        "rfm_category_id", *LABEL_COLUMNS, is_high_value().alias("high")
    )
    category_scores, overall_scores = run_concurrently(
        spark,
        lambda: get_current_run(warehouse, LEVEL1, settings),
        lambda: get_current_run(warehouse, WHOLE_BASE, settings),
    )
    count_conditions = {
        "same_segment": "here.rfm_category_id = overall.rfm_category_id",
        **{
            f"same_{metric}": f"here.{metric}_id = overall.{metric}_id"
            for metric in METRICS
        },
        "high_both": "here.high AND overall.high",
        "high_category_only": "here.high AND NOT overall.high",
        "high_overall_only": "overall.high AND NOT here.high",
    }
    return (
        category_scores.select(*LEVEL1.member, score_struct.alias("here"))
        .join(
            overall_scores.select("customer_id", score_struct.alias("overall")),
            "customer_id",
        )
        .groupBy("category_level1")
        .agg(
            count("*").alias("customers"),
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ],
        )
    )


def high_value_overlap(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find pairs of categories at the same level that share high-value customers.

    A high `jaccard` means that campaigns for the two categories reach the same customers and should
    be combined or staggered.
    """
    high_value = get_current_run(
        Warehouse.open(spark, source), HIERARCHY, settings
    ).filter(is_high_value())
    customer_counts = high_value.groupBy(*CATEGORY_KEY).count()
    category_list = collect_list("details_id").alias("strongholds")
    customer_categories = high_value.groupBy("type_id", "customer_id").agg(
        category_list
    )
    return (
        count_cooccurrences(customer_categories, "strongholds", keys=["type_id"])
        .toDF("type_id", "details_a", "details_b", "shared_customers")
        .join(
            customer_counts.toDF("type_id", "details_a", "customers_a"),
            ["type_id", "details_a"],
        )
        .join(
            customer_counts.toDF("type_id", "details_b", "customers_b"),
            ["type_id", "details_b"],
        )
        .selectExpr(
            "type_id",
            "details_a",
            "details_b",
            "customers_a",
            "customers_b",
            "shared_customers",
            "shared_customers / (customers_a + customers_b - shared_customers) AS jaccard",
        )
    )
