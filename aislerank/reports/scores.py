"""Standalone reports for the intermediate steps and variants of RFM scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, datediff, expr, lit

from aislerank.functions.dates import date_id_to_date
from aislerank.functions.labels import LABEL_COLUMNS, VALUE_COLUMNS, cut_columns
from aislerank.functions.money import MONEY, sum_money
from aislerank.operators.lookup import lookup_join
from aislerank.operators.quantiles import exact_quantiles, sketched_quantiles
from aislerank.plans import catalog
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales, get_recent_sales
from aislerank.plans.scoring import (
    CLEANED,
    HIERARCHY,
    LEVEL1,
    ScoringScheme,
    customer_values,
    build_scorable_condition,
    resolve_sales_windows,
    compute_run_values,
    stage_scorable_values,
    score,
    add_rfm_labels,
)
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse


def product_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's categories at all levels and its amount `weight` in three-level scoring.

    A weight above 1 indicates that the item's product rows need cleaning.
    """
    return catalog.hierarchy_weights(Warehouse.open(spark, source).products)


def sales_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sales in scope for a run: completed sales of catalogued items within the lookback."""
    warehouse = Warehouse.open(spark, source)
    (window,) = resolve_sales_windows(warehouse, settings, [settings.run_day])
    sales = get_completed_sales(warehouse.sales, settings, window.first, window.last)
    in_scope = lookup_join(
        sales, catalog.known_items(warehouse.products), ["item_id"], "left_semi"
    )
    return in_scope.select(sales.columns).drop("order_status", "loaded_at")


def rfm_values_l1(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return days since last purchase, order count and spend for customers scored at level 1."""
    return _values(Warehouse.open(spark, source), LEVEL1, settings)


def rfm_values_hier(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return days since last purchase, order count and spend for customers scored at any level."""
    return _values(Warehouse.open(spark, source), HIERARCHY, settings)


def _values(
    warehouse: Warehouse, scheme: ScoringScheme, settings: Settings
) -> DataFrame:
    windows = [settings.window()]
    is_scorable = build_scorable_condition(settings)
    return customer_values(warehouse, scheme, settings, windows, is_scorable).drop(
        "date_id"
    )


def rfm_labels_l1(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return level-1 RFM values and labels, for testing thresholds without persisting a run."""
    return _build_labels_report(Warehouse.open(spark, source), LEVEL1, settings)


def rfm_labels_hier(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return RFM values and labels at all levels, for testing thresholds without persisting a run."""
    return _build_labels_report(Warehouse.open(spark, source), HIERARCHY, settings)


def _build_labels_report(
    warehouse: Warehouse, scheme: ScoringScheme, settings: Settings
) -> DataFrame:
    labelled = add_rfm_labels(
        compute_run_values(warehouse, scheme, settings), scheme, settings
    )
    return labelled.select(*scheme.member, *VALUE_COLUMNS, *LABEL_COLUMNS)


def rfm_values_rollup(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every customer's RFM values, both overall (`type_id` 0) and at all three levels.

    Unlike scoring, this includes one-time and inactive buyers and never double-counts amounts, so
    it is suitable as a base table for downstream analysis. The output is partitioned by level.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_recent_sales(warehouse.sales, settings)
    run_day = lit(settings.run_day)

    def aggregate_customer_sales(df: DataFrame) -> DataFrame:
        return (
            df.select("*", catalog.explode_categories_with_overall())
            .groupBy(*CATEGORY_KEY, "customer_id")
            .agg(
                F.max("sale_date_id").alias("last_date_id"),
                F.min("sale_date_id").alias("first_date_id"),
                countDistinct("order_id").alias("order_count"),
                count("*").alias("sale_rows"),
                sum_money().alias("nmv"),
            )
        )

    item_categories = catalog.collect_item_categories(warehouse.products)
    values = aggregate_sales_by_key(
        "customer_id", sales, item_categories, aggregate_customer_sales, "left"
    ).select(
        *CATEGORY_KEY,
        "customer_id",
        datediff(run_day, date_id_to_date("last_date_id")).alias("last_purchase"),
        datediff(run_day, date_id_to_date("first_date_id")).alias("first_purchase"),
        "order_count",
        "sale_rows",
        "nmv",
    )
    return publish(
        values,
        f"{resolve_output_folder(spark, output_dir)}/rfm_values_rollup",
        "type_id",
    )


def rfm_cuts_l1(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the twelve exact label thresholds and the customer count for each level-1 category."""
    return _build_thresholds_report(Warehouse.open(spark, source), LEVEL1, settings)


def rfm_cuts_hier(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the eight exact frequency and monetary thresholds per category at all three levels.

    `collapsed` flags categories where two thresholds are equal, so one label is never assigned.
    """
    tie_conditions = [
        f"{lower} = {upper}"
        for metric in ("frequency", "monetary")
        for lower, upper in zip(cut_columns(metric), cut_columns(metric)[1:])
    ]
    thresholds = _build_thresholds_report(
        Warehouse.open(spark, source), HIERARCHY, settings
    )
    return thresholds.withColumn(
        "collapsed", expr(f"coalesce({' OR '.join(tie_conditions)}, false)")
    )


def _build_thresholds_report(
    warehouse: Warehouse, scheme: ScoringScheme, settings: Settings
) -> DataFrame:
    values = stage_scorable_values(warehouse, scheme, settings, [settings.window()])
    customer_counts = values.groupBy(*scheme.category).agg(
        count("*").alias("customers")
    )
    thresholds = exact_quantiles(values, scheme.category, scheme.quantiles(settings))
    return customer_counts.join(thresholds, list(scheme.category))


def rfm_cuts_approx(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate level-1 thresholds with quantile sketches, one row per category, metric and threshold.

    Each estimate is an observed customer value. Its rank differs from the exact threshold's by at
    most `rank_error` times the category's customer count.
    """
    values = stage_scorable_values(
        Warehouse.open(spark, source), LEVEL1, settings, [settings.window()]
    )
    quantile_specs = LEVEL1.quantiles(settings)
    count_aggs = [count(spec.column).alias(spec.name) for spec in quantile_specs]
    struct_exprs = [
        f"struct('{spec.name}' AS metric, {cut_number} AS cut_number, {spec.name} AS value_count,"
        f" cast({cut_col} AS {MONEY}) AS cut_value)"
        for spec in quantile_specs
        for cut_number, cut_col in enumerate(spec.cuts(), start=1)
    ]
    return (
        sketched_quantiles(values, LEVEL1.category, quantile_specs, rank_error)
        .join(values.groupBy("category_level1").agg(*count_aggs), "category_level1")
        .selectExpr("category_level1", f"inline(array({', '.join(struct_exprs)}))")
    )


def rfm_labels_approx(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    rank_error: float = 0.005,
) -> DataFrame:
    """Run three-level scoring with approximate thresholds, which take two passes at any data size.

    RFM values and recency labels are exact. Only customers whose percentile rank is within
    `rank_error` of a threshold can receive an adjacent frequency or monetary label.
    """
    quantile_fn = partial(sketched_quantiles, rank_error=rank_error)
    warehouse = Warehouse.open(spark, source)
    return score(warehouse, HIERARCHY, settings, [settings.run_day], quantile_fn).drop(
        "date_id"
    )


def rfm_scores_cleaned(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run three-level scoring on cleaned input.

    Deduplicates resent order lines, excludes guests, normalises case and trailing spaces in category
    keys, and prevents an item's extra product rows from multiplying its amounts.
    """
    warehouse = Warehouse.open(spark, source)
    filtered_warehouse = warehouse.with_table(
        "sales_order_item", warehouse.sales.filter(KNOWN_CUSTOMER)
    )
    return score(filtered_warehouse, CLEANED, settings, [settings.run_day]).drop(
        "date_id"
    )
