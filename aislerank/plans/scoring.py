"""Scoring pipeline: sales -> RFM values -> cut points -> labels -> segment ids.

All hierarchy levels and any number of run days share one shuffle of the sales. Rows are keyed by
`date_id` (the run day), the scheme's category columns and `customer_id`; guests (null
`customer_id`) are scored as a single customer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from aislerank.functions.dates import date_id, date_id_to_date
from aislerank.functions.labels import (
    LABEL_COLUMNS,
    METRICS,
    VALUE_COLUMNS,
    cut_columns,
    assign_label,
    segment_id,
)
from aislerank.functions.money import MONEY, sum_money
from aislerank.operators.lookup import lookup_join
from aislerank.operators.quantiles import Quantiles, exact_quantiles
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import get_completed_sales, sale_date_predicate
from aislerank.plans.summaries import CategorisedSales
from aislerank.session import run_concurrently
from aislerank.settings import SalesWindow, Settings
from aislerank.sources.warehouse import Warehouse

CutFinder = Callable[[DataFrame, Sequence[str], Sequence[Quantiles]], DataFrame]


@dataclass(frozen=True)
class ScoringScheme:
    """Configuration for one variant of RFM scoring.

    Attributes:
        name: short name, used for the output table and in logs.
        category: columns identifying the group within which customers are compared.
        placement: builds the item-to-category mapping from the product table, with an optional
            `weight` column.
        fixed_recency: whether recency is labelled by day bands instead of percentiles.
        distinct_lines: whether to deduplicate order lines by `order_item_id`.
        remembered: columns from the previous run to include in a snapshot.
        scope: SQL predicate on the category columns; see `only`.
    """

    name: str
    category: tuple[str, ...]
    placement: Callable[[DataFrame], DataFrame]
    fixed_recency: bool = False
    distinct_lines: bool = False
    remembered: tuple[str, ...] = ()
    scope: str = "true"

    def only(self, scope: str) -> ScoringScheme:
        """Return a copy of the scheme restricted to the categories matching `scope`.

        Results for those categories are unchanged, because cut points are computed per category.
        """
        return replace(self, scope=scope)

    @property
    def run_category(self) -> list[str]:
        """Key columns identifying a set of cut points."""
        return ["date_id", *self.category]

    @property
    def member(self) -> list[str]:
        """Key columns identifying a row within one run."""
        return [*self.category, "customer_id"]

    @property
    def columns(self) -> list[str]:
        """Columns of the scored output."""
        return [
            "date_id",
            *self.member,
            *VALUE_COLUMNS,
            *LABEL_COLUMNS,
            "rfm_category_id",
        ]

    def quantiles(self, settings: Settings) -> list[Quantiles]:
        """Return quantile specs for the metrics whose cut points depend on the data."""
        return [
            Quantiles(metric, column, getattr(settings, f"{metric}_percentiles"))
            for metric, column in METRICS.items()
            if not (metric == "recency" and self.fixed_recency)
        ]


LEVEL1 = ScoringScheme(
    name="l1",
    category=("category_level1",),
    placement=catalog.level1_weights,
    remembered=("rfm_category_id",),
)
HIERARCHY = ScoringScheme(
    name="hier",
    category=catalog.CATEGORY_KEY,
    placement=catalog.hierarchy_weights,
    fixed_recency=True,
    remembered=("rfm_category_id", *LABEL_COLUMNS),
)
CLEANED = ScoringScheme(
    name="cleaned",
    category=catalog.CATEGORY_KEY,
    placement=catalog.folded_categories,
    fixed_recency=True,
    distinct_lines=True,
)
WHOLE_BASE = ScoringScheme(
    name="whole_base", category=(), placement=catalog.known_items
)

LEVEL1_TYPE_ID = 0


def weighted(placed: DataFrame) -> DataFrame:
    """Multiply `nmv` by `weight` if the categorised sales have that column."""
    if "weight" not in placed.columns:
        return placed
    return placed.withColumn("nmv", expr("nmv * weight"))


def aggregate_rfm_by_window(
    sales: DataFrame, keys: Sequence[str], windows: Sequence[SalesWindow]
) -> DataFrame:
    """Aggregate recency, order count and spend per key for each window in which it has a sale.

    Rows include the window's `date_id` and `lookback_days`. Sales are pre-aggregated by order,
    which spreads a skewed customer across all tasks. Windows stay as columns through both
    aggregations and are only exploded at the end, so extra windows add no intermediate rows.
    """
    order_aggs, window_structs = [], []
    for i, window in enumerate(windows):
        in_window = sale_date_predicate(window.first, window.last)
        order_aggs += [
            expr(f"max(if({in_window}, sale_date_id, NULL)) AS last_{i}"),
            expr(f"sum(if({in_window}, nmv, NULL)) AS nmv_{i}"),
        ]
        window_structs.append(f"""struct(
                {date_id(window.day)} AS date_id,
                {(window.day - window.first).days} AS lookback_days,
                max(last_{i}) AS last_date_id,
                count(last_{i}, order_id) AS order_count,
                cast(sum(nmv_{i}) AS {MONEY}) AS nmv)""")
    return (
        sales.groupBy(*keys, "order_id")
        .agg(*order_aggs)
        .groupBy(*keys)
        .agg(expr(f"array({', '.join(window_structs)}) AS windows"))
        .selectExpr(*keys, "inline_outer(windows)")
        .filter("last_date_id IS NOT NULL")
        .withColumn(
            "last_purchase",
            datediff(date_id_to_date("date_id"), date_id_to_date("last_date_id")),
        )
    )


def compute_member_rfm_values(
    source: CategorisedSales,
    member_keys: Sequence[str],
    window: SalesWindow,
    preprocess: Callable[[DataFrame], DataFrame] = weighted,
) -> DataFrame:
    """Compute `last_date_id`, `order_count` and `nmv` for each member with a sale in the window.

    The sales are shuffled once, by customer. `preprocess` runs after that shuffle and returns the
    rows to aggregate.
    """
    categorised_sales = preprocess(source.in_parts("customer_id", split_by="order_id"))
    values = aggregate_rfm_by_window(
        categorised_sales, [*member_keys, "part"], [window]
    )
    if source.giants["customer_id"]:
        grouped_partials = values.repartition(source.tasks, *member_keys).groupBy(
            *member_keys
        )
        values = grouped_partials.agg(
            F.max("last_date_id").alias("last_date_id"),
            F.sum("order_count").alias("order_count"),
            sum_money().alias("nmv"),
        )
    return values.select(*member_keys, "last_date_id", "order_count", "nmv")


def customer_values(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    windows: Sequence[SalesWindow],
    predicate: str = "true",
) -> DataFrame:
    """Compute RFM values per customer and category with a sale, filtered by `predicate`.

    Skewed customers are salted by order, so their partial order counts can be summed. Other
    customers are filtered before the second, much smaller shuffle that merges the partial results.
    """
    end_dates = [window.last for window in windows]
    start = min(window.first for window in windows)
    end = None if None in end_dates else max(end_dates)
    sales = get_completed_sales(warehouse.sales, settings, start, end)
    item_categories = scheme.placement(warehouse.products).filter(scheme.scope)
    source = CategorisedSales(sales, item_categories, ["customer_id"])
    salted_sales = source.in_parts("customer_id", split_by="order_id")
    salted_keys = [*scheme.member, "part"]
    if scheme.distinct_lines:
        salted_sales = salted_sales.dropDuplicates([*salted_keys, "order_item_id"])
    values = aggregate_rfm_by_window(weighted(salted_sales), salted_keys, windows)
    if source.giants["customer_id"]:
        grouped_partials = values.filter(f"part IS NOT NULL OR ({predicate})").groupBy(
            "date_id", *scheme.member
        )
        values = grouped_partials.agg(
            F.min("last_purchase").alias("last_purchase"),
            F.sum("order_count").alias("order_count"),
            sum_money().alias("nmv"),
        )
    return values.filter(predicate).selectExpr(
        "date_id", *scheme.member, *VALUE_COLUMNS
    )


def build_scorable_condition(settings: Settings) -> str:
    """Return a SQL predicate matching the active repeat customers of a category."""
    return f"order_count >= {settings.min_orders} AND last_purchase < {settings.active_days}"


def stage_scorable_values(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    windows: Sequence[SalesWindow],
) -> DataFrame:
    """Stage the RFM values of scorable customers, as both cut points and labels read them."""
    return stage(
        customer_values(
            warehouse, scheme, settings, windows, build_scorable_condition(settings)
        )
    )


def resolve_sales_windows(
    warehouse: Warehouse, settings: Settings, days: Sequence[date]
) -> list[SalesWindow]:
    """Return the sales window of each run day, taking start dates from the warehouse calendar."""
    start_dates = warehouse.days_earlier(days, settings.lookback_days)
    return [settings.window(day, start) for day, start in zip(days, start_dates)]


def compute_run_values(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    days: Sequence[date] = (),
) -> DataFrame:
    """Compute and stage the scorable RFM values for `days`, defaulting to the run day."""
    windows = resolve_sales_windows(warehouse, settings, days or [settings.run_day])
    return stage_scorable_values(warehouse, scheme, settings, windows)


def compute_run_values_by_scheme(
    warehouse: Warehouse,
    settings: Settings,
    days: Sequence[date],
    type_ids: Sequence[int],
) -> dict[ScoringScheme, DataFrame]:
    """Run `compute_run_values` for `LEVEL1` and `HIERARCHY` in a single pass over the sales.

    Level-1 scoring is treated as an extra hierarchy level, `LEVEL1_TYPE_ID`. Only the levels in
    `type_ids` are computed.
    """

    def build_item_categories(products: DataFrame) -> DataFrame:
        level1_mapping = LEVEL1.placement(products).withColumnRenamed(
            "category_level1", "details_id"
        )
        tagged_mapping = level1_mapping.withColumn("type_id", lit(LEVEL1_TYPE_ID))
        return HIERARCHY.placement(products).unionByName(tagged_mapping)

    validate_inputs(warehouse)
    scope = f"type_id IN ({', '.join(map(str, type_ids))})"
    combined_scheme = replace(HIERARCHY, placement=build_item_categories, scope=scope)
    values = compute_run_values(warehouse, combined_scheme, settings, days)
    is_level1 = col("type_id") == LEVEL1_TYPE_ID
    level1_values = values.filter(is_level1).withColumnRenamed(
        "details_id", "category_level1"
    )
    return {LEVEL1: level1_values.drop("type_id"), HIERARCHY: values.filter(~is_level1)}


def validate_inputs(warehouse: Warehouse) -> None:
    """Fail fast on input errors that would otherwise surface hours into the job."""
    checks = [
        partial(warehouse.table, t)
        for t in ("sales_order_item", "dim_product", "dim_date")
    ]
    run_concurrently(warehouse.spark, lambda: warehouse.score_digits, *checks)


def add_rfm_labels(
    values: DataFrame,
    scheme: ScoringScheme,
    settings: Settings,
    find_cuts: CutFinder = exact_quantiles,
) -> DataFrame:
    """Add each category's cut points and the three RFM labels to staged scorable values."""
    cuts = find_cuts(values, scheme.run_category, scheme.quantiles(settings))
    thresholds = {metric: cut_columns(metric) for metric in METRICS}
    if scheme.fixed_recency:
        thresholds["recency"] = settings.recency_bands
    labels = {
        f"{metric}_id": assign_label(column, thresholds[metric])
        for metric, column in METRICS.items()
    }
    return lookup_join(values, cuts, scheme.run_category).withColumns(labels)


def score_values(
    warehouse: Warehouse,
    values: DataFrame,
    scheme: ScoringScheme,
    settings: Settings,
    find_cuts: CutFinder = exact_quantiles,
) -> DataFrame:
    """Add the RFM labels and the segment id, `rfm_category_id`, to staged scorable values."""
    segment = segment_id(warehouse.score_digits)
    labelled = add_rfm_labels(values, scheme, settings, find_cuts)
    return labelled.withColumn("rfm_category_id", segment).selectExpr(*scheme.columns)


def score(
    warehouse: Warehouse,
    scheme: ScoringScheme,
    settings: Settings,
    days: Sequence[date],
    find_cuts: CutFinder = exact_quantiles,
) -> DataFrame:
    """Score customers for each run day in `days`. The result is cheap to read more than once."""
    validate_inputs(warehouse)
    values = compute_run_values(warehouse, scheme, settings, days)
    return score_values(warehouse, values, scheme, settings, find_cuts)
