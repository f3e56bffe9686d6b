"""Reports on segment migration, drift between runs, and how well segments predict purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    date_sub,
    expr,
    inline,
    least,
    lit,
    struct,
    trunc,
    try_divide,
)

from aislerank.functions.dates import (
    date_id,
    month_ends_before,
    to_date_id,
    date_id_to_date,
)
from aislerank.functions.labels import (
    LABEL_COLUMNS,
    LABELS,
    METRICS,
    cut_columns,
    assign_label,
)
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.quantiles import exact_quantiles
from aislerank.operators.staging import stage
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.runs import (
    get_segment_transitions,
    filter_by_run_day,
    load_or_score_runs,
)
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_completed_sales,
    get_spend_since_previous_run,
)
from aislerank.plans.scoring import (
    HIERARCHY,
    LEVEL1,
    resolve_sales_windows,
    customer_values,
    build_scorable_condition,
    compute_run_values,
    score_values,
)
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse

# Added to every label's count in the stability index to avoid log(0) for empty labels.
SMOOTHING = 0.5


def segment_migration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate segment transitions from the previous run to the current one, per category.

    A null `from_segment` means the customer entered the scored base, and a null `to_segment` that
    they left it. `from_share` is the transition's share of all customers with the same category and
    `from_segment`.
    """
    from_segment_window = Window.partitionBy(*CATEGORY_KEY, "from_segment")
    return (
        get_segment_transitions(
            Warehouse.open(spark, source), HIERARCHY, settings, as_published=True
        )
        .withColumnsRenamed(
            {"old_segment": "from_segment", "new_segment": "to_segment"}
        )
        .groupBy(*CATEGORY_KEY, "from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            (count("*") / F.sum(count("*")).over(from_segment_window)).alias(
                "from_share"
            ),
            sum_money(coalesce_zero("new_nmv") - coalesce_zero("old_nmv")).alias(
                "nmv_change"
            ),
        )
    )


def dropped_customers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List customers scored in a level-1 category in the previous run but not the current one.

    Snapshots omit these customers. `reason` is 'inactive' if their last purchase is too old, or
    'too_few_orders' if earlier orders aged out of the lookback window. `scored_elsewhere` indicates
    whether they are still scored in another category.
    """
    warehouse = Warehouse.open(spark, source)
    windows = resolve_sales_windows(warehouse, settings, settings.last_two_days)
    values = stage(customer_values(warehouse, LEVEL1, settings, windows))
    previous_values, current_values = (
        filter_by_run_day(values, day) for day in settings.last_two_days
    )
    is_scorable = build_scorable_condition(settings)
    previous_scores = score_values(
        warehouse, previous_values.filter(is_scorable), LEVEL1, settings
    ).selectExpr(
        *LEVEL1.member, "rfm_category_id AS prev_rfm_category_id", "nmv AS prev_nmv"
    )
    scored_customers = (
        current_values.filter(is_scorable)
        .selectExpr("customer_id", "true AS remains")
        .distinct()
    )
    return (
        previous_scores.filter(KNOWN_CUSTOMER)
        .join(current_values, LEVEL1.member, "left")
        .filter(f"NOT coalesce({is_scorable}, false)")
        .join(scored_customers, "customer_id", "left")
        .selectExpr(
            *previous_scores.columns,
            "last_purchase",
            "order_count",
            f"if(last_purchase < {settings.active_days}, 'too_few_orders', 'inactive') AS reason",
            "remains IS NOT NULL AS scored_elsewhere",
        )
    )


def frozen_cut_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure population drift per level-1 category, which recomputed percentiles would hide.

    Current values are labelled with the previous run's (frozen) cut points. `relabelled` counts the
    customers whose frozen and current labels differ. `stability_index` is the population stability
    index (PSI) between the previous and frozen labels: 0 for no shift, above 0.25 for a large one.
    """
    values = compute_run_values(
        Warehouse.open(spark, source), LEVEL1, settings, settings.last_two_days
    )
    cuts = Lookup(
        exact_quantiles(values, LEVEL1.run_category, LEVEL1.quantiles(settings)),
        LEVEL1.run_category,
    )
    labels = [
        assign_label(column, cut_columns(metric)) for metric, column in METRICS.items()
    ]
    labelled = cuts.join(values).withColumns(dict(zip(LABEL_COLUMNS, labels)))
    frozen_cuts = filter_by_run_day(cuts.frame, settings.previous_day).drop("date_id")
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(column).alias("own"),
            frozen_label.alias("frozen"),
        )
        for metric, column, frozen_label in zip(METRICS, LABEL_COLUMNS, labels)
    ]

    is_current_run = f"date_id = {date_id(settings.run_day)}"
    psi_terms = []
    for label in LABELS:
        old_share, new_share = (
            f"(count_if({run_filter} AND frozen = {label}) + {SMOOTHING}D)"
            f" / (count_if({run_filter}) + {SMOOTHING * len(LABELS)}D)"
            for run_filter in (f"NOT {is_current_run}", is_current_run)
        )
        psi_terms.append(
            f"({new_share} - {old_share}) * ln(({new_share}) / ({old_share}))"
        )
    return (
        lookup_join(
            labelled.select(*values.columns, *LABEL_COLUMNS),
            frozen_cuts,
            LEVEL1.category,
        )
        .select(*LEVEL1.run_category, inline(array(*metric_structs)))
        .groupBy("category_level1", "metric")
        .agg(
            expr(f"count_if(NOT {is_current_run}) AS old_customers"),
            expr(f"count_if({is_current_run}) AS new_customers"),
            expr("count_if(own <> frozen) AS relabelled"),
            expr(" + ".join(psi_terms)).alias("stability_index"),
        )
        .filter("new_customers > 0")
    )


def segment_backtest(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the previous run's segments against their in-category purchases up to the run day.

    `lift` is the segment's purchase rate relative to the whole category's. If it does not increase
    with the segment's score digits, the segmentation has little predictive power in that category.
    """
    warehouse = Warehouse.open(spark, source)
    previous_scores, subsequent_spend = run_concurrently(
        spark,
        lambda: load_or_score_runs(
            warehouse, HIERARCHY, settings, [settings.previous_day]
        ),
        lambda: get_spend_since_previous_run(
            warehouse.sales, warehouse.products, settings
        ),
    )
    category_window = Window.partitionBy(*CATEGORY_KEY)
    category_rate = F.sum("buyers").over(category_window) / F.sum("customers").over(
        category_window
    )
    return (
        previous_scores.filter(KNOWN_CUSTOMER)
        .join(subsequent_spend, HIERARCHY.member, "left")
        .groupBy(*CATEGORY_KEY, "rfm_category_id")
        .agg(
            count("*").alias("customers"),
            count("later_nmv").alias("buyers"),
            coalesce_zero(sum_money("later_nmv")).alias("later_nmv"),
        )
        .withColumn("buy_rate", expr("buyers / customers"))
        .withColumn("lift", try_divide("buy_rate", category_rate))
    )


def sales_by_segment_asof(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 12,
) -> DataFrame:
    """Aggregate sales by the customer's level-1 segment as of the month end before each sale.

    Grouping by the current segment would bias results towards the top segments, since the same
    sales determined the segment. A null segment covers guests and customers not scored at the time.
    The month end is derived from the sale date, so the as-of join reduces to an equi-join.
    """
    warehouse = Warehouse.open(spark, source)
    days = month_ends_before(settings.run_day, months)
    completed_sales = get_completed_sales(
        warehouse.sales, settings, days[0] + timedelta(days=1), settings.window().last
    )
    runs, sales = run_concurrently(
        spark,
        lambda: load_or_score_runs(warehouse, LEVEL1, settings, days),
        lambda: join_categories_at_level(completed_sales, warehouse.products),
    )
    month_end = least(
        date_sub(trunc(date_id_to_date("sale_date_id"), "month"), 1), lit(days[-1])
    )
    sales_with_run_date = sales.withColumn("run_day", month_end).withColumn(
        "run_date_id", to_date_id("run_day")
    )
    segment_history = runs.selectExpr(
        "date_id AS run_date_id", *LEVEL1.member, "rfm_category_id"
    )
    return (
        lookup_join(
            sales_with_run_date,
            segment_history,
            ["run_date_id", *LEVEL1.member],
            "left",
        )
        .groupBy("run_date_id", "category_level1", "rfm_category_id")
        .agg(
            count("*").alias("sale_rows"),
            countDistinct("order_id").alias("orders"),
            countDistinct("customer_id").alias("customers"),
            sum_money().alias("nmv"),
        )
    )
