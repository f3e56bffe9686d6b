"""Per-customer spend upgrades and lapse alerts, revised as late sales arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, min_by, when

from aislerank.functions.dates import to_date_id
from aislerank.functions.labels import LABELS, cut_columns
from aislerank.functions.money import MONEY, coalesce_zero
from aislerank.operators.lookup import Lookup
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales, purchase_days
from aislerank.plans.scoring import LEVEL1, compute_run_values, add_rfm_labels
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.keyed import KeyedTable
from aislerank.sources.warehouse import Warehouse
from aislerank.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamConfig,
    read_table_stream,
    run_stream,
)


def stream_spend_upgrades(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Record the date on which new purchases first move a customer to a higher monetary label.

    The customers, baseline spend and cutoffs come from the previous level-1 run and are stored when
    the job first starts. Changing the run day or thresholds causes a full rebuild. Each batch
    recomputes the triggers of affected customers, so a late sale can move a trigger to an earlier
    date and a late refund can retract it.
    """
    warehouse = Warehouse.open(spark, source)
    folder = f"{resolve_output_folder(spark, output_dir)}/spend_upgrades"
    members = KeyedTable(spark, f"{folder}/members", LEVEL1.member)
    daily_keys = [*LEVEL1.member, "sale_date_id"]
    daily_spend = KeyedTable(
        spark, f"{folder}/daily_spend", daily_keys, cluster_by="customer_id"
    )
    triggers = KeyedTable(spark, f"{folder}/triggers", LEVEL1.member)
    category_lookup = Lookup(
        catalog.get_categories_at_level(warehouse.products), ["item_id"]
    )

    def process_batch(sales: DataFrame, batch: Batch) -> None:
        if batch.is_first and not batch.is_in(members):
            rfm_values = compute_run_values(
                warehouse, LEVEL1, settings, [settings.previous_day]
            )
            baseline = add_rfm_labels(rfm_values, LEVEL1, settings).dropna(
                subset=["customer_id", "nmv"]
            )
            baseline_columns = [
                *LEVEL1.member,
                "nmv",
                "monetary_id",
                *cut_columns("monetary"),
            ]
            batch.merge(members, baseline.select(*baseline_columns))
        categorised = category_lookup.narrowed_to(sales).join(sales)
        batch.accumulate(
            daily_spend, categorised, F.sum("spent").cast(MONEY).alias("spent")
        )
        affected_members = stage(members.rows_for(categorised))
        member_spend = affected_members.join(
            daily_spend.rows_for(affected_members, LEVEL1.member), LEVEL1.member
        )
        batch.merge(
            triggers, _find_label_upgrades(member_spend), removed=affected_members
        )

    def select_sales_after_baseline(order_items: DataFrame) -> DataFrame:
        sales = get_completed_sales(
            order_items, settings, first=settings.previous_day + timedelta(days=1)
        )
        return sales.selectExpr(
            "customer_id", "item_id", "sale_date_id", "nmv AS spent"
        )

    stream = read_table_stream(spark, source, "sales_order_item", pace).filter(
        KNOWN_CUSTOMER
    )
    state_settings = [settings.previous_day, settings.scoring_rules]
    run_stream(
        stream, folder, pace, state_settings, select_sales_after_baseline, process_batch
    )
    return triggers.read()


def _find_label_upgrades(member_spend: DataFrame) -> DataFrame:
    """Find the first date each member's cumulative spend exceeds each higher label's cutoff."""
    cumulative_spend = F.sum("spent").over(
        Window.partitionBy(*LEVEL1.member).orderBy("sale_date_id")
    )
    label_cutoffs = [
        f"{label}, {cutoff}"
        for label, cutoff in zip(LABELS[1:], cut_columns("monetary"))
    ]
    return (
        member_spend.withColumn(
            "total_nmv", (col("nmv") + coalesce_zero(cumulative_spend)).cast(MONEY)
        )
        .selectExpr(
            "*",
            f"stack({len(label_cutoffs)}, {', '.join(label_cutoffs)}) AS (reached_label, cut)",
        )
        .filter("reached_label > monetary_id AND total_nmv > cut")
        .groupBy(*LEVEL1.member, "reached_label")
        .agg(
            F.min("sale_date_id").alias("date_id"),
            min_by("total_nmv", "sale_date_id").alias("total_nmv"),
        )
    )


def stream_lapse_alerts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain purchase sessions per customer and level-1 category, with lapse and return dates.

    A session ends after an inactivity gap longer than the last recency band. `lapsed_date_id` is
    the date the customer entered the worst band, or null if that is after the run day.
    `returned_date_id` is the date of their next purchase. A late sale can extend or merge sessions.
    When restarted with a different run day, the job first recomputes customers with a lapse or a
    sale between the two run days, so that customers with no new sales also get alerts.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/lapse_alerts"
    purchase_history = KeyedTable(spark, f"{folder}/purchase_days", LEVEL1.member)
    sessions = KeyedTable(spark, f"{folder}/spells", LEVEL1.member)
    category_lookup = Lookup(
        catalog.get_categories_at_level(Warehouse.open(spark, source).products),
        ["item_id"],
    )
    run_day = str(settings.run_day)
    max_gap_days = settings.recency_bands[-1]

    stored_run_day = sessions.head().tags.get("run_day", run_day)
    if stored_run_day != run_day:
        start_date, end_date = (
            f"DATE '{day}'" for day in sorted([stored_run_day, run_day])
        )
        event_dates = f"days || transform(days, day -> day + {max_gap_days + 1})"
        needs_refresh = (
            f"exists({event_dates}, day -> day > {start_date} AND day <= {end_date})"
        )
        affected_members = stage(purchase_history.read().filter(needs_refresh))
        sessions.merge(
            _sessionise_purchases(affected_members, settings),
            removed=affected_members,
            run_day=run_day,
        )

    def process_batch(sales: DataFrame, batch: Batch) -> None:
        purchases = stage(
            purchase_days(
                category_lookup.narrowed_to(sales).join(sales), LEVEL1.category
            )
        )
        distinct_days = (
            "sort_array(array_distinct(flatten(collect_list(days)))) AS days"
        )
        batch.accumulate(purchase_history, purchases, expr(distinct_days))
        batch.merge(
            sessions,
            _sessionise_purchases(purchase_history.rows_for(purchases), settings),
            run_day=run_day,
        )

    def select_completed_sales(order_items: DataFrame) -> DataFrame:
        return get_completed_sales(order_items, settings).select(
            "customer_id", "item_id", "sale_date_id"
        )

    stream = read_table_stream(spark, source, "sales_order_item", pace)
    run_stream(
        stream,
        folder,
        pace,
        [settings.completed_status, max_gap_days],
        select_completed_sales,
        process_batch,
    )
    return sessions.read()


def _sessionise_purchases(customers: DataFrame, settings: Settings) -> DataFrame:
    """Split each row's sorted purchase `days`, up to the run day, into sessions by inactivity gap."""
    max_gap_days = settings.recency_bands[-1]
    run_day = f"DATE '{settings.run_day}'"
    is_session_start = (
        f"i -> coalesce(datediff(days[i], get(days, i - 1)) > {max_gap_days}, true)"
    )
    lapse_date = date_add("last_day", max_gap_days + 1)
    return (
        customers.filter(f"days[0] <= {run_day}")
        .withColumn("days", expr(f"filter(days, day -> day <= {run_day})"))
        .withColumn(
            "starts", expr(f"filter(sequence(0, size(days) - 1), {is_session_start})")
        )
        .selectExpr("*", "posexplode_outer(starts) AS (nth, start)")
        .withColumn("stop", expr("coalesce(get(starts, nth + 1), size(days))"))
        .withColumn("last_day", expr("days[stop - 1]"))
        .select(
            *LEVEL1.member,
            to_date_id(expr("days[start]")).alias("first_date_id"),
            to_date_id("last_day").alias("last_date_id"),
            expr("bigint(stop - start) AS purchase_days"),
            when(lapse_date <= expr(run_day), to_date_id(lapse_date)).alias(
                "lapsed_date_id"
            ),
            to_date_id(expr("get(days, stop)")).alias("returned_date_id"),
        )
    )
