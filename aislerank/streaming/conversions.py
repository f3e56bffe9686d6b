"""Streaming conversion attribution for running campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from aislerank.campaigns.response import (
    RESPONSE_DAYS,
    get_eligible_contacts,
    attribute_purchases,
)
from aislerank.functions.dates import date_id_to_date
from aislerank.operators.lookup import Lookup
from aislerank.plans import catalog
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import Table
from aislerank.sources.warehouse import Warehouse
from aislerank.streaming.ledger import DeduplicationStore
from aislerank.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    Batch,
    StreamConfig,
    read_table_stream,
    run_stream,
)

CONTACT_DETAIL_COLUMNS = [
    "campaign_id",
    "is_control",
    "contact_day",
    "customer_id",
    "category_level1",
]
PURCHASE_KEY = ["order_item_id", "category_level1"]
PURCHASE_DETAIL_COLUMNS = ["nmv", "sale_day", "customer_id"]
MATCH_COLUMNS = [
    "contact_id",
    "order_item_id",
    "campaign_id",
    "customer_id",
    "is_control",
    "days_after",
    "nmv",
]


def stream_campaign_conversions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    stream_config: StreamConfig = DEFAULT_STREAM_CONFIG,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Append each attributed contact-purchase pair once both records have arrived.

    Control contacts are matched too, for comparison with the treatment group. Either side may
    arrive months late, so a stream-stream join would need unbounded state. Instead, each side has
    a Parquet store that deduplicates its rows and is joined with the other side's new rows. Only
    the month partitions within the attribution window of those rows are read.
    """
    warehouse = Warehouse.open(spark, source)
    job_dir = f"{resolve_output_folder(spark, output_dir)}/campaign_conversions"
    conversions_table = Table(spark, f"{job_dir}/conversions")
    contact_store = DeduplicationStore(
        spark,
        f"{job_dir}/contacts",
        _to_month_id("contact_day"),
        ["contact_id"],
        CONTACT_DETAIL_COLUMNS,
    )
    purchase_store = DeduplicationStore(
        spark,
        f"{job_dir}/purchases",
        _to_month_id("sale_day"),
        PURCHASE_KEY,
        PURCHASE_DETAIL_COLUMNS,
    )
    item_lookup = Lookup(
        catalog.get_categories_at_level(warehouse.products), ["item_id"]
    )

    contact_stream = read_table_stream(spark, source, "campaign_contact", stream_config)
    order_line_stream = read_table_stream(
        spark, source, "sales_order_item", stream_config
    ).filter(KNOWN_CUSTOMER)
    sale_stream = get_completed_sales(
        order_line_stream, settings, last=settings.window().last
    ).select(
        "order_item_id",
        "item_id",
        "nmv",
        date_id_to_date("sale_date_id").alias("sale_day"),
        "customer_id",
    )

    def ingest_new_contacts(batch_df: DataFrame, batch: Batch) -> DataFrame:
        contacts_df = batch_df.filter("contact_id IS NOT NULL").select(
            contact_stream.columns
        )
        new_df = contact_store.unseen(
            get_eligible_contacts(contacts_df, warehouse.table("campaign")), batch
        )
        contact_store.add(new_df, batch)
        return new_df

    def ingest_new_purchases(batch_df: DataFrame, batch: Batch) -> DataFrame:
        sales_df = batch_df.filter("order_item_id IS NOT NULL").select(
            sale_stream.columns
        )
        new_df = purchase_store.unseen(
            item_lookup.narrowed_to(sales_df).join(sales_df), batch
        )
        purchase_store.add(new_df, batch)
        return new_df

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        contacts_df, purchases_df = run_concurrently(
            spark,
            lambda: ingest_new_contacts(batch_df, batch),
            lambda: ingest_new_purchases(batch_df, batch),
        )
        matched_df = attribute_purchases(
            purchases_df, contacts_df, response_days
        ).select(*MATCH_COLUMNS)
        if not batch.is_first:
            contact_months = _get_months_in_window(
                purchases_df, "sale_day", -response_days, -1
            )
            purchase_months = _get_months_in_window(
                contacts_df, "contact_day", 1, response_days
            )
            prior_contacts_df = contact_store.earlier(contact_months, batch)
            prior_purchases_df = purchase_store.earlier(purchase_months, batch)
            for join_sides in (
                (purchases_df, prior_contacts_df),
                (prior_purchases_df, contacts_df),
            ):
                matched_df = matched_df.union(
                    attribute_purchases(*join_sides, response_days).select(
                        *MATCH_COLUMNS
                    )
                )
        batch.append(conversions_table, matched_df)

    combined_stream = contact_stream.unionByName(sale_stream, allowMissingColumns=True)
    job_params = [settings.window().last, settings.completed_status, response_days]
    run_stream(
        combined_stream,
        job_dir,
        stream_config,
        job_params,
        lambda df: df.distinct(),
        process_batch,
    )
    return conversions_table.read()


def _to_month_id(date_col: str) -> Column:
    return expr(f"year({date_col}) * 100 + month({date_col})")


def _get_months_in_window(
    df: DataFrame, date_col: str, start_offset: int, end_offset: int
) -> list[int]:
    """Return the month IDs spanning `start_offset` to `end_offset` days after each `date_col`."""
    window_expr = f"sequence(date_add({date_col}, {start_offset}), date_add({date_col}, {end_offset}))"
    dates_df = (
        df.select(date_col).distinct().selectExpr(f"explode({window_expr}) AS reached")
    )
    return [
        month
        for (month,) in dates_df.select(_to_month_id("reached")).distinct().collect()
    ]
