"""Streaming ingestion of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from aislerank.functions.dates import (
    is_valid_date_id,
    date_id_to_date_or_null,
    to_month_id,
)
from aislerank.operators.lookup import Lookup
from aislerank.plans import catalog
from aislerank.plans.sales import SALE_DATE
from aislerank.session import run_concurrently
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


def stream_sales_ingest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    stream_config: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Ingest each order line exactly once into a month-partitioned table or a quarantine table.

    Lines that cannot be scored because of an invalid date or an unknown item are quarantined.
    Duplicates are dropped however late they arrive. Returns the union of both tables with each
    line's validation result in `verdict`.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/sales_ingest"
    accepted_table = Table(spark, f"{job_dir}/accepted", partition_by="sale_month")
    quarantine_table = Table(spark, f"{job_dir}/quarantine")
    sale_month = when(is_valid_date_id(SALE_DATE), to_month_id(SALE_DATE)).otherwise(0)
    dedup_store = DeduplicationStore(
        spark, f"{job_dir}/seen_lines", sale_month, ["order_item_id"]
    )
    known_items_df = catalog.known_items(Warehouse.open(spark, source).products)
    item_lookup = Lookup(known_items_df.withColumn("known", lit(True)), ["item_id"])
    validation_status = (
        when(isnull("sale_date"), "no_real_date")
        .when(isnull("known"), "unknown_item")
        .otherwise("accepted")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_df = dedup_store.unseen(batch_df, batch)
        parsed_df = new_df.withColumn("sale_date", date_id_to_date_or_null(SALE_DATE))
        joined_df = item_lookup.narrowed_to(new_df).join(parsed_df, "left")
        validated_df = joined_df.select(
            *parsed_df.columns, validation_status.alias("verdict")
        )
        accepted_df = (
            validated_df.filter("verdict = 'accepted'")
            .withColumn("sale_month", sale_month)
            .hint("rebalance", "sale_month")
        )
        run_concurrently(
            spark,
            lambda: batch.append(accepted_table, accepted_df),
            lambda: batch.append(
                quarantine_table, validated_df.filter("verdict <> 'accepted'")
            ),
            lambda: dedup_store.add(new_df, batch),
        )

    order_line_stream = read_table_stream(
        spark, source, "sales_order_item", stream_config
    )
    run_stream(
        order_line_stream,
        job_dir,
        stream_config,
        [],
        lambda df: df.distinct(),
        process_batch,
    )
    return accepted_table.read().drop("sale_month").unionByName(quarantine_table.read())
