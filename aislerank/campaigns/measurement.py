"""Campaign measurement: incremental lift and last-touch attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, expr, struct

from aislerank.campaigns.response import (
    RESPONSE_DAYS,
    get_campaign_members,
    get_eligible_contacts,
    get_contacts_and_purchases,
    attribute_purchases,
)
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse


def campaign_lift(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Compare each campaign's treatment group with its control group.

    `lift` is the difference between their conversion rates in the promoted category. `extra_nmv`
    is the treatment group's incremental spend over the control baseline, and `return_on_cost`
    divides that by the cost of the messages.
    """
    warehouse = Warehouse.open(spark, source)
    all_members = get_campaign_members(warehouse)
    members, sales = get_contacts_and_purchases(
        all_members, warehouse, settings, response_days
    )
    conversions = (
        attribute_purchases(sales, members, response_days)
        .groupBy("campaign_id", "is_control")
        .agg(countDistinct("customer_id").alias("buyers"), sum_money().alias("nmv"))
    )
    group_totals = (
        members.groupBy("campaign_id", "is_control")
        .agg(count("*").alias("members"))
        .unionByName(conversions, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            expr("sum(members) FILTER (WHERE NOT is_control) AS treated"),
            expr("sum(members) FILTER (WHERE is_control) AS controls"),
            expr(
                "coalesce(sum(buyers) FILTER (WHERE NOT is_control), 0) AS treated_buyers"
            ),
            expr(
                "coalesce(sum(buyers) FILTER (WHERE is_control), 0) AS control_buyers"
            ),
            coalesce_zero(expr("sum(nmv) FILTER (WHERE NOT is_control)")).alias(
                "treated_nmv"
            ),
            coalesce_zero(expr("sum(nmv) FILTER (WHERE is_control)")).alias(
                "control_nmv"
            ),
        )
        .dropna(subset=["treated", "controls"])
    )
    incremental_nmv_sql = (
        "double(treated_nmv * controls - control_nmv * treated) / controls"
    )
    return group_totals.join(warehouse.table("campaign"), "campaign_id").selectExpr(
        *group_totals.columns,
        "treated_buyers / treated - control_buyers / controls AS lift",
        f"{incremental_nmv_sql} AS extra_nmv",
        f"try_divide({incremental_nmv_sql}, double(treated * cost_per_contact)) AS return_on_cost",
    )


def campaign_attribution(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Attribute sales to campaigns using last-touch attribution.

    Each sale is attributed to the latest message for its customer and category within the
    attribution window. Unlike in `campaign_lift`, a sale counts toward only one campaign, so
    campaign totals are additive. Every campaign has a row, with zeros if it has no attributed sales.
    """
    warehouse = Warehouse.open(spark, source)
    campaigns = warehouse.table("campaign")
    treated_contacts = get_eligible_contacts(
        warehouse.table("campaign_contact").filter("NOT is_control"), campaigns
    )
    message_columns = ["contacted_at", "contact_id", "campaign_id"]
    dedup_keys = ["customer_id", "category_level1", "contact_day"]
    latest_per_day = treated_contacts.groupBy(*dedup_keys).agg(
        F.max(struct(*message_columns)).alias("message")
    )
    messages = latest_per_day.select(*dedup_keys, "message.*")
    messages, sales = get_contacts_and_purchases(
        messages, warehouse, settings, response_days
    )

    # Duplicate order lines all count. They match the same messages, so they are attributed together.
    line_keys = ["order_item_id", "order_id", "customer_id"]
    attributed_sales = (
        attribute_purchases(sales, messages, response_days)
        .groupBy(*line_keys, *message_columns)
        .agg(count("*").alias("copies"), sum_money().alias("nmv"))
        .groupBy(*line_keys)
        .agg(F.max(struct(*message_columns, "copies", "nmv")).alias("last"))
        .select(*line_keys, "last.*")
    )
    return (
        attributed_sales.unionByName(
            campaigns.select("campaign_id"), allowMissingColumns=True
        )
        .groupBy("campaign_id")
        .agg(
            expr("coalesce(sum(copies), 0) AS sale_rows"),
            countDistinct("order_id").alias("orders"),
            countDistinct("customer_id").alias("customers"),
            countDistinct("contact_id").alias("contacts"),
            coalesce_zero(sum_money()).alias("nmv"),
        )
    )
