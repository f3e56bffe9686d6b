"""Matching campaign contacts to subsequent purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, expr, struct

from aislerank.functions.dates import to_date_id, date_id_to_date
from aislerank.operators.lookup import Lookup, lookup_join
from aislerank.operators.staging import stage_with_metrics
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    SALE_DATE,
    join_categories_at_level,
    get_completed_sales,
)
from aislerank.settings import Settings
from aislerank.sources.warehouse import Warehouse

# Attribution window: a purchase is a response if made from one to this many days after a contact.
RESPONSE_DAYS = 14


def get_eligible_contacts(contacts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return contacts eligible for attribution, with `contact_day` and the promoted category."""
    campaign_categories = campaigns.select("campaign_id", "category_level1").dropna()
    valid_contacts = contacts.dropna(subset=["customer_id", "contacted_at"])
    dated_contacts = valid_contacts.withColumn(
        "contact_day", col("contacted_at").cast("date")
    )
    return lookup_join(dated_contacts, campaign_categories, ["campaign_id"])


def get_campaign_members(warehouse: Warehouse) -> DataFrame:
    """Return one row per campaign and customer.

    The earliest contact with no null fields determines `is_control` and `contact_day`.
    """
    contacts = get_eligible_contacts(
        warehouse.table("campaign_contact").dropna(), warehouse.table("campaign")
    )
    member_keys = ["campaign_id", "category_level1", "customer_id"]
    first_contact_expr = F.min(
        struct("contacted_at", "contact_id", "is_control", "contact_day")
    )
    first_contacts = contacts.groupBy(*member_keys).agg(
        first_contact_expr.alias("first")
    )
    return first_contacts.select(*member_keys, "first.is_control", "first.contact_day")


def get_category_purchases(
    order_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Return known customers' completed sales, once per level-1 category, with a `sale_day`."""
    sales = get_completed_sales(
        order_lines, settings, last=settings.window().last
    ).filter(KNOWN_CUSTOMER)
    return join_categories_at_level(sales, products).withColumn(
        "sale_day", date_id_to_date("sale_date_id")
    )


def get_contacts_and_purchases(
    contacts: DataFrame, warehouse: Warehouse, settings: Settings, response_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the staged `contacts` and the category purchases in their attribution date range.

    The date bounds are collected and used as literals, so the filter prunes the sales scan.
    """
    contact_date_id = to_date_id("contact_day")
    window_end_date_id = to_date_id(date_add("contact_day", response_days))
    contacts, date_bounds = stage_with_metrics(
        contacts, first=F.min(contact_date_id), last=F.max(window_end_date_id)
    )
    order_lines = warehouse.sales.filter(
        col(SALE_DATE).between(date_bounds["first"], date_bounds["last"])
    )
    return contacts, get_category_purchases(order_lines, warehouse.products, settings)


def attribute_purchases(
    purchases: DataFrame, contacts: DataFrame, response_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Join each purchase to every contact whose attribution window covers it, adding `days_after`.

    Both inputs must have `customer_id` and `category_level1`. This is a binned range join: each bin
    is as long as the attribution window, so a window overlaps at most two bins. Adding the bin to
    the join key avoids pairing a customer's entire purchase history with all of their contacts.
    Skewed keys (a customer with very many purchases or contacts in one bin) are split across tasks.
    """

    def time_bin_sql(column: str, offset_days: int) -> str:
        return f"floor((unix_date({column}) + {offset_days}) / {response_days})"

    window_bins = expr(
        f"sequence({time_bin_sql('contact_day', 1)}, {time_bin_sql('contact_day', response_days)})"
    )
    contact_lookup = Lookup(
        contacts.withColumn("block", explode(window_bins)),
        ["customer_id", "category_level1", "block"],
        first=F.min("block"),
        last=F.max("block"),
    )
    in_bin_range = col("block").between(
        contact_lookup.metrics["first"], contact_lookup.metrics["last"]
    )
    candidates = purchases.withColumn(
        "block", expr(time_bin_sql("sale_day", 0))
    ).filter(in_bin_range)
    return (
        contact_lookup.join_all(candidates)
        .withColumn("days_after", datediff("sale_day", "contact_day"))
        .filter(col("days_after").between(1, response_days))
        .drop("block")
    )
