"""The sales that count, and their placement in categories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, isnull, sort_array

from aislerank.functions.dates import (
    date_id,
    is_valid_date_id,
    month_ends_before,
    date_id_to_date,
    date_id_to_date_or_null,
)
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.operators.lookup import lookup_join
from aislerank.plans import catalog
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.settings import Settings

KNOWN_CUSTOMER = "customer_id IS NOT NULL"
SALE_DATE = "cart_finalize_date_id"
MAX_PRUNING_MONTHS = 72


def sale_date_predicate(first: date | None, last: date | None) -> str:
    """SQL condition on `sale_date_id`; both ends are included and either may be open."""
    limits = [
        f"sale_date_id {op} {date_id(d)}"
        for op, d in ((">=", first), ("<=", last))
        if d
    ]
    return " AND ".join(limits) or "true"


def get_dated_sales(
    lines: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Order lines with a real date within the limits; the date is renamed to `sale_date_id`.

    The limits compare the stored integer, so that they prune files and row groups.
    """
    renamed = lines.withColumnRenamed(SALE_DATE, "sale_date_id")
    return renamed.filter(sale_date_predicate(first, last)).filter(
        is_valid_date_id("sale_date_id")
    )


def get_completed_sales(
    lines: DataFrame,
    settings: Settings,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """The `dated_sales` of completed orders."""
    return get_dated_sales(
        lines.filter(f"order_status = {settings.completed_status}"), first, last
    )


def get_recent_sales(lines: DataFrame, settings: Settings) -> DataFrame:
    """The completed sales within the lookback of the run day."""
    window = settings.window()
    return get_completed_sales(lines, settings, window.first, window.last)


def get_undated_sales(lines: DataFrame, settings: Settings) -> DataFrame:
    """Completed order lines that no run can use, because their date is missing or impossible.

    The second condition follows from the first, but Parquet can test it against the range of dates
    in a row group, and so skips those that lie within one month of the recent years.
    """
    ends = month_ends_before(settings.days_before(-366), MAX_PRUNING_MONTHS + 1)
    gaps = [f"{SALE_DATE} IS NULL", f"{SALE_DATE} <= {date_id(ends[0])}"]
    for end in ends[:-1]:
        next_day = end + timedelta(days=1)
        gaps.append(
            f"{SALE_DATE} > {date_id(end)} AND {SALE_DATE} < {date_id(next_day)}"
        )
    gaps.append(f"{SALE_DATE} > {date_id(ends[-1])}")
    completed = lines.filter(f"order_status = {settings.completed_status}")
    # A plain negation would be merged with the gaps into one condition that cannot be pushed down.
    return completed.filter(isnull(date_id_to_date_or_null(SALE_DATE))).filter(
        " OR ".join(gaps)
    )


def join_categories_at_level(
    sales: DataFrame, products: DataFrame, level: str = "category_level1"
) -> DataFrame:
    """Each sale once in every category of its item at one level."""
    return lookup_join(
        sales, catalog.get_categories_at_level(products, level), ["item_id"]
    )


def join_categories_at_all_levels(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale once in every category of its item, at all three levels, from one scan."""
    return lookup_join(sales, catalog.get_item_categories(products), ["item_id"])


def get_spend_since_previous_run(
    lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """`later_nmv` of everyone who bought in a category after the previous run, through this one."""
    first = settings.previous_day + timedelta(days=1)
    sales = get_completed_sales(lines, settings, first, settings.run_day).filter(
        KNOWN_CUSTOMER
    )
    by_buyer = join_categories_at_all_levels(sales, products).groupBy(
        *CATEGORY_KEY, "customer_id"
    )
    return by_buyer.agg(coalesce_zero(sum_money()).alias("later_nmv"))


def purchase_days(sales: DataFrame, category: Sequence[str]) -> DataFrame:
    """Per category and known customer, the sorted distinct `days` with a sale.

    The list is bounded by the calendar, however many sales a customer has.
    """
    return (
        sales.filter(KNOWN_CUSTOMER)
        .withColumn("day", date_id_to_date("sale_date_id"))
        .groupBy(*category, "customer_id")
        .agg(sort_array(collect_set("day")).alias("days"))
    )
