"""Audience size estimates from stored HyperLogLog sketches, without rescanning the sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from aislerank.functions.dates import month_ends_before, month_index_to_id, to_month_id
from aislerank.plans.catalog import CATEGORY_KEY
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_all_levels,
    get_completed_sales,
)
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def category_reach_approx(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    months: int = 12,
    spans: Sequence[int] = (1, 3, 12),
) -> DataFrame:
    """Estimate distinct `buyers` per category over trailing periods of `spans` months.

    Periods end in each of the last `months` full months. One HyperLogLog sketch per category and
    month is stored alongside the result, so `reach` can compute other periods from them.
    """
    warehouse = Warehouse.open(spark, source)
    month_ends = month_ends_before(settings.run_day, months + max(spans) - 1)
    sales = get_completed_sales(
        warehouse.sales, settings, month_ends[0].replace(day=1), month_ends[-1]
    )
    monthly_sketches = (
        join_categories_at_all_levels(sales.filter(KNOWN_CUSTOMER), warehouse.products)
        .groupBy(*CATEGORY_KEY, to_month_id("sale_date_id").alias("month"))
        .agg(
            count("*").alias("sale_rows"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyer_sketch"),
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    stored_sketches = publish(monthly_sketches, f"{folder}/monthly_reach")
    return publish(
        reach(stored_sketches, month_ends[-months], month_ends[-1], spans),
        f"{folder}/category_reach",
    )


def reach(
    monthly_sketches: DataFrame, first: date, last: date, spans: Sequence[int]
) -> DataFrame:
    """Merge monthly sketches into trailing periods ending in each month from `first` to `last`."""
    min_end_index, max_end_index = (
        day.year * 12 + day.month - 1 for day in (first, last)
    )
    month_index = "int(month div 100 * 12 + month % 100 - 1)"
    return (
        monthly_sketches.withColumn("span_months", explode(lit(sorted(set(spans)))))
        .selectExpr(
            "*",
            f"explode(sequence({month_index}, {month_index} + span_months - 1)) AS end_index",
        )
        .filter(col("end_index").between(min_end_index, max_end_index))
        .groupBy(
            *CATEGORY_KEY,
            month_index_to_id("end_index").alias("end_month"),
            "span_months",
        )
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )
