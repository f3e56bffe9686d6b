"""Item-to-category mappings.

The product table has no unique key: an item can have several rows that differ in name or category.
These functions deduplicate it to one row per item and category. Where a `weight` is returned, it is
the number of times scoring counts an amount for that item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, nullif, struct

from aislerank.functions.keys import normalize_key

# Category hierarchy levels by `type_id`, and the composite key that identifies a category.
LEVELS = {1: "category_level1", 2: "category_level2", 3: "leaf"}
CATEGORY_KEY = ("type_id", "details_id")


def explode_levels() -> Column:
    """Explode a product row into one (`type_id`, `details_id`) row per level."""
    levels = ", ".join(f"{type_id}, {column}" for type_id, column in LEVELS.items())
    return expr(f"stack({len(LEVELS)}, {levels})").alias(*CATEGORY_KEY)


def _select_items(products: DataFrame) -> DataFrame:
    return products.withColumnRenamed("product_item_id", "item_id").filter(
        "item_id IS NOT NULL"
    )


def known_items(products: DataFrame) -> DataFrame:
    """Return the distinct `item_id` values in the catalog."""
    return _select_items(products).select("item_id").distinct()


def get_categories_at_level(
    products: DataFrame, level: str = "category_level1"
) -> DataFrame:
    """Return each item's categories at one level, in a column named after the level."""
    return (
        _select_items(products)
        .select("item_id", level)
        .filter(f"{level} IS NOT NULL")
        .distinct()
    )


def get_item_categories(products: DataFrame) -> DataFrame:
    """Return each item's categories at all levels."""
    exploded = _select_items(products).select("item_id", explode_levels())
    return exploded.filter("details_id IS NOT NULL").distinct()


def collect_item_categories(products: DataFrame) -> DataFrame:
    """Return one row per item, with its categories at all levels in the `places` array."""
    categories = collect_list(struct(*CATEGORY_KEY)).alias("places")
    return get_item_categories(products).groupBy("item_id").agg(categories)


def explode_categories_with_overall() -> Column:
    """Explode the nullable `places` array, adding a row for the shop-wide pseudo-category."""
    overall_category = "named_struct('type_id', 0, 'details_id', 'ALL')"
    return expr(f"inline(concat(coalesce(places, array()), array({overall_category})))")


def folded_categories(products: DataFrame) -> DataFrame:
    """Like `get_item_categories`, but normalize category keys and drop blank ones."""
    normalized = {
        level: nullif(normalize_key(level), lit("")) for level in LEVELS.values()
    }
    return get_item_categories(products.withColumns(normalized))


def get_category_paths(products: DataFrame) -> DataFrame:
    """Return each item's paths in the category hierarchy, with one column per level."""
    return _select_items(products).select("item_id", *LEVELS.values()).distinct()


def level1_weights(products: DataFrame) -> DataFrame:
    """Return level-1 scoring weights: the number of localized names per item and category."""
    return (
        _select_items(products)
        .filter("category_level1 IS NOT NULL")
        .select("item_id", "category_level1", "category_level1_name_fa")
        .distinct()
        .groupBy("item_id", "category_level1")
        .agg(count("*").alias("weight"))
    )


def hierarchy_weights(products: DataFrame) -> DataFrame:
    """Return the three-level scoring weight, k * c, per item and category.

    k is the number of the item's distinct product rows, and c the number of those in the category.
    Weighting by k * c gives the same totals as two fan-out joins without multiplying the rows.
    """
    item_rows = F.sum("path_rows").over(Window.partitionBy("item_id"))
    return (
        _select_items(products)
        .drop("category_level1_name_fa")
        .distinct()
        .groupBy("item_id", *LEVELS.values())
        .agg(count("*").alias("path_rows"))
        .withColumn("weight", item_rows * col("path_rows"))
        .select("item_id", "weight", explode_levels())
        .filter("details_id IS NOT NULL")
        .groupBy("item_id", *CATEGORY_KEY)
        .agg(F.sum("weight").alias("weight"))
    )
