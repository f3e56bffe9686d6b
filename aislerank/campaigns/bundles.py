"""Market basket analysis of leaf categories."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, collect_set, count, explode, expr

from aislerank.operators.cooccurrence import count_cooccurrences
from aislerank.operators.lookup import lookup_join
from aislerank.operators.staging import stage, stage_with_metrics
from aislerank.plans.sales import join_categories_at_level, get_recent_sales
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse


def basket_rules(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    min_support: float = 0.001,
    min_baskets: int = 5,
) -> DataFrame:
    """Mine association rules for bundles, with one or two leaf categories as the antecedent.

    The full itemset must appear in at least `min_baskets` orders and a `min_support` share of all
    orders. `confidence` is how often the rule holds; `lift` divides that by the consequent's base
    rate. Spark's FP-growth is not used because it cannot cap the itemset size at three: a few
    wholesale orders sharing a hundred leaf categories would make it enumerate all their subsets.
    """
    warehouse = Warehouse.open(spark, source)
    sales = get_recent_sales(warehouse.sales, settings).filter("order_id IS NOT NULL")
    by_order = join_categories_at_level(sales, warehouse.products, "leaf").groupBy(
        "order_id"
    )
    baskets, metrics = stage_with_metrics(
        by_order.agg(collect_set("leaf").alias("leaves")).select("leaves"),
        size=count("*"),
    )
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * metrics["size"])
    )
    itemsets = find_frequent_itemsets(baskets, min_count)

    antecedents = itemsets.selectExpr(
        "members AS antecedent", "baskets AS with_antecedent"
    )
    consequents = itemsets.filter("size(members) = 1").selectExpr(
        "members[0] AS consequent", f"baskets / {max(metrics['size'], 1)} AS base_rate"
    )
    return (
        itemsets.filter("size(members) > 1")
        .withColumn("consequent", explode("members"))
        .withColumn("antecedent", expr("array_remove(members, consequent)"))
        .join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .selectExpr(
            "antecedent",
            "consequent",
            "baskets",
            "baskets / with_antecedent AS confidence",
            "baskets / with_antecedent / base_rate AS lift",
        )
    )


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets of up to three leaf categories found in at least `min_count` baskets.

    Each itemset is a sorted `members` array. A triple is counted only from its least frequent item,
    using the more frequent items that form a frequent pair with it. Rare items have few frequent
    pairs and common items have few items ranked above them, so even a basket containing every
    category is cheap to process.
    """
    support_filter = f"together >= {min_count}"
    by_leaf = baskets.select(explode("leaves").alias("leaf")).groupBy("leaf")
    singletons, pairs = run_concurrently(
        baskets.sparkSession,
        lambda: stage(by_leaf.agg(count("*").alias("together")).filter(support_filter)),
        lambda: stage(count_cooccurrences(baskets, "leaves").filter(support_filter)),
    )
    adjacency_lists = (
        pairs.join(singletons.toDF("first", "first_count"), "first")
        .join(singletons.toDF("second", "second_count"), "second")
        .groupBy(expr("if(first_count <= second_count, first, second) AS rarest"))
        .agg(
            expr(
                "collect_list(if(first_count <= second_count, second, first)) AS partners"
            )
        )
    )
    exploded_baskets = baskets.filter("size(leaves) > 2").withColumn(
        "rarest", explode("leaves")
    )
    conditional_baskets = lookup_join(
        exploded_baskets, adjacency_lists, ["rarest"]
    ).select("rarest", array_intersect("partners", "leaves").alias("companions"))
    triples = stage(
        count_cooccurrences(conditional_baskets, "companions", keys=["rarest"]).filter(
            support_filter
        )
    )
    return (
        singletons.selectExpr("array(leaf) AS members", "together AS baskets")
        .union(pairs.selectExpr("array(first, second)", "together"))
        .union(
            triples.selectExpr("sort_array(array(rarest, first, second))", "together")
        )
    )
