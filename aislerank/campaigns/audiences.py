"""Campaign audience selection: win-back, cross-sell and holdout control groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from aislerank.functions.dates import date_id
from aislerank.functions.labels import LABELS, is_high_value
from aislerank.operators.cooccurrence import count_cooccurrences
from aislerank.operators.lookup import lookup_join
from aislerank.operators.ordering import with_positions
from aislerank.operators.staging import stage
from aislerank.plans.runs import get_current_run, get_current_snapshot
from aislerank.plans.sales import (
    KNOWN_CUSTOMER,
    join_categories_at_level,
    get_recent_sales,
)
from aislerank.plans.scoring import HIERARCHY, LEVEL1
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish_daily_partition
from aislerank.sources.warehouse import Source, Warehouse

HIERARCHY_LEVEL1 = HIERARCHY.only("type_id = 1")


def winback_audience(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    min_monetary_label: int = 30,
    rest_days: int = 30,
) -> DataFrame:
    """Publish the high spenders who dropped to the worst recency band since the previous run.

    Returns one row per customer, for the lapsed level-1 category with their highest spend.
    `quiet_categories` counts their lapsed categories. Customers who may have been messaged within
    the last `rest_days` days are suppressed.
    """
    warehouse = Warehouse.open(spark, source)
    recently_contacted = (
        warehouse.table("campaign_contact")
        .filter(f"contacted_at >= TIMESTAMP_NTZ '{settings.days_before(rest_days)}'")
        .filter("is_control IS NOT TRUE")
        .select("customer_id")
        .distinct()
    )
    fields_sql = "details_id AS category_level1, last_purchase, nmv, rfm_category_id"
    audience = (
        get_current_snapshot(warehouse, HIERARCHY_LEVEL1, settings)
        .filter(f"nmv IS NOT NULL AND monetary_id >= {min_monetary_label}")
        .filter(f"recency_id = {LABELS[-1]} AND prev_recency_id < {LABELS[-1]}")
        .groupBy("customer_id")
        .agg(
            expr(
                f"min_by(struct({fields_sql}, prev_rfm_category_id), struct(-nmv, details_id)) AS best"
            ),
            count("*").alias("quiet_categories"),
        )
        .join(recently_contacted, "customer_id", "left_anti")
        .select("customer_id", "best.*", "quiet_categories")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/winback_audience"
    return publish_daily_partition(audience, path, date_id(settings.run_day))


def cross_sell_audience(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend to each high-value customer a level-1 category that peers buy and they do not.

    Peers are the high-value customers of `source_category`, and `affinity` is the share of them
    who buy `target_category`. Customers who are high-value in several categories get the offer
    with the highest affinity.
    """
    warehouse = Warehouse.open(spark, source)
    scores, sales = run_concurrently(
        spark,
        lambda: get_current_run(warehouse, HIERARCHY_LEVEL1, settings),
        lambda: join_categories_at_level(
            get_recent_sales(warehouse.sales, settings), warehouse.products
        ),
    )
    high_value_by_customer = scores.filter(is_high_value()).groupBy("customer_id")
    purchased_categories = sales.groupBy("customer_id").agg(
        collect_set("category_level1").alias("bought")
    )
    customers = stage(
        high_value_by_customer.agg(collect_list("details_id").alias("sources")).join(
            purchased_categories, "customer_id"
        )
    )

    # Every peer buys the source category, so its maximum co-occurrence count is the peer group size.
    offers = (
        count_cooccurrences(customers, "sources", "bought")
        .groupBy(col("first").alias("source_category"))
        .agg(
            F.max("together").alias("size"),
            expr(
                "sort_array(collect_list(struct(-together, second, together))) AS targets"
            ),
        )
    )
    source_categories = customers.select(
        "*", explode("sources").alias("source_category")
    )
    top_unpurchased_sql = (
        "get(filter(targets, target -> NOT array_contains(bought, target.second)), 0)"
    )
    offer = struct("source_category", "target_category", "peers", "affinity")
    sort_key = expr("struct(-affinity, -peers, target_category, source_category)")
    return (
        lookup_join(source_categories, offers, ["source_category"])
        .withColumn("target", expr(top_unpurchased_sql))
        .filter("target IS NOT NULL")
        .selectExpr(
            "customer_id",
            "source_category",
            "target.second AS target_category",
            "target.together AS peers",
            "target.together / size AS affinity",
        )
        .groupBy("customer_id")
        .agg(min_by(offer, sort_key).alias("best"))
        .select("customer_id", "best.*")
    )


def campaign_holdout_split(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    seed: int = 0,
    one_in: int = 5,
) -> DataFrame:
    """Hold out one in `one_in` customers per level-1 segment, and publish the split and its seed.

    Customers are sorted by a hash of the seed and their key, and the first rows of each stratum
    form the control group. The sample therefore has an exact size and is independent of input order.
    """
    scores = get_current_run(Warehouse.open(spark, source), LEVEL1, settings).filter(
        KNOWN_CUSTOMER
    )
    sampling_hash = xxhash64(lit(seed).cast("bigint"), *LEVEL1.member)
    members = scores.select(
        *LEVEL1.member, "rfm_category_id", sampling_hash.alias("lot")
    )
    ranked = with_positions(
        members, ["category_level1", "rfm_category_id"], ["lot", "customer_id"]
    )
    assignments = ranked.selectExpr(
        *LEVEL1.member,
        "rfm_category_id",
        "group_size AS stratum_size",
        f"group_size div {one_in} AS stratum_controls",
        f"position <= group_size div {one_in} AS is_control",
        f"bigint({seed}) AS seed",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/campaign_holdout"
    return publish_daily_partition(assignments, path, date_id(settings.run_day)).drop(
        "seed"
    )
