"""Quota-based allocation of customers to competing category campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, lit, log1p, struct

from aislerank.operators.lookup import Lookup
from aislerank.operators.ordering import with_positions
from aislerank.operators.quantiles import quantile_rank_sql
from aislerank.operators.staging import stage
from aislerank.plans.sales import KNOWN_CUSTOMER
from aislerank.plans.scoring import LEVEL1, compute_run_values
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sources.warehouse import Source, Warehouse

# Resolution of the log-scale histogram used to update a cutoff. Buckets are exact within this many
# ranks of the cutoff, and widen in proportion to the distance beyond that.
CUTOFF_RESOLUTION = 4096


def campaign_allocation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    quota_share: float = 0.2,
) -> DataFrame:
    """Assign each customer to at most one level-1 category campaign, highest spend first.

    Each category's quota is `quota_share` of its scored customers with positive spend. The result
    matches a greedy pass over all (category, customer) pairs in descending order of spend, skipping
    pairs whose customer is already assigned or whose category has reached its quota.
    """
    rfm_values = compute_run_values(Warehouse.open(spark, source), LEVEL1, settings)
    eligible = (
        rfm_values.filter(KNOWN_CUSTOMER)
        .filter("nmv > 0")
        .select("date_id", *LEVEL1.member, "nmv")
    )
    ranked = with_positions(
        eligible, ["date_id"], [desc("nmv"), "customer_id", "category_level1"]
    )
    candidates = stage(ranked.selectExpr(*LEVEL1.member, "nmv", "position AS turn"))
    accepted = allocate_by_quota(candidates, quota_share)
    return with_positions(accepted, ["category_level1"], ["turn"]).selectExpr(
        "customer_id", "category_level1", "nmv", "quota", "position AS place"
    )


def allocate_by_quota(candidates: DataFrame, quota_share: float) -> DataFrame:
    """Return the candidates accepted by a greedy allocation ordered by `turn`, a unique rank.

    Uses deferred acceptance instead of a sequential scan to find each category's cutoff, the rank
    at which it reaches its quota. Each iteration assigns customers their best-ranked candidate
    within the cutoffs and lowers the cutoffs of oversubscribed categories, until none remain.
    Cutoffs never overshoot and converge in the order in which categories fill, so the number of
    iterations scales with the number of categories rather than customers.
    """
    category_keys = ["category_level1"]
    limits = Lookup(
        candidates.groupBy(*category_keys).agg(
            expr(quantile_rank_sql(quota_share, "count(*)")).alias("quota"),
            F.max("turn").alias("cutoff"),
        ),
        category_keys,
    )
    distance_bucket = floor(log1p(expr("cutoff - turn")) * CUTOFF_RESOLUTION).alias(
        "distance"
    )
    cumulative_count = F.sum("takers").over(
        Window.partitionBy(*category_keys).orderBy("last_turn")
    )
    while True:
        assignments = (
            limits.join(candidates)
            .filter("turn <= cutoff")
            .groupBy("customer_id")
            .agg(
                F.min(struct("turn", *category_keys, "nmv", "quota", "cutoff")).alias(
                    "choice"
                )
            )
            .select("customer_id", "choice.*")
        )
        # Ranks are unique, so each excess customer in a bucket lowers the cutoff by at least one.
        new_cutoffs = (
            assignments.groupBy(*category_keys, "quota", distance_bucket)
            .agg(count("*").alias("takers"), F.max("turn").alias("last_turn"))
            .withColumn("excess", cumulative_count - col("quota"))
            .filter("excess >= 0")
            .selectExpr(
                *category_keys, "quota", "last_turn - excess AS cutoff", "excess"
            )
        )
        limits = Lookup(
            limits.frame.withColumn("excess", lit(0))
            .unionByName(new_cutoffs)
            .groupBy(*category_keys, "quota")
            .agg(F.min("cutoff").alias("cutoff"), F.max("excess").alias("excess")),
            category_keys,
            excess=F.max("excess"),
        )
        if not limits.metrics["excess"]:
            return assignments.drop("cutoff")
