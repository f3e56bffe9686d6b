"""Uplift modeling: use control groups to estimate a message's effect on each customer."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, greatest, least, lit

from aislerank.campaigns.response import (
    RESPONSE_DAYS,
    get_campaign_members,
    get_category_purchases,
)
from aislerank.models.evaluation import aggregate_by_prediction_band
from aislerank.models.regression import LinearModel
from aislerank.operators.staging import stage
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish
from aislerank.sources.warehouse import Source, Warehouse

# Days since the last purchase at which the recency features (`*_warmth`) decay to 1/e.
DECAY_DAYS = 240

FEATURES = ("category_warmth", "shop_warmth", "category_habit", "shop_habit")


def campaign_uplift_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    held_out_days: int = 181,
) -> DataFrame:
    """Estimate `uplift`, the change in purchase probability, for each recent campaign member.

    The likeliest buyers may have bought without the message. The model therefore regresses purchase
    on pre-contact features, the treatment indicator and their interactions; uplift is the estimated
    treatment effect. Members contacted in the last `held_out_days` are scored by a model trained on
    campaigns whose response window closed before that period. The model, the scores and the
    observed lift per uplift quintile are saved.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/campaign_uplift"
    holdout_start = settings.days_before(held_out_days)
    members = stage(_build_member_features(Warehouse.open(spark, source), settings))
    training = members.filter(
        col("contact_day") < holdout_start - timedelta(days=RESPONSE_DAYS)
    )

    treated = expr("double(NOT is_control)")
    interactions = {
        f"treated_{feature}": treated * col(feature) for feature in FEATURES
    }
    examples = training.withColumns({"treated": treated, **interactions})
    model = LinearModel.fit(
        examples, [*FEATURES, "treated", *interactions], col("bought"), "gaussian"
    )
    uplift_weights = {
        feature: model.weights.get(f"treated_{feature}", 0.0) for feature in FEATURES
    }
    uplift_model = LinearModel(
        "gaussian", model.weights.get("treated", 0.0), uplift_weights
    )
    uplift_model.save(spark, f"{output_path}/model")

    uplift = LinearModel.load(spark, f"{output_path}/model").prediction()
    scored = _filter_complete_response_windows(
        members, holdout_start, settings.run_day
    ).select(
        "campaign_id",
        "customer_id",
        "is_control",
        "bought",
        least(greatest(uplift, lit(-1.0)), lit(1.0)).alias("uplift"),
    )
    scored = publish(scored, f"{output_path}/scores")
    rate_sql = "avg(int(bought)) FILTER (WHERE {})".format
    observed_lift = expr(
        f"{rate_sql('NOT is_control')} - {rate_sql('is_control')} AS observed_lift"
    )
    publish(
        aggregate_by_prediction_band(scored, "uplift", 5, observed_lift),
        f"{output_path}/quality",
    )
    return scored


def _filter_complete_response_windows(
    members: DataFrame, start: date, end: date
) -> DataFrame:
    """Return members contacted on or after `start` whose response window closed by `end`."""
    return members.filter(
        col("contact_day").between(start, end - timedelta(days=RESPONSE_DAYS))
    )


def _build_member_features(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return campaign members with their pre-contact features and the `bought` label."""
    members, purchases = run_concurrently(
        warehouse.spark,
        lambda: get_campaign_members(warehouse),
        lambda: get_category_purchases(warehouse.sales, warehouse.products, settings),
    )
    join_keys = ["category_level1", "customer_id"]
    category_history = purchases.groupBy(*join_keys).agg(
        collect_set("sale_day").alias("category_days")
    )
    shop_history = purchases.groupBy("customer_id").agg(
        collect_set("sale_day").alias("shop_days")
    )

    def prior_days_sql(days_col: str) -> str:
        return f"filter(coalesce({days_col}, array()), day -> day < contact_day)"

    def recency_sql(days_col: str) -> str:
        days_since_purchase = (
            f"datediff(contact_day, array_max({prior_days_sql(days_col)}))"
        )
        return f"coalesce(exp(-{days_since_purchase} / {DECAY_DAYS}), 0)"

    in_response_window = (
        f"day -> datediff(day, contact_day) BETWEEN 1 AND {RESPONSE_DAYS}"
    )
    return (
        members.join(category_history, join_keys, "left")
        .join(shop_history, "customer_id", "left")
        .selectExpr(
            *members.columns,
            f"{recency_sql('category_days')} AS category_warmth",
            f"{recency_sql('shop_days')} AS shop_warmth",
            f"1 - 1 / (1 + size({prior_days_sql('category_days')})) AS category_habit",
            f"1 - 1 / (1 + size({prior_days_sql('shop_days')})) AS shop_habit",
            f"coalesce(exists(category_days, {in_response_window}), false) AS bought",
        )
    )
