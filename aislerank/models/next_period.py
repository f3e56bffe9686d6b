"""Next-period repurchase and spend predictions based on purchase history.

The models are backtested with the previous run day as the cutoff, so no later data leaks into
training. Training features use history up to one period before the cutoff, and labels come from
the period that follows. The period since the previous run is held out for evaluation only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    exp,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
)

from aislerank.functions.dates import date_id, date_id_to_date
from aislerank.functions.money import coalesce_zero, sum_money
from aislerank.models.evaluation import compute_roc_auc, aggregate_by_prediction_band
from aislerank.models.regression import LinearModel
from aislerank.operators.lookup import lookup_join
from aislerank.operators.staging import stage
from aislerank.plans import catalog
from aislerank.plans.sales import KNOWN_CUSTOMER, get_completed_sales
from aislerank.plans.summaries import aggregate_sales_by_key
from aislerank.session import run_concurrently
from aislerank.settings import DEFAULT_SETTINGS, Settings
from aislerank.sinks.folders import resolve_output_folder
from aislerank.sinks.tables import publish, publish_daily_partition
from aislerank.sources.warehouse import Source, Warehouse

# Days for a purchase's weight to decay to 1/e in the short- and long-term activity features.
SHORT_MEMORY, LONG_MEMORY = 60, 240

HISTORY_FEATURES = {
    "log_silence": "log1p(last_purchase)",
    "years_silent": "last_purchase / 365",
    "log_tenure": "log1p(first_purchase)",
    "log_days": "ln(purchase_days)",
    "log_short_activity": "log1p(short_activity)",
    "log_long_activity": "log1p(long_activity)",
}

# Cap on predicted log spend, far above any real amount, to keep extreme extrapolations finite.
MAX_LOG_SPEND = 80.0


def repurchase_propensity(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the repurchase `probability` and `bought` label per customer and level-1 category.

    Fits a logistic regression on the customer's category-level and shop-wide history and on the
    category's purchase frequency. The model is saved along with predicted versus actual rates by
    decile, and its ROC AUC compared with a recency-only baseline.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/repurchase_propensity"
    warehouse = Warehouse.open(spark, source)
    scored = publish(_train_and_score(warehouse, settings, folder), f"{folder}/scores")
    metrics = [
        F.expr("avg(int(bought)) AS share_bought"),
        F.expr("avg(pow(probability - int(bought), 2)) AS brier_score"),
    ]
    auc_scores = compute_roc_auc(
        scored, "bought", model="probability * 1e4", recency="-last_purchase"
    )
    run_concurrently(
        spark,
        lambda: publish(
            aggregate_by_prediction_band(scored, "probability", 10, *metrics),
            f"{folder}/quality",
        ),
        lambda: publish(auc_scores, f"{folder}/ranking_quality"),
    )
    return scored


def repurchase_outlook(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the `probability` of repurchase in a level-1 category in the period after the run day.

    Trains the `repurchase_propensity` model on the latest period and applies it to the next one.
    Use that job to evaluate the model and this one to target a retention campaign.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/repurchase_outlook"
    next_period_settings = replace(
        settings, run_day=settings.days_before(-settings.period_days)
    )
    scored = _train_and_score(
        Warehouse.open(spark, source), next_period_settings, folder
    ).drop("bought")
    return publish_daily_partition(
        scored, f"{folder}/scores", date_id(settings.run_day)
    )


def _train_and_score(
    warehouse: Warehouse, settings: Settings, folder: str
) -> DataFrame:
    """Train and save the repurchase model, then score customers as of the previous run day."""
    spark = warehouse.spark
    customer_window = Window.partitionBy("for_training", "customer_id")
    shop_features = {
        "log_shop_silence": log1p(F.min("last_purchase").over(customer_window)),
        "log_shop_days": log(F.sum("purchase_days").over(customer_window)),
        "log_shop_short_activity": log1p(F.sum("short_activity").over(customer_window)),
        "log_shop_long_activity": log1p(F.sum("long_activity").over(customer_window)),
    }
    keys = ["category_level1", "customer_id"]
    customer_features = stage(
        aggregate_sales_by_key(
            "customer_id",
            _get_eligible_sales(warehouse, settings),
            catalog.get_categories_at_level(warehouse.products),
            lambda sales: _build_features_and_labels(sales, keys, settings).withColumns(
                shop_features
            ),
        )
    )
    category_keys = ["for_training", "category_level1"]
    category_frequency = customer_features.groupBy(*category_keys).agg(
        avg("log_days").alias("category_pace")
    )
    examples = lookup_join(customer_features, category_frequency, category_keys)

    feature_cols = [*HISTORY_FEATURES, *shop_features, "category_pace"]
    model = LinearModel.fit(
        examples.filter("for_training"), feature_cols, col("bought"), "binomial"
    )
    model.save(spark, f"{folder}/model")
    probability = (
        LinearModel.load(spark, f"{folder}/model").prediction().alias("probability")
    )
    holdout = examples.filter("NOT for_training")
    return holdout.select(*keys, "last_purchase", "bought", probability)


def future_spend_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    ceiling_deviations: float = 2.5,
) -> DataFrame:
    """Return each customer's next-period `predicted_nmv` with their past and actual spend.

    This two-part model multiplies the probability of any spend by the expected amount given a
    purchase, both regressed on recency, frequency and monetary features. Amounts are modelled on a
    log scale so that outliers such as resellers and data entry errors do not dominate the fit. For
    the same reason, log amounts are capped at `ceiling_deviations` standard deviations above the
    mean when calibrating predicted totals to actual totals. The result and models are saved along
    with predicted versus actual spend by decile.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/future_spend"
    sales = _get_eligible_sales(Warehouse.open(spark, source), settings)
    examples = stage(_build_features_and_labels(sales, ["customer_id"], settings))
    training = examples.filter("for_training")
    feature_cols = [*HISTORY_FEATURES, "log_day_spend"]

    def train_probability_model() -> None:
        model = LinearModel.fit(
            training, feature_cols, F.expr("actual_nmv > 0"), "binomial"
        )
        model.save(spark, f"{folder}/chance_model")

    def train_amount_model() -> None:
        model = _fit_log_amount(
            training.filter("actual_nmv > 0"), feature_cols, ceiling_deviations
        )
        model.save(spark, f"{folder}/amount_model")

    run_concurrently(spark, train_probability_model, train_amount_model)
    probability = LinearModel.load(spark, f"{folder}/chance_model").prediction()
    log_amount = LinearModel.load(spark, f"{folder}/amount_model").prediction()
    predicted_nmv = (probability * exp(least(log_amount, lit(MAX_LOG_SPEND)))).alias(
        "predicted_nmv"
    )
    columns = ["customer_id", "past_nmv", "actual_nmv", predicted_nmv]
    scored = publish(
        examples.filter("NOT for_training").select(*columns), f"{folder}/scores"
    )
    decile_metrics = aggregate_by_prediction_band(
        scored,
        "predicted_nmv",
        10,
        F.expr("avg(double(actual_nmv)) AS mean_actual_nmv"),
        F.expr("avg(int(actual_nmv > 0)) AS share_spending"),
    )
    publish(decile_metrics, f"{folder}/quality")
    return scored


def _fit_log_amount(
    buyers: DataFrame, feature_cols: Sequence[str], ceiling_deviations: float
) -> LinearModel:
    """Fit log spend, then shift the intercept to correct retransformation bias in the total."""
    log_actual = log("actual_nmv")
    model = LinearModel.fit(buyers, feature_cols, log_actual, "gaussian")
    (ceiling,) = buyers.agg(
        avg(log_actual) + ceiling_deviations * stddev_pop(log_actual)
    ).head()

    def sum_capped_amounts(log_amount: Column) -> Column:
        return F.sum(exp(least(log_amount, lit(ceiling))))

    calibration_ratio = sum_capped_amounts(log_actual) / sum_capped_amounts(
        model.prediction()
    )
    (intercept_shift,) = buyers.agg(log(calibration_ratio)).head()
    return replace(model, intercept=model.intercept + (intercept_shift or 0.0))


def _get_eligible_sales(warehouse: Warehouse, settings: Settings) -> DataFrame:
    start_day = settings.days_before(2 * settings.period_days + settings.lookback_days)
    return get_completed_sales(
        warehouse.sales, settings, start_day, settings.run_day
    ).filter(KNOWN_CUSTOMER)


def _build_features_and_labels(
    sales: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Build features and next-period labels per key, as of the training and scoring cutoffs."""
    period_days = settings.period_days
    cutoffs_expr = f"stack(2, true, age - {2 * period_days}, false, age - {period_days}) AS (for_training, ago)"
    past_filter = "FILTER (WHERE ago >= 0)"
    future_filter = "FILTER (WHERE ago < 0)"
    return (
        sales.groupBy(*keys, "sale_date_id")
        .agg(sum_money().alias("nmv"))
        .withColumn(
            "age", datediff(lit(settings.run_day), date_id_to_date("sale_date_id"))
        )
        .selectExpr(*keys, "nmv", cutoffs_expr)
        .filter(col("ago").between(-period_days, settings.lookback_days))
        .groupBy("for_training", *keys)
        .agg(
            F.expr(f"min(ago) {past_filter} AS last_purchase"),
            F.expr("max(ago) AS first_purchase"),
            F.expr(f"count(*) {past_filter} AS purchase_days"),
            F.expr(f"sum(exp(-ago / {SHORT_MEMORY})) {past_filter} AS short_activity"),
            F.expr(f"sum(exp(-ago / {LONG_MEMORY})) {past_filter} AS long_activity"),
            F.expr(
                f"avg(log1p(greatest(double(nmv), 0))) {past_filter} AS log_day_spend"
            ),
            coalesce_zero(F.expr(f"sum(nmv) {past_filter}")).alias("past_nmv"),
            coalesce_zero(F.expr(f"sum(nmv) {future_filter}")).alias("actual_nmv"),
            F.expr("min(ago) < 0 AS bought"),
        )
        .filter("purchase_days > 0")
        .withColumns({name: F.expr(expr) for name, expr in HISTORY_FEATURES.items()})
    )
