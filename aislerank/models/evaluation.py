"""Model evaluation metrics, computed from histograms to avoid a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if


def aggregate_by_prediction_band(
    scored: DataFrame, prediction_col: str, num_bands: int, *metrics: Column
) -> DataFrame:
    """Aggregate `metrics` by approximate quantile band, numbered by ascending prediction."""
    edges = scored.approxQuantile(
        prediction_col, [i / num_bands for i in range(1, num_bands)], 0.001
    )
    band_expr = " + ".join(
        ["1", *(f"int({prediction_col} > {edge!r}D)" for edge in edges)]
    )
    return scored.groupBy(F.expr(band_expr).alias("band")).agg(
        count("*").alias("row_count"),
        avg(prediction_col).alias(f"mean_{prediction_col}"),
        *metrics,
    )


def compute_roc_auc(scored: DataFrame, label_col: str, **rankings: str) -> DataFrame:
    """Compute the area under the ROC curve (`auc`) for each named `ranking`; ties count as 0.5.

    Each ranking is a SQL expression with low cardinality when cast to an integer. Higher values
    mean a positive label is more likely.
    """
    stack_args = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in rankings.items()
    )
    cumulative_negatives = F.sum("misses").over(
        Window.partitionBy("ranking").orderBy("level")
    )
    return (
        scored.selectExpr(
            label_col, f"stack({len(rankings)}, {stack_args}) AS (ranking, level)"
        )
        .groupBy("ranking", "level")
        .agg(
            count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
        )
        .withColumn("beaten", cumulative_negatives - col("misses") / 2)
        .groupBy("ranking")
        .agg(
            F.expr(
                "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses)) AS auc"
            )
        )
    )
