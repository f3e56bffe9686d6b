"""Training and persistence for the linear models used in predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from aislerank.sinks.folders import Journal


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of a "gaussian" or "binomial" regression, scored with a column expression."""

    family: str
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        family: str,
    ) -> LinearModel:
        """Fit with MLlib's distributed solver. Stage `examples` first, as it is read repeatedly."""
        if examples.isEmpty():
            return cls(family, 0.0, {})
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        estimator = GeneralizedLinearRegression(family=family, regParam=1e-4, tol=1e-4)
        model = estimator.fit(
            assembled.select("features", label.cast("double").alias("label"))
        )
        return cls(
            family,
            model.intercept,
            dict(zip(feature_cols, model.coefficients.tolist())),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the latest version under `path`."""
        Journal(spark, path).add(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        versions = Journal(spark, path)
        return cls(**versions.read(versions.last_number()))

    def prediction(self) -> Column:
        terms = [f"{weight!r}D * {feature}" for feature, weight in self.weights.items()]
        linear_expr = " + ".join([f"{self.intercept!r}D", *terms])
        return expr(
            f"1 / (1 + exp(-({linear_expr})))"
            if self.family == "binomial"
            else linear_expr
        )
