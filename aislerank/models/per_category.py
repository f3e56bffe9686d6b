"""Helper for running a pandas function on each category's aggregated rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame


def apply_per_category(
    summary: DataFrame,
    category: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    result_schema: str,
) -> DataFrame:
    """Apply `func` per category, returning the `category` columns followed by `result_schema`.

    `summary` must have a bounded number of rows per category, regardless of the customer count.
    The groups are small but expensive to process, so they are explicitly repartitioned to stop
    Spark from coalescing them by size.
    """

    def apply_with_keys(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf).assign(**dict(zip(category, key)))

    column_types = dict(summary.dtypes)
    output_schema = ", ".join(
        [*(f"{name} {column_types[name]}" for name in category), result_schema]
    )
    repartitioned = summary.repartition(
        summary.sparkSession.sparkContext.defaultParallelism, *category
    )
    return repartitioned.groupBy(*category).applyInPandas(
        apply_with_keys, output_schema
    )
