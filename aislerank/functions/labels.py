"""Expressions that map RFM values to labels and combine the labels into a segment id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The five labels of a metric, in ascending order of metric value.
LABELS = (10, 20, 30, 40, 50)
HIGH_LABEL = 40

# Maps each metric to its value column, in segment id digit order.
METRICS = {"recency": "last_purchase", "frequency": "order_count", "monetary": "nmv"}
VALUE_COLUMNS = tuple(METRICS.values())
LABEL_COLUMNS = tuple(f"{metric}_id" for metric in METRICS)


def cut_columns(metric: str) -> list[str]:
    """Return the names of a metric's four cut point columns."""
    return [f"{metric}_cut_{number}" for number in range(1, len(LABELS))]


def assign_label(value_column: str, cut_points: Sequence[str | int]) -> Column:
    """Return the label of the first cut point greater than or equal to the value.

    Cut points are column names or constants. Falls back to the last label if the value exceeds all
    cut points, the value is null, or the cut points are null.
    """
    when_clauses = " ".join(
        f"WHEN {value_column} <= {cut} THEN {label}"
        for cut, label in zip(cut_points, LABELS)
    )
    return expr(f"CASE {when_clauses} ELSE {LABELS[-1]} END")


def segment_id(digits_by_metric: Mapping[str, Sequence[str]]) -> Column:
    """Concatenate the digits of a row's three labels into a segment id; 0 if no label has a digit.

    `digits_by_metric` maps each metric to its label digits, in the order of `LABELS`.
    """
    digit_exprs = []
    for metric in METRICS:
        when_clauses = " ".join(
            f"WHEN {label} THEN '{digit}'"
            for label, digit in zip(LABELS, digits_by_metric[metric])
        )
        digit_exprs.append(f"CASE {metric}_id {when_clauses} END")
    return expr(f"int(concat('0', {', '.join(digit_exprs)}))")


def is_high_value() -> Column:
    """Check whether a scored row is a known customer with high frequency and monetary labels."""
    return expr(
        "customer_id IS NOT NULL AND nmv IS NOT NULL"
        f" AND frequency_id >= {HIGH_LABEL} AND monetary_id >= {HIGH_LABEL}"
    )
