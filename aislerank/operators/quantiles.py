"""Discrete quantiles for groups of any size.

The p-quantile of n values is the ceil(p * n)-th smallest. Spark's `percentile_disc` collects all
distinct values of a group in one buffer and returns a double; neither is suitable for spend in a
category with billions of customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    row_number,
)

from aislerank.operators.lookup import Lookup, lookup_join

# Histogram resolution: log-scale buckets on the first pass, then equal-width subdivisions.
LOG_STEPS = 32
SUBDIVISIONS = 1024

# Maximum number of values sorted to select one quantile.
MAX_SORTED_ROWS = 250_000


class Quantiles(NamedTuple):
    """Quantiles to compute for an integer or decimal column, returned as `<name>_cut_1`, etc."""

    name: str
    column: str
    fractions: Sequence[float]

    def cuts(self) -> list[str]:
        return [f"{self.name}_cut_{index + 1}" for index in range(len(self.fractions))]


def quantile_rank_sql(fraction: float, count_sql: str) -> str:
    """Return integer-only SQL for ceil(fraction * count); in doubles, 0.07 * 100 exceeds 7."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**6).as_integer_ratio()
    )
    return f"(({numerator} * {count_sql} + {denominator - 1}) div {denominator})"


def exact_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    wanted: Sequence[Quantiles],
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row of exact quantiles per group, using selection instead of a full sort.

    A pre-aggregated histogram identifies the bucket containing each target rank. Oversized buckets
    are subdivided until they are small enough or contain one distinct value, and only the remaining
    candidates are shuffled and sorted. `frame` is scanned at least twice, so it should be staged.
    Null values are ignored, keys must not be null, and groups with no values are omitted.
    """
    metric_keys = [*keys, "metric"]
    values = _unpivot_metrics(frame, keys, wanted)
    rank_buckets = _find_rank_buckets(
        _with_target_ranks(
            _build_histogram(values, metric_keys, "magnitude"), metric_keys, wanted
        )
    )
    selected = _select_by_rank(values, rank_buckets, keys, max_sorted_rows)
    return selected.groupBy(*keys).agg(*_pivot_cuts(wanted, dict(frame.dtypes)))


def _select_by_rank(
    values: DataFrame,
    rank_buckets: DataFrame,
    keys: Sequence[str],
    max_sorted_rows: int,
) -> DataFrame:
    """For each cut in `rank_buckets`, select the `value` at `rank` within [`low`, `high`]."""
    metric_keys = [*keys, "metric"]
    cut_keys = [*metric_keys, "cut"]
    max_bucket_rows = expr("max(if(low < high, held, 0))")
    while True:
        bucket_lookup = Lookup(
            rank_buckets, [*metric_keys, "magnitude"], widest=max_bucket_rows
        )
        resolved = bucket_lookup.frame.filter("low = high")
        candidates = bucket_lookup.join(values).filter(
            "low < high AND value >= low AND value <= high"
        )
        if (bucket_lookup.metrics["widest"] or 0) <= max_sorted_rows:
            break
        sub_bucket_sql = (
            f"bigint(double(value - low) / double(high - low) * {SUBDIVISIONS})"
        )
        subdivided = candidates.withColumn("part", expr(sub_bucket_sql))
        histogram = _build_histogram(
            subdivided, [*cut_keys, "magnitude", "rank"], "part"
        ).drop("part")
        rank_buckets = _find_rank_buckets(histogram).unionByName(resolved)

    if not bucket_lookup.metrics["widest"]:
        candidates = candidates.limit(0)
    return (
        candidates.selectExpr(*cut_keys, "rank", "value")
        .unionByName(resolved.selectExpr(*cut_keys, "1L AS rank", "low AS value"))
        .repartition(*keys)
        .withColumn(
            "place", row_number().over(Window.partitionBy(*cut_keys).orderBy("value"))
        )
        .filter("place = rank")
    )


def _unpivot_metrics(
    frame: DataFrame, keys: Sequence[str], wanted: Sequence[Quantiles]
) -> DataFrame:
    """Unpivot to one row per `value`, with its `metric` index and log-scale bucket, `magnitude`."""
    columns = ", ".join(spec.column for spec in wanted)
    # Without coalesce, Spark would evaluate this join key a second time for the null check.
    magnitude = (
        f"coalesce(bigint(signum(value) * log1p(abs(double(value))) * {LOG_STEPS}), 0)"
    )
    return (
        frame.selectExpr(*keys, f"posexplode(array({columns})) AS (metric, value)")
        .filter("value IS NOT NULL")
        .withColumn("magnitude", expr(magnitude))
    )


def _with_target_ranks(
    buckets: DataFrame, metric_keys: Sequence[str], wanted: Sequence[Quantiles]
) -> DataFrame:
    """Explode each bucket into one row per `cut` of its metric, with the cut's target `rank`."""
    ranks = ", ".join(
        f"array({', '.join(quantile_rank_sql(fraction, 'size') for fraction in spec.fractions)})"
        for spec in wanted
    )
    with_size = buckets.withColumn(
        "size", F.sum("held").over(Window.partitionBy(*metric_keys))
    )
    return with_size.selectExpr(
        *buckets.columns, f"posexplode(array({ranks})[metric]) AS (cut, rank)"
    )


def _pivot_cuts(wanted: Sequence[Quantiles], dtypes: dict[str, str]) -> list[Column]:
    return [
        expr(f"max(if(metric = {metric_index} AND cut = {cut_index}, value, NULL))")
        .cast(dtypes[spec.column])
        .alias(name)
        for metric_index, spec in enumerate(wanted)
        for cut_index, name in enumerate(spec.cuts())
    ]


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Compute the row count, value range and count in all lower buckets, per key and bucket."""
    cumulative_count = F.sum("held").over(Window.partitionBy(*keys).orderBy(bucket_col))
    return (
        values.groupBy(*keys, bucket_col)
        .agg(
            count("*").alias("held"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("below", cumulative_count - col("held"))
    )


def _find_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Return the bucket containing each target `rank`, with the rank relative to that bucket."""
    rank_buckets = buckets.filter("rank > below AND rank <= below + held")
    return rank_buckets.withColumn("rank", expr("rank - below")).drop("below")


def sketched_quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    wanted: Sequence[Quantiles],
    rank_error: float,
) -> DataFrame:
    """Approximate `exact_quantiles` using bounded-size mergeable sketches instead of histograms.

    Each result is an input value within ceil(rank_error * n) ranks of the exact quantile.
    Spark's sketch stores doubles, so each estimate is mapped back to the input value that rounds to
    it. In the rare case that several do, the one closest to the target rank is returned.
    """
    # Merging sketches from many tasks adds error, so request several times the required accuracy.
    accuracy = int(5 / rank_error)
    sketches = [
        arrays_zip(
            percentile_approx(
                expr(f"double({column})"), list(fractions), accuracy
            ).alias("at"),
            array(
                *(expr(quantile_rank_sql(p, f"count({column})")) for p in fractions)
            ).alias("rank"),
        )
        for _, column, fractions in wanted
    ]
    metric_keys = [*keys, "metric"]
    estimates = (
        frame.groupBy(*keys)
        .agg(array(*sketches).alias("sketches"))
        .selectExpr(*keys, "posexplode(sketches) AS (metric, cuts)")
        .selectExpr(*metric_keys, "posexplode(cuts) AS (cut, estimate)")
        .select(*metric_keys, "cut", "estimate.*")
    )
    values = _unpivot_metrics(frame, keys, wanted).withColumn("magnitude", lit(0))
    rank_buckets = (
        lookup_join(
            values.selectExpr("*", "double(value) AS rounded"), estimates, metric_keys
        )
        .selectExpr("*", "if(rounded = at, value, NULL) AS tied")
        .groupBy(*metric_keys, "cut", "magnitude", "rank")
        .agg(
            expr("count_if(rounded < at) AS below"),
            count("tied").alias("held"),
            F.min("tied").alias("low"),
            F.max("tied").alias("high"),
        )
        .withColumn("rank", expr("least(greatest(rank - below, 1), held)"))
    )
    selected = _select_by_rank(
        values, rank_buckets.drop("below"), keys, MAX_SORTED_ROWS
    )
    return selected.groupBy(*keys).agg(*_pivot_cuts(wanted, dict(frame.dtypes)))
