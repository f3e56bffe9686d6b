"""Row numbers, running totals and top-N rows for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from aislerank.operators.lookup import lookup_join
from aislerank.operators.staging import stage


def with_positions(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summing: str | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    If `summing` names a column, also add its inclusive `running_total` and its `group_total`.

    A window function would sort each group in a single task. Instead, rows are range-partitioned
    evenly and sorted in parallel, and the group-wide window processes only one summary row per
    partition and group. Keys must not be null, and `order` must have no ties within a group.
    """
    partitioned = stage(
        frame.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS seq",
        )
    )
    range_keys = [*keys, "range_id"]
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("range_id")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(
            count("*").alias("held"),
            F.min("seq").alias("first_seq"),
            F.sum(summing or lit(0)).alias("amount"),
        )
        .select(
            *range_keys,
            (F.sum("held").over(running_window) - expr("held + first_seq - 1")).alias(
                "shift"
            ),
            F.sum("held").over(group_window).alias("group_size"),
            (F.sum("amount").over(running_window) - col("amount")).alias("carried"),
            F.sum("amount").over(group_window).alias("group_total"),
        )
    )
    added_cols = [expr("seq + shift AS position"), "group_size"]
    if summing:
        range_running_total = F.sum(summing).over(
            Window.partitionBy(*range_keys).orderBy("seq")
        )
        added_cols += [
            (col("carried") + range_running_total).alias("running_total"),
            "group_total",
        ]
    return lookup_join(partitioned, offsets, range_keys).select(
        *frame.columns, *added_cols
    )


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies a `row_number` limit in each task before the shuffle, so a group receives at
    most `n` rows per task. This optimization only applies to small limits.
    """
    if n > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_positions(frame, keys, order).filter(col("position") <= n)
        return top_rows.selectExpr(*frame.columns, "int(position) AS place")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).filter(col("place") <= n)
