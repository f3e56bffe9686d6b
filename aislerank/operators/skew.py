"""Detect and salt hot keys that would overload a task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from aislerank.operators.staging import stage
from aislerank.session import get_shuffle_partitions

# A key is hot if its row count exceeds both a quarter of an average task's and MIN_SHARE_ROWS.
SHARES_PER_TASK = 4
MIN_SHARE_ROWS = 1000

MAX_SALTS = 2**31 - 1


class KeySkewStats(NamedTuple):
    """The total row count (`rows`) and the hot keys (`hot`), which may include null.

    The `shares` column of `hot` is each key's number of salt buckets. The number of hot keys is
    bounded by `SHARES_PER_TASK` per shuffle partition for any input, so `hot` is safe to broadcast.
    """

    rows: int
    hot: DataFrame


def compute_key_skew(frame: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Count rows per key and identify hot keys in a single pass over the key columns."""
    observation = Observation()
    counts = frame.groupBy(*keys).agg(count("*").alias("key_rows"))
    observed_counts = counts.observe(observation, F.sum("key_rows").alias("rows"))
    candidates = stage(observed_counts.filter(f"key_rows > {MIN_SHARE_ROWS}"))
    total_rows = observation.get["rows"] or 0
    rows_per_salt = max(
        total_rows // (SHARES_PER_TASK * get_shuffle_partitions(frame.sparkSession)),
        MIN_SHARE_ROWS,
    )
    hot_keys = candidates.filter(f"key_rows > {rows_per_salt}")
    return KeySkewStats(
        total_rows,
        hot_keys.selectExpr(*keys, f"int(ceil(key_rows / {rows_per_salt})) AS shares"),
    )


def salt_hot_keys(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_source: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` to both sides that splits each hot key of `facts` in proportion to its size.

    Rows of `table` are replicated for every salt of their key. A fact's salt is derived from
    `salt_source`, by default its input partition ID, which unlike a random number is stable across
    task retries. Facts with a null key never match, so they are distributed as widely as possible.
    The salt is an int on both sides, because a cogroup sends equal numbers of different types to
    different tasks.
    """
    salt_source = spark_partition_id() if salt_source is None else salt_source
    hot_keys = broadcast(compute_key_skew(facts, keys).hot)
    facts, table = (side.join(hot_keys, list(keys), "left") for side in (facts, table))
    num_salts = coalesce("shares", lit(1))
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    salt = pmod(salt_source, when(has_null_key, MAX_SALTS).otherwise(num_salts)).cast(
        "int"
    )
    return (
        facts.withColumn("salt", salt).drop("shares"),
        table.withColumn("salt", explode(sequence(lit(0), num_salts - 1))).drop(
            "shares"
        ),
    )
