"""Join skewed fact tables to lookup tables of any size that have few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr, xxhash64

from aislerank.operators.skew import salt_hot_keys
from aislerank.operators.staging import stage_with_metrics

BROADCAST_BYTES_SETTING = "spark.aislerank.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum Bloom filter size, in 64-bit words, for a table that is too large to broadcast.
FILTER_WORDS = 1 << 21


class Lookup:
    """A staged lookup table with a size estimate, reusable across joins.

    The table is broadcast only if its estimated size is within `spark.aislerank.broadcastBytes` and
    the session has not disabled broadcast joins. Otherwise a shuffle join is used, with each hot
    fact key salted in proportion to its row count. Extra `metrics` are collected while staging.
    """

    def __init__(self, frame: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        self.frame, self.metrics = stage_with_metrics(
            frame, bytes=_estimate_size_bytes(frame), **metrics
        )
        self.is_broadcast = (self.metrics["bytes"] or 0) <= _get_broadcast_threshold(
            frame.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the lookup table. Supports inner, left, left_semi and left_anti."""
        if self.is_broadcast:
            return facts.join(broadcast(self.frame), self.keys, how)
        return _salted_join(facts, self.frame, self.keys, how)

    def join_all(self, facts: DataFrame) -> DataFrame:
        """Inner join `facts` to the lookup table when both sides may be skewed.

        Unless the table is broadcast, its hot keys are salted first, and each fact is replicated
        for every salt of its key. A key that is hot on both sides is thus salted in two dimensions.
        """
        if self.is_broadcast:
            return self.join(facts)
        salted = salt_hot_keys(
            self.frame, facts, self.keys, xxhash64(*self.frame.columns)
        )
        table, facts = (side.withColumnRenamed("salt", "part") for side in salted)
        return _salted_join(facts, table, [*self.keys, "part"], "inner").drop("part")

    def matching(self, facts: DataFrame) -> DataFrame:
        """Semi join `facts` to the lookup table, for input with no hot keys and a low match rate.

        Unless the table is broadcast, a Bloom filter drops most unmatched rows before the shuffle.
        """
        if self.is_broadcast:
            return self.join(facts, "left_semi")
        return self.screen(facts).join(self.frame.hint("merge"), self.keys, "left_semi")

    def screen(self, facts: DataFrame) -> DataFrame:
        """Apply a bounded-size Bloom filter, keeping all matches and a few false positives."""
        key_hash = f"xxhash64({', '.join(self.keys)})"
        word_index = expr(f"pmod(shiftright({key_hash}, 18), {FILTER_WORDS})").alias(
            "filter_word"
        )
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
        mask = expr(" | ".join(bits))
        bloom_filter = self.frame.groupBy(word_index).agg(
            bit_or(mask).alias("filter_bits")
        )
        probed = facts.select("*", word_index).join(
            broadcast(bloom_filter), "filter_word"
        )
        return probed.filter(mask.bitwiseAND(col("filter_bits")) == mask).select(
            *facts.columns
        )

    def narrowed_to(self, facts: DataFrame) -> Lookup:
        """Prune the lookup to the keys in a small set of `facts`, such as a streaming micro-batch.

        A large table is then scanned instead of shuffled. A broadcast lookup is returned unchanged.
        """
        if self.is_broadcast:
            return self
        fact_keys = facts.select(*self.keys).distinct()
        return Lookup(
            lookup_join(self.frame, fact_keys, self.keys, "left_semi"), self.keys
        )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `table` through a single-use `Lookup`."""
    return Lookup(table, keys).join(facts, how)


def _salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    facts, table = salt_hot_keys(facts, table, keys)
    return facts.join(table.hint("merge"), [*keys, "salt"], how).drop("salt")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_size_bytes(frame: DataFrame) -> Column:
    """Return an aggregate that estimates in-memory size, which file sizes greatly understate."""
    size_exprs = [str(8 * (len(frame.columns) + 1))]
    for name, dtype in frame.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("array", "struct", "map")):
            size_exprs.append(f"4 * coalesce(octet_length(string({name})), 0)")
    return expr(f"sum({' + '.join(size_exprs)})")
