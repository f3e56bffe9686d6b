"""Deduplication across micro-batches, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit

from aislerank.operators.lookup import Lookup
from aislerank.operators.staging import stage
from aislerank.sinks.tables import Table
from aislerank.streaming.runner import Batch


class DeduplicationStore:
    """Stores the non-null `keys` and the `detail_cols` of processed rows, partitioned by `month`.

    Duplicates share the same month, so a batch is compared only against the month partitions it
    touches, further filtered to the batch's min/max range of the first key column, an ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: Column,
        keys: Sequence[str],
        detail_cols: Sequence[str] = (),
    ):
        self._table = Table(spark, path, partition_by="month")
        self._month = month.alias("month")
        self._keys = list(keys)
        self._details = list(detail_cols)

    def unseen(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return rows whose keys are not in any earlier batch. `df` must already be distinct."""
        if batch.is_first:
            return df
        keys_df = df.select(*self._keys, self._month)
        first_key = self._keys[0]
        key_lookup = Lookup(
            keys_df,
            keys_df.columns,
            months=array_join(collect_set("month"), " "),
            low=F.min(first_key),
            high=F.max(first_key),
        )
        in_range = col(first_key).between(
            key_lookup.metrics["low"], key_lookup.metrics["high"]
        )
        existing_df = self.earlier(
            map(int, key_lookup.metrics["months"].split()), batch
        ).filter(in_range)
        return stage(
            df.join(key_lookup.join(existing_df, "left_semi"), self._keys, "left_anti")
        )

    def add(self, new_df: DataFrame, batch: Batch) -> None:
        batch_id = lit(batch.number).cast("long").alias("batch")
        entries_df = new_df.select(*self._keys, *self._details, batch_id, self._month)
        batch.append(self._table, entries_df.hint("rebalance", "month"))

    def earlier(self, months: Iterable[int], batch: Batch) -> DataFrame:
        """Read rows stored in `months` before `batch`, excluding any from its failed attempts."""
        return (
            self._table.read(months).filter(col("batch") < batch.number).drop("batch")
        )
