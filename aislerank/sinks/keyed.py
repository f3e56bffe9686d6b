"""Keyed tables whose upserts and lookups scale with the number of keys rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
)

from aislerank.operators.lookup import Lookup
from aislerank.operators.skew import compute_key_skew
from aislerank.session import estimate_task_count
from aislerank.sinks.tables import Commit, Table

# Compaction rewrites the base layer only once the delta layers reach this fraction of its rows.
REWRITE_RATIO = 0.25

# The base layer is sorted by hash bucket to enable Parquet row group skipping. Lookups spanning
# more than MAX_NAMED_BUCKETS omit the bucket filter, since it would prune almost nothing.
NUM_BUCKETS = 1 << 16
MAX_NAMED_BUCKETS = 1 << 12


class KeyedTable:
    """A merge-on-read table: merges append a delta layer, and reads use each key's latest layer.

    Layers are compacted once there are `max_layers`. A key may contain nulls and may have a few
    rows, which are replaced together. Rows are clustered by the key column `cluster_by`, which
    defaults to the last key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_layers: int = 16,
        cluster_by: str | None = None,
    ):
        self.keys = list(keys)
        self._layers = Table(spark, path, partition_by="layer")
        self._max_layers = max_layers
        self._cluster_by = cluster_by or self.keys[-1]

    def head(self) -> Commit:
        return self._layers.head()

    def exists(self) -> bool:
        return self._layers.exists()

    def tag(self, **tags: Any) -> None:
        self._layers.tag(**tags)

    def read(self) -> DataFrame:
        return self._resolve(lambda layer_df: layer_df)

    def rows_for(self, keys_df: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the rows matching `keys_df` on the columns in `on` (default: all key columns).

        `on` must include the clustering column. Layers are filtered before they are merged.
        """
        on = list(on or self.keys)
        # Composite keys are joined as a struct, whose equality is null-safe. A single column is
        # much smaller and faster unwrapped, so its nulls are matched separately.
        join_key = (struct(*on) if len(on) > 1 else col(on[0])).alias("wanted")
        bucket = self._bucket(f"wanted.{self._cluster_by}" if len(on) > 1 else "wanted")
        key_lookup = Lookup(
            keys_df.select(join_key).distinct(),
            ["wanted"],
            buckets=array_join(collect_set(bucket), ","),
            nulls=count_if(isnull("wanted")),
        )
        bucket_ids = key_lookup.metrics["buckets"] or "NULL"
        bucket_filter = (
            f"bucket IN ({bucket_ids})"
            if bucket_ids.count(",") < MAX_NAMED_BUCKETS
            else "true"
        )

        def filter_layer(layer_df: DataFrame) -> DataFrame:
            candidates_df = layer_df.filter(bucket_filter).select("*", join_key)
            matched_df = (
                key_lookup.matching(candidates_df)
                if on == self.keys
                else key_lookup.join(candidates_df, "left_semi")
            )
            if key_lookup.metrics["nulls"]:
                matched_df = matched_df.unionByName(
                    candidates_df.filter("wanted IS NULL")
                )
            return matched_df.drop("wanted")

        return self._resolve(filter_layer)

    def replace(self, df: DataFrame, **tags: Any) -> None:
        """Overwrite the table with `df`."""
        self._commit_layers({}, df.withColumn("tombstone", lit(False)), tags)

    def replace_distinct(self, df: DataFrame, **tags: Any) -> None:
        """Overwrite the table with `df`, deduplicated by key.

        Rows with the same key share a bucket, so deduplication reuses the clustering shuffle and
        sort. Only skewed buckets are deduplicated beforehand.
        """
        head = self.head()
        layer_df = self._as_layer(df.withColumn("tombstone", lit(False)), 0)
        skew_stats = compute_key_skew(layer_df, ["bucket"])
        if hot_buckets := [row.bucket for row in skew_stats.hot.collect()]:
            is_hot = col("bucket").isin(hot_buckets)
            layer_df = layer_df.filter(~is_hot).union(
                layer_df.filter(is_hot).dropDuplicates(self.keys)
            )
        key_window = Window.partitionBy("bucket", *self.keys).orderBy("bucket")
        deduplicated_df = (
            layer_df.repartition(
                estimate_task_count(df.sparkSession, skew_stats.rows), "bucket"
            )
            .withColumn("copy_number", row_number().over(key_window))
            .filter("copy_number = 1")
            .drop("copy_number")
        )
        self._commit_clustered(head, {}, deduplicated_df, tags)

    def merge(
        self, rows: DataFrame, removed: DataFrame | None = None, **tags: Any
    ) -> None:
        """Delete the keys in `removed`, then upsert `rows`, in a single commit."""
        num_layers = len(self.head().pieces)
        if not num_layers:
            self.replace(rows, **tags)
            return
        delta_df = rows.withColumn("tombstone", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("tombstone"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._layers.append(self._as_layer(delta_df, num_layers), **tags)
        if num_layers + 1 >= self._max_layers:
            self._fold()

    def _fold(self) -> None:
        head = self.head()
        delta_df = self._changes(head)
        if delta_df.count() >= REWRITE_RATIO * self._layers.read([0], head).count():
            self.replace(self.read())
        else:
            self._commit_layers({"0": head.pieces["0"]}, self._newest(delta_df), {})

    def _commit_layers(
        self, lower_layers: dict[str, list[str]], rows: DataFrame, tags: dict
    ) -> None:
        """Commit a snapshot of `lower_layers` plus a new layer of `rows`, sorted by bucket."""
        head = self.head()
        layer_df = self._as_layer(rows, len(lower_layers))
        self._commit_clustered(
            head, lower_layers, layer_df.hint("rebalance", "bucket"), tags
        )

    def _commit_clustered(
        self,
        head: Commit,
        lower_layers: dict[str, list[str]],
        layer_df: DataFrame,
        tags: dict,
    ) -> None:
        clustered_df = layer_df.sortWithinPartitions("layer", "bucket")
        layer_paths = (
            lower_layers
            | {str(len(lower_layers)): []}
            | self._layers.write(clustered_df)
        )
        self._layers.commit(
            head, layer_df.schema, layer_paths, tags | {"keys": self.keys}
        )

    def _as_layer(self, rows: DataFrame, layer_id: int) -> DataFrame:
        return rows.withColumns(
            {"bucket": self._bucket(self._cluster_by), "layer": lit(layer_id)}
        )

    @staticmethod
    def _bucket(column: str) -> Column:
        return pmod(F.hash(column), lit(NUM_BUCKETS))

    def _resolve(self, filter_layer: Callable[[DataFrame], DataFrame]) -> DataFrame:
        head = self.head()
        df = filter_layer(self._layers.read([0], head))
        if len(head.pieces) > 1:
            delta_df = filter_layer(self._changes(head))
            changed_keys_df = delta_df.selectExpr(
                *[f"{key} AS changed_{key}" for key in self.keys]
            )
            join_condition = " AND ".join(
                f"{key} <=> changed_{key}" for key in self.keys
            )
            unchanged_df = df.join(changed_keys_df, expr(join_condition), "left_anti")
            df = unchanged_df.unionByName(
                self._newest(delta_df).filter("NOT tombstone")
            )
        return df.drop("layer", "tombstone", "bucket")

    def _changes(self, head: Commit) -> DataFrame:
        return self._layers.read(range(1, len(head.pieces)), head)

    def _newest(self, delta_df: DataFrame) -> DataFrame:
        latest_layer = F.max("layer").over(Window.partitionBy(*self.keys))
        return (
            delta_df.withColumn("top", latest_layer).filter("layer = top").drop("top")
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a stored table, whether keyed or not."""
    table = Table(spark, path)
    keys = table.head().tags.get("keys")
    return (KeyedTable(spark, path, keys) if keys else table).read()
