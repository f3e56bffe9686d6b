"""Hilbert-curve sharding, which enables file skipping for filters on any of several columns.

Sorting by source, then language, then length helps only filters on the source. Instead, each column
is quantised into equal-frequency cells, rows are sorted by the Hilbert index of their cells, and
the curve is split into contiguous ranges. Each range covers a compact region in every column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    struct,
)

from aislerank.llm.corpus import doc_id, text_bytes, unpack_rows
from aislerank.operators.ordering import with_positions
from aislerank.operators.staging import stage
from aislerank.session import run_concurrently

BALANCE_MODES = ("bytes", "rows")

# Per-document storage overhead in a shard: an id and an offset.
RECORD_BYTES = 16


def record_size() -> Column:
    """Return a document's size in a shard in bytes, treating null text as empty."""
    return length(text_bytes()).cast("long") + RECORD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    law: str = "bytes",
    size: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and a zero-based `slot` within the shard to `docs`.

    `law` selects the balance mode. With `rows`, shard row counts differ by at most one. With
    `bytes`, a row is assigned by its middle byte, so a shard differs from the mean by at most the
    largest `size` (default: `record_size`). With few or very large documents, shards can be empty.

    Each string or numeric column in `dimensions` is bucketed into 2 ** `bits` cells at its exact
    quantiles, with nulls in the first. Rows in the same cells are ordered by id and can be split
    across shards, so a dominant source just spans more shards. Duplicate rows each get a slot.
    """
    if (
        law not in BALANCE_MODES
        or num_shards < 1
        or not 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            f"need a law of {BALANCE_MODES}, a shard, and 1 to 63 bits over all dimensions"
        )
    weight = lit(1) if law == "rows" else record_size() if size is None else size
    value_cols = [
        _to_sortable_double(docs, name).alias(f"value_{i}")
        for i, name in enumerate(dimensions)
    ]
    packed_df = docs.select(
        struct("*").alias("row"), doc_id(), weight.alias("weight"), *value_cols
    )
    indexed_df = packed_df.select(
        "row",
        "doc_id",
        greatest(col("weight").cast("long"), lit(1)).alias("weight"),
        _curve_index(packed_df, packed_df.columns[3:], bits).alias("curve_index"),
        lit(0).alias("corpus"),
    )
    staged_df = stage(indexed_df.withColumn("serial", monotonically_increasing_id()))
    ranked_df = with_positions(
        staged_df, ["corpus"], ["curve_index", "doc_id", "serial"], "weight"
    )
    shard_sql = f"cast(2 * running_total - weight AS decimal(20)) * {num_shards} div (2 * group_total)"
    sharded_df = stage(ranked_df.selectExpr("*", f"int({shard_sql}) AS shard"))
    shard_starts_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    result = expr("struct(curve_index, shard, position - first AS slot)")
    return unpack_rows(
        sharded_df.join(shard_starts_df, "shard").withColumn("result", result)
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write one file per shard to a new folder, then a manifest of per-shard min/max values."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/shards")
    min_max_cols = [
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    ]
    sharded_df.groupBy("shard").agg(*min_max_cols).write.parquet(f"{path}/manifest")


def prune_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the ids of shards whose min/max values overlap all inclusive per-column `ranges`."""
    manifest = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (manifest[name]["high"] >= low) & (manifest[name]["low"] <= high)
        )
    return sorted(row.shard for row in manifest.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within `ranges`, scanning only the shards selected by `prune_shards`."""
    df = spark.read.parquet(f"{path}/shards")
    for name, (low, high) in ranges.items():
        df = df.filter(df[name].between(low, high))
    return df.filter(col("shard").isin(prune_shards(spark, path, ranges)))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of `cells` using Skilling's transpose algorithm."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index


def _to_sortable_double(docs: DataFrame, col_name: str) -> Column:
    if dict(docs.dtypes)[col_name] == "string":
        return docs[col_name].cast("binary")
    return nanvl(docs[col_name].cast("double"), lit(None).cast("double"))


def _compute_cell_lower_bounds(
    df: DataFrame, col_name: str, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bound and id of each non-empty cell, bucketing values by their midrank."""
    counts_df = (
        df.select(col(col_name).alias("value")).dropna().groupBy("value").count()
    )
    ranked_df = with_positions(
        counts_df.withColumn("corpus", lit(0)), ["corpus"], ["value"], "count"
    )
    cell = expr(
        f"(2 * running_total - count) * {2**bits} div (2 * group_total) AS cell"
    )
    lower_bounds = (
        ranked_df.groupBy(cell)
        .agg(F.min("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return lower_bounds["value"].to_numpy(), lower_bounds["cell"].to_numpy()


def _curve_index(df: DataFrame, col_names: Sequence[str], bits: int) -> Column:
    jobs = [
        lambda name=name: _compute_cell_lower_bounds(df, name, bits)
        for name in col_names
    ]
    grids = run_concurrently(df.sparkSession, *jobs)

    def curve_index(*columns: pa.Array) -> pa.Array:
        cells = np.zeros((len(columns), len(columns[0])), np.int64)
        for axis, column, (lower_bounds, cell_ids) in zip(cells, columns, grids):
            values = column.drop_null().to_numpy(zero_copy_only=False)
            is_not_null = pc.is_valid(column).to_numpy(zero_copy_only=False)
            axis[is_not_null] = cell_ids[lower_bounds.searchsorted(values, "right") - 1]
        return pa.array(hilbert_index(cells, bits))

    return arrow_udf(curve_index, "long")(*col_names)
