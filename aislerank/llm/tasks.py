"""Handing Spark's rows to NumPy in portions of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from aislerank.llm.arrays import iter_chunk_ranges, find_run_boundaries
from aislerank.session import get_shuffle_partitions

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# Array code needs tens of bytes of scratch space for each byte of text.
CHUNK_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Keep Arrow batches small, unless the session has a size of its own for them.

    Spark's default suits narrow rows; with whole documents it takes hundreds of MB for each task.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """A broadcast that brings its classes along, so that executors need no copy of this package."""

    class Travelling:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(Travelling())


def apply_in_chunks(compute: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """`compute` applied to a few rows at a time, by the size of the first column's values."""
    first = columns[0]
    sizes = (
        first.value_lengths()
        if pa.types.is_list(first.type)
        else pc.binary_length(first)
    )
    parts = list(iter_chunk_ranges(sizes.fill_null(0).to_numpy(), CHUNK_BYTES)) or [
        (0, 0)
    ]
    return pa.concat_arrays(
        [compute(*(column[a:b] for column in columns)) for a, b in parts]
    )


def make_arrow_udf(
    compute: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A Spark function of texts or lists, and further columns, that `compute` evaluates."""
    limit_arrow_batch_size(SparkSession.active())

    def evaluate(*columns: pa.Array) -> pa.Array:
        return apply_in_chunks(compute, *columns)

    evaluate.__name__ = compute.__name__
    return arrow_udf(evaluate, returns)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    returns: str,
) -> DataFrame:
    """Apply `compute` to batches of whole groups, given with the row at which each group starts.

    Unlike `applyInArrow` this is cheap for millions of tiny groups. The keys are non-null numbers,
    and the caller sees to it that no group is large.
    """
    limit_arrow_batch_size(frame.sparkSession)

    def regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            bounds = find_run_boundaries(*(rows[key].to_numpy() for key in keys))
            if len(bounds) > 2:
                yield compute(rows[: bounds[-2]], bounds[:-1])
            held = rows[bounds[-2] :]
        if held is not None:
            yield compute(held, np.array([0, len(held)]))

    regroup.__name__ = compute.__name__
    return (
        frame.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(regroup, returns)
    )


def group_capacity(
    spark: SparkSession, total: int | None, least: int, most: int
) -> int:
    """How much of `total` one group may hold: half of an average task, within the given limits."""
    return min(max((total or 0) // (2 * get_shuffle_partitions(spark)), least), most)
