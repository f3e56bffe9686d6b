"""Count label co-occurrences without exploding each row into all of its pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

# Arrow batches are buffered into blocks of about this many rows and aggregated per block.
BLOCK_ROWS = 200_000


def count_cooccurrences(
    label_sets: DataFrame,
    first: str,
    second: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count the rows containing each (`first`, `second`) label pair per key, as `together`.

    Both input columns are arrays of distinct strings from a limited vocabulary, such as a
    customer's categories. If `second` is omitted, labels are paired within `first`, and each pair
    is returned once with the smaller label first. Keys must not be null.

    The counts are the product of two sparse incidence matrices. Each task multiplies its own rows
    one block at a time, and only the non-zero entries of these products are shuffled and summed.
    """
    keys = list(keys)
    if second is None:
        label_sets = label_sets.filter(size(first) > 1)

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield from _block_product(block, keys, first, second).to_batches()

    dtypes = dict(label_sets.dtypes)
    schema_fields = [f"{key} {dtypes[key]}" for key in keys] + [
        "first string, second string, together long"
    ]
    return (
        label_sets.select(*keys, *dict.fromkeys([first, second or first]))
        .mapInArrow(multiply_blocks, ", ".join(schema_fields))
        .groupBy(*keys, "first", "second")
        .agg(F.sum("together").alias("together"))
    )


def incidence_matrix(label_sets: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    """Build a boolean matrix with a row per set and a column per label, for use inside a task."""
    matrix = np.zeros((len(label_sets), len(vocabulary)), dtype=bool)
    row_indices = np.repeat(np.arange(len(label_sets)), label_sets.value_lengths())
    matrix[row_indices, pc.index_in(label_sets.flatten(), vocabulary).to_numpy()] = True
    return matrix


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _block_product(
    block: pa.Table, keys: list[str], first: str, second: str | None
) -> pa.Table:
    """Compute a block's matrix product row by row: count second labels per key and first label."""
    second_sets = block[second or first].combine_chunks()
    vocabulary = pc.unique(second_sets.flatten()).sort()
    second_codes = pc.index_in(second_sets.flatten(), vocabulary).to_numpy()
    sizes = second_sets.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes

    first_sets = block[first].combine_chunks()
    parent_indices = pc.list_parent_indices(first_sets)
    group_cols = {key: block[key].take(parent_indices) for key in keys} | {
        "first": first_sets.flatten()
    }
    groups = (
        pa.table(group_cols | {"row": parent_indices})
        .group_by(list(group_cols))
        .aggregate([("row", "list")])
    )
    first_codes = pc.index_in(groups["first"], vocabulary).to_pylist()

    entries = [np.empty((3, 0), np.int64)]
    for index, row_indices in enumerate(groups["row_list"].to_numpy()):
        lengths = sizes[row_indices]
        offsets = np.repeat(
            starts[row_indices] - (np.cumsum(lengths) - lengths), lengths
        )
        counts = np.bincount(second_codes[offsets + np.arange(len(offsets))])
        if second is None:
            counts[: first_codes[index] + 1] = 0
        (nonzero_codes,) = counts.nonzero()
        entries.append(
            np.stack(
                [
                    np.full(len(nonzero_codes), index),
                    nonzero_codes,
                    counts[nonzero_codes],
                ]
            )
        )

    group_indices, label_codes, pair_counts = np.concatenate(entries, axis=1)
    return (
        groups.select(list(group_cols))
        .take(group_indices)
        .append_column("second", vocabulary.take(label_codes))
        .append_column("together", pa.array(pair_counts))
    )
