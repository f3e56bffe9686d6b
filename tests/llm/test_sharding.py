import zlib
from itertools import groupby, product

import numpy as np
import pytest

from aislerank.llm import queries, sharding
from aislerank.llm.corpus import read_input
from tests.llm.corpora import read_documents
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_balanced_hilbert_ranges_with_contiguous_slots(spark, corpus):
    sharded_rows = sorted(
        queries.hilbert_shards(spark, corpus).collect(), key=lambda row: row[4:6]
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_documents(corpus)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)
    assert [row.curve_index for row in sharded_rows] == sorted(
        row.curve_index for row in sharded_rows
    )

    doc_sizes = [row.size for row in sharded_rows]
    for shard, group in groupby(sharded_rows, lambda row: row.shard):
        slots, shard_doc_sizes = zip(*((row.slot, row.size) for row in group))
        assert shard in range(40) and slots == tuple(range(len(slots)))
        assert abs(sum(shard_doc_sizes) - sum(doc_sizes) / 40) <= max(doc_sizes)


def test_shard_row_counts_are_balanced_and_other_columns_are_preserved(
    spark, awkward_corpus
):
    docs = read_input(spark, awkward_corpus)
    sharded_df = sharding.assign_shards(docs, ["source", "n_chars"], 7, law="rows")
    counts = [count for _, count in rows(sharded_df.groupBy("shard").count())]
    assert len(counts) == 7 and max(counts) - min(counts) <= 1
    assert rows(sharded_df.drop("curve_index", "shard", "slot")) == rows(
        docs.drop("shard")
    )


def test_range_filter_on_either_dimension_prunes_most_files(spark, output):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "format_string('%02d', id % 64) AS source",
        "id * id AS age",
    )
    dimensions = ["source", "age"]
    sharding.write_shards(
        sharding.assign_shards(docs, dimensions, 64), dimensions, output
    )
    for column, (low, high) in {
        "source": ("10", "13"),
        "age": (1100**2, 1500**2),
    }.items():
        assert len(sharding.prune_shards(spark, output, {column: (low, high)})) <= 20
        filtered_df = sharding.read_shards(spark, output, {column: (low, high)}).select(
            docs.columns
        )
        assert rows(filtered_df) == rows(docs.filter(docs[column].between(low, high)))
