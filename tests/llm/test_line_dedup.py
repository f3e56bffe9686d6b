import numpy as np
import pytest

from aislerank.llm import queries
from aislerank.llm.corpus import read_input
from aislerank.llm.cuckoo import CuckooFilter
from aislerank.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm.corpora import create_documents_df
from tests.support import (
    NO_PARTITION_COALESCING,
    NO_BROADCASTS,
    assert_matches_sql,
    configured,
    rows,
)

FOOTER = "All rights are made up here"


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count)


def test_line_dedup_matches_reference_sql(spark, corpus):
    assert_matches_sql(queries.line_dedup(spark, corpus), corpus, "line_dedup")


def test_line_dedup_matches_reference_sql_without_broadcast_joins(
    spark, awkward_corpus
):
    with configured(spark, NO_BROADCASTS):
        assert_matches_sql(
            queries.line_dedup(spark, awkward_corpus), awkward_corpus, "line_dedup"
        )


def test_drops_common_lines_with_filter_shards_in_multiple_partitions(spark):
    footers = "\n".join(f"{FOOTER} {n}" for n in range(60))
    docs = create_documents_df(spark, [(n, footers) for n in range(3)])
    with configured(
        spark, NO_PARTITION_COALESCING | {"spark.sql.shuffle.partitions": "7"}
    ):
        cleaned_rows = rows(drop_common_lines(docs))
    assert cleaned_rows == [(0, "", 60, 60), (1, "", 60, 60), (2, footers, 60, 0)]


def test_preserves_other_columns_and_null_text(spark, awkward_corpus):
    docs = read_input(spark, awkward_corpus)
    cleaned_df = drop_common_lines(docs)
    assert rows(cleaned_df.drop("text", "n_lines", "n_dropped")) == rows(
        docs.drop("text")
    )
    assert cleaned_df.filter("text IS NULL AND n_lines = 1").count() == 2


def test_deleting_documents_reassigns_then_restores_common_line(spark):
    docs = create_documents_df(spark, [(n, f"page {n}\n{FOOTER}") for n in range(4)])

    def get_doc_ids_with_footer(index, num_docs):
        cleaned_df = index.clean(docs.filter(f"doc_id < {num_docs}"))
        return sorted(row.doc_id for row in cleaned_df.collect() if FOOTER in row.text)

    index = LineIndex.build(docs)
    assert get_doc_ids_with_footer(index, 4) == [3]
    index = index.delete(docs.filter("doc_id = 3"))
    assert get_doc_ids_with_footer(index, 3) == [2]
    index = index.delete(docs.filter("doc_id >= 2"))
    assert get_doc_ids_with_footer(index, 2) == [0, 1]
    assert not any(any(row.slots) for row in index.filters.collect())


def test_incremental_index_matches_full_build(spark, sample_corpus, output):
    docs = read_input(spark, sample_corpus)
    stale_docs = docs.filter("doc_id < 100").replace({7: 800}, subset="doc_id")
    LineIndex.build(stale_docs, shards=3).delete(stale_docs.filter("doc_id = 9")).save(
        output
    )
    incremental_index = LineIndex.load(spark, output).insert(docs.filter("doc_id >= 5"))
    full_index = LineIndex.build(docs)
    assert rows(incremental_index.counts) == rows(full_index.counts)
    assert rows(incremental_index.clean(docs)) == rows(full_index.clean(docs))


@pytest.mark.parametrize("count", [0, 1, 9, 45_000])
def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion(count):
    keys = random_keys(count, seed=count)
    cuckoo = CuckooFilter(CuckooFilter.holding(keys).to_bytes())
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(random_keys(100_000, seed=2)).mean() < 3e-4
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all()
        and cuckoo.contains(keys[::2]).sum() <= count / 1000
    )
    cuckoo.delete(keys[1::2])
    assert not cuckoo.buckets.any()


def test_cuckoo_filter_reaches_90_percent_load_and_rejects_inserts_when_full():
    cuckoo = CuckooFilter(bytes(2 * 4096))
    keys = random_keys(4200, seed=3)
    assert cuckoo.insert(keys[:3700]) and cuckoo.contains(keys[:3700]).all()
    assert not cuckoo.insert(keys[3700:])
