from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from aislerank.llm import exact_dedup, queries
from aislerank.llm.corpus import read_input
from tests.llm.corpora import create_documents_df
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    configured,
    get_query_plan,
    rows,
)


def test_duplicate_groups_match_reference_sql(spark, corpus):
    assert_matches_sql(queries.exact_dedup(spark, corpus), corpus, "exact_dedup")


def test_matches_reference_sql_with_small_partitions_and_no_broadcast(
    spark, awkward_corpus
):
    with configured(spark, NO_BROADCASTS | {"spark.sql.files.maxPartitionBytes": "8k"}):
        result = exact_dedup.find_exact_duplicates(
            read_input(spark, awkward_corpus), fan_in=2
        )
        assert_matches_sql(result, awkward_corpus, "exact_dedup")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs = create_documents_df(
        spark, [(1, "ab"), (3, "a b"), (2, "a\tb"), (2, "a\tb"), (4, "AB")]
    )
    assert rows(exact_dedup.drop_exact_duplicates(docs)) == [(2, "a\tb"), (4, "AB")]


def test_multi_pass_merge_avoids_python_udfs_and_separates_digest_collisions(spark):
    entries = spark.range(0, 640, numPartitions=4).selectExpr(
        "int(id % 16) AS run",
        "unhex(sha2(string(id % 5), 256)) AS digest",
        "id div 320 AS witness",
        "1 AS n_bytes",
        "struct(id) AS best",
        "1 AS group_size",
    )
    merged = exact_dedup.merge_runs(entries, runs=16, fan_in=4)
    plan = get_query_plan(merged)
    assert (
        plan.count("Exchange") == 2 and "SortAggregate" in plan and "Python" not in plan
    )
    expected = {(first_id + digest, 64) for first_id in (0, 320) for digest in range(5)}
    assert set(rows(merged.select("best.id", "group_size"))) == expected


def test_raises_on_hash_collision(spark):
    constant_hash_columns = [
        lit(b"same").alias("digest"),
        lit(0).alias("witness"),
        lit(0).alias("n_bytes"),
    ]
    docs = create_documents_df(spark, [(1, "this"), (2, "that")])
    with patch.object(exact_dedup, "_identity", lambda: constant_hash_columns):
        with pytest.raises(ValueError, match="different texts"):
            exact_dedup.find_exact_duplicates(docs)
