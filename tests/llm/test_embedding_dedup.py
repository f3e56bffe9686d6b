from unittest.mock import patch

import numpy as np
import pytest

from aislerank.llm import embedding_dedup, queries
from aislerank.llm.embedding_dedup import find_similar_vectors
from tests.llm.corpora import find_connected_components
from tests.support import NO_BROADCASTS, assert_same_rows, configured, create_df


def create_embeddings_df(spark, records):
    return create_df(spark, records, "vec_id long, embedding array<double>")


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("offset", [0, 1.5], ids=["spread out", "in a narrow cone"])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(0)
    base_vectors = normalise_vectors(rng.normal(size=(4000, 64)) + offset)
    positives = rotate_to_cosine(base_vectors[:2000], 0.9501, rng)
    negatives = rotate_to_cosine(base_vectors[2000:], 0.9499, rng)
    records = enumerate(np.vstack([base_vectors, positives, negatives]).tolist())
    result = sorted(
        find_similar_vectors(create_embeddings_df(spark, records)).collect()
    )
    link_counts = np.array([row.n_links for row in result])
    assert (
        link_counts[:2000].mean() > 0.97
        and link_counts.max() == 1
        and not link_counts[2000:4000].any()
    )


def test_skewed_cluster_has_exact_link_counts_across_blocks(spark):
    rng = np.random.default_rng(1)
    random_vectors = normalise_vectors(rng.normal(size=(800, 32)))
    cluster = rotate_to_cosine(np.tile(random_vectors[0], (300, 1)), 0.98, rng)
    vectors = rng.permutation(
        np.vstack([random_vectors, cluster, np.tile(cluster[0], (100, 1))])
    )
    with patch.object(embedding_dedup, "BLOCK_VECTORS", (40, 40)), configured(
        spark, NO_BROADCASTS
    ):
        result = find_similar_vectors(
            create_embeddings_df(spark, enumerate(vectors.tolist()))
        ).collect()
    adjacency = vectors @ vectors.T >= 0.95
    roots = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]
    assert sorted(map(tuple, result)) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    valid_records = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    valid_records += [(23, [-1.0, 0.0]), (23, [-1.0, 0.0])]
    result = find_similar_vectors(
        create_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_records])
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22)] + [(23, 1, 23, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert_same_rows(result.collect(), expected)


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    vectors = np.array([[1, 0], [0.95, 0.3122499]], np.float32).astype(float)
    cosine = normalise_vectors(vectors)[1, 0]
    embeddings = create_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    for threshold, expected_links in [(cosine - 1e-12, 1), (cosine + 1e-12, 0)]:
        result = find_similar_vectors(embeddings, threshold).collect()
        assert [row.n_links for row in result] == [expected_links, expected_links]


def test_corpus_link_counts_match_brute_force(spark, corpus):
    embeddings = spark.read.parquet(f"{corpus}/embeddings.parquet").collect()
    vectors = normalise_vectors(
        np.array([row.embedding for row in embeddings] or np.empty((0, 1)))
    )
    expected_links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result = (
        queries.embedding_near_dedup(spark, corpus)
        .select("vec_id", "n_links")
        .collect()
    )
    assert_same_rows(
        result, zip([row.vec_id for row in embeddings], expected_links.tolist())
    )
