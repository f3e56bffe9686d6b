import zlib

import numpy as np
import pyarrow as pa
import pytest

from aislerank.llm import quality, queries
from aislerank.llm.arrays import RaggedArray
from aislerank.llm.corpus import read_input
from tests.llm.corpora import create_documents_df, read_documents
from tests.support import assert_same_rows, create_df


def test_held_out_accuracy_of_both_classes(spark, large_corpus):
    scores_df = queries.quality_scores(spark, large_corpus).filter("held_out")
    labelled_df = scores_df.join(read_input(spark, large_corpus, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, sample_corpus, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_corpus}/documents.parquet")
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df = read_input(spark, sample_corpus, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    score_dfs = [
        queries.quality_scores(spark, str(path)) for path in (sample_corpus, tmp_path)
    ]
    assert_same_rows(score_dfs[0].collect(), score_dfs[1].collect())


def test_every_row_gets_a_probability(spark, corpus):
    scored_rows = queries.quality_scores(spark, corpus).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    doc_ids = [doc_id for doc_id, _ in read_documents(corpus)]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in doc_ids
    ]
    assert_same_rows([row[:2] for row in scored_rows], zip(doc_ids, held_out))


def test_text_statistics_match_hand_computed_values():
    features = quality.compute_statistics(
        RaggedArray.of_bytes(pa.array(["go", "Go go go go, 1234!", None]))
    )
    ratios = [1 / 18, 4 / 18, 1 / 18, 1 / 18, 4 / 5, 2 / 5, 2 / 5, 2 / 5, 0]
    assert features[1] == pytest.approx([np.log(6), np.log1p(18 / 5), *np.sqrt(ratios)])
    assert not features[2].any()


def test_score_matches_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    num_features = len(quality.STATISTICS)
    class_samples = [
        rng.normal(0, 1.5, (99, num_features)),
        rng.normal(0.2, 1, (299, num_features)),
    ]
    design_matrices = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    model = quality.fit_discriminant(
        np.array([x.T @ x for x in design_matrices]), 0.25, 0.1
    )

    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = (99 * class_covs[0] + 299 * class_covs[1]) / 398
    total_var = np.vstack(class_samples).var(axis=0)
    point = rng.normal(size=num_features)
    densities = []
    for samples, class_cov in zip(class_samples, class_covs):
        shrunk_cov = 0.9 * (0.75 * class_cov + 0.25 * pooled_cov) + 0.1 * np.diag(
            total_var
        )
        delta = point - samples.mean(axis=0)
        density = (
            np.exp(-delta @ np.linalg.solve(shrunk_cov, delta) / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
        densities.append((len(samples) + 1) * density)
    assert model.probability(point[None])[0] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_conflicting_labels_are_ignored_and_single_class_yields_smoothed_prior(spark):
    docs = create_documents_df(
        spark, [(1, "fine words"), (2, "more of them"), (3, "$$$"), (4, None)]
    )
    label_rows = [(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, None), (None, 0)]
    labels_df = create_df(spark, label_rows, "doc_id long, quality int")
    model = quality.fit_quality_model(
        docs.select("doc_id", quality.text_statistics()), labels_df
    )
    scores = [row.score for row in quality.with_quality_score(docs, model).collect()]
    assert scores == pytest.approx([0.75] * 4)
