import pytest
from pyspark.sql.functions import expr

from aislerank.llm import queries
from aislerank.llm.mixing import fit_mixture, sample_mixture, text_profile, with_copies
from tests.llm.corpora import create_documents_df, read_documents
from tests.support import assert_same_rows, create_df, rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string, n_tokens long"
TARGET_PROPORTIONS = {
    "source": {"web": 0.4, "books": 0.5},
    "lang": {"en": 0.7, "de": 0.3},
    "topic": {0: 0.2, 1: 0.2, 2: 0.6},
}


@pytest.fixture(scope="module")
def correlated(spark):
    """Return a corpus whose sources differ in document count, document length and language."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(pmod(hash(id), 10) < if(id % 10 < 7, 9, 4), 'en', 'de') AS lang",
        "int(id % 3) AS topic",
        "if(id % 10 < 7, 50, 90) + id % 7 AS n_tokens",
    )


def compute_marginal_proportions(docs, column, weight_expr):
    totals = dict(docs.groupBy(column).agg(expr(f"sum({weight_expr})")).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(correlated):
    mixture = fit_mixture(correlated, TARGET_PROPORTIONS)
    copies_df = with_copies(correlated, mixture)
    for column, target in (
        TARGET_PROPORTIONS | {"source": TARGET_PROPORTIONS["source"] | {None: 0.1}}
    ).items():
        assert compute_marginal_proportions(
            copies_df, column, "rate * n_tokens"
        ) == pytest.approx(target, abs=1e-8)
        assert compute_marginal_proportions(
            copies_df, column, "copies * n_tokens"
        ) == pytest.approx(target, abs=0.02)
    assert mixture.rates.max() == 1 and rows(copies_df.selectExpr("max(copies)")) == [
        (1,)
    ]


def test_token_budget_upsamples_documents_independently_of_partitioning(correlated):
    mixture = fit_mixture(correlated, TARGET_PROPORTIONS, budget=5_000_000)
    agg_exprs = ["sum(n_tokens)", "count(*)", "count(DISTINCT doc_id)", "sum(doc_id)"]
    sample_df = sample_mixture(correlated, mixture)
    num_tokens, num_rows, num_distinct, _ = summary = sample_df.selectExpr(
        *agg_exprs
    ).first()
    assert num_tokens == pytest.approx(5_000_000, rel=0.01) and num_rows > num_distinct
    assert sample_df.columns == correlated.columns
    assert (
        sample_mixture(correlated.repartition(7), mixture)
        .selectExpr(*agg_exprs)
        .first()
        == summary
    )


def test_exponent_smooths_common_sources_and_preserves_rare_source_proportions(spark):
    source_sizes = [
        ("big", 810),
        ("small", 90),
        ("rare", 40),
        (None, 60),
        ("void", None),
        ("void", -3),
    ]
    docs = create_df(
        spark,
        [(None, "", name, "en", size) for name, size in source_sizes],
        DOCUMENT_SCHEMA,
    )
    mixture = fit_mixture(docs, {"source": 0.5}, min_share=0.05)
    copies_df = with_copies(docs, mixture).filter("n_tokens > 0")
    expected = {"big": 0.675, "small": 0.225, "rare": 0.04, None: 0.06}
    assert compute_marginal_proportions(
        copies_df, "source", "rate * n_tokens"
    ) == pytest.approx(expected)


def test_conflicting_targets_warn_and_invalid_targets_raise(spark):
    docs = create_df(
        spark, [(1, "", "a", "en", 10), (2, "", "b", "de", 10)], DOCUMENT_SCHEMA
    )
    with pytest.warns(UserWarning, match="missed by 0.400"):
        fit_mixture(
            docs, {"source": {"a": 0.9, "b": 0.1}, "lang": {"en": 0.5, "de": 0.5}}
        )
    with pytest.raises(ValueError, match="more than 1"):
        fit_mixture(docs, {"source": {"a": 0.9, "b": 0.2}})


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = ["Orchids need light, orchids need water", "on orchids", "a b", None]
    profiles = (
        create_documents_df(spark, enumerate(texts))
        .select(text_profile(1000))
        .collect()
    )
    (num_tokens, topic), *other_profiles = [tuple(row[0]) for row in profiles]
    assert (num_tokens, other_profiles) == (6, [(2, topic), (2, None), (0, None)])


def test_every_input_row_gets_a_sampling_probability(spark, corpus):
    actual = queries.source_mix(spark, corpus).collect()
    assert all(
        0 <= row.probability <= 1 and (row.kept or row.probability < 1)
        for row in actual
    )
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in read_documents(corpus)
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in actual], word_counts)
