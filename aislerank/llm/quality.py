"""Score document quality with regularised quadratic discriminant analysis (QDA).

Clean prose forms a tight cluster in a feature space of a few text statistics, while low-quality
text is spread around it in every direction. Fitting a separate covariance per class gives a closed
decision boundary around that cluster, which a linear model cannot represent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislerank.llm.arrays import RaggedArray
from aislerank.llm.corpus import doc_id, text_bytes
from aislerank.llm.tasks import make_arrow_udf
from aislerank.llm.words import hash_shingles, split_words
from aislerank.operators.lookup import lookup_join

# ASCII character classes whose fraction of a text is used as a feature.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:",
    "symbols": b"!#$%&*<=>?[\\]^`{|}~",
}
WORD_RATIOS = (
    "short_words",
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_trigrams",
)
STATISTICS = ("words", "word_length", *CHARACTER_CLASSES, *WORD_RATIOS)
SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The two class densities and the prior log odds of a good document."""

    poor: Gaussian
    good: Gaussian
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = (
            self.prior
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with these `text_statistics` is good."""

        def quality_score(features: pa.Array) -> pa.Array:
            return pa.array(self.probability(_to_feature_matrix(features)))

        return make_arrow_udf(quality_score, "double")(statistics)


def text_statistics() -> Column:
    """Return the transformed `STATISTICS` of the full text; all zeros if it is null or empty."""

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = compute_statistics(RaggedArray.of_bytes(texts))
        return RaggedArray(
            matrix.ravel(), np.arange(len(matrix) + 1) * len(STATISTICS)
        ).to_lists()

    return make_arrow_udf(extract_features, "array<double>")(text_bytes()).alias(
        "statistics"
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, pooling: float = 0.05, ridge: float = 0.03
) -> QualityModel:
    """Train on all rows of `features` (`doc_id`, `statistics`) that have a `quality` in `labels`.

    Each class covariance is shrunk by `pooling` towards the pooled within-class covariance, and by
    `ridge` towards the diagonal of overall variances. Labels that are not 0 or 1, have a null id or
    conflict are ignored, and duplicates count once. If a class has no examples, every text's score
    is the smoothed fraction of good examples, or 0.5 if there are no examples at all.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .drop("highest")
    )
    examples = lookup_join(
        features.select(doc_id(), "statistics"), valid_labels, ["doc_id"]
    )
    partial_moments = examples.mapInArrow(
        _compute_class_moments, "cell long, total double"
    )
    dim = len(STATISTICS) + 1
    moments = np.zeros((2, dim, dim))
    for cell, total in partial_moments.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return fit_discriminant(moments, pooling, ridge)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` computed from the text alone; null and empty texts are also scored."""
    return docs.withColumn("score", model.score(text_statistics()))


def keep_good(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return docs.filter(model.score(text_statistics()) >= min_score)


def compute_statistics(texts: RaggedArray) -> np.ndarray:
    """Compute one row of `STATISTICS` per text.

    Sizes are log-transformed and ratios square-rooted to make their distributions closer to normal.
    """
    words, lengths = split_words(texts)
    n_bytes = np.maximum(texts.sizes, 1)
    n_words = np.maximum(words.sizes, 1)
    raw = texts.values.tobytes()
    ratios = []
    for chars in CHARACTER_CLASSES.values():
        is_member = bytes(byte in chars for byte in range(256))
        ratios.append(
            texts.count(np.frombuffer(raw.translate(is_member), bool)) / n_bytes
        )

    vocabulary, freqs = words.tally()
    top_repeats = np.zeros(len(texts))
    top_repeats[words.sizes > 0] = (
        freqs[RaggedArray(freqs, vocabulary.offsets).leaders()] - 1
    )
    is_doubled = np.zeros(len(lengths) + 1, bool)
    is_doubled[1:-1] = words.values[1:] == words.values[:-1]
    is_doubled[words.offsets] = False
    trigrams = hash_shingles(words, 3)
    word_counts = [
        words.count(lengths <= SHORT_WORD_BYTES),
        words.sizes - vocabulary.sizes,
        top_repeats,
        words.count(is_doubled),
        trigrams.sizes - trigrams.tally()[0].sizes,
    ]
    ratios += [count / n_words for count in word_counts]
    sizes = [words.sizes, texts.sizes / n_words]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def fit_discriminant(moments: np.ndarray, pooling: float, ridge: float) -> QualityModel:
    """Fit the model from each class's summed outer products of the vectors (1, statistics)."""
    counts = moments[:, 0, 0]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian.of(
            np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        )
        return QualityModel(standard_normal, standard_normal, prior)

    def mean_and_covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = sums[0, 1:] / sums[0, 0]
        return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)

    means, covariances = zip(*map(mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(mean_and_covariance(moments.sum(axis=0))[1])
    diagonal = np.diag(np.maximum(variances, 1e-4))
    blended = [
        (1 - pooling) * covariance + pooling * pooled for covariance in covariances
    ]
    regularised = [
        (1 - ridge) * covariance + ridge * diagonal for covariance in blended
    ]
    return QualityModel(*map(Gaussian.of, means, regularised), prior)


def _compute_class_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dim = len(STATISTICS) + 1
    moments = np.zeros((2, dim, dim))
    for batch in batches:
        features = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
