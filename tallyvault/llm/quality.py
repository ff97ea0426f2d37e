"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document features.

Each class is modelled as one Gaussian over the features. Spark aggregates the per-class moments over all labelled rows.
Each covariance is shrunk towards the pooled covariance and towards a diagonal, then factored once, so scoring takes
two small matrix products. The model has a fixed size and is serialised with the tasks, so scoring needs no shuffle.

A score depends only on the full text, regardless of length. Null and empty texts are scored normally, and duplicate
rows get identical scores. The threshold is inclusive. Empty input produces empty output.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    col,
    flatten,
    posexplode_outer,
    transform,
)

from tallyvault.llm.documents import sanitize_text
from tallyvault.llm.tasks import apply_text_udf
from tallyvault.llm.words import TokenizedTexts, ngram_hashes
from tallyvault.operators.skew import salted_join
from tallyvault.sources.shipping import ship_package

DEFAULT_QUALITY_THRESHOLD = 0.7

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": set(string.punctuation) - set(_PROSE_PUNCTUATION),
    "spaces": " \t",
    "line_ends": "\n",
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

FEATURE_NAMES = (
    "length",
    *_BYTE_CLASSES,
    "tiny_words",
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_trigrams",
)

# Smoothing terms for the ratio denominators, so one unusual word does not make a very short text an outlier.
_PRIOR_WORDS, _PRIOR_BYTES = 4, 24

# Keeps the covariance positive definite when a feature is constant across all examples.
_MIN_VARIANCE = 1e-4


def text_features(text: Column) -> Column:
    """Compute the features in `FEATURE_NAMES`: the log word count, then arcsine-square-root transformed ratios."""
    return apply_text_udf(_compute_text_features, "array<double>", text)


def _compute_text_features(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    raw = np.frombuffer(words.raw, np.uint8)
    word_lengths = words.ends - words.starts
    n_bytes = np.diff(words.offsets) - 1
    n_words = np.diff(words.bounds)
    histograms = [
        np.bincount(raw[start : start + size], minlength=256)
        for start, size in zip(words.offsets, n_bytes)
    ]

    row_ids = np.repeat(np.arange(len(texts)), n_words)
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    rows_by_feature = [
        row_ids[word_lengths == 1],
        row_ids[(word_lengths > 1) & (word_lengths <= 3)],
        row_ids[word_lengths > 20],
        row_ids[1:][is_doubled],
    ]
    trigrams = ngram_hashes(words.hashes, 3)
    sorted_trigrams = (
        np.sort(trigrams[start : start + max(count - 2, 0)])
        for start, count in zip(words.bounds, n_words)
    )
    word_counts = [np.bincount(rows, minlength=len(texts)) for rows in rows_by_feature]
    word_counts.append(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in sorted_trigrams]
    )

    byte_ratios = (
        np.array(histograms) @ _BYTE_CLASS_MATRIX / (n_bytes[:, None] + _PRIOR_BYTES)
    )
    word_ratios = np.column_stack(word_counts) / (n_words[:, None] + _PRIOR_WORDS)
    features = np.column_stack(
        [np.log1p(n_words), np.arcsin(np.sqrt(np.hstack([byte_ratios, word_ratios])))]
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(FEATURE_NAMES))


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian distribution.

    `whitening` is the inverse Cholesky factor, and `offset` is the log prior minus half the log determinant.
    """

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.offset
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class DiscriminantModel:
    poor: Gaussian
    good: Gaussian
    knows_both_classes: bool

    def score(self, features: Column) -> Column:
        """Return the probability that a document with these features is high quality."""

        def predict_probability(vectors: pa.Array) -> pa.Array:
            matrix = (
                vectors.flatten().to_numpy().reshape(len(vectors), len(self.good.mean))
            )
            log_odds = self.good.log_density(matrix) - self.poor.log_density(matrix)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        ship_package(SparkSession.active())
        return arrow_udf(predict_probability, "double")(features)


def fit(
    training_df: DataFrame,
    size: int = len(FEATURE_NAMES),
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> DiscriminantModel:
    """Fit a model on the `statistics` column (feature vectors of length `size`) and the `quality` label (0 or 1).

    Each class covariance is blended with the pooled covariance (weight `pooling`), then with the overall feature
    variances (weight `shrinkage`). A class with no examples reuses the other class's distribution, so only the
    Laplace-smoothed priors distinguish them. With no training data, every score is 0.5.
    """
    augmented = array_prepend("statistics", 1.0)
    outer_product = flatten(
        transform(
            augmented, lambda left: transform(augmented, lambda right: left * right)
        )
    )
    sums_df = (
        training_df.select("quality", posexplode_outer(outer_product))
        .groupBy("quality", "pos")
        .sum("col")
    )
    moments = np.zeros((2, size + 1, size + 1))
    for quality, pos, total in sums_df.collect():
        moments[quality].flat[pos] = total

    counts = moments[:, 0, 0]
    total_moments = moments.sum(axis=0)
    priors = (counts + 1) / (counts.sum() + 2)
    means, covariances = zip(
        *[
            _mean_and_covariance(
                class_moments if class_moments[0, 0] else total_moments
            )
            for class_moments in moments
        ]
    )
    pooled = np.average(covariances, axis=0, weights=priors)
    diagonal = np.diag(
        shrinkage * np.diag(_mean_and_covariance(total_moments)[1]) + _MIN_VARIANCE
    )
    regularised = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled) + diagonal
        for cov in covariances
    ]
    return DiscriminantModel(
        *map(Gaussian.of, means, regularised, priors),
        knows_both_classes=bool(counts.all())
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance from the summed outer products of vectors augmented with a leading 1."""
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and feature vector (`statistics`) of each row."""
    return docs.select("doc_id", text_features(sanitize_text()).alias("statistics"))


def train_classifier(features_df: DataFrame, labels_df: DataFrame) -> DiscriminantModel:
    """Train a classifier on `features_df` joined to `labels_df` (`doc_id`, `quality`).

    Labels other than 0 and 1, labels with a null id and conflicting labels are ignored. Duplicate labels count
    once, while duplicate documents count once per row.
    """
    valid_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter(col("quality") == col("highest"))
    )
    return fit(salted_join(features_df, valid_labels_df, "doc_id"))


def filter_by_quality(
    docs: DataFrame,
    model: DiscriminantModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return docs.filter(model.score(text_features(sanitize_text())) >= threshold)
