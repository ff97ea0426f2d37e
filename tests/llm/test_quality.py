"""Test the quality classifier's feature extraction, scoring and threshold filtering."""

import math
import re
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tallyvault.llm import quality
from tallyvault.schemas import build_schema
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import make_df, rows_of

EXAMPLES_SCHEMA = build_schema(
    quality=IntegerType(), statistics=ArrayType(DoubleType())
)


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(size=(count, 3)) @ rng.normal(size=(3, 3)) + count / 50
        for count in (39, 59)
    ]
    points = np.vstack(class_samples)
    priors = [0.4, 0.6]
    class_covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, covariance, prior in zip(class_samples, class_covariances, priors):
        blended_cov = 0.8 * covariance + 0.2 * (
            0.4 * class_covariances[0] + 0.6 * class_covariances[1]
        )
        shrunk_cov = 0.7 * blended_cov + np.diag(0.3 * points.var(axis=0) + 1e-4)
        centered = points - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )

    examples_df = make_df(
        spark,
        [
            (label, list(row))
            for label, rows in enumerate(class_samples)
            for row in rows
        ],
        EXAMPLES_SCHEMA,
    )
    model = quality.fit(examples_df, size=3, pooling=0.2, shrinkage=0.3)
    scores = [
        score
        for (score,) in examples_df.select(model.score(col("statistics"))).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    "labels, knows_both_classes",
    [
        ("(901, 1), (901, 1), (903, 0), (-1, 0), (NULL, 1)", True),
        ("(904, 1), (903, 0), (903, 1), (901, NULL), (902, 7)", False),
        ("(12345, 1)", False),
    ],
)
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, labels, knows_both_classes
):
    features_df = quality.extract_document_features(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    model = quality.train_classifier(
        features_df, spark.sql(f"VALUES {labels} AS labels(doc_id, quality)")
    )
    assert model.knows_both_classes == knows_both_classes
    assert features_df.filter(
        model.score(col("statistics")).between(0, 1)
    ).count() == len(EDGE_CASE_ROWS)


def reference_statistics(text: str | None) -> list[float]:
    text_bytes = (text or "").encode()
    words = text_bytes.lower().split()
    trigrams = list(zip(words, words[1:], words[2:]))
    char_classes = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,;:'\"()?-]",
        rb"[!#-&*+/<=>@\[-`{-~]",
        rb"[ \t]",
        rb"\n",
    ]
    counts = [
        sum(min_len <= len(word) <= max_len for word in words)
        for min_len, max_len in ((1, 1), (2, 3), (21, len(text_bytes)))
    ]
    counts += [
        sum(first == second for first, second in pairwise(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    ratios = [
        len(re.findall(pattern, text_bytes)) / (len(text_bytes) + 24)
        for pattern in char_classes
    ] + [n / (len(words) + 4) for n in counts]
    return [
        math.log(len(words) + 1),
        *[math.asin(math.sqrt(ratio)) for ratio in ratios],
    ]


def test_features_match_reference(spark, sample_rows):
    texts = [text for _, text in sample_rows + EDGE_CASE_ROWS] + [
        "".join(map(chr, range(200)))
    ]
    for doc_id, features in quality.extract_document_features(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect():
        assert features == pytest.approx(reference_statistics(texts[doc_id]))


def test_quality_threshold_is_inclusive(spark):
    model = SimpleNamespace(score=lambda _: col("doc_id") / 10)
    assert rows_of(
        quality.filter_by_quality(
            make_documents_df(spark, [(6, "a"), (7, "b")]), model
        ).select("doc_id")
    ) == [(7,)]
