"""Test bit-sliced moments against exact integer arithmetic, and whitening against an SVD reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_last, lit, size
from pyspark.sql.types import ArrayType, DoubleType, LongType
from tallyvault.llm.bit_planes import compute_moments
from tallyvault.llm.whitening import fit_whitening, compute_identity_error
from tallyvault.schemas import build_schema
from tests.support import make_df, get_query_plan, rows_of, settings

EMBEDDINGS_SCHEMA = build_schema(vec_id=LongType(), embedding=ArrayType(DoubleType()))


def make_embeddings_df(spark, rows, num_partitions=3):
    conflicting_columns = {
        name: lit(name) for name in ("whitened", "deviation", "cell", "n")
    }
    return (
        make_df(spark, rows, EMBEDDINGS_SCHEMA)
        .repartition(num_partitions)
        .withColumns(conflicting_columns)
    )


def reference_whitening(vectors) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return each vector's deviation and absolute whitened coordinates, and the explained variance ratios."""
    quantized = np.array(
        [
            [math.floor(1024 * value) + 100_000 for value in vector]
            for vector in vectors
        ],
        object,
    )
    centred = len(quantized) * quantized - quantized.sum(axis=0)
    u, s, _ = np.linalg.svd(centred.astype(float), full_matrices=False)
    return (
        (centred**2).sum(axis=1).tolist(),
        np.abs(u) * math.sqrt(len(quantized)),
        s**2 / (s**2).sum(),
    )


@pytest.mark.parametrize("n_rows", [1, 63, 64, 65, 300])
@pytest.mark.parametrize("bits", [0, 3, 11, 28, 61])
def test_bit_plane_popcounts_give_exact_cross_products(n_rows, bits):
    vectors = np.random.default_rng(bits).integers(
        -(1 << bits) + 1, 1 << bits, (n_rows, 5)
    )
    augmented = np.column_stack([vectors, np.ones(n_rows, int)]).astype(object)
    assert compute_moments(vectors).tolist() == (augmented.T @ augmented).tolist()


def test_drops_invalid_vectors_and_preserves_precision_with_large_mean(spark):
    valid_vectors = (
        np.random.default_rng(0).normal(size=(90, 3)) * [1e7, 3e6, 1e6] + 1e14
    ).tolist()
    valid_vectors += valid_vectors[:1] * 30
    invalid_vectors = [
        None,
        [],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1.0, 1.0, -math.inf],
        [1e300, 0.0, 0.0],
        [1.0],
        [0.0] * 9_000,
    ]
    df = make_embeddings_df(
        spark,
        [
            *enumerate(valid_vectors[:-1]),
            (None, valid_vectors[-1]),
            *[(-1, vector) for vector in invalid_vectors],
        ],
    )
    actual = fit_whitening(df).apply(df).orderBy(asc_nulls_last("vec_id")).collect()
    deviations, coordinates, _ = reference_whitening(valid_vectors)
    assert [row.deviation for row in actual] == deviations and max(deviations) > 2**63
    assert np.abs([row.whitened for row in actual]) == pytest.approx(
        coordinates, abs=1e-12
    )
    assert {tuple(row.whitened) for row in actual[90:]} == {tuple(actual[0].whitened)}


def test_model_is_bitwise_identical_across_partition_counts(spark):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(5_000, 6)).tolist()))
    baseline_model, partitioned_model = (
        fit_whitening(make_embeddings_df(spark, rows, num_partitions), dimensions=6)
        for num_partitions in (1, 7)
    )
    assert (
        baseline_model.directions.tobytes() == partitioned_model.directions.tobytes()
        and baseline_model.n == len(rows)
    )
    assert "Exchange" not in get_query_plan(
        baseline_model.apply(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    )


@pytest.mark.parametrize(
    "vectors, shares",
    [
        (
            [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]],
            [0.5, 0.5],
        ),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [4.0, 8.0, 12.0]], [1.0]),
        ([[1.0, 2.0]] * 3, []),
    ],
    ids=["tied", "on_a_line", "all_equal"],
)
def test_whitens_tied_components_and_drops_zero_variance_components(
    spark, vectors, shares
):
    df = make_embeddings_df(spark, list(enumerate(vectors)))
    model = fit_whitening(df)
    whitened_df = model.apply(df)
    assert model.explained.tolist() == pytest.approx(shares)
    assert rows_of(whitened_df.select(size("whitened"))) == [(len(shares),)] * len(
        vectors
    )
    assert compute_identity_error(whitened_df, len(shares)) == (
        pytest.approx(0, abs=1e-12) if shares else None
    )


def test_identity_error_uses_mean_centred_rows(spark):
    df = spark.sql("VALUES (array(8D, 1D)), (array(12D, -1D)) AS rows(whitened)")
    assert compute_identity_error(df, 2) == pytest.approx(3)


def test_identity_error_with_many_components_and_mean_drift_across_partitions(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(600, 200))
        + np.linspace(1e6, 1e6 + 9, 600)[:, None]
    )
    df = make_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    ).repartitionByRange(5, "vec_id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        error = compute_identity_error(
            df.withColumnRenamed("embedding", "whitened"), 200
        )
    assert error == pytest.approx(
        np.abs(np.cov(vectors.T, bias=True) - np.eye(200)).max(), rel=1e-9
    )


@pytest.mark.parametrize(
    "first, dimensions, n",
    [
        ([[1.0, 2.0]] * 70, 3, 100),
        ([[1.0, 2.0]] * 100, 3, 100),
        ([[1.0, 2.0]] * 101, 2, 101),
        ([[1.0, math.nan], [None, 2.0]] * 200, 3, 100),
        ([None, []] * 200, 3, 100),
    ],
    ids=["fewer", "tied", "more", "more_but_unusable", "without_entries"],
)
def test_infers_dimensions_from_most_common_valid_length_regardless_of_leading_rows(
    spark, first, dimensions, n
):
    vectors = [*first, *np.random.default_rng(3).normal(size=(100, 3)).tolist()]
    model = fit_whitening(make_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA))
    assert (len(model.sums), model.n) == (dimensions, n)
