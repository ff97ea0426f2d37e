"""PCA whitening of embeddings, based on an exact scatter matrix.

Vectors are quantized to integers. Each task computes the sums and cross-products of its rows from their bit planes,
and Spark aggregates them per matrix cell. Centering uses integer arithmetic, so the covariance being decomposed is
accurate to the last bit and independent of row order and partitioning. Vectors are never shuffled or collected.

The input has an integer `vec_id`, which is passed through and may be null or duplicated, and an array `embedding`.
Other columns are ignored. Duplicate rows are each counted and produce identical results. A row is dropped if its
vector is null or empty, contains a null, non-finite or out-of-range entry, or does not match the model's dimensions.
Zero-variance components are also dropped, so identical vectors yield no components. Equal eigenvalues get arbitrary
orthogonal directions, consistent across rows. Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, zeroifnull

from tallyvault.functions.aggregates import sum_columns
from tallyvault.llm.bit_planes import select_exact_dtype, compute_moments
from tallyvault.llm.tasks import map_batches

# Limits the size of the collected scatter matrix and the broadcast eigenvectors.
MAX_DIMENSIONS = 4_096

BLOCK_ROWS = 4_096

# Number of leading rows sampled to guess the vector length. The guess does not affect the fitted model.
SAMPLE_ROWS = 64

# Sums are split at this base into high and low limbs, because the largest would overflow a single decimal.
_LIMB_BASE = 1 << 64
_MOMENT_CELLS_DDL = "cell int, high decimal(38, 0), low decimal(38, 0)"
_SCATTER_DDL = (
    "row int, column int, n long, row_mean double, column_mean double, scatter double"
)


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes an entry c to floor(`scale` * c) + `offset`. Results wider than 61 bits are out of range."""

    scale: float = 1024
    offset: int = 100_000

    def usable(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows whose `embedding` is non-empty and fully in range, in blocks of 1 to `BLOCK_ROWS` rows."""
        limit = ((1 << 61) - abs(self.offset)) / self.scale
        for block in (
            batch.slice(start, BLOCK_ROWS)
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        ):
            lengths = _vector_lengths(block["embedding"])
            is_valid = lengths > 0
            out_of_range = np.flatnonzero(
                ~(np.abs(_flatten_vectors(block["embedding"])) < limit)
            )
            is_valid[np.searchsorted(np.cumsum(lengths), out_of_range, "right")] = False
            if is_valid.any():
                yield block if is_valid.all() else block.filter(is_valid)

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each `usable` block with its quantized vectors as a matrix. All vectors must have the same length."""
        for block in self.usable(batches):
            entries = _flatten_vectors(block["embedding"]).reshape(len(block), -1)
            yield block, np.floor(entries * self.scale).astype(np.int64) + self.offset


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Model fitted by `fit_whitening` on `n` vectors quantized with `grid`, whose per-dimension totals are `sums`.

    The columns of `directions` are unit eigenvectors of the covariance, signed so that their largest entry is positive
    and sorted by descending `variances`. `explained` holds each component's explained variance ratio.
    """

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, the `whitened` coordinates and the exact `deviation` for each valid row.

        `deviation` is the sum of (n * x - sums)^2 over all dimensions, or null if it exceeds 38 digits.
        """
        input_df = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
            size("embedding") == len(self.sums)
        )
        whiten = partial(
            _whiten_partition,
            model=embeddings.sparkSession.sparkContext.broadcast(self),
        )
        return map_batches(
            input_df,
            whiten,
            "vec_id long, whitened array<double>, deviation decimal(38, 0)",
        )


def fit_whitening(
    embeddings: DataFrame,
    components: int = 8,
    grid: QuantizationGrid = QuantizationGrid(),
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit up to `components` principal components on all valid rows whose vector has `dimensions` entries.

    `dimensions` defaults to the most common length, the larger on a tie. One scan is enough if most rows are valid and
    have the most common length in the sample. Otherwise a second scan counts the lengths, and a third may be needed.
    """
    vectors = embeddings.select("embedding")
    moments = (
        _moments_for_modal_length(vectors, grid)
        if dimensions is None
        else aggregate_moments(vectors, grid, dimensions)
    )
    n, sums = moments[-1, -1], moments[-1, :-1]
    scatter = n * moments[:-1, :-1] - np.outer(sums, sums)
    covariance = (scatter / max(n, 1) ** 2).astype(float)

    variances, directions = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(sums) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    variances = variances[top_indices]
    directions = directions[:, top_indices]
    signs = np.where(
        directions.max(axis=0, initial=0) >= -directions.min(axis=0, initial=0), 1, -1
    )
    return WhiteningModel(
        grid, n, sums, directions * signs, variances, variances / np.trace(covariance)
    )


def aggregate_moments(
    vectors: DataFrame, grid: QuantizationGrid, dimensions: int
) -> np.ndarray:
    """Sum the `compute_moments` matrices over all valid rows whose `embedding` has `dimensions` entries."""
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have up to {MAX_DIMENSIONS} entries")
    matching_vectors = vectors.filter(size("embedding") == dimensions)
    partial_moments = map_batches(
        matching_vectors, partial(_partition_moments, grid=grid), _MOMENT_CELLS_DDL
    )
    cells = (
        partial_moments.groupBy("cell")
        .agg(*sum_columns("high", "low"))
        .toArrow()
        .sort_by("cell")
    )
    moments = np.zeros((dimensions + 1, dimensions + 1), object)
    if len(cells):
        limbs = zip(cells["high"], cells["low"])
        moments[np.triu_indices_from(moments)] = [
            int(high.as_py()) * _LIMB_BASE + int(low.as_py()) for high, low in limbs
        ]
    return moments + np.triu(moments, 1).T


def compute_identity_error(whitened: DataFrame, components: int) -> float | None:
    """Return the maximum absolute difference between the `whitened` covariance and the identity, or None if empty.

    Each task centers its rows on their mean, and the scatter of the task means is then added (Chan, Golub and
    LeVeque, 1979).
    """
    if not components:
        return None
    n = col("n")
    cell_window = Window.partitionBy("row", "column")

    def center(mean_col: str) -> Column:
        return col(mean_col) - F.sum(n * col(mean_col)).over(cell_window) / F.sum(
            n
        ).over(cell_window)

    error = F.abs(
        F.sum("scatter") / F.sum(n) - (col("row") == col("column")).cast("int")
    )
    errors = (
        map_batches(whitened.select("whitened"), _partition_scatter, _SCATTER_DDL)
        .withColumn(
            "scatter", col("scatter") + n * center("row_mean") * center("column_mean")
        )
        .groupBy("row", "column")
        .agg(error.alias("error"))
    )
    return errors.agg(F.max("error")).first()[0]


def _vector_lengths(vectors: pa.ListArray) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()


def _flatten_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Flatten the vectors into one float64 array. Null entries become NaN."""
    return (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )


def _moments_for_modal_length(vectors: DataFrame, grid: QuantizationGrid) -> np.ndarray:
    """Run `aggregate_moments` for the most common length, accepting the sample's mode if it covers a majority of rows."""
    sample_lengths = vectors.select(zeroifnull(size("embedding"))).take(SAMPLE_ROWS)
    candidate_length = mode(
        [length for (length,) in sample_lengths if 0 < length <= MAX_DIMENSIONS] or [0]
    )
    moments = aggregate_moments(vectors, grid, candidate_length)
    if 2 * moments[-1, -1] > vectors.count():
        return moments
    lengths = map_batches(vectors, partial(_partition_lengths, grid=grid), "length int")
    (modal_length,) = lengths.agg(
        zeroifnull(-F.mode(-col("length"), deterministic=True))
    ).first()
    return (
        moments
        if modal_length == candidate_length
        else aggregate_moments(vectors, grid, modal_length)
    )


def _partition_lengths(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid
) -> Iterator[dict]:
    return (
        {"length": _vector_lengths(block["embedding"])}
        for block in grid.usable(batches)
    )


def _partition_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    n, mean, scatter = 0, 0.0, 0.0
    for batch in filter(len, batches):
        vectors = _flatten_vectors(batch["whitened"]).reshape(len(batch), -1)
        batch_mean = vectors.mean(axis=0)
        batch_weight = len(vectors) / (n + len(vectors))
        centered = vectors - batch_mean
        delta = batch_mean - mean
        scatter += centered.T @ centered + np.outer(delta, delta) * n * batch_weight
        n = n + len(vectors)
        mean = mean + delta * batch_weight
    if n:
        row, column = np.triu_indices(len(mean))
        means = {"row_mean": mean[row], "column_mean": mean[column]}
        yield {
            "row": row,
            "column": column,
            "n": np.full(len(row), n),
            **means,
            "scatter": scatter[row, column],
        }


def _partition_moments(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid
) -> Iterator[dict]:
    moments = sum(compute_moments(vectors) for _, vectors in grid.blocks(batches))
    if isinstance(moments, np.ndarray):
        cells = moments[np.triu_indices_from(moments)]
        yield {
            "cell": np.arange(len(cells)),
            "high": cells // _LIMB_BASE,
            "low": cells % _LIMB_BASE,
        }


def _whiten_partition(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[dict]:
    fitted = model.value
    # The mean is `quotient` + `remainder` / n. Subtracting the integer part first is exact and keeps the values small.
    n = fitted.n
    projection = fitted.directions / np.sqrt(fitted.variances)
    quotient = (fitted.sums // n).astype(np.int64)
    remainder = fitted.sums % n
    for block, vectors in fitted.grid.blocks(batches):
        shifted = vectors - quotient
        # Unlike matmul, einsum rounds a row identically regardless of its position in the block.
        whitened = np.einsum(
            "rd,dc->rc", shifted - (remainder / n).astype(float), projection
        )
        max_abs = int(np.abs(shifted).max())
        shifted = shifted.astype(
            select_exact_dtype(len(remainder) * max_abs * max(max_abs, n))
        )
        squares, products = (
            (shifted * factor).sum(axis=1).astype(object)
            for factor in (shifted, remainder.astype(shifted.dtype))
        )
        deviations = n * n * squares - 2 * n * products + remainder @ remainder
        yield {
            "vec_id": block["vec_id"],
            "whitened": pa.ListArray.from_arrays(
                np.arange(len(block) + 1) * projection.shape[1], whitened.ravel()
            ),
            "deviation": np.where(deviations < 10**38, deviations, None),
        }
