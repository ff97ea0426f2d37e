"""Exact sums and cross-products of integer vectors using bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001).

Each dimension is shifted so that its minimum is 0. Bit a of 64 consecutive rows is packed into one word of *bit plane*
a. The dot product of two dimensions is the sum of popcount(plane a & plane b) * 2^(a + b) over their planes a and b.
"""

import numpy as np


def select_exact_dtype(max_value: int) -> type:
    """Return int64 if it can hold `max_value`, otherwise the object dtype for arbitrary-precision Python integers."""
    return np.int64 if max_value < 1 << 63 else object


def pack_planes(shifted: np.ndarray) -> np.ndarray:
    """Pack rows of non-negative integers into a (dimension, plane, word) array, zero-padding the last word."""
    n_rows, n_dimensions = shifted.shape
    columns = np.zeros(
        (n_dimensions, -(-n_rows // 64) * 64), np.min_scalar_type(shifted.max())
    )
    columns[:, :n_rows] = shifted.T
    n_planes = max(int(shifted.max()).bit_length(), 1)
    planes = [
        np.packbits(columns >> plane & 1 != 0, axis=1) for plane in range(n_planes)
    ]
    return np.stack(planes, axis=1).view(np.uint64)


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the Gram matrix X^T X as Python integers, where X is `vectors` with a column of ones appended.

    The last row and column hold the sum of each dimension, and the bottom-right entry is the number of vectors.
    """
    n_rows, n_dimensions = vectors.shape
    minimums = vectors.min(axis=0)
    planes = pack_planes(vectors - minimums)
    n_planes = planes.shape[1]
    weights = np.array(
        [1 << plane for plane in range(n_planes)],
        select_exact_dtype(n_rows << 2 * n_planes),
    )
    upper = np.zeros((n_dimensions, n_dimensions), weights.dtype)
    for dimension in range(n_dimensions):
        for plane, weight in zip(planes[dimension], weights):
            upper[dimension, dimension:] += weight * (
                _popcount(planes[dimension:] & plane) @ weights
            )

    shift = minimums.astype(object)
    shifted_sums = (_popcount(planes) @ weights).astype(object)
    sums = shifted_sums + n_rows * shift
    moments = np.empty((n_dimensions + 1, n_dimensions + 1), object)
    moments[:-1, :-1] = (
        upper
        + np.triu(upper, 1).T
        + np.outer(shift, shifted_sums)
        + np.outer(sums, shift)
    )
    moments[-1] = moments[:, -1] = [*sums, n_rows]
    return moments


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, dtype=np.int32)
