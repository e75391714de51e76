"""Dense vector utilities: validation, Arrow conversion, normalisation, sampling and clustering."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    exists,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallymill.llm.arrays import ArrowColumn, to_contiguous_array

_MAX_GATHER_ELEMENTS = 1 << 16


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite element."""
    low = array_min(vector)
    high = array_max(vector)
    is_finite = (low > -math.inf) & (high < math.inf) & ~exists(vector, isnull)
    return coalesce(is_finite & ((low != 0) | (high != 0)), lit(False))


def hash_to_unit_interval(*columns: str | Column) -> Column:
    """Hash the columns to a number in [0, 1) that is stable across runs and partitionings."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def bounded_sample(df: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """Sample at most ``size`` of ``total`` rows by ``key`` hash, sorting only about that many."""
    return (
        df.filter(hash_to_unit_interval(key) * total < size)
        .orderBy(hash_to_unit_interval(key))
        .limit(size)
    )


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_contiguous_array(column).flatten().to_numpy().reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def normalise_rows_stable(matrix: np.ndarray) -> np.ndarray:
    """Like ``normalise_rows``, but for non-zero rows whose squares might overflow or underflow."""
    return normalise_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx[i]] @ right[right_idx[i]]`` for each ``i``, in bounded memory."""
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = _MAX_GATHER_ELEMENTS // left.shape[1] + 1
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        pair = left.take(left_idx[chunk], axis=0), right.take(right_idx[chunk], axis=0)
        np.einsum("ij,ij->i", *pair, out=products[chunk])
    return products


def spherical_k_means(
    points: np.ndarray, n_clusters: int, n_iter: int = 8
) -> np.ndarray:
    """Return up to ``n_clusters`` unit centroids. ``points`` should be shuffled unit vectors."""
    centroids = points[:n_clusters]
    for _ in range(n_iter):
        blocks = np.array_split(points, len(points) // 1024 + 1)
        nearest = np.concatenate(
            [(block @ centroids.T).argmax(axis=1) for block in blocks]
        )
        totals = [
            points[nearest == cluster].sum(axis=0) for cluster in np.unique(nearest)
        ]
        centroids = normalise_rows(np.stack(totals))
    return centroids
