"""Shared helpers for the embedding operators: vector validation and exact dot products within tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
)

# Number of elements that ``paired_dot_products`` gathers from each matrix per block.
_GATHER_BLOCK_SIZE = 1 << 18


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null, infinite or NaN component."""
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_valid = (max_abs > 0) & (max_abs < float("inf")) & ~exists(vector, isnull)
    return coalesce(is_valid, lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow and underflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given row pair. Identical pairs give identical results regardless of position."""
    products = np.empty(len(left_rows), left.dtype)
    pairs_per_block = max(1, _GATHER_BLOCK_SIZE // left.shape[1])
    for start in range(0, len(products), pairs_per_block):
        block = slice(start, start + pairs_per_block)
        products[block] = np.einsum(
            "ij,ij->i", left.take(left_rows[block], 0), right.take(right_rows[block], 0)
        )
    return products
