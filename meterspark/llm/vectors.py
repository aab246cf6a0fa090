"""Validate embeddings in SQL and convert them to NumPy matrices."""

import numpy as np
import pyarrow as pa

# Evaluates to false or null if the vector is null or contains a null, NaN or infinite component.
IS_FINITE_SQL = "forall(embedding, x -> abs(x) < double('infinity'))"


def as_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def as_unit_vectors(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Return a float64 matrix with one L2-normalised row per vector. All vectors must be non-zero."""
    matrix = as_matrix(vectors, min_width).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
