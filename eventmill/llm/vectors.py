"""Embedding validation and conversion to NumPy matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.llm.rows import bounded_sample

# Cap on the values in a sample (rows times dimension), regardless of the requested size.
MAX_SAMPLE_VALUES = 1 << 24

_ROWS_PER_BATCH = 256


def is_valid_vector(vector: Column) -> Column:
    """Check that all components are finite and at least one is nonzero. Never returns null."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def get_count_and_dimension(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length."""
    n_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, dim or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert valid vectors to the rows of a float64 matrix, zero-padding shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if len(values) == len(vectors) * dim:
        return values.reshape(-1, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_first_similar(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Map each sampled vector to the first index with similarity >= ``min_cosine``, or its own."""
    first_matches = np.arange(len(unit_vectors))
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        indices = first_matches[start : start + _ROWS_PER_BATCH]
        is_similar = (
            unit_vectors[indices] @ unit_vectors[: indices[-1] + 1].T >= min_cosine
        )
        is_similar[indices - start, indices] = True
        indices[:] = is_similar.argmax(axis=1)
    return first_matches


def sample_matrix(
    df: DataFrame, size: int, n_rows: int, dim: int, seed: int
) -> np.ndarray:
    """Sample at most ``size`` of the ``n_rows`` vectors by hashing ``id`` and ``vector``."""
    sample_hash = F.xxhash64(F.lit(seed), "id", "vector")
    sample = bounded_sample(
        df, sample_hash, min(size, max(MAX_SAMPLE_VALUES // dim, 1)), n_rows
    )
    return to_matrix(sample.select("vector").toArrow()["vector"], dim)
