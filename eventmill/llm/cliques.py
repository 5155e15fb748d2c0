"""Detect large, dense clusters of vectors that can be linked without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of the same *pivot* are
within the threshold angle of each other. Any cluster holding a significant fraction of a table
appears in a sample, so pivots are computed from the sample. Which cliques are detected affects only
performance, not the resulting links.
"""

import math

import numpy as np
import pyarrow as pa

from eventmill.llm.vectors import find_first_similar, normalize_rows

_MIN_SAMPLES_PER_CLIQUE = 8
_ROUNDING_TOLERANCE = 1e-9


class Cliques:
    """Assigns vectors to cliques fitted on a sample, at most one per eight sample vectors."""

    def __init__(self, sample: np.ndarray, min_cosine: float):
        unit_vectors = normalize_rows(sample)
        labels = find_first_similar(unit_vectors, min_cosine)
        sums = np.zeros_like(unit_vectors)
        np.add.at(sums, labels, unit_vectors)
        self._pivots = normalize_rows(
            sums[
                np.bincount(labels, minlength=len(unit_vectors))
                >= _MIN_SAMPLES_PER_CLIQUE
            ]
        )
        self._min_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE

    def of(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return each unit vector's clique id, or null if it belongs to no clique."""
        if not len(self._pivots):
            return pa.nulls(len(unit_vectors), pa.int32())
        is_near_pivot = unit_vectors @ self._pivots.T >= self._min_cosine
        return pa.array(
            is_near_pivot.argmax(axis=1), pa.int32(), mask=~is_near_pivot.any(axis=1)
        )
