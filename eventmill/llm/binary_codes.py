"""Balanced binary codes from iterative quantisation (ITQ), indexed by multi-index hashing.

ITQ (Gong and Lazebnik, CVPR 2011) centres the vectors, projects them onto their principal
components, and learns the rotation that brings them closest to the vertices of a hypercube; the
signs form the code. Rotations from different initialisations are concatenated for a longer code.
As in multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012), disjoint substrings of the code
are the keys of separate hash tables: codes whose Hamming distance is less than the number of tables
are guaranteed to share a key, and slightly more distant codes share one with high probability.
"""

import math
from dataclasses import dataclass

import numpy as np

from eventmill.llm.vectors import find_first_similar, normalize_rows

_ROTATION_ITERATIONS = 25
_ROTATION_BITS = 128
_MIN_CODE_BITS = 192
_MAX_HASH_TABLES = 256
_TRIAL_PAIRS = 4096
# Fraction of pairs at the cosine threshold that must fall within the Hamming radius.
_RADIUS_QUANTILE = 0.999


@dataclass(frozen=True)
class HammingIndex:
    """An index whose candidate pairs share a key and are within Hamming distance ``radius``.

    ``recall`` is measured on trial pairs that lie exactly at the cosine threshold.
    """

    centre: np.ndarray
    planes: np.ndarray
    n_tables: int
    key_bits: int
    radius: int
    recall: float

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector."""
        return (unit_vectors - self.centre) @ self.planes > 0

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's key in each hash table."""
        return _split_substrings(bits, self.n_tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def _split_substrings(bits: np.ndarray, n_tables: int, key_bits: int) -> np.ndarray:
    return bits[:, : n_tables * key_bits].reshape(len(bits), n_tables, key_bits)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating binarisation and Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(_ROTATION_ITERATIONS):
        # The small regularisation term preserves directions that the points do not span.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_hamming_index(
    sample: np.ndarray, key_bits: int, min_cosine: float, recall: float, seed: int
) -> HammingIndex:
    """Learn codes from sample vectors, adding hash tables until trial pairs reach ``recall``.

    At the table limit, keys are shortened instead, which increases runtime but loses no links.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = normalize_rows(sample)
    # Drop near-duplicates so that large clusters do not bias the hyperplanes.
    unit_vectors = unit_vectors[
        find_first_similar(unit_vectors, min_cosine) == np.arange(len(unit_vectors))
    ]
    n_vectors, dim = unit_vectors.shape
    # Shrink the mean: a small sample is unrepresentative, and the hyperplanes would cut through it.
    shrinkage = dim / (n_vectors + dim)
    centre = (1 - shrinkage) * unit_vectors.mean(axis=0)
    # ITQ pushes its training vectors away from the hyperplanes, so generate trial pairs from a
    # held-out quarter of the sample.
    n_held_out = n_vectors // 4
    centred = unit_vectors[n_held_out:] - centre
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[
        :, -_ROTATION_BITS:
    ]
    base_vectors = unit_vectors[
        rng.integers(n_held_out or n_vectors, size=_TRIAL_PAIRS)
    ]
    anchors = _generate_trial_vectors(
        base_vectors,
        unit_vectors,
        rng.uniform(1 - shrinkage, 1, (_TRIAL_PAIRS, 1)),
        rng,
    )
    positives = _generate_trial_vectors(anchors, unit_vectors, min_cosine, rng)
    planes = np.zeros((dim, 0))
    bit_diffs = np.zeros((_TRIAL_PAIRS, 0), bool)
    while True:
        n_tables = min(bit_diffs.shape[1] // max(key_bits, 1), _MAX_HASH_TABLES)
        key_matches = ~_split_substrings(bit_diffs, n_tables, key_bits).any(axis=2)
        is_retrieved = np.logical_or.accumulate(key_matches, axis=1)
        recall_met_indices = np.flatnonzero(is_retrieved.mean(axis=0) >= recall)
        if len(recall_met_indices) and bit_diffs.shape[1] >= _MIN_CODE_BITS:
            break
        if n_tables == _MAX_HASH_TABLES:
            key_bits -= 1
            continue
        new_planes = principal_axes @ learn_rotation(centred @ principal_axes, rng)
        planes = np.hstack([planes, new_planes])
        new_bits = [
            (vectors - centre) @ new_planes > 0 for vectors in (anchors, positives)
        ]
        bit_diffs = np.hstack([bit_diffs, new_bits[0] != new_bits[1]])
    n_tables = int(recall_met_indices[0]) + 1
    n_bits = max(n_tables * key_bits, _MIN_CODE_BITS)
    distances = bit_diffs[:, :n_bits].sum(axis=1)
    radius = math.ceil(np.quantile(distances, _RADIUS_QUANTILE))
    trial_recall = (is_retrieved[:, n_tables - 1] & (distances <= radius)).mean()
    return HammingIndex(
        centre, planes[:, :n_bits], n_tables, key_bits, radius, float(trial_recall)
    )


def _generate_trial_vectors(
    anchors: np.ndarray,
    sample: np.ndarray,
    cosine: float | np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Rotate each anchor to the given cosine similarity, in a direction of sample variation."""
    sample_a, sample_b = sample[rng.integers(len(sample), size=(2, len(anchors)))]
    tangents = sample_a - sample_b + rng.normal(scale=1e-3, size=anchors.shape)
    tangents -= anchors * np.vecdot(tangents, anchors)[:, None]
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return cosine * anchors + np.sqrt(1 - cosine**2) * tangents
