"""Poisson regression that converges even on heavily skewed labels.

Spark's built-in solver always takes a full Newton step. A single outlier, such as a shared
account, makes that step overshoot until the predictions overflow. This solver uses a line search
to pick the step size that reduces the loss most.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4
_STEP_SIZES = 0.5 ** np.arange(40)


def fit_poisson(
    train_df: DataFrame, features: Sequence[Column], label: Column, l2_penalty: float
) -> Column:
    """Fit on all of ``train_df`` and return an expression predicting ``label`` from ``features``.

    The loss is the negative log-likelihood plus ``l2_penalty`` times half the squared coefficients,
    excluding the intercept. Each iteration takes two passes and collects only aggregated sums.
    """
    terms = [F.lit(1.0), *features]
    examples = train_df.select(
        F.array(label, *terms).cast("array<double>").alias("example")
    )
    ridge = np.array([0.0, *[l2_penalty] * len(features)])
    weights = np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        derivatives = _sum_over_batches(
            examples, partial(_compute_gradient_and_hessian, weights)
        ).reshape(-1, len(terms))
        step = -np.linalg.solve(
            derivatives[1:] + np.diag(ridge), derivatives[0] + ridge * weights
        )
        if np.abs(step).max() < _TOLERANCE:
            weights = weights + step
            break
        candidates = weights + np.outer(_STEP_SIZES, step)
        losses = (
            _sum_over_batches(examples, partial(_compute_loss_deltas, weights, step))
            + candidates**2 @ ridge / 2
        )
        weights = candidates[np.nanargmin(losses)]
    return F.exp(sum(term * weight for term, weight in zip(terms, weights.tolist())))


def _compute_gradient_and_hessian(
    weights: np.ndarray, terms: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the loss stacked on top of its Hessian."""
    predictions = np.exp(terms @ weights)
    return np.vstack([(predictions - labels) @ terms, (terms.T * predictions) @ terms])


def _compute_loss_deltas(
    weights: np.ndarray, step: np.ndarray, terms: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the change in loss for each step size; non-finite where the step overflows."""
    margin_deltas = np.outer(terms @ step, _STEP_SIZES)
    with np.errstate(over="ignore", invalid="ignore"):
        return (
            np.exp(terms @ weights) @ np.expm1(margin_deltas) - labels @ margin_deltas
        )


def _sum_over_batches(
    examples: DataFrame, func: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened result of ``func(terms, labels)`` over all batches of examples."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            partial_sums = func(values[:, 1:], values[:, 0]).ravel()
            yield pa.record_batch(
                {"place": np.arange(len(partial_sums)), "part": partial_sums}
            )

    sums = (
        examples.mapInArrow(compute_partial_sums, "place long, part double")
        .groupBy("place")
        .sum("part")
    )
    return np.array([value for _, value in sorted(sums.collect())])
