"""A Bradley-Terry quality classifier trained on pairwise preferences.

Each document has a *strength*, a weighted sum of its text features, and is preferred to another
with probability ``sigmoid(strength - other strength)``. The weights minimize the logistic loss
on the feature differences of preference pairs. Differences do not determine an intercept, so the
decision threshold is calibrated afterwards, at a quantile of all documents' strengths.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.frames import prevent_filter_pushdown
from eventmill.llm.fitting import minimize
from eventmill.llm.rows import bounded_sample, pack_rows, unpack_rows
from eventmill.llm.text_measures import FEATURE_NAMES, extract_text_features
from eventmill.sizes import ensure_parallelism

MIN_QUALITY_SCORE = 0.7
MAX_EXAMPLES = 20_000

_PAIRS_PER_EXAMPLE = 4
_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.98, 1.0)
_L2_PENALTY = 1e-4
_MAX_ITERATIONS = 100
# Bin width and maximum absolute bin index of the strength histogram.
_BIN_WIDTH = 1 / 64
_MAX_BIN_INDEX = 8192


@dataclass(frozen=True)
class QualityModel:
    """A piecewise linear model of document quality, expressed as a weighted sum of ramp functions.

    Each ramp rises from 0 to 1 as one feature goes from ``lows`` to ``highs``. ``threshold`` is
    the strength at the ``reject_share`` quantile of the corpus.
    """

    measure_nos: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    reject_share: float = 0.0

    def strength(self, features: Column) -> Column:
        """Compute the Bradley-Terry strength from an ``extract_text_features`` column."""
        indices = F.lit(self.measure_nos.tolist()).cast("array<int>")
        lows, widths, weights = (
            F.lit(values.tolist()).cast("array<double>")
            for values in (self.lows, self.highs - self.lows, self.weights)
        )

        def weighted_ramp(weight: Column, i: Column) -> Column:
            scaled = (F.get(features, F.get(indices, i)) - F.get(lows, i)) / F.get(
                widths, i
            )
            return weight * F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))

        return F.aggregate(
            F.transform(weights, weighted_ramp), F.lit(0.0), lambda acc, x: acc + x
        )

    def score(self, features: Column) -> Column:
        """Return the strength's sigmoid, shifted to be ``MIN_QUALITY_SCORE`` at the threshold."""
        odds = F.exp(self.threshold - self.strength(features))
        return MIN_QUALITY_SCORE / (MIN_QUALITY_SCORE + (1 - MIN_QUALITY_SCORE) * odds)


_EMPTY_MODEL = QualityModel(*[np.zeros(0, int)] * 4)


def extract_document_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize each document's id and its full-text feature vector, ``measures``."""
    texts = ensure_parallelism(docs.select(id_col, text_col))
    return materialize(
        texts.select(id_col, extract_text_features(text_col).alias("measures"))
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on pairs in which a document labelled 1 is preferred to one labelled 0.

    Pairs are sampled from at most ``max_examples`` documents per label. The threshold is the
    ``reject_share`` quantile of the strengths of all documents in ``features``. By default, the
    quantile is chosen to minimize errors over all labelled examples, not just the sample.

    Labels other than 0 and 1, null or unknown ids, and ids with conflicting labels are ignored.
    Duplicate rows count as one example. If either class has no examples, no pairs can be formed
    and the model accepts every document.
    """
    label = F.col(label_col).cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(id_col)
        .agg(F.avg(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    examples = materialize(features.join(valid_labels, id_col).distinct())
    counts = dict(examples.groupBy("label").count().collect())
    if len(counts) < 2:
        return _EMPTY_MODEL
    row_hash = F.xxhash64(F.lit(seed), id_col, "measures")
    positives, negatives = (
        _to_feature_matrix(
            bounded_sample(
                examples.filter(f"label = {y}"), row_hash, max_examples, counts[y]
            )
        )
        for y in (1, 0)
    )
    n_pairs = _PAIRS_PER_EXAMPLE * (len(positives) + len(negatives))
    winners = np.arange(n_pairs) % len(positives)
    losers = len(positives) + np.random.default_rng(seed).permutation(n_pairs) % len(
        negatives
    )
    model = fit_preferences(np.vstack([positives, negatives]), winners, losers)
    return _calibrate_threshold(model, features, examples, reject_share)


def fit_on_comparisons(
    features: DataFrame,
    comparisons: DataFrame,
    reject_share: float,
    *,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    id_col: str = "doc_id",
) -> QualityModel:
    """Fit a model like ``fit_quality_model``, from explicit pairs of ``winner`` and ``loser`` ids.

    At most ``max_examples`` pairs are used. Duplicate and contradictory pairs are allowed; those
    with a null or unknown id are ignored. If no pairs remain, the model accepts every document.
    """
    row_hash = F.xxhash64(F.lit(seed), "winner", "loser")
    pairs = bounded_sample(comparisons, row_hash, max_examples, comparisons.count())
    pairs = materialize(pairs.select("winner", "loser"))
    doc_ids = F.broadcast(
        pairs.select(F.explode(F.array("winner", "loser")).alias(id_col))
    )
    lookup = (
        features.join(doc_ids, id_col, "left_semi")
        .groupBy(id_col)
        .agg(F.min("measures"))
    )
    for side in ("winner", "loser"):
        pairs = pairs.join(lookup.toDF(side, f"of_{side}"), side)
    matrix = _to_feature_matrix(
        pairs.orderBy(row_hash).selectExpr("of_winner || of_loser AS measures")
    )
    if not len(matrix):
        return _EMPTY_MODEL
    model = fit_preferences(matrix, *np.arange(len(matrix)).reshape(-1, 2).T)
    empty_examples = features.limit(0).withColumn("label", F.lit(0))
    return _calibrate_threshold(model, features, empty_examples, reject_share)


def _to_feature_matrix(examples: DataFrame) -> np.ndarray:
    values = (
        examples.select("measures").toArrow()["measures"].combine_chunks().flatten()
    )
    return values.to_numpy().reshape(-1, len(FEATURE_NAMES))


def fit_preferences(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> QualityModel:
    """Fit a Bradley-Terry model on pairs where row ``winners[i]`` beats row ``losers[i]``."""
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0).T
    feature_indices, knot_indices = np.nonzero(np.diff(knots) > 0)
    lows = knots[feature_indices, knot_indices]
    highs = knots[feature_indices, knot_indices + 1]
    # Regularize narrow ramps more heavily to avoid unnecessarily steep steps in the strength.
    scales = np.sqrt((highs - lows) / np.ptp(knots, axis=1)[feature_indices])
    ramps = (
        np.clip((features[:, feature_indices] - lows) / (highs - lows), 0, 1) * scales
    )

    def loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = ramps @ weights
        margins = strengths[winners] - strengths[losers]
        residuals = np.exp(-np.logaddexp(0, margins)) / len(margins)
        strength_grad = np.bincount(losers, residuals, len(ramps))
        strength_grad -= np.bincount(winners, residuals, len(ramps))
        loss = np.logaddexp(0, -margins).mean() + _L2_PENALTY / 2 * weights @ weights
        return loss, strength_grad @ ramps + _L2_PENALTY * weights

    weights = minimize(loss_and_grad, np.zeros(len(scales)), _MAX_ITERATIONS)
    return QualityModel(feature_indices, lows, highs, weights * scales)


def _calibrate_threshold(
    model: QualityModel,
    features: DataFrame,
    examples: DataFrame,
    reject_share: float | None,
) -> QualityModel:
    """Estimate the threshold quantile from a histogram of all strengths, to within a bin width."""
    bin_index = F.floor(model.strength(F.col("measures")) / _BIN_WIDTH)
    histogram = (
        features.selectExpr("measures", "NULL AS label")
        .union(examples.select("measures", "label"))
        .groupBy(
            F.least(
                F.greatest(bin_index, F.lit(-_MAX_BIN_INDEX)), F.lit(_MAX_BIN_INDEX)
            )
        )
        .agg(*[F.count_if(F.col("label").eqNullSafe(label)) for label in (None, 1, 0)])
    )
    bins, n_documents, n_positive, n_negative = np.array(sorted(histogram.collect())).T
    # Candidate cutoffs lie halfway between consecutive non-empty bins, or beyond either end.
    cutoffs = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    cdf = np.cumsum([0, *n_documents]) / n_documents.sum()
    if reject_share is None:
        errors = np.cumsum([0, *(n_positive - n_negative)])
        margins = np.concatenate([[0], np.diff(bins), [0]])
        reject_share = cdf[np.lexsort([-margins, errors])[0]]
    nearest = np.abs(cdf - reject_share).argmin()
    threshold = cutoffs[nearest].item() * _BIN_WIDTH
    return replace(model, threshold=threshold, reject_share=cdf[nearest].item())


def score_documents(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column computed from each document's full text. Scoring needs no shuffle.

    The score depends only on the text, so identical texts tie. Null text is treated as empty.
    """
    return unpack_rows(_with_score(docs, model, text_col), score=F.col("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``MIN_QUALITY_SCORE``, unchanged."""
    scored = prevent_filter_pushdown(_with_score(docs, model, text_col), "score")
    return unpack_rows(scored.filter(F.col("score") >= MIN_QUALITY_SCORE))


def _with_score(docs: DataFrame, model: QualityModel, text_col: str) -> DataFrame:
    packed = pack_rows(
        ensure_parallelism(docs), measures=extract_text_features(text_col)
    )
    return packed.withColumn("score", model.score(F.col("measures")))
