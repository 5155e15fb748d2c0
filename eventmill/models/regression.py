"""Training and scoring of generalized linear models on per-user features."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.models.poisson import fit_poisson

# App events whose counts serve as usage features.
USAGE_EVENTS = (
    "session_start",
    "screen_view",
    "content_view",
    "search",
    "content_save",
    "share",
    "notification_open",
    "onboarding_complete",
    "paywall_view",
    "begin_checkout",
    "plan_settings_view",
    "app_exception",
)

_MIN_EXAMPLES = 30
# Regularization strength as an equivalent number of examples, so it weakens as the data grows.
_PRIOR_EXAMPLES = 2.0


def log_count(condition: str) -> Column:
    """Count rows matching a SQL condition, log1p-scaled so that no user dominates."""
    return F.expr(f"log1p(count_if({condition}))")


def fit_and_score(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], family: str
) -> DataFrame:
    """Fit a model on ``train_df`` and add the predicted ``label`` to ``scoring_df`` as ``score``.

    The binomial family predicts a probability, the poisson family an amount. Training takes a few
    passes over the data, each collecting only a features-by-features matrix. If the training data
    is too small or has no variance, every row gets the mean label.

    Labels and scores are not clipped or transformed, so scores on the training set sum to the
    label total even for skewed labels. The model does not extrapolate: features are clipped to
    the range seen in training.
    """
    summary = train_df.agg(
        F.count("*").alias("n"),
        F.avg("label").alias("mean"),
        *[
            F.struct(F.min(name), F.max(name)).alias(name)
            for name in ("label", *features)
        ],
    ).first()
    varying_features = [name for name in features if len(set(summary[name])) > 1]
    if (
        summary.n < _MIN_EXAMPLES
        or len(set(summary.label)) == 1
        or not varying_features
    ):
        return scoring_df.withColumn("score", F.lit(summary.mean or 0.0))
    clipped = [
        F.least(F.greatest(name, F.lit(summary[name][0])), F.lit(summary[name][1]))
        for name in varying_features
    ]
    if family == "poisson":
        # Scale labels by their mean so that regularization is independent of their unit.
        scaled_score = fit_poisson(
            train_df, clipped, F.col("label") / summary.mean, _PRIOR_EXAMPLES
        )
        return scoring_df.withColumn("score", scaled_score * summary.mean)
    vector = array_to_vector(F.array(*clipped).cast("array<double>"))
    estimator = GeneralizedLinearRegression(
        family=family,
        regParam=_PRIOR_EXAMPLES / summary.n,
        tol=1e-4,
        predictionCol="score",
    )
    model = estimator.fit(train_df.withColumn("features", vector))
    return model.transform(scoring_df.withColumn("features", vector)).drop("features")
