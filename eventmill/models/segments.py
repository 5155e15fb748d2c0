"""User segmentation by app usage."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.analytics.engagement import filter_app_events
from eventmill.folders import materialize
from eventmill.operators.copies import deduplicate_events
from eventmill.session import run_concurrently

ACTIVITIES = (
    "screen_view",
    "content_view",
    "search",
    "content_save",
    "share",
    "notification_open",
)

_N_INIT = 5


def usage_segments(
    events: DataFrame, n_segments: int = 4, min_events: int = 5
) -> DataFrame:
    """Cluster users with k-means on their share of events in each of the ``ACTIVITIES``.

    ``centre_distance`` is the Euclidean distance from a user to their segment's centroid.
    """
    event_name = F.col("event_name")
    shares = [
        (F.count_if(event_name == name) / F.count("*")).alias(name)
        for name in ACTIVITIES
    ]
    users = materialize(
        deduplicate_events(
            filter_app_events(events).filter(event_name.isin(*ACTIVITIES))
        )
        .groupBy("user_id")
        .agg(F.count("*").alias("n_events"), *shares)
        .filter(F.col("n_events") >= min_events)
    )
    if users.isEmpty():
        assignments = users.withColumn("segment", F.lit(0))
    else:
        features_df = VectorAssembler(
            inputCols=list(ACTIVITIES), outputCol="features"
        ).transform(users)
        assignments = _fit_best_kmeans(features_df, n_segments).transform(features_df)
    centroids = assignments.groupBy("segment").agg(
        F.struct(*[F.avg(name).alias(name) for name in ACTIVITIES]).alias("centre")
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in ACTIVITIES
    )
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "user_id", "n_events", "segment", f"sqrt({squared_distance}) AS centre_distance"
    )


def _fit_best_kmeans(features_df: DataFrame, n_segments: int) -> KMeansModel:
    """Return the lowest-cost model over several seeds, as one run may merge distinct clusters."""

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than segments.
        return KMeans(
            k=n_segments, seed=seed, solver="row", predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(
        features_df.sparkSession, *[partial(fit, seed) for seed in range(_N_INIT)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
