"""Test that results are recomputed identically after an executor's shuffle files are lost."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from eventmill.llm import plans, sharding
from tests.support.frames import settings


def drop_half_of_shuffle_outputs(spark: SparkSession, shuffle_ids: range) -> int:
    """Unregister every other map output of the given shuffles and return the number dropped."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    n_dropped = 0
    for shuffle_id in filter(tracker.containsShuffle, shuffle_ids):
        map_statuses = list(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        for map_index in range(0, len(map_statuses), 2):
            if map_statuses[map_index] is not None:
                tracker.unregisterMapOutput(
                    shuffle_id, map_index, map_statuses[map_index].location()
                )
                n_dropped += 1
    return n_dropped


def unwritten_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharding.interleave_shards(
        plans.read_table(spark, data_dir, "documents"), n_shards=8
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.embedding_duplicates,
        plans.nearest_vectors,
        plans.source_mixture,
        plans.simhash_groups,
        plans.common_line_removal,
        unwritten_shards,
    ],
)
def test_result_is_unchanged_after_partial_shuffle_file_loss(
    spark, as_if_large, corpus_dir, plan
):
    java_context = spark.sparkContext._jsc
    cached_before = set(java_context.getPersistentRDDs())
    result_df = plan(spark, corpus_dir)
    assert set(java_context.getPersistentRDDs()) <= cached_before
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        first_shuffle_id = java_context.sc().newShuffleId()
        expected = sorted(result_df.collect(), key=repr)
        assert drop_half_of_shuffle_outputs(
            spark, range(first_shuffle_id, java_context.sc().newShuffleId())
        )
        assert sorted(result_df.collect(), key=repr) == expected
