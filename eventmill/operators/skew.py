"""Salted joins for skewed data, where one key, such as a shared account, has many of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.sizes import (
    MIB,
    can_broadcast,
    input_bytes,
    is_small,
    shuffle_partitions,
)

SALT = "_salt"

_MAX_HOT_KEYS = 100
_SAMPLE_BYTES = 8 * MIB
_MIN_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 20


@dataclass(frozen=True)
class HotKeys:
    """Keys that would overload a task; ``ways`` maps each key hash to its number of salt buckets.

    The detected keys affect only how work is distributed, never the result.
    """

    keys: Sequence[str]
    ways: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample, unless the whole input is small enough for one task."""
        if is_small(df):
            return cls(keys, {})
        fraction = min(
            1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(input_bytes(df), 1))
        )
        counts = dict(
            df.select(F.xxhash64(*keys).alias("key_hash"))
            .sample(fraction, seed=0)
            .rollup("key_hash")
            .count()
            .orderBy(F.desc("count"), F.asc_nulls_first("key_hash"))
            .take(_MAX_HOT_KEYS + 1)
        )
        n_sampled = counts.pop(None, 0)
        # Size each salt bucket at a quarter of an average shuffle partition.
        bucket_size = n_sampled / shuffle_partitions(df.sparkSession) / 4
        hot_counts = {
            key: n
            for key, n in counts.items()
            if n >= max(2 * bucket_size, _MIN_SAMPLED_ROWS)
        }
        return cls(
            keys, {key: math.ceil(n / bucket_size) for key, n in hot_counts.items()}
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return self._ways() > 1

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``SALT`` by hashing its bigint and timestamp columns and partition id.

        The partition id spreads out duplicate rows. Unlike a random salt, this one is stable across
        task retries.
        """
        hash_columns = [
            name for name, dtype in df.dtypes if dtype in ("bigint", "timestamp")
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *hash_columns)
        return df.withColumn(SALT, F.pmod(row_hash, self._ways()).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``SALT`` value of its key."""
        return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), self._ways() - 1)))

    def join(self, facts: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join with ``lookup_join`` semantics, salting only if there are hot keys."""
        if not self.ways:
            return facts.join(dimension, list(self.keys), how)
        salted = self.scatter(facts).join(
            self.replicate(dimension), [*self.keys, SALT], how
        )
        return salted.drop(SALT)

    def _ways(self) -> Column:
        if not self.ways:
            return F.lit(1)
        cases = " ".join(
            f"WHEN {key}L THEN {n_buckets}" for key, n_buckets in self.ways.items()
        )
        return F.expr(f"CASE xxhash64({', '.join(self.keys)}) {cases} ELSE 1 END")


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension table with one row per join key.

    ``how`` must not keep unmatched dimension rows. A dimension within the broadcast threshold is
    left for Spark to broadcast. Above it, hot keys are salted.
    """
    if is_small(facts) or can_broadcast(dimension):
        return facts.join(dimension, list(keys), how)
    return HotKeys.find(facts, keys).join(facts, dimension, how)
