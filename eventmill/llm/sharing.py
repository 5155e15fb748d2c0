"""Broadcast a model, together with its code, once to each Python worker."""

import pickle
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast[Value]:
    """A broadcast ``value`` of bounded size, whose class need not be installed on the executors.

    Workers reuse the value across tasks, along with any state it has cached.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self.value = value
        self._broadcast = spark.sparkContext.broadcast(_PickleByValue(value))

    def __reduce__(self) -> tuple:
        """Pickle this object so that tasks receive the underlying broadcast variable instead."""
        return itemgetter(0), ([self._broadcast],)


class _PickleByValue:
    """Wraps a value with cloudpickle: unlike closures, broadcasts pickle classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
