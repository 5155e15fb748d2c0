"""PySpark pipelines that turn uploaded subscription and app data into events, profiles and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
