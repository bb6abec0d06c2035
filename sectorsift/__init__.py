"""Spark jobs that turn company web pages into a clean corpus and predict industry codes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side Python helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
