"""Spark jobs that revisit short-video posts and maintain weekly tables of their metrics."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
