"""Spark jobs that grade a supplier's clients against a public hospital registry."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
