"""Cohort analytics for immune-cell counts from treatment trials, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so executors need only NumPy,
# pandas and PyArrow and not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
