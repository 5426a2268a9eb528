"""Fleetwake: batch and streaming analytics for bus position reports, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialised with each task and executors
# don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
