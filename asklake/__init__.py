"""Spark jobs that build a graph of shared interests from collected questions and user profiles."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few Python helpers that run in tasks are shipped with them.
# Executors need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
