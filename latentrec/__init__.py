"""Collaborative filtering on Spark: load ratings, learn latent factors, score and recommend."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers used in tasks are serialized with them, and executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
