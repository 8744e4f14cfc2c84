"""Operators that turn raw documents, pages and vectors into training data."""

import sys

from pyspark import cloudpickle

# Executors get the code of these operators with each task and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
