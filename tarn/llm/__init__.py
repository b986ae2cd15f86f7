"""Operators that turn raw documents and web pages into training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs that use them, so executors
# need the libraries it imports but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
