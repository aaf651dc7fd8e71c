"""Text classification on Spark: prepare labelled text, train, evaluate and predict."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in Python workers by value, so executors need this
# package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
