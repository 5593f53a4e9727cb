"""Collaborative, content-based and hybrid movie recommenders on Spark, with evaluation tools."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the executor-side numpy helpers by value, so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
