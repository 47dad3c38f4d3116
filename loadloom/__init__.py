"""Multi-series electricity load analytics and forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
