"""Vehicle-registration analytics and forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle model-fitting functions by value, so executors need numpy and pandas installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
