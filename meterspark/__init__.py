"""Load, repair and analyse the history of electricity, gas, solar and water meters on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's few task-side functions by value, so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
