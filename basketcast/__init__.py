"""Order-history analytics and next-order prediction on Apache Spark."""

import sys

from pyspark import cloudpickle

from basketcast.settings import DataSettings, TrainSettings

__all__ = ["DataSettings", "TrainSettings"]
__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
