"""Find groups of coordinated bots in search logs with PySpark."""

import sys

from pyspark import cloudpickle

from clicksieve.settings import Settings

__all__ = ["Settings"]

# Pickle the few Python functions that run in tasks by value, so executors do not need this package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
